"""Cleaning a delivered CSV end to end, against hand-computed master tables.

All rows below are made up for the test: invented names and numbers, delivered headers with
a lower-cased name, a trailing space and an extra column.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from statline.baseball import HITTING, PITCHING
from statline.operators.cleaning import clean_rows, conform, drop_if_present, trim_headers
from statline.plans.transform import clean, master_table, query_table
from statline.sources.files import read_csv

HITTING_CSV = """Player name,position,Games,At-bat,Runs,Hits,Double (2B),third baseman,home run,run batted in,a walk,Strikeouts,stolen base ,Caught stealing,On-base Percentage,Slugging Percentage,On-base Plus Slugging,Note
T Vance,1B,150,560,88,168,31,2,27,95,60,110,4,2,0.368,0.507,0.875,duplicate
B Okoro,CF,140,500,75,150,25,8,10,55,45,80,30,--,0.358,0.442,0.800,sentinel
? Mercado,SS,10,20,1,4,0,0,0,1,2,5,0,0,0.273,0.200,0.473,excluded
Q Mercado,LF,90,300,40,78,15,1,9,35,20,60,12,3,.306,.407,.713,near miss
,,,,,,,,,,,,,,,,,
D Ibarra,C,100,,30,70,12,0,8,40,25,66,1,1,0.300,0.380,0.680,empty cell
E Lund,RF,80,250,33,65,11,2,7,30,21,50,5,2,0.317,0.404,0.721,
B Okoro,2B,60,180,20,45,9,1,2,18,15,33,6,4,0.308,0.344,0.652,same name
a Novak,DH,30,90,9,22,4,0,3,12,8,25,0,0,0.306,0.389,0.695,lower case
T Vance,1B,150,560,88,168,31,2,27,95,60,110,4,2,0.368,0.507,0.875,duplicate
"""

HITTING_MASTER = [
    (1, "B Okoro", "2B", 60, 180, 20, 45, 9, 1, 2, 18, 15, 33, 6, 4, 0.308, 0.344, 0.652),
    (2, "B Okoro", "CF", 140, 500, 75, 150, 25, 8, 10, 55, 45, 80, 30, None, 0.358, 0.442, 0.8),
    (3, "Q Mercado", "LF", 90, 300, 40, 78, 15, 1, 9, 35, 20, 60, 12, 3, 0.306, 0.407, 0.713),
    (4, "T Vance", "1B", 150, 560, 88, 168, 31, 2, 27, 95, 60, 110, 4, 2, 0.368, 0.507, 0.875),
    (5, "T Vance", "1B", 150, 560, 88, 168, 31, 2, 27, 95, 60, 110, 4, 2, 0.368, 0.507, 0.875),
    (6, "a Novak", "DH", 30, 90, 9, 22, 4, 0, 3, 12, 8, 25, 0, 0, 0.306, 0.389, 0.695),
]

PITCHING_CSV = """Player name,Win,Loss,Earned run Average,Games played,Games started,Complete Game,Shutout,Save,Save Opportunity ,Innings Pitched,hit,run,earned run,home run,Hit Batsmen,base on balls,Strikeouts,WHIP,AVG,Note
R Salo,15,8,3.15,32,32,4,2,0,--,200.1,180,78,70,18,6,55,190,1.17,0.238,sentinel
? Mercado,1,2,5.40,9,1,0,0,0,1,20.0,25,13,12,3,1,9,14,1.70,0.305,kept here
K Adeyemi,4,3,2.19,64,0,0,0,38,42,65.2,48,18,16,4,2,19,80,1.02,0.201,plain
,,,,,,,,,,,,,,,,,,,,
M Roth,0,0,NaN,1,0,0,0,0,0,0.0,2,1,1,0,0,1,0,0.00,1.000,NaN cell
"""

PITCHING_MASTER = [
    (1, "? Mercado", 1, 2, 5.4, 9, 1, 0, 0, 0, 1, 20.0, 25, 13, 12, 3, 1, 9, 14, 1.7, 0.305),
    (2, "K Adeyemi", 4, 3, 2.19, 64, 0, 0, 0, 38, 42, 65.2, 48, 18, 16, 4, 2, 19, 80, 1.02, 0.201),
    (3, "R Salo", 15, 8, 3.15, 32, 32, 4, 2, 0, None, 200.1, 180, 78, 70, 18, 6, 55, 190, 1.17, 0.238),
]


def _csv(tmp_path, name: str, text: str) -> str:
    path = tmp_path / name
    path.write_text(text, encoding="utf-8")
    return str(path)


@pytest.mark.parametrize("infer", [True, False])
def test_hitting_golden(spark, tmp_path, infer):
    raw = read_csv(spark, _csv(tmp_path, "baseball_hitting.csv", HITTING_CSV), infer=infer)
    cleaned = clean(raw, HITTING, partitions=3)
    master = master_table(cleaned, HITTING)
    assert tuple(master.columns) == HITTING.master_columns
    assert [tuple(r) for r in master.orderBy("id").collect()] == HITTING_MASTER
    query = query_table(cleaned, HITTING)
    assert tuple(query.columns) == HITTING.query_columns
    # Kept columns stay in place, the extra column passes through, moved ones follow.
    assert cleaned.columns[:7] == ["id", "Position", "Games", "Runs", "Hits", "Strikeouts", "Note"]


@pytest.mark.parametrize("infer", [True, False])
def test_pitching_golden(spark, tmp_path, infer):
    raw = read_csv(spark, _csv(tmp_path, "baseball_pitcher.csv", PITCHING_CSV), infer=infer)
    master = master_table(clean(raw, PITCHING, partitions=2), PITCHING)
    assert tuple(master.columns) == PITCHING.master_columns
    assert [tuple(r) for r in master.orderBy("id").collect()] == PITCHING_MASTER


def test_empty_input_keeps_full_schema(spark, tmp_path):
    header = HITTING_CSV.splitlines()[0] + "\n"
    raw = read_csv(spark, _csv(tmp_path, "empty.csv", header), infer=False)
    cleaned = clean(raw, HITTING)
    assert cleaned.count() == 0
    assert tuple(master_table(cleaned, HITTING).columns) == HITTING.master_columns


def test_trim_collision_is_an_error(spark):
    df = spark.createDataFrame([Row(**{"a": "1", "a ": "2"})])
    with pytest.raises(ValueError, match="collide"):
        trim_headers(df)


@pytest.mark.parametrize("stale,kept", [("AB", False), ("Double", False), ("double", True)])
def test_stale_columns_dropped_by_exact_name(spark, stale, kept):
    df = spark.createDataFrame([("1", "2")], [stale, "keep"])
    assert drop_if_present(df, HITTING.stale_columns).columns == ([stale, "keep"] if kept else ["keep"])


def test_missing_required_column_is_an_error(spark):
    df = spark.createDataFrame([("x",)], ["player_name"])
    with pytest.raises(ValueError, match="required columns missing"):
        conform(df, HITTING)


def test_no_sentinel_in_file_works_under_ansi(spark, tmp_path):
    text = HITTING_CSV.replace(",--,", ",1,")
    raw = read_csv(spark, _csv(tmp_path, "numeric.csv", text), infer=True)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        assert clean_rows(raw, HITTING).count() == 6
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_stray_token_lenient_and_strict(spark, tmp_path):
    text = HITTING_CSV.replace("Q Mercado,LF,90,300,40,78,15,1,9,35,20,60", "Q Mercado,LF,90,300,40,78,15,1,9,35,20,--")
    raw = read_csv(spark, _csv(tmp_path, "stray.csv", text), infer=False)
    rows = clean_rows(raw, HITTING).where("Player_name = 'Q Mercado'").collect()
    assert len(rows) == 1 and rows[0]["Strikeouts"] is None
    with pytest.raises(Exception, match="bad value"):
        clean_rows(raw, HITTING, strict_mode=True).collect()
