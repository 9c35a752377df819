"""Archives, CSV inference and export, views, table stores and idempotent merges.

Archive members and table rows below are made up for the test.
"""

from __future__ import annotations

import io
import zipfile

from statline.baseball import HITTING, PITCHING
from statline.plans.extract import extract_feed, inventory
from statline.plans.publish import export_csv
from statline.sources.files import inferred_types, register_views, write_parquet

HIT_HEADER = ("Player name,position,Games,At-bat,Runs,Hits,Double (2B),third baseman,home run,"
              "run batted in,a walk,Strikeouts,stolen base ,Caught stealing,On-base Percentage ,"
              "Slugging Percentage,On-base Plus Slugging,Year")
PIT_HEADER = ("Player name,Win,Loss,Earned run Average,Games played,Games started,Complete Game,Shutout,"
              "Save,Save Opportunity ,Innings Pitched,hit,run,earned run,home run,Hit Batsmen,"
              "base on balls,Strikeouts,WHIP,AVG,Year")


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    hit_a = ("﻿" + HIT_HEADER + "\r\n"
             "A One,C,10,30,1,5,1,0,0,2,3,4,0,--,0.2,0.3,0.5,2001\r\n"
             "\r\n"
             "B Two,1B,12\r\n"
             "\"Comma, Name\",SS,1,2,3,4,5,6,7,8,9,10,11,12,0.1,0.2,0.3,2002,extra\r\n").encode("utf-8")
    pit_a = (PIT_HEADER + "\n" + "P One,1,2,3.00,4,5,6,7,8,--,10.1,11,12,13,14,15,16,17,1.10,0.250,2003\n").encode()
    sound = _zip({"baseball_hitting.csv": hit_a, "baseball_pitcher.csv": pit_a, "README.txt": b"notes"})
    only_hit = _zip({"baseball_hitting.csv": (HIT_HEADER + "\n" + "C Three,DH,1,1,1,1,1,1,1,1,1,1,1,1,0.1,0.1,0.2,1999\n").encode()})
    broken = sound[: len(sound) // 2]
    rows = [("/a/sound.zip", bytearray(sound)), ("/a/only_hit.zip", bytearray(only_hit)), ("/a/broken.zip", bytearray(broken))]
    return spark.createDataFrame(rows, "path string, content binary")


def test_extract_members(spark):
    hits = extract_feed(_archives(spark), HITTING)
    assert hits.columns == ["archive"] + [f.source for f in HITTING.fields]
    rows = sorted(hits.collect(), key=lambda r: r["player_name"])
    assert [r["player_name"] for r in rows] == ["A One", "B Two", "C Three", "Comma, Name"]
    short = rows[1]
    assert short["games"] == "12" and short["at_bat"] is None and short["year"] is None
    assert rows[0]["caught_stealing"] == "--" and rows[0]["on_base_percentage"] == "0.2"
    assert rows[3]["year"] == "2002"
    assert {r["archive"] for r in rows} == {"/a/sound.zip", "/a/only_hit.zip"}
    pitches = extract_feed(_archives(spark), PITCHING).collect()
    assert len(pitches) == 1 and pitches[0]["save_opportunity"] == "--"


def test_inventory(spark):
    inv = {r["path"]: r for r in inventory(_archives(spark)).collect()}
    assert inv["/a/sound.zip"]["readable"] and inv["/a/sound.zip"]["members"] == 3
    assert inv["/a/sound.zip"]["hitting_rows"] == 3 and inv["/a/sound.zip"]["pitching_rows"] == 1
    assert inv["/a/sound.zip"]["header_ok"] is True
    assert inv["/a/only_hit.zip"]["pitching_rows"] is None
    assert inv["/a/broken.zip"]["readable"] is False and inv["/a/broken.zip"]["members"] is None
    assert inv["/a/broken.zip"]["header_ok"] is None


def test_csv_inference(spark, tmp_path):
    path = tmp_path / "typed.csv"
    path.write_text("i,big,d,pad,nan,s,empty\n1,3000000000,.306,\" 7\",NaN,--,\n2,1,12.0,8,1.5,x,\n")
    got = [(r["column_name"], r["inferred_type"]) for r in inferred_types(spark, str(path)).orderBy("ordinal").collect()]
    assert got == [("i", "int"), ("big", "bigint"), ("d", "double"), ("pad", "double"),
                   ("nan", "double"), ("s", "string"), ("empty", "string")]


def test_csv_export_round_trip_replaces(spark, tmp_path):
    df = spark.createDataFrame([(1, ' a "quoted", name ', ""), (2, "plain", None)], "id int, name string, note string")
    folder = str(tmp_path / "export")
    export_csv(df, folder)
    back = export_csv(df, folder).orderBy("id").collect()
    assert [(r["id"], r["name"], r["note"]) for r in back] == [(1, 'a "quoted", name', None), (2, "plain", None)]


def test_views_report_missing_dataset(spark, tmp_path):
    root = str(tmp_path / "pub")
    write_parquet(spark.range(3), f"{root}/hitting")
    results = {r.view_name: r for r in register_views(spark, root, ["hitting", "pitching"])}
    assert results["hitting_table"].ok and results["hitting_table"].row_count == 3
    assert not results["pitching_table"].ok and results["pitching_table"].row_count is None
    assert spark.sql("SELECT COUNT(*) FROM hitting_table").collect()[0][0] == 3


def test_jdbc_store_writer_calls(spark, monkeypatch):
    # No database is reachable in the tests: the JDBC reader and writer are replaced by
    # recorders, and the store's own decisions (mode, options, column order) are checked.
    from pyspark.sql import DataFrameReader, DataFrameWriter

    from statline.sources.stores import JdbcStore

    calls = []
    existing = spark.createDataFrame([], "id int, player_name string")

    def fake_write(self, url, table, mode=None, properties=None):
        calls.append((table, dict(properties or {}), url))

    def fake_read(self, url, table, properties=None, **kwargs):
        if table == "missing":
            raise RuntimeError("no such table")
        return existing

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_write)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read)
    store = JdbcStore(spark, "jdbc:postgresql://db.example/stats", {"user": "u", "driver": "org.postgresql.Driver"},
                      batch_size=500, num_partitions=4)
    assert store.exists("master_hitting") and not store.exists("missing")
    assert store.ensure("master_hitting", existing.schema) is False
    assert store.ensure("missing", existing.schema) is True
    rows = spark.createDataFrame([("A", 1)], "Player_name string, id int")
    store.append(rows, "master_hitting")
    store.replace(rows, "master_hitting")
    options = [c[1] for c in calls]
    assert all(o["batchsize"] == "500" and o["numPartitions"] == "4" for o in options)
    assert "truncate" not in options[1] and options[2]["truncate"] == "true"


def _archive(members: list[tuple[str, bytes]]) -> bytes:
    import io
    import warnings
    import zipfile

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")  # a member name may be used twice
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def test_damaged_archives_are_reported_and_the_others_read(spark):
    from statline.sources.archives import extract_member, member_inventory, unreadable_archives

    # Archives made up for this test, three of them deliberately broken.
    text = b"A,B\r\n1,2\r\n\r\n,\r\n3\r\n"
    sound = _archive([("x.csv", text), ("x.csv", b"b,a\n5,4\n"), ("note.txt", b"hello")])
    broken = bytearray(_archive([("x.csv", bytes(range(32, 127)) * 50)]))
    broken[60:90] = b"\xff" * 30
    locked = bytearray(_archive([("x.csv", text)]))
    locked[6] |= 1
    locked[locked.index(b"PK\x01\x02") + 8] |= 1
    archives = spark.createDataFrame(
        [("sound", bytearray(sound)), ("broken", broken), ("locked", locked),
         ("latin", bytearray(_archive([("x.csv", b"A,B\n\xe9,1\n")])))],
        "path string, content binary",
    )
    rows = sorted(map(tuple, extract_member(archives, "x.csv", ["a", "b"]).collect()), key=repr)
    assert rows == sorted(
        [("sound", "1", "2"), ("sound", None, None), ("sound", "3", None), ("sound", "4", "5")], key=repr
    )
    inventory = member_inventory(archives, {"x.csv": ["a", "b"]})
    assert {r.path for r in unreadable_archives(inventory).collect()} == {"broken", "locked", "latin"}
    assert inventory.where("path = 'sound'").first().data_rows == 4
