"""Season lines and the analytics on them, against brute-force pandas versions.

The cleaned rows themselves are checked against reference SQL elsewhere; here pandas
recomputes deduplication, ranking, windows and aggregates from those rows.
"""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statline.baseball import HITTING, PITCHING
from statline.operators.cleaning import clean_rows
from statline.plans import batting, players, reconcile
from statline.plans.seasons import (
    HITTING_LINE_COLUMNS,
    HITTING_LINE_KEY,
    HITTING_TIEBREAK,
    hitting_lines,
    pitching_lines,
)
from statline.session import read_table


def _key(name):
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None:
        return False
    return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(a)))


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    return hitting_lines(spark, sf0001).cache()


@pytest.fixture(scope="module")
def lines_pd(lines):
    return _pdf(lines)


@pytest.fixture(scope="module")
def expected_lines(spark, sf0001):
    rows = _pdf(clean_rows(read_table(spark, sf0001, "batting_raw"), HITTING))
    rows = rows[rows["Year"].str.strip().str.fullmatch(r"[+-]?\d+")].copy()
    out = pd.DataFrame({
        "player_key": rows["Player_name"].map(_key),
        "season": rows["Year"].str.strip().astype(int),
        "position": rows["Position"].str.strip().str.upper(),
        "games": rows["Games"], "ab": rows["AB"], "runs": rows["Runs"], "hits": rows["Hits"],
        "doubles": rows["Double_baseman"], "triples": rows["Third_baseman"], "home_runs": rows["Home_run"],
        "rbi": rows["RBI"], "walks": rows["Walks"], "strikeouts": rows["Strikeouts"],
        "stolen_bases": rows["Stolen_base"], "caught_stealing": rows["Caught_stealing"],
        "obp": rows["OBP"], "slg": rows["SP"], "ops": rows["OPS"],
        "source_file": rows["source_file"], "ingested_at": rows["ingested_at"],
    })
    best = {}
    for rec in out.to_dict("records"):
        k = tuple(None if pd.isna(rec[x]) else rec[x] for x in HITTING_LINE_KEY)
        order = tuple((0, 0) if pd.isna(rec[x]) else (1, rec[x]) for x in HITTING_TIEBREAK)
        if k not in best or order > best[k][0]:
            best[k] = (order, rec)
    return pd.DataFrame([v[1] for v in best.values()], columns=list(HITTING_LINE_COLUMNS))


def test_latest_delivery_wins(lines_pd, expected_lines):
    assert len(lines_pd) == len(expected_lines)
    def canon(df):
        return sorted(tuple(None if pd.isna(v) else (round(v, 9) if isinstance(v, float) else v) for v in r)
                      for r in df[list(HITTING_LINE_COLUMNS)].astype(object).itertuples(index=False))
    assert canon(lines_pd) == canon(expected_lines)


def test_season_leaders_keep_ties(lines, lines_pd):
    got = _pdf(batting.season_leaders(lines))
    hr = lines_pd.dropna(subset=["home_runs"])
    for season, grp in hr.groupby("season"):
        values = grp["home_runs"].astype(int).tolist()
        ranks = [1 + sum(1 for v in values if v > x) for x in values]
        expected = sorted((r, k) for r, k in zip(ranks, grp["player_key"]) if r <= 10)
        mine = got[got["season"] == season]
        assert sorted(zip(mine["rank"], mine["player_key"])) == expected


def test_career_totals(lines, lines_pd):
    got = _pdf(batting.career_totals(lines)).set_index("player_key")
    for key, grp in lines_pd.groupby("player_key"):
        row = got.loc[key]
        assert row["seasons"] == grp["season"].nunique()
        hits, ab = grp["hits"].sum(min_count=1), grp["ab"].sum(min_count=1)
        assert _close(row["hits"], None if pd.isna(hits) else hits)
        if not pd.isna(hits) and not pd.isna(ab) and ab > 0:
            assert _close(row["batting_avg"], hits / ab)


def test_percent_rank_and_outliers(lines, lines_pd):
    ps = lines_pd.groupby(["player_key", "season"])[["ab", "hits", "doubles", "triples", "home_runs", "walks"]].sum()
    ps = ps[ps["ab"] >= 100].copy()
    ps["ops"] = (ps["hits"] + ps["walks"]) / (ps["ab"] + ps["walks"]) + (
        ps["hits"] + ps["doubles"] + 2 * ps["triples"] + 3 * ps["home_runs"]) / ps["ab"]
    got = _pdf(batting.ops_percentiles(lines)).set_index(["player_key", "season"])
    for (key, season), row in ps.iterrows():
        same = ps.xs(season, level="season")["ops"]
        n = len(same)
        expected = 0.0 if n == 1 else (same < row["ops"]).sum() / (n - 1)
        assert _close(got.loc[(key, season), "pct_rank"], expected)


def test_approximations_within_bounds(lines, lines_pd):
    est = _pdf(batting.approx_players(lines)).set_index("season")["players_estimate"]
    exact = lines_pd.groupby("season")["player_key"].nunique()
    assert set(est.index) == set(exact.index)
    for season, n in exact.items():
        assert abs(est[season] - n) <= 0.05 * n
    quant = _pdf(batting.approx_quantiles(lines))
    ps = lines_pd.groupby(["player_key", "season"])[["ab", "hits", "doubles", "triples", "home_runs", "walks"]].sum()
    ps = ps[ps["ab"] >= 100]
    ops = (ps["hits"] + ps["walks"]) / (ps["ab"] + ps["walks"]) + (
        ps["hits"] + ps["doubles"] + 2 * ps["triples"] + 3 * ps["home_runs"]) / ps["ab"]
    for row in quant.itertuples():
        values = np.sort(ops.xs(row.season, level="season").to_numpy())
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - row.value) < 1e-12]
        assert ranks and any(abs(r - row.q * n) <= 0.01 * n + 1 for r in ranks)


def test_sample_is_reproducible_and_near_one_percent(lines, lines_pd):
    first = sorted(map(tuple, batting.sample_lines(lines, seed=5).select(*HITTING_LINE_KEY).collect()), key=repr)
    again = sorted(map(tuple, batting.sample_lines(lines, seed=5).select(*HITTING_LINE_KEY).collect()), key=repr)
    assert first == again
    kept = _pdf(batting.sample_lines(lines, seed=5)).groupby("season").size()
    for season, n in lines_pd.groupby("season").size().items():
        assert abs(kept.get(season, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_rollup_levels(lines, lines_pd):
    got = _pdf(batting.decade_position_rollup(lines))
    total = got[got["level"] == 0]
    assert len(total) == 1 and total["lines"].iloc[0] == len(lines_pd)
    decades = got[got["level"] == 1].set_index("decade")["lines"]
    expected = lines_pd.groupby((lines_pd["season"] // 10) * 10).size()
    assert decades.sort_index().tolist() == expected.sort_index().tolist()


def test_two_way_and_span(spark, sf0001, lines_pd):
    pit = _pdf(pitching_lines(spark, sf0001))
    two = _pdf(players.two_way(hitting_lines(spark, sf0001), pitching_lines(spark, sf0001)))
    both = set(zip(lines_pd["player_key"], lines_pd["season"])) & set(zip(pit["player_key"], pit["season"]))
    assert set(zip(two["player_key"], two["season"])) == both
    span = _pdf(players.season_span(hitting_lines(spark, sf0001), pitching_lines(spark, sf0001))).set_index("player_key")
    seasons = pd.concat([lines_pd[["player_key", "season"]], pit[["player_key", "season"]]]).drop_duplicates()
    for key, grp in seasons.groupby("player_key"):
        row = span.loc[key]
        assert row["seasons"] == len(grp)
        assert row["gap_seasons"] == grp["season"].max() - grp["season"].min() + 1 - len(grp)


def test_name_variants_and_frequent_names(spark, sf0001):
    names = pd.concat([
        _pdf(read_table(spark, sf0001, t).select("player_name")) for t in ("batting_raw", "pitching_raw")
    ])["player_name"].dropna()
    keyed = pd.DataFrame({"spelling": names, "key": names.map(_key)})
    got = _pdf(players.spelling_variants(players.raw_names(spark, sf0001))).set_index("player_key")
    per_key = keyed.groupby("key")["spelling"].nunique()
    assert set(got.index) == set(per_key[per_key >= 2].index)
    for key, row in got.iterrows():
        counts = keyed[keyed["key"] == key]["spelling"].value_counts()
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0][0]
        assert row["display_name"] == top
        assert list(row["spellings"]) == sorted(counts.index, key=lambda s: s.encode())
    frequent = _pdf(players.frequent_keys(players.raw_names(spark, sf0001))).set_index("player_key")
    counts = keyed["key"].value_counts()
    must = set(counts[counts > 0.01 * len(keyed)].index)
    assert must <= set(frequent.index)
    assert set(frequent.index) <= set(counts[counts > 0.009 * len(keyed)].index)


def test_quarantine_law(spark, sf0001):
    from statline.plans.audit import quarantine
    for table, spec in (("batting_raw", HITTING), ("pitching_raw", PITCHING)):
        raw = read_table(spark, sf0001, table)
        q = quarantine(raw, spec)
        dropped = q.where(F.col("reason") != "bad_value").count()
        assert clean_rows(raw, spec).count() + dropped == raw.count()


def test_load_diff_statuses(spark, sf0001):
    run = reconcile.run_master_lines(read_table(spark, sf0001, "batting_raw"))
    db = read_table(spark, sf0001, "hitting_db_rows")
    diff = _pdf(reconcile.load_diff(run, db))
    cols = list(reconcile.HITTING_LINE_COLUMNS_DB)
    def counts(df):
        df = df.copy()
        df["player_name"] = df["player_name"].str.strip()
        return df[cols].astype(object).where(df[cols].notna(), None).apply(tuple, axis=1).value_counts()
    a, b = counts(_pdf(run)), counts(_pdf(db.select(*cols)))
    expected = {}
    for line in set(a.index) | set(b.index):
        r, d = int(a.get(line, 0)), int(b.get(line, 0))
        if r != d:
            expected[line] = (r, d)
    assert len(diff) == len(expected)


def test_merge_lines_replaces_only_delivered_lines(spark, sf0001, tmp_path):
    from statline.plans.seasons import hitting_lines_from_raw, latest_hitting_lines, merge_lines, write_lines

    rows = hitting_lines_from_raw(read_table(spark, sf0001, "batting_raw"))
    cut = rows.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.7)).collect()[0][0]
    arrival = F.unix_micros("ingested_at")
    path = str(tmp_path / "lines")
    write_lines(latest_hitting_lines(rows.where(arrival < cut)), path)
    untouched_before = spark.read.parquet(path)
    later = rows.where(arrival >= cut)
    touched = {r[0] for r in later.select("season").distinct().collect()}
    keep = sorted(map(tuple, untouched_before.where(~F.col("season").isin(list(touched)))
                      .select(*HITTING_LINE_COLUMNS).collect()), key=repr)
    merge_lines(spark, path, later)
    merged = spark.read.parquet(path).select(*HITTING_LINE_COLUMNS)
    full = latest_hitting_lines(rows).select(*HITTING_LINE_COLUMNS)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    after = sorted(map(tuple, merged.where(~F.col("season").isin(list(touched))).collect()), key=repr)
    assert after == keep


def test_correction_changes(spark, sf0001):
    from statline.plans.seasons import hitting_lines_from_raw

    rows = hitting_lines_from_raw(read_table(spark, sf0001, "batting_raw"))
    got = _pdf(reconcile.corrections(rows))
    values = list(reconcile.VERSION_COLUMNS)
    pdf = _pdf(rows)
    expected = set()

    def order(rec):
        return tuple((0, 0) if pd.isna(rec[x]) else (1, rec[x]) for x in ["ingested_at", "source_file", *values])

    for key, grp in pdf.groupby(list(HITTING_LINE_KEY), dropna=False):
        recs = grp.to_dict("records")
        versions = {tuple(None if pd.isna(r[v]) else r[v] for v in values) for r in recs}
        if len(versions) < 2:
            continue
        first, last = min(recs, key=order), max(recs, key=order)
        for v in values:
            a, b = first[v], last[v]
            if (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and a == b):
                continue
            expected.add((first["player_key"], first["season"], v))
    assert {(r.player_key, r.season, r.column) for r in got.itertuples()} == expected
    ints = got[~got["column"].isin(["obp", "slg", "ops"])]
    assert all(v is None or str(v).lstrip("-").isdigit() for v in ints["old_value"])
