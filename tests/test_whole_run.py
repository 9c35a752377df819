"""Whole runs: from archives to files, views and tables, also where an output fails."""

from __future__ import annotations

import pytest

from statline.baseball import HITTING, PITCHING
from statline.plans import pipeline, transform
from statline.plans.extract import extract_feed, inventory
from statline.operators.cleaning import clean_rows
from statline.session import read_table
from statline.sources import stores
from statline.sources.stores import ParquetStore


def _expected(archives) -> dict[str, int]:
    """Rows of every output of a feed: those that cleaning keeps."""
    rows = {}
    for spec in (HITTING, PITCHING):
        kept = clean_rows(extract_feed(archives, spec).drop("archive"), spec).count()
        for name in (spec.cleaned_table, spec.parquet_table, spec.master_table, spec.query_table):
            rows[name] = kept
        for name in (spec.parquet_table, spec.master_table, spec.query_table):
            rows[f"{name}_table"] = kept
        rows[f"db.{spec.master_table}"] = rows[f"db.{spec.query_table}"] = kept
    return rows


def test_archives_to_files_views_and_tables(spark, sf0001, tmp_path):
    archives = read_table(spark, sf0001, "stat_archives", parallel=False)
    store = ParquetStore(spark, str(tmp_path / "db"))
    report = pipeline.run(spark, archives, str(tmp_path / "out"), store)
    want = _expected(archives)
    assert {name: rows for name, _, rows in report.rows} == want and len(report.rows) == 18
    assert report.unreadable_archives == inventory(archives).where("not readable").count()
    again = pipeline.run(spark, archives, str(tmp_path / "again"), store)
    masters = {f"db.{HITTING.master_table}", f"db.{PITCHING.master_table}"}
    assert {name: rows for name, _, rows in again.rows} == {n: r * (2 if n in masters else 1) for n, r in want.items()}


def test_a_failing_file_hides_no_other_output(spark, sf0001, tmp_path, monkeypatch):
    archives = read_table(spark, sf0001, "stat_archives", parallel=False)
    plain = transform.write_parquet

    def write(df, path, **options):
        if path.endswith(("/hitting", "/query_pitching")):
            raise OSError("disk full")  # made up for the test
        plain(df, path, **options)

    monkeypatch.setattr(transform, "write_parquet", write)
    store = ParquetStore(spark, str(tmp_path / "db"))
    report = pipeline.run(spark, archives, str(tmp_path / "out"), store, fail_at_end=False)
    failed = {"hitting", "query_pitching", "hitting_table", "query_pitching_table", "db.query_pitching"}
    want = {name: None if name in failed else rows for name, rows in _expected(archives).items()}
    assert {name: rows for name, _, rows in report.rows} == want
    assert len(report.failures) == len(failed)
    with pytest.raises(RuntimeError, match="disk full"):
        pipeline.run(spark, archives, str(tmp_path / "other"), store)


def test_a_stopped_replacement_leaves_the_old_rows(spark, tmp_path, monkeypatch):
    store = ParquetStore(spark, str(tmp_path))
    rows = lambda *names: spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, Player_name string")
    assert not store.exists("players") and store.ensure("players", rows("x").schema)
    store.append(rows("A", "B"), "players")
    reader = store.read("players")
    store.replace(rows("C"), "players")
    assert [r.player_name for r in store.read("players").collect()] == ["C"]
    assert reader.count() == 2  # a report that was already running keeps its rows

    def stop(df, schema):
        return df.selectExpr("id", "raise_error('stopped') AS player_name")

    with monkeypatch.context() as patch:
        patch.setattr(stores, "conform_to", stop)
        with pytest.raises(Exception, match="stopped"):
            store.replace(rows("D"), "players")
    assert [r.player_name for r in store.read("players").collect()] == ["C"]
    store.replace(store.read("players").unionByName(rows("E").toDF("id", "player_name")), "players")
    store.append(rows("F"), "players")
    assert sorted(r.player_name for r in store.read("players").collect()) == ["C", "E", "F"]
    assert not store.ensure("players", rows("x").schema)
