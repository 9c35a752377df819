"""Aggregated tables for charts, kept in the database and always of one state of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_run_folder
from ..sources.stores import ParquetStore, TableStore
from . import batting, pitching
from .seasons import hitting_lines, pitching_lines

#: Each table with the feed and aggregation behind it, and the column whose sum must agree within a feed.
TABLES = {
    "career_batting_totals": ("hitting", batting.career_totals, "ab"),
    "league_season_batting": ("hitting", batting.league_batting, "ab"),
    "position_season_summary": ("hitting", batting.position_summary, "ab"),
    "career_pitching_totals": ("pitching", pitching.career_totals, "outs"),
    "league_season_pitching": ("pitching", pitching.league_pitching, "outs"),
}


def refresh_tables(store: TableStore, hitting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Replace the reporting tables from season lines; return rows and control total of each.

    The lines are materialized first, so a delivery that arrives meanwhile is in all tables or in
    none. No table is replaced before the control totals of its feed agree.
    """
    spark = hitting.sparkSession
    ensure_checkpoint_dir(spark)
    lines = {"hitting": hitting.checkpoint(eager=True), "pitching": pitching.checkpoint(eager=True)}
    built = {name: aggregate(lines[feed]).checkpoint(eager=True) for name, (feed, aggregate, _) in TABLES.items()}
    totals: dict[str, set[int]] = {}
    for name, (feed, _, control) in TABLES.items():
        totals.setdefault(feed, set()).add(_control_total(built[name], control)[1])
    if apart := [feed for feed, found in totals.items() if len(found) > 1]:
        raise RuntimeError(f"reporting tables disagree on the totals of: {', '.join(apart)}")
    report = []
    for name, (_, _, control) in TABLES.items():
        store.ensure(name, built[name].schema)
        store.replace(built[name], name)
        report.append((name, *_control_total(store.read(name), control)))
    return spark.createDataFrame(report, "table_name string, row_count bigint, control_total bigint")


def _control_total(table: DataFrame, column: str) -> tuple[int, int]:
    return tuple(table.agg(F.count("*"), F.coalesce(F.sum(column), F.lit(0)).cast("bigint")).first())


def reporting_tables_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five reporting tables of a new database: rows and control totals."""
    store = ParquetStore(spark, new_run_folder(spark, "reporting"))
    return refresh_tables(store, hitting_lines(spark, source_dir), pitching_lines(spark, source_dir))
