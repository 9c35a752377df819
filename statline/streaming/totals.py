"""Running per-season batting totals over the raw hitting stream.

Rows are cleaned as the batch transform does; rows equal in every column (arrival time and
file included) count once, however late and in whatever order they arrive. No streaming state
is kept: every micro-batch stores its rows, repeats included, beside the totals, by season and
batch number, and the totals of the seasons it touched are recomputed from the distinct stored
rows. A batch that is repeated after a restart replaces its own rows, so each counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..baseball import HITTING
from ..functions.parsing import parse_strict_int_text
from ..operators.cleaning import clean_rows
from ..operators.whole_rows import row_hashes

TOTALS_COLUMNS = ("season", "lines", "at_bats", "hits", "home_runs")


def season_rows(raw: DataFrame) -> DataFrame:
    """Cleaned hitting rows with their season; rows without a whole-number Year are left out."""
    return clean_rows(raw, HITTING).withColumn("season", parse_strict_int_text(F.col("Year"))).where("season is not null")


def season_totals(rows: DataFrame) -> DataFrame:
    """Totals per season over distinct rows."""
    line = [value.alias(f"line_{i}") for i, value in enumerate(row_hashes([F.col(f"`{name}`") for name in rows.columns]))]
    return rows.select("season", "AB", "Hits", "Home_run", *line).distinct().groupBy("season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("AB"), F.lit(0)).cast("bigint").alias("at_bats"),
        F.coalesce(F.sum("Hits"), F.lit(0)).cast("bigint").alias("hits"),
        F.coalesce(F.sum("Home_run"), F.lit(0)).cast("bigint").alias("home_runs"),
    )


def _update_seasons(table: str):
    stored = f"{table.rstrip('/')}_rows"

    def replace(df: DataFrame, path: str, *partitions: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partitions).parquet(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.withColumn("batch", F.lit(batch_id))
        replace(rows.hint("rebalance", "season"), stored, "season", "batch")
        known = batch.sparkSession.read.schema(rows.schema).parquet(stored)
        touched = known.where(F.col("batch") == batch_id).select("season").distinct()
        current = known.join(touched, "season", "left_semi").select(*batch.columns)
        replace(season_totals(current).select(*TOTALS_COLUMNS), table, "season")

    return write


def start_season_totals(
    raw_stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` (Parquet, partitioned by season) equal to the running totals.

    The rows behind them are kept in the folder ``<table>_rows``.
    """
    writer = (
        season_rows(raw_stream)
        .writeStream.foreachBatch(_update_seasons(table))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_totals(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*TOTALS_COLUMNS)
