"""A registry that gives every player key one lasting number.

The registry is a Parquet table that only grows: a run appends the keys it has not seen, so no
later delivery can change a number. A run that stops before its append leaves the table as it
was, and repeating a finished run adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ids import range_partitions, with_sequential_id

REGISTRY_SCHEMA = "player_key string, player_id bigint, added_in_run int"
#: Of a feed that takes up to so many tasks to sort, each season is written by one task.
SEASON_GROUPS = 8


def register_players(spark: SparkSession, path: str, lines: list[DataFrame]) -> DataFrame:
    """Add the player keys of ``lines`` to the registry at ``path``; return the whole registry.

    New keys are numbered in the byte order of their text, after the greatest number so far.
    """
    spark.createDataFrame([], REGISTRY_SCHEMA).write.mode("ignore").parquet(path)
    known = spark.read.parquet(path)
    last = known.agg(F.max("player_id").alias("id"), F.max("added_in_run").alias("run")).first()
    keys = reduce(DataFrame.unionByName, [df.select("player_key") for df in lines]).distinct()
    new = with_sequential_id(keys.join(known, "player_key", "left_anti"), ["player_key"], "number")
    new.select(
        "player_key",
        (F.col("number") + (last["id"] or 0)).cast("bigint").alias("player_id"),
        F.lit((last["run"] or 0) + 1).alias("added_in_run"),
    ).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def numbered_lines(rows: DataFrame, registry: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The latest of ``rows`` per line ``key``, by ``order``, with each player's number.

    The rows are shuffled once, by season and group of players, together with the numbers that each
    season needs. In these parts the latest rows are found and get their numbers.
    """
    groups = -(-range_partitions(rows) // SEASON_GROUPS)
    group = F.pmod(F.xxhash64("player_key"), F.lit(groups)).cast("int").alias("player_group")
    player = ["season", "player_group", "player_key"]
    rest = [x for x in key if x not in player]
    values = [*order, *[x for x in rows.columns if x not in {*player, *rest, *order}]]
    lines = rows.select("season", group, "player_key", F.struct(*rest).alias("line"), F.struct(*values).alias("row"), F.lit(None).cast("bigint").alias("player_id"))
    nothing = [F.lit(None).cast(lines.schema[x].dataType).alias(x) for x in ("line", "row")]
    played = rows.groupBy("player_key").agg(F.collect_set("season").alias("seasons")).join(registry, "player_key")
    numbers = played.select(F.explode("seasons").alias("season"), group, "player_key", *nothing, "player_id")
    latest = lines.union(numbers).repartition(*player[:2]).groupBy(*player, "line").agg(F.max("row").alias("row"), F.max("player_id").alias("player_id"))
    numbered = latest.withColumn("player_id", F.max("player_id").over(Window.partitionBy(*player))).where("line IS NOT NULL AND player_id IS NOT NULL")
    source = {x: F.col(f"line.{x}") for x in rest} | {x: F.col(f"row.{x}") for x in values}
    columns = [source.get(x, F.col(x)).alias(x) for x in rows.columns]
    return numbered.select(*columns, "player_id")


def write_with_player_id(rows: DataFrame, registry: DataFrame, path: str, key: Sequence[str], order: Sequence[str]) -> None:
    """Write the season lines of ``rows``, a few files for each season, with each player's number beside the key."""
    numbered_lines(rows, registry, key, order).write.mode("overwrite").partitionBy("season").parquet(path)
