"""Season-lines tables kept current from arriving zipped exports, each taken in once.

A run writes both tables with the new archives' lines into a folder of its own. Only then, in
one write, does it record those archives together with that folder, which makes the new tables
the current ones. A run that stops earlier has changed nothing, and the next one starts from the
same tables and archives. Archives that cannot be read are not recorded, so every run tries them
again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..baseball import HITTING, PITCHING
from .extract import unpack
from .seasons import (
    hitting_lines_from_raw,
    latest_hitting_lines,
    latest_pitching_lines,
    pitching_lines_from_raw,
    write_lines,
)

FEEDS = (
    (HITTING, hitting_lines_from_raw, latest_hitting_lines),
    (PITCHING, pitching_lines_from_raw, latest_pitching_lines),
)


def taken_in(spark: SparkSession, root: str) -> DataFrame:
    """The archives taken in so far: path, run and the folder of the tables that run wrote."""
    empty = spark.createDataFrame([], "path string, run int, folder string")
    empty.write.mode("ignore").parquet(f"{root}/archives")
    return spark.read.parquet(f"{root}/archives")


def current_folder(taken: DataFrame) -> str | None:
    """Where the current tables lie, as ``hitting`` and ``pitching``; None before the first run."""
    return taken.agg(F.max_by("folder", "run")).first()[0]


def take_in(archives: DataFrame, root: str) -> None:
    """Merge the lines of all archives not taken in before into the tables under ``root``."""
    spark = archives.sparkSession
    taken = taken_in(spark, root)
    new = archives.join(taken, "path", "left_anti")
    folder = f"{root}/lines-{uuid.uuid4().hex[:12]}"
    unpacked = unpack(new, f"{folder}/unpacked")
    unpacked.report()
    readable = new.select("path", "modificationTime").join(unpacked.unreadable, "path", "left_anti")
    if readable.isEmpty():
        return
    before = current_folder(taken)
    arrivals = new.select(F.col("path").alias("source_file"), F.col("modificationTime").alias("ingested_at"))
    for spec, lines_from_raw, latest in FEEDS:
        raw = unpacked.feeds[spec.name].withColumnRenamed("archive", "source_file").join(arrivals, "source_file")
        lines = lines_from_raw(raw)
        if before:
            lines = lines.unionByName(spark.read.parquet(f"{before}/{spec.name}"))
        write_lines(latest(lines), f"{folder}/{spec.name}")
    run = (taken.agg(F.max("run")).first()[0] or 0) + 1
    record = readable.select("path", F.lit(run).alias("run"), F.lit(folder).alias("folder"))
    record.write.mode("append").parquet(f"{root}/archives")


def lines_by_archive(archives: DataFrame, root: str) -> DataFrame:
    """Per archive, whether it could be read and how many current lines of each table it gave."""
    spark = archives.sparkSession
    taken = taken_in(spark, root)
    folder = current_folder(taken)
    found = archives.select("path").join(taken.select("path", F.lit(True).alias("readable")), "path", "left")
    for spec, _, _ in FEEDS:
        name = f"{spec.name}_lines"
        if folder:
            lines = spark.read.parquet(f"{folder}/{spec.name}").groupBy(F.col("source_file").alias("path"))
            found = found.join(lines.agg(F.count("*").alias(name)), "path", "left")
        else:
            found = found.withColumn(name, F.lit(0).cast("bigint"))
    return found.fillna(False, ["readable"]).fillna(0, ["hitting_lines", "pitching_lines"])
