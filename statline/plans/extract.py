"""The extract step: zipped exports to raw hitting and pitching rows, and an inventory."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..baseball import HITTING, PITCHING, SPECS
from ..session import new_run_folder, read_table
from ..sources.archives import extract_member, member_inventory, member_rows, unpack_members
from ..spec import DatasetSpec

log = logging.getLogger(__name__)


def raw_columns(spec: DatasetSpec) -> list[str]:
    """Raw column names of a feed's member, in delivered order (header keys)."""
    return [f.source for f in spec.fields]


def extract_feed(archives: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Raw rows of one feed from every readable archive: archive path, then raw columns."""
    return extract_member(archives, spec.raw_file, raw_columns(spec))


def inventory(archives: DataFrame) -> DataFrame:
    """Per archive: readable, member count, data lines per feed member, header check."""
    members = {
        HITTING.raw_file: [f.source for f in HITTING.required],
        PITCHING.raw_file: [f.source for f in PITCHING.required],
    }
    long = member_inventory(archives, members)
    c = F.col
    present_ok = F.when(c("present"), c("header_ok"))
    return long.groupBy("path").agg(
        F.first("readable").alias("readable"),
        F.first("members").alias("members"),
        F.max(F.when(c("member") == HITTING.raw_file, c("data_rows"))).alias("hitting_rows"),
        F.max(F.when(c("member") == PITCHING.raw_file, c("data_rows"))).alias("pitching_rows"),
        F.min(present_ok.cast("int")).alias("ok"),
    ).select(
        "path", "readable", "members", "hitting_rows", "pitching_rows",
        F.when(c("ok").isNotNull(), c("ok") == 1).alias("header_ok"),
    )


@dataclass(frozen=True)
class Unpacked:
    """What archives held: each feed's raw rows behind their archive's path, and which failed."""

    feeds: dict[str, DataFrame]
    unreadable: DataFrame

    def report(self) -> int:
        """Log how many archives could not be read, and return their number."""
        if count := self.unreadable.count():
            log.warning("%d archive(s) cannot be read, such as %s", count, self.unreadable.first())
        return count


def unpack(archives: DataFrame, folder: str) -> Unpacked:
    """Unpack every archive once into ``folder``, for both feeds and the list of failures."""
    rows = unpack_members(archives, {spec.raw_file: raw_columns(spec) for spec in SPECS.values()})
    rows.write.partitionBy("member").parquet(folder)
    stored = archives.sparkSession.read.schema(rows.schema).parquet(folder)
    return Unpacked(
        {feed: member_rows(stored, spec.raw_file, raw_columns(spec)) for feed, spec in SPECS.items()},
        stored.where("member is null").select(F.col("archive").alias("path"), "error"),
    )


# Jobs over a source folder ------------------------------------------------------------------


def _extract_job(spark: SparkSession, source_dir: str, spec: DatasetSpec) -> DataFrame:
    unpacked = unpack(read_table(spark, source_dir, "stat_archives", parallel=False), new_run_folder(spark, "archives"))
    unpacked.report()
    return unpacked.feeds[spec.name]


def extract_hitting_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw hitting rows of every readable archive; the unreadable ones are listed beside them."""
    return _extract_job(spark, source_dir, HITTING)


def extract_pitching_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw pitching rows of every readable archive; the unreadable ones are listed beside them."""
    return _extract_job(spark, source_dir, PITCHING)


def archive_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered archive: readable, members, data lines per statistics member, header check."""
    return inventory(read_table(spark, source_dir, "stat_archives", parallel=False))
