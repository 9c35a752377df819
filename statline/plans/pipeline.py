"""Extract, transform and load in one call: zipped exports to files, views and tables.

The archives are unpacked once, into Parquet beside the outputs, although there are two feeds and
numbering reads its input twice.
Every output is attempted; the run raises at the end if any of them failed, after the
report is complete.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ..baseball import SPECS
from ..sources.files import read_csv, register_views
from ..sources.stores import TableStore
from .extract import unpack
from .load import PUBLISHED_DATASETS, TableSettings, load
from .transform import publish_feed, run_concurrently

log = logging.getLogger(__name__)

REPORT_SCHEMA = "output string, kind string, row_count bigint"


@dataclass
class RunReport:
    rows: list[tuple[str, str, int | None]] = field(default_factory=list)
    failures: list[str] = field(default_factory=list)
    unreadable_archives: int = 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, REPORT_SCHEMA)


def run(
    spark: SparkSession,
    archives: DataFrame,
    root: str,
    store: TableStore,
    settings: dict[str, TableSettings] | None = None,
    fail_at_end: bool = True,
) -> RunReport:
    """Archives to eight file outputs, six views and four target tables."""
    report = RunReport()
    unpacked = unpack(archives, f"{root.rstrip('/')}/_staging")
    report.unreadable_archives = unpacked.report()
    raws = {feed: rows.drop("archive") for feed, rows in unpacked.feeds.items()}
    return publish_and_load(spark, raws, root, store, report, settings, fail_at_end)


def run_from_csv(
    spark: SparkSession,
    feeds: dict[str, str],
    root: str,
    store: TableStore,
    settings: dict[str, TableSettings] | None = None,
    fail_at_end: bool = True,
) -> RunReport:
    """Delivered CSV files (feed name to path) to the same outputs as ``run``.

    Empty fields are read as NULL; all other text is kept as delivered, line breaks included.
    Text with line breaks cannot be split, so each file is one task; it is parsed once, into
    Parquet, and numbered from there. A feed that cannot be read fails in all its outputs only.
    """
    raws = {feed: read_csv(spark, path, infer=False, multiLine=True) for feed, path in feeds.items()}

    def stage(feed: str) -> None:
        staged = f"{root.rstrip('/')}/_staging/{feed}"
        try:
            raws[feed].write.mode("overwrite").parquet(staged)
            raws[feed] = spark.read.parquet(staged)
        except Exception as exc:  # its outputs fail, and say so, one by one
            log.error("feed %s cannot be staged: %s", feed, exc)

    # Together, as the last large files of one feed leave most cores idle.
    run_concurrently([lambda feed=feed: stage(feed) for feed in feeds])
    return publish_and_load(spark, raws, root, store, RunReport(), settings, fail_at_end)


def publish_and_load(
    spark: SparkSession,
    raws: dict[str, DataFrame],
    root: str,
    store: TableStore,
    report: RunReport,
    settings: dict[str, TableSettings] | None,
    fail_at_end: bool,
) -> RunReport:
    """Write the files, register the views and load the tables; every output is tried."""
    for published in run_concurrently([(lambda f=feed, r=raw: publish_feed(r, SPECS[f], root)) for feed, raw in raws.items()]):
        for out in published.written:
            report.rows.append((out.name, "file", out.rows))
            if out.error:
                report.failures.append(f"file {out.name}: {out.error}")

    for view in register_views(spark, root, PUBLISHED_DATASETS):
        report.rows.append((view.view_name, "view", view.row_count))
        if not view.ok:
            report.failures.append(f"view {view.view_name}: {view.error}")

    for result in load(spark, root, store, settings=settings):
        report.rows.append((f"db.{result.table_name}", "database", result.rows_after))
        if not result.ok:
            report.failures.append(f"table {result.table_name}: {result.error}")

    for failure in report.failures:
        log.error("output failed: %s", failure)
    if fail_at_end and report.failures:
        raise RuntimeError("run finished with failed outputs: " + "; ".join(report.failures))
    return report
