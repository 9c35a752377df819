"""Zipped exports taken in as a stream, both feeds in one pass, each archive once.

The stream's rows are archives, as Spark lists binary files: path, modificationTime, length and
content. Every micro-batch is unpacked once; its rows are cleaned and added to a hitting and a
pitching table, and archives that cannot be read are listed in a third one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..baseball import SPECS
from ..operators.cleaning import clean_rows
from ..plans.extract import unpack
from .batches import BatchTables

UNREADABLE = "unreadable_archives"


def start_archive_ingest(archives: DataFrame, root: str) -> StreamingQuery:
    """Take in all archives that have arrived since the last run, then stop.

    Read the results with ``BatchTables(spark, root).read``: ``hitting`` and ``pitching`` hold the
    cleaned rows behind their archive's path, ``unreadable_archives`` paths and errors.
    """
    tables = BatchTables(archives.sparkSession, root.rstrip("/"))

    def take(batch: DataFrame, number: int) -> None:
        def write(folder: str) -> None:
            unpacked = unpack(batch, f"{folder}/unpacked")
            unpacked.report()
            for feed, spec in SPECS.items():
                clean_rows(unpacked.feeds[feed], spec).write.parquet(f"{folder}/{feed}")
            unpacked.unreadable.write.parquet(f"{folder}/{UNREADABLE}")

        tables.add(number, write)

    writer = archives.writeStream.foreachBatch(take).option("checkpointLocation", f"{tables.root}/progress")
    return writer.trigger(availableNow=True).start()
