"""Session helpers: where jobs may write intermediate and output data.

Jobs never invent machine-local folders on a cluster. Everything they write goes below the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a private folder of its own (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, creating the setting if local."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context appends a random sub-folder; its parent is the configured root.
        return current.rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage for this cluster"
            )
        configured = tempfile.mkdtemp(prefix="statline-")
    sc.setCheckpointDir(configured)
    return configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable target; return the root folder."""
    return shared_root(spark)


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    root = shared_root(spark)
    return f"{root.rstrip('/')}/statline-runs/{label}-{uuid.uuid4().hex[:12]}"


def table_path(source_dir: str, table: str) -> str:
    """Location of a named Parquet table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned input over every core.

    A small table stored as one Parquet row group scans as a single task, so all parsing
    of it would run on one core. When a scan yields fewer partitions than the default
    parallelism, its rows are hash-partitioned by a hash of the whole row (deterministic,
    and unlike round-robin it needs no sort first). Large inputs already have many splits
    and are returned untouched, so this never adds a shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))


def read_table(spark: SparkSession, source_dir: str, table: str, parallel: bool = True) -> DataFrame:
    """Read one named Parquet table from a source folder (spread over the cores if small)."""
    df = spark.read.parquet(table_path(source_dir, table))
    return spread(df) if parallel else df
