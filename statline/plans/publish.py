"""Publishing: CSV exports read back, and SQL views over the published Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..baseball import HITTING, PITCHING, RAW_TABLES
from ..session import new_run_folder, read_table
from ..sources.files import read_csv, register_views, write_csv
from ..spec import DatasetSpec
from .load import PUBLISHED_DATASETS
from .transform import cleaned_rows_numbered, publish_feed, transform

VIEW_SCHEMA = "view_name string, ok boolean, row_count bigint"


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Replace ``folder`` with ``df`` as CSV (header in every part) and read it back typed."""
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, schema=df.schema)


def views_report(spark: SparkSession, root: str, datasets=PUBLISHED_DATASETS) -> DataFrame:
    """Register ``<dataset>_table`` views over Parquet datasets under ``root``; report counts."""
    results = register_views(spark, root, datasets)
    return spark.createDataFrame([(r.view_name, r.ok, r.row_count) for r in results], VIEW_SCHEMA)


# Jobs over a source folder ------------------------------------------------------------------


def cleaned_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the cleaned hitting table twice to one folder (the second replaces the first)
    and return the folder read back with the cleaned schema."""
    cleaned = cleaned_rows_numbered(spark, source_dir, HITTING)
    folder = f"{new_run_folder(spark, 'export')}/{HITTING.cleaned_table}"
    export_csv(cleaned, folder)
    return export_csv(cleaned, folder)


def register_published_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both feeds, then expose the six Parquet datasets as views with their counts."""
    root = new_run_folder(spark, "views")
    raws = {feed: read_table(spark, source_dir, table) for feed, table in RAW_TABLES.items()}
    transform(spark, raws, root)
    return views_report(spark, root)


def _quarantine_job(spark: SparkSession, source_dir: str, spec: DatasetSpec) -> DataFrame:
    """Publish a cleaned feed and its quarantine side by side in one run; read the latter."""
    root = new_run_folder(spark, f"{spec.name}-quarantine")
    raw = read_table(spark, source_dir, RAW_TABLES[spec.name])
    out = publish_feed(raw, spec, root, outputs=("csv",), quarantine=True).checked()
    return spark.read.parquet(out.path(f"{spec.name}_quarantine"))


def hitting_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw hitting row the cleaning drops or damages, written beside the cleaned table."""
    return _quarantine_job(spark, source_dir, HITTING)


def pitching_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw pitching row the cleaning drops or damages, written beside the cleaned table."""
    return _quarantine_job(spark, source_dir, PITCHING)
