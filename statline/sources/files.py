"""CSV and Parquet readers and writers, and SQL views over published datasets."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Timestamps in CSV files carry microseconds and the UTC offset, so they read back exactly.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer: bool = True,
    **options,
) -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` the header is still checked against it by name
    (``enforceSchema=false``), and no inference pass runs. Without a schema and with
    ``infer=True`` Spark spends one extra pass inferring types; with ``infer=False`` every
    column is a string.
    """
    reader = spark.read.option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", infer)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Replace a CSV folder; each part file carries a header line."""
    writer = df.write.mode(mode).option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Replace (or append to) a Parquet dataset, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@dataclass(frozen=True)
class ViewResult:
    view_name: str
    ok: bool
    row_count: int | None
    error: str | None = None


def register_views(
    spark: SparkSession,
    root: str,
    datasets: Iterable[str],
    suffix: str = "_table",
) -> list[ViewResult]:
    """Expose Parquet datasets under ``root`` as temp views named ``<dataset><suffix>``.

    A dataset that cannot be read makes only its own view fail. Each registered view is
    counted through SQL, which reads only Parquet footers.
    """
    results = []
    for name in datasets:
        view = f"{name}{suffix}"
        try:
            spark.read.parquet(f"{root.rstrip('/')}/{name}").createOrReplaceTempView(view)
            count = spark.sql(f"SELECT COUNT(*) AS n FROM `{view}`").collect()[0]["n"]
            results.append(ViewResult(view, True, int(count)))
        except Exception as exc:  # one failing dataset must not stop the others
            results.append(ViewResult(view, False, None, str(exc).splitlines()[0]))
    return results


def _type_name(spark_type: str) -> str:
    # Whole numbers beyond bigint are inferred as decimals.
    if spark_type.startswith("decimal"):
        return "double"
    return spark_type if spark_type in ("int", "bigint", "double") else "string"


def inferred_types(spark: SparkSession, path: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """Column types of a CSV folder as its reader sees them: ordinal, column_name, inferred_type.

    Without ``schema`` the reader infers types in one pass over the data: the first of int,
    bigint and double that accepts every non-empty value (a number with outer spaces, ``.306``,
    ``12.0`` or ``NaN`` is a double), otherwise string. With ``schema`` nothing is scanned.
    """
    df = read_csv(spark, path, schema=schema, infer=schema is None, **options)
    rows = [
        (i, f.name, _type_name(f.dataType.simpleString()))
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, "ordinal int, column_name string, inferred_type string")
