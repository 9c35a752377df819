"""Target table stores: where published tables are loaded.

A store offers the four table operations the load step needs: create a table with a fixed
schema when absent (leaving an existing one alone), append rows, replace rows while keeping
the table definition, and read a table back. A table's column names are lower-cased when it is
created, as PostgreSQL folds unquoted identifiers, unless the caller asks to keep their case.

- :class:`JdbcStore` writes through Spark's JDBC writer (one connection per partition,
  batched inserts, ``truncate`` for replacement so the table definition survives).
- :class:`ParquetStore` keeps each table as a Parquet folder under a root on shared
  storage, with the same semantics expressed as Spark save modes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def lower_names(schema: StructType) -> StructType:
    return StructType([StructField(f.name.lower(), f.dataType, True) for f in schema.fields])


def conform_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows of ``df`` with the table's column order, names and types (matched ignoring case)."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"rows lack table columns: {', '.join(missing)}")
    return df.select(*[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


class TableStore:
    """Interface of a target table store."""

    #: Whether rows read before a replacement stay readable, so that a table can be replaced from itself.
    keeps_old_rows = False

    def exists(self, table: str) -> bool:
        raise NotImplementedError

    def ensure(self, table: str, schema: StructType, lower_case: bool = True) -> bool:
        """Create ``table`` with ``schema`` if absent; True if it was created."""
        raise NotImplementedError

    def append(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError

    def replace(self, df: DataFrame, table: str) -> None:
        """Replace every row of an existing table, keeping its definition."""
        raise NotImplementedError

    def read(self, table: str) -> DataFrame:
        raise NotImplementedError

    def count(self, table: str) -> int:
        return self.read(table).count()


@dataclass
class ParquetStore(TableStore):
    """Tables as Parquet folders under ``root`` (a shared-storage path).

    A replaced table is written to a new folder, which one small write then makes the current
    one. Until then readers see the old rows, also if the replacement stops halfway. Old folders
    stay, for readers that still use them.
    """

    spark: SparkSession
    root: str
    keeps_old_rows = True

    def _versions(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/_versions/{table}"

    def _current(self, table: str) -> tuple[int, str]:
        """The number and folder of the table's latest version; 0 for the folder it began as."""
        fields = "version int, folder string"
        try:
            latest = self.spark.read.schema(fields).parquet(self._versions(table)).orderBy(F.desc("version")).first()
        except AnalysisException:  # never replaced
            latest = None
        return (latest.version, f"{self.root.rstrip('/')}/{latest.folder}") if latest else (0, f"{self.root.rstrip('/')}/{table}")

    def exists(self, table: str) -> bool:
        try:
            self.read(table).schema
            return True
        except AnalysisException:
            return False

    def ensure(self, table: str, schema: StructType, lower_case: bool = True) -> bool:
        if self.exists(table):
            return False
        empty = self.spark.createDataFrame([], lower_names(schema) if lower_case else schema)
        empty.write.mode("ignore").parquet(self._current(table)[1])
        return True

    def append(self, df: DataFrame, table: str) -> None:
        target = self.read(table).schema
        conform_to(df, target).write.mode("append").parquet(self._current(table)[1])

    def replace(self, df: DataFrame, table: str) -> None:
        version, _ = self._current(table)
        folder = f"_versions/rows/{table}-{version + 1}-{uuid.uuid4().hex[:12]}"
        conform_to(df, self.read(table).schema).write.parquet(f"{self.root.rstrip('/')}/{folder}")
        record = self.spark.createDataFrame([(version + 1, folder)], "version int, folder string")
        record.coalesce(1).write.mode("append").parquet(self._versions(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._current(table)[1])


@dataclass
class JdbcStore(TableStore):
    """Tables in a database reached over JDBC (URL, driver and credentials from the caller)."""

    spark: SparkSession
    url: str
    properties: dict = field(default_factory=dict)  # user, password, driver, ...
    batch_size: int = 10000
    num_partitions: int | None = None  # caps concurrent connections when set

    def _options(self) -> dict:
        opts = dict(self.properties)
        opts["batchsize"] = str(self.batch_size)
        if self.num_partitions:
            opts["numPartitions"] = str(self.num_partitions)
        return opts

    def exists(self, table: str) -> bool:
        try:
            self.read(table).schema
            return True
        except Exception:
            return False

    def ensure(self, table: str, schema: StructType, lower_case: bool = True) -> bool:
        if self.exists(table):
            return False
        empty = self.spark.createDataFrame([], lower_names(schema) if lower_case else schema)
        empty.write.mode("ignore").jdbc(self.url, table, properties=self._options())
        return True

    def append(self, df: DataFrame, table: str) -> None:
        target = self.read(table).schema
        conform_to(df, target).write.mode("append").jdbc(self.url, table, properties=self._options())

    def replace(self, df: DataFrame, table: str) -> None:
        target = self.read(table).schema
        opts = self._options()
        opts["truncate"] = "true"  # empty the table instead of dropping its definition
        conform_to(df, target).write.mode("overwrite").jdbc(self.url, table, properties=opts)

    def count(self, table: str) -> int:
        """The database counts; no row travels."""
        counted = f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
        return int(self.spark.read.jdbc(self.url, counted, properties=self._options()).first()[0])

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self._options())
