"""Computing new columns from Arrow batches, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Compute = Callable[[pa.RecordBatch], list]


def attach(
    df: DataFrame, outputs: str | StructType, start: Callable[[], Compute], rows: int = 1000
) -> DataFrame:
    """Add the columns ``outputs`` (a DDL string or schema), computed in Python.

    ``start`` runs once per task and returns the function that turns a slice of at most
    ``rows`` rows into one array per new column. Every input row stays, in one narrow stage.
    A column of ``df`` that has the name of a new one is replaced.
    """
    new = outputs if isinstance(outputs, StructType) else StructType.fromDDL(outputs)
    taken = {name.lower() for name in new.names}
    kept = [i for i, field in enumerate(df.schema) if field.name.lower() not in taken]
    schema = StructType([df.schema[i] for i in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                arrays = [part.column(i) for i in kept] + list(compute(part))
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The strings of one column; NULL reads as an empty text."""
    return [value or "" for value in batch.column(column).to_pylist()]


def vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Each vector as doubles; None for NULL and for vectors with NULL or non-finite components."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    bad = np.r_[0, np.cumsum(~np.isfinite(flat))]
    usable = (bad[ends] == bad[ends - lengths]) & column.is_valid().to_numpy(zero_copy_only=False)
    return [flat[end - n : end] if good else None for end, n, good in zip(ends, lengths, usable)]
