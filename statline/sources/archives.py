"""Zipped CSV exports as raw tables, unpacked on the executors.

Input is a binary-file listing (``path``, ``modificationTime``, ``length``, ``content``), as
``spark.read.format("binaryFile")`` produces for a folder of archives. A ZIP cannot be split,
so parallelism comes from the number of files; the archives' bytes are never shuffled. Every
task unpacks its archives one at a time inside ``mapInArrow`` and emits bounded Arrow batches.
An archive that cannot be read to its end, for whatever reason, gives no rows and is reported
by the inventory. Bound the input batches on large archives with
``spark.sql.execution.arrow.maxBytesPerBatch``.

Member text: UTF-8 with an optional byte-order mark, a header line, LF or CRLF line ends,
commas and double-quote quoting. Headers become column names by lower-casing and joining
runs of other characters with ``_`` (``At-bat`` gives ``at_bat``). Blank lines are skipped,
lines of commas alone are rows of NULLs, short lines padded with NULLs, surplus fields dropped, empty fields read as NULL.

The executors need this package, the standard library and pyarrow.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INVENTORY_SCHEMA = (
    "path string, readable boolean, members int, error string, "
    "member string, present boolean, data_rows bigint, header_ok boolean"
)


def read_archives(spark: SparkSession, path: str, pattern: str = "*.zip") -> DataFrame:
    """List a folder of ZIP archives as binary files (path, modificationTime, length, content)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)


def _open_members(content: bytes, wanted) -> tuple[int, list[tuple[str, list[str], list[list[str]]]]]:
    """Number of members, and name, header keys and data lines of each wanted CSV member.

    Every member is read to its end, so that damage anywhere in the archive raises. Of several
    members with one name, each is returned.
    """
    import csv
    import io
    import re
    import sys
    import zipfile

    csv.field_size_limit(sys.maxsize)
    found = []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = archive.infolist()
        for member in members:
            data = archive.read(member)
            if member.filename not in wanted:
                continue
            lines = csv.reader(io.StringIO(data.decode("utf-8-sig"), newline=""))
            header = [re.sub("[^0-9a-z]+", "_", h.lower()).strip("_") for h in next(lines, [])]
            rows = [fields for fields in lines if len(fields) > 1 or (fields and fields[0].strip())]
            found.append((member.filename, header, rows))
    return len(members), found


def _unpack(members: dict[str, Sequence[str]], batch_rows: int):
    """Build the per-partition function that turns archives into the rows of their members."""

    def read(batches):
        import pyarrow as pa

        names = ["archive", "member", "error", "cells"]

        def rows(archive, member, error, cells):
            columns = [pa.array([value] * len(cells), pa.string()) for value in (archive, member, error)]
            return pa.RecordBatch.from_arrays([*columns, pa.array(cells, pa.list_(pa.string()))], names=names)

        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                try:
                    _, found = _open_members(content.as_py(), set(members))
                except Exception as exc:  # damaged, encrypted or not UTF-8
                    yield rows(path, None, f"{type(exc).__name__}: {exc}", [None])
                    continue
                for member, header, lines in found:
                    picks = [header.index(c) if c in header else None for c in members[member]]
                    for at in range(0, len(lines), batch_rows):
                        part = lines[at : at + batch_rows]
                        yield rows(path, member, None, [[(f[j] or None) if j is not None and j < len(f) else None for j in picks] for f in part])

    return read


def unpack_members(archives: DataFrame, members: dict[str, Sequence[str]], batch_rows: int = 20000) -> DataFrame:
    """Rows of several CSV members (name to columns) and unreadable archives, in one pass.

    Columns: ``archive`` (its path), ``member``, ``error`` and ``cells``, the texts of the member's
    columns in the given order. An archive that cannot be read is one row with only an error.
    """
    schema = "archive string, member string, error string, cells array<string>"
    return archives.select("path", "content").mapInArrow(_unpack(members, batch_rows), schema)


def member_rows(unpacked: DataFrame, member: str, columns: Sequence[str]) -> DataFrame:
    """The rows of one member: ``archive``, then its ``columns``."""
    cells = [F.col("cells")[i].alias(c) for i, c in enumerate(columns)]
    return unpacked.where(F.col("member") == member).select("archive", *cells)


def extract_member(archives: DataFrame, member: str, columns: Sequence[str]) -> DataFrame:
    """Rows of one CSV member (by exact name) from every readable archive, all strings.

    Columns: ``archive`` (the archive path), then ``columns`` (header keys) in that order;
    a column missing from a member's header is NULL.
    """
    return member_rows(unpack_members(archives, {member: columns}), member, columns)


def _inventory_reader(members: dict[str, Sequence[str]]):
    """Build the per-partition function that describes each archive and CSV member."""
    required = {name: [c.lower() for c in cols] for name, cols in members.items()}

    def describe(batches):
        import pyarrow as pa

        names = ["path", "readable", "members", "error", "member", "present", "data_rows", "header_ok"]
        types = [pa.string(), pa.bool_(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.bool_()]
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            out = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                try:
                    count, found = _open_members(content.as_py(), set(required))
                except Exception as exc:  # any kind of damage makes the archive unreadable
                    error = f"{type(exc).__name__}: {exc}"
                    out += [(path, False, None, error, member, None, None, None) for member in required]
                    continue
                for member, need in required.items():
                    own = [(header, rows) for name, header, rows in found if name == member]
                    lines = sum(len(rows) for _, rows in own) if own else None
                    header_ok = all(key in header for header, _ in own for key in need) if own else None
                    out.append((path, True, count, None, member, bool(own), lines, header_ok))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in out], t) for i, t in enumerate(types)], schema=schema
            )

    return describe


def member_inventory(archives: DataFrame, members: dict[str, Sequence[str]]) -> DataFrame:
    """One row per archive and expected member: readability, data lines, header check.

    ``members`` maps a member name to the header keys it must carry.
    """
    return archives.select("path", "content").mapInArrow(_inventory_reader(members), INVENTORY_SCHEMA)


def unreadable_archives(inventory: DataFrame) -> DataFrame:
    """Archives that could not be opened or read, with the error."""
    return inventory.where(~F.col("readable")).select("path", "error").distinct()
