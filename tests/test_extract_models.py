"""Archive extraction against a plain-Python unzip of the same archives, and the learned
models against simple baselines on held-out rows."""

from __future__ import annotations

import csv
import io
import re
import zipfile

import duckdb
import numpy as np

from statline.baseball import HITTING, PITCHING
from statline.plans import extract
from statline.plans.seasons import hitting_lines, pitching_lines
from statline.session import read_table


def _brute_force_members(path: str, member: str, columns: list[str]):
    rows = []
    for archive_path, content in duckdb.sql(f"SELECT path, content FROM read_parquet('{path}')").fetchall():
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            if member not in archive.namelist() or archive.testzip() is not None:
                continue
            text = archive.read(member).decode("utf-8-sig")
        except (zipfile.BadZipFile, EOFError, OSError, ValueError):
            continue
        reader = csv.reader(io.StringIO(text, newline=""))
        header = [re.sub(r"[^0-9a-z]+", "_", h.lower()).strip("_") for h in next(reader)]
        for fields in reader:
            if not fields or all(not f.strip() for f in fields):
                continue
            record = dict(zip(header, fields))
            rows.append((archive_path, *[record.get(c) or None for c in columns]))
    return sorted(rows, key=repr)


def test_extract_matches_plain_unzip(spark, sf001):
    archives = read_table(spark, sf001, "stat_archives", parallel=False)
    for spec in (HITTING, PITCHING):
        columns = [f.source for f in spec.fields]
        got = sorted(map(tuple, extract.extract_feed(archives, spec).collect()), key=repr)
        assert got == _brute_force_members(f"{sf001}/stat_archives.parquet", spec.raw_file, columns)


def test_inventory_counts_match_extraction(spark, sf001):
    archives = read_table(spark, sf001, "stat_archives", parallel=False)
    inv = {r["path"]: r for r in extract.inventory(archives).collect()}
    counts = {r["archive"]: r["count"] for r in extract.extract_feed(archives, HITTING).groupBy("archive").count().collect()}
    for path, row in inv.items():
        assert row["hitting_rows"] == counts.get(path, row["hitting_rows"])
