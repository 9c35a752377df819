"""Season lines from arriving archives: runs and stops make no difference."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from statline.baseball import HITTING
from statline.plans import refresh
from statline.plans.extract import inventory


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_and_stops_make_no_difference(spark, data_root, folder, tmp_path, monkeypatch):
    archives = spark.read.parquet(os.path.join(data_root, folder, "stat_archives.parquet"))
    once, often = str(tmp_path / "once"), str(tmp_path / "often")
    refresh.take_in(archives, once)
    early = archives.where(F.xxhash64("path") % 2 == 0)
    refresh.take_in(early, often)

    written = []

    def stop(lines, path):  # the second table is never written
        if written:
            raise RuntimeError("stopped")
        written.append(path)
        lines.write.parquet(path)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_lines", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.take_in(archives, often)
    refresh.take_in(archives, often)
    refresh.take_in(archives, often)

    want = {r.path: (r.readable, r.hitting_lines, r.pitching_lines) for r in refresh.lines_by_archive(archives, once).collect()}
    got = {r.path: (r.readable, r.hitting_lines, r.pitching_lines) for r in refresh.lines_by_archive(archives, often).collect()}
    assert got == want
    assert {path: row[0] for path, row in got.items()} == {r.path: r.readable for r in inventory(archives).collect()}
    table = spark.read.parquet(f"{refresh.current_folder(refresh.taken_in(spark, often))}/{HITTING.name}")
    assert sum(row[1] for row in got.values()) == table.count() > 0
