"""Equal rows are found by hashes, so that wide rows stay where they are."""

from __future__ import annotations
from statline.plans.audit import repeated_rows


def shuffled(df):
    return "".join(line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line)


def test_repeated_rows_are_counted_without_their_values(spark):
    rows = spark.createDataFrame([("a", None, "f"), ("a", None, "f"), ("a", "b", "f"), ("a", None, "g")], "x string, y string, source_file string")
    report = repeated_rows(rows, "hitting")
    assert [tuple(row) for row in report.collect()] == [("hitting", "f", 1, 1)]
    # Only the file and the hashes are shuffled, not the other columns.
    assert "x#" not in shuffled(report)
