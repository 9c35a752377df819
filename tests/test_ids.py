"""Gapless numbering: exact against a global window, independent of input partitioning,
spread over many tasks even for one hot name or one hot group of identical rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from statline.operators.ids import with_sequential_id

SCHEMA = "name string, a int, b double, note string"


def _rows(n: int, seed: int = 3):
    rng = random.Random(seed)
    names = ["Z", "a", "B", "b", None, "é", "é"]
    rows = []
    for _ in range(n):
        rows.append((
            rng.choice(names),
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, 0.5, -1.0, 2.25]),
            rng.choice([None, "x", "y"]),
        ))
    return rows


def _global_window(df, cols):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return df.withColumn("id", F.row_number().over(w).cast("long"))


def test_matches_global_window_with_ties(spark):
    df = spark.createDataFrame(_rows(800), SCHEMA)
    cols = ["name", "a", "b", "note"]
    got = with_sequential_id(df, cols, partitions=5)
    assert got.columns == ["id", *cols]
    expected = _global_window(df, cols)
    # Identical rows may swap ids; the multiset of (id, row) pairs must be equal.
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, expected.select("id", *cols).collect()), key=lambda r: r[0])


def test_same_ids_whatever_the_input_partitioning(spark):
    rows = [(f"p{i % 37}", i, float(i % 5), str(i)) for i in range(600)]
    base = spark.createDataFrame(rows, SCHEMA)
    results = []
    for parts in (1, 3, 16):
        numbered = with_sequential_id(base.repartition(parts), ["name", "a", "b", "note"], partitions=4)
        results.append(sorted(map(tuple, numbered.collect())))
    assert results[0] == results[1] == results[2]


def test_hot_name_and_hot_copies_spread_over_partitions(spark):
    hot = [("M Varnquist", i % 50, 1.0, "x") for i in range(3000)]
    copies = [("Copy", 1, 1.0, "same")] * 3000
    df = spark.createDataFrame(hot + copies + _rows(200), SCHEMA)
    numbered = with_sequential_id(df, ["name", "a", "b", "note"], partitions=8)
    ids = [r["id"] for r in numbered.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    per_partition = numbered.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_partition) >= 6
    assert max(r["count"] for r in per_partition) < 0.5 * len(ids)


def test_existing_id_column_is_replaced(spark):
    df = spark.createDataFrame([(99, "b"), (98, "a")], "id int, name string")
    got = with_sequential_id(df, ["name"], as_int=True).collect()
    assert [(r["id"], r["name"]) for r in got] == [(1, "a"), (2, "b")]
    assert dict(with_sequential_id(df, ["name"], as_int=True).dtypes)["id"] == "int"


def test_plan_has_no_single_partition_exchange(spark):
    df = spark.createDataFrame(_rows(100), SCHEMA)
    numbered = with_sequential_id(df, ["name", "a", "b", "note"], partitions=4)
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Window" not in plan


def test_joined_offsets_match_inlined_offsets(spark, monkeypatch):
    import statline.operators.ids as ids

    df = spark.createDataFrame(_rows(500, seed=8), SCHEMA)
    cols = ["name", "a", "b", "note"]
    inlined = sorted(map(tuple, ids.with_sequential_id(df, cols, partitions=6).collect()), key=lambda r: r[0])
    monkeypatch.setattr(ids, "_LITERAL_OFFSETS", 2)
    joined = sorted(map(tuple, ids.with_sequential_id(df, cols, partitions=6).collect()), key=lambda r: r[0])
    assert [r[0] for r in joined] == list(range(1, 501))
    assert sorted((r[1:] for r in joined), key=repr) == sorted((r[1:] for r in inlined), key=repr)


def test_partitions_fit_a_task_while_sorted(spark, tmp_path):
    from statline.operators.ids import range_partitions

    path = str(tmp_path / "rows")
    spark.range(12_000_000).select(F.xxhash64("id").alias("a")).write.parquet(path)  # nearly 100 MB
    assert range_partitions(spark.read.parquet(path)) > spark.sparkContext.defaultParallelism
