"""Gapless row numbering (1..N) by a full sort key, without moving all rows to one task.

``row_number().over(Window.orderBy(...))`` plans ``Exchange SinglePartition``: every row is
sorted by one task. Instead:

1. Tag each row with a tiebreak and range-partition on (sort key, tiebreak). Spark samples
   the boundaries itself; because the tiebreak is part of the range key, a hot name, or even
   a hot group of identical rows, spreads over many partitions.
2. Sort within partitions and write a reliable checkpoint to the shared checkpoint folder.
   This freezes the partition contents and their order, so recomputation after a lost
   executor reads the same rows in the same order, and the lineage back to the raw input is
   cut. (Input that comes out of a shuffle is checkpointed with its tiebreak first, so the
   tiebreak never changes on a retry.)
3. Count rows per partition (one number per partition reaches the driver) and turn the counts
   into offsets.
4. id = offset of the partition + position inside it. Partition index and position come from
   ``spark_partition_id()`` and ``monotonically_increasing_id()`` over the checkpoint scan, so
   the last step is a narrow projection with no further shuffle.

Input read straight from files is evaluated twice (range sampling, then the shuffle); input
behind a shuffle is evaluated once, into its own checkpoint. Checkpoints live in the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_TIEBREAK = "__statline_tiebreak"
_POSITION_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the row number in 33 bits
INT_MAX = 2**31 - 1


def _sort_columns(order_by: Sequence[str | Column]) -> list[Column]:
    cols = []
    for c in order_by:
        col = F.col(f"`{c}`") if isinstance(c, str) else c
        cols.append(col.asc_nulls_first() if isinstance(c, str) else col)
    return cols


#: Size of a range partition as stored. Compressed columns take 20 to 30 times that while they are sorted.
TARGET_PARTITION_BYTES = 16 * 1024 * 1024
MAX_PARTITIONS = 200_000
_LITERAL_OFFSETS = 4096  # above this many partitions, offsets are joined instead of inlined


def range_partitions(df: DataFrame) -> int:
    """How many range partitions to sort ``df`` in.

    About 16 MB each by the optimizer's size estimate of ``df`` (read from plan statistics,
    so nothing runs), and never fewer than the cluster's cores (default parallelism), so
    every core sorts a share and small inputs are not cut into hundreds of tiny tasks.
    """
    floor = max(1, df.sparkSession.sparkContext.defaultParallelism)
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return floor
    return int(min(MAX_PARTITIONS, max(floor, -(-size // TARGET_PARTITION_BYTES))))


def number_partitions(df: DataFrame, order_by: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Range-partitioned, sorted and checkpointed copy of ``df`` (steps 1 and 2)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or range_partitions(df)
    keys = _sort_columns(order_by) + [F.col(_TIEBREAK).asc()]
    tagged = df.withColumn(_TIEBREAK, F.monotonically_increasing_id())
    if reads_shuffled_rows(df):
        # Rows behind a shuffle may reach a retried task in another order, which would change
        # their tiebreaks. Freeze them first: the range partitioner then samples, and the
        # shuffle reads, the same stored rows, and a retried map task sees exactly the rows
        # and tiebreaks of its first attempt, so no row can move between range partitions.
        # Rows straight from file splits get the same tiebreaks on every attempt and skip this.
        tagged = tagged.checkpoint(eager=True)
    ranged = tagged.repartitionByRange(max(1, n), *keys).sortWithinPartitions(*keys)
    return ranged.checkpoint(eager=True)


def reads_shuffled_rows(df: DataFrame) -> bool:
    """True when the plan of ``df`` contains a shuffle (its rows' order is not reproducible)."""
    try:
        return "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    except Exception:
        return True


def with_sequential_id(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "id",
    partitions: int | None = None,
    as_int: bool = False,
) -> DataFrame:
    """Number rows 1..N without gaps in ``order_by`` order (ascending, NULLs first).

    String columns compare by their UTF-8 bytes. Rows equal in the whole key get consecutive
    ids in an unspecified order. Any existing column called ``name`` is replaced; the id
    column comes first. ``as_int`` casts to int and fails if N exceeds the int range.
    """
    body = df.drop(name) if name in df.columns else df
    columns = body.columns
    frozen = number_partitions(body, order_by, partitions)

    counts = {
        row["p"]: row["n"]
        for row in frozen.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()
    }
    num_parts = frozen.rdd.getNumPartitions()
    offsets, running = [], 0
    for p in range(num_parts):
        offsets.append(running)
        running += counts.get(p, 0)
    if as_int and running > INT_MAX:
        raise OverflowError(f"{running} rows do not fit an int id")

    position = F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK))
    cols = [F.col(f"`{c}`") for c in columns]
    if num_parts <= _LITERAL_OFFSETS:
        offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets] or [F.lit(0).cast("bigint")]),
                              F.spark_partition_id() + 1)
        ident = offset + position + 1
        return frozen.select((ident.cast("int") if as_int else ident).alias(name), *cols)
    # Many partitions: join the offsets (one row per partition, at most MAX_PARTITIONS) by
    # broadcast. Partition index and position are taken before the join, on the checkpoint.
    spark = df.sparkSession
    table = spark.createDataFrame(list(enumerate(offsets)), "__p int, __offset bigint")
    placed = frozen.select(F.spark_partition_id().alias("__p"), position.alias("__pos"), *cols)
    joined = placed.join(F.broadcast(table), "__p")
    ident = F.col("__offset") + F.col("__pos") + 1
    return joined.select((ident.cast("int") if as_int else ident).alias(name), *cols)
