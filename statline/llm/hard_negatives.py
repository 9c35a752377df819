"""Hard negatives for contrastive training: near rows of another label, but not too near.

Rows are put on a grid of whole numbers and ordered by label and along a Hilbert curve, so that
neighbours lie in the same block of a Parquet table. Each block has a zone map: the least and
greatest value of every dimension. Interval arithmetic on a zone map bounds the scores that an
anchor can reach in the block, and tells which blocks can matter. Only those are compared, first
for the anchor's positives and then for the window of scores that each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from statline.llm.columns import attach, vectors
from statline.operators.ids import with_sequential_id
from statline.session import new_run_folder

#: Grid numbers beyond this could overflow a score.
LARGEST = 2**26
#: Consecutive rows of the curve whose anchors are compared together, and anchors in one step.
SPAN = 2**17
STEP = 1024
ANY = 2**62


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Positions along the Hilbert curve of cells (one row each) with ``bits`` bits a dimension.

    The bytes sort in the order of the curve, whose steps lead from a cell to one beside it.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    digits = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)]).astype(np.uint8)
    return [key.tobytes() for key in np.packbits(digits.reshape(bits * len(x), -1).T, axis=1)]


def _grid(df: DataFrame, scale: int) -> DataFrame:
    """Replace the vectors by floor(scale * x); rows without a usable vector go."""

    def code(value: np.ndarray | None) -> np.ndarray | None:
        grid = None if value is None else np.floor(value * scale)
        return None if grid is None or np.abs(grid).max(initial=0) > LARGEST else grid.astype(np.int32)

    return attach(
        df.withColumn("codes", F.col("codes").cast("array<double>")),
        "codes array<int>",
        lambda: lambda batch: [pa.array([code(v) for v in vectors(batch.column("codes"))], pa.list_(pa.int32()))],
    ).where("codes is not null")


def _blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows of one length in the order of label and curve, with the number of their block."""
    lengths = rows.groupBy(F.size("codes").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("codes") == (lengths["size"] if lengths else 0))
    spread = rows.select(F.posexplode("codes")).groupBy("pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("sd"))
    centre = spread.orderBy("pos").select("mean", "sd").collect()
    mean, sd = np.array(centre, float).reshape(-1, 2).T

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        codes = _matrix(batch.column("codes"))
        # Four cells a dimension, of about a quarter of the rows each.
        cells = np.searchsorted([-0.67, 0.0, 0.67], (codes - mean) / np.maximum(sd, 1e-9))
        return [pa.array(hilbert_keys(cells, 2) if codes.size else [b""] * len(codes), pa.binary())]

    placed = attach(rows, "curve binary", lambda: place)
    parts = -(-(lengths["count"] if lengths else 1) // SPAN)
    numbered = with_sequential_id(placed, ["label", "curve", "id"], name="number", partitions=parts).drop("curve")
    return numbered.withColumn("block", F.expr(f"(number - 1) div {block_rows}")).withColumn("span", F.expr(f"(number - 1) div {SPAN}"))


def _zones(rows: DataFrame) -> DataFrame:
    """The zone map of each block: number of rows, and least and greatest label and codes."""
    labels = rows.groupBy("block").agg(F.count("*").alias("rows"), F.min("label").alias("first"), F.max("label").alias("last"))
    codes = rows.select("block", F.posexplode("codes")).groupBy("block", "pos").agg(F.min("col").alias("low"), F.max("col").alias("high"))
    ordered = F.array_sort(F.collect_list(F.struct("pos", "low", "high")))
    return labels.join(codes.groupBy("block").agg(ordered.alias("codes")), "block").select(
        "block", "rows", "first", "last", F.col("codes.low").alias("low"), F.col("codes.high").alias("high")
    )


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), -1 if len(whole) else 0)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; floating point does for numbers that it holds exactly."""
    kind = float if np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def _windows(anchors: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each place in the lists of windows: positive, least and most score; empty where a list ends."""
    lists = [anchors.column(name).to_pylist() for name in ("positives", "least", "most")]
    for at in range(max(map(len, lists[0]), default=0)):
        yield tuple(
            np.array([row[at] if at < len(row) else end for row in column], np.int64) for column, end in zip(lists, (0, 1, 0))
        )


def _choose(same: bool, enough: int):
    """Which blocks each anchor must read: (anchor, block) by bounds from the zone maps.

    A block is needed if its scores can lie in a window, unless other blocks are sure to hold
    ``enough`` rows in the window that all score higher.
    """

    def choose(anchors: pa.Table, zones: pa.Table) -> pa.Table:
        first, last, size = (zones.column(c).to_numpy() for c in ("first", "last", "rows"))
        low, high = (_matrix(zones.column(c)) for c in ("low", "high"))
        found = [anchors.slice(0, 0).append_column("block", pa.array([], pa.int64()))]
        for start in range(0, len(anchors) if len(zones) else 0, STEP):
            part = anchors.slice(start, STEP)
            codes, label = _matrix(part.column("codes")), part.column("label").to_numpy()[:, None]
            above, below = np.maximum(codes, 0), np.minimum(codes, 0)
            upper = _products(above, high) + _products(below, low)
            lower = _products(above, low) + _products(below, high)
            within, alone = (first <= label) & (label <= last), (first == label) & (label == last)
            some, whole = (within, alone) if same else (~alone, ~within)
            need = np.zeros(upper.shape, bool)
            for _, least, most in _windows(part):
                least, most = least[:, None], most[:, None]
                sure = np.where(whole & (lower >= least) & (upper <= most), lower, -ANY)
                order = np.argsort(-sure, axis=1)
                falling = np.take_along_axis(sure, order, axis=1)
                full = np.cumsum(np.where(falling > -ANY, size[order], 0), axis=1) >= enough
                reached = np.where(full.any(axis=1), falling[np.arange(len(full)), full.argmax(axis=1)], -ANY)
                need |= some & (upper >= np.maximum(least, reached[:, None])) & (lower <= most)
            row, block = np.nonzero(need)
            found.append(part.take(pa.array(row)).append_column("block", zones.column("block").take(pa.array(block))))
        return pa.concat_tables(found)

    return choose


def _compare(same: bool, best: int):
    """The ``best`` rows of a block in each window: higher scores first, then smaller ids."""

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        codes, label, ids = _matrix(rows.column("codes")), rows.column("label").to_numpy(), rows.column("id").to_numpy()
        found = []
        for start in range(0, len(anchors) if len(rows) else 0, STEP):
            part = anchors.slice(start, STEP)
            own = part.column("id").to_numpy()
            scores = _products(_matrix(part.column("codes")), codes)
            suited = ((part.column("label").to_numpy()[:, None] == label) == same) & (own[:, None] != ids)
            for positive, least, most in _windows(part):
                left = np.where(suited & (scores >= least[:, None]) & (scores <= most[:, None]), scores, -ANY)
                live = np.flatnonzero((left > -ANY).any(axis=1))
                for _ in range(best):
                    at = left[live].argmax(axis=1)
                    score = left[live, at]
                    live, at, score = live[score > -ANY], at[score > -ANY], score[score > -ANY]
                    left[live, at] = -ANY
                    found.append((own[live], positive[live], ids[at], score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor", "positive", "candidate", "score"), columns)))

    return compare


def _search(anchors: DataFrame, rows: DataFrame, zones: DataFrame, same: bool, best: int) -> DataFrame:
    """(anchor, positive, candidate, score, rank): the best rows over all blocks in each window."""
    spans, chunks = (rows.agg(F.max("span")).first()[0] or 0), (rows.agg(F.max("block")).first()[0] or 0) // STEP
    every_chunk = anchors.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks))))
    every_span = zones.withColumn("chunk", F.expr(f"block div {STEP}")).withColumn("span", F.explode(F.sequence(F.lit(0), F.lit(spans))))
    with_block = StructType([*anchors.schema.fields, StructField("block", LongType())])
    needed = (
        every_chunk.groupBy("span", "chunk")
        .cogroup(every_span.groupBy("span", "chunk"))
        .applyInArrow(lambda a, z: _choose(same, best + same)(a.drop(["chunk"]), z), with_block)
        .checkpoint(eager=True)
    )
    read = rows.select("id", "label", "codes", "block").join(needed.select("block", F.col("span").alias("for_span")).distinct(), "block")
    found = (
        needed.groupBy("block", "span")
        .cogroup(read.groupBy("block", "for_span"))
        .applyInArrow(_compare(same, best), "anchor bigint, positive bigint, candidate bigint, score bigint")
    )
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "candidate")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine(
    df: DataFrame,
    is_anchor: Column,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    block_rows: int = 1024,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor.

    A score is the inner product of two vectors after floor(scale * x). An anchor's positives are
    the best rows of its label; each one's negatives are the best rows of other labels that score
    between the two shares of the positive's score. Ties go to the smaller id. Ids and labels are
    whole numbers.

    Rows take no part if their id, label or vector is NULL, a component is NULL or not finite or
    beyond 2**26 / scale, or the vector has another length than most. Of rows that repeat an id
    only the one with the smallest label and vector counts.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, "hard-negatives")
    named = df.select(
        F.col(vector_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("codes"), is_anchor.alias("anchor")
    )
    one_each = (
        _grid(named.where("id is not null and label is not null and codes is not null"), scale)
        .groupBy("id")
        .agg(F.min(F.struct("label", "codes", "anchor")).alias("row"))
        .select("id", "row.*")
    )
    _blocks(one_each.checkpoint(eager=True), block_rows).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    _zones(rows).write.parquet(f"{folder}/zones")
    zones = spark.read.parquet(f"{folder}/zones")

    anchors = rows.where("anchor").select("id", "label", "codes", "span")
    whole = [F.array(F.lit(v).cast("bigint")).alias(name) for name, v in (("positives", 0), ("least", 1 - ANY), ("most", ANY))]
    best = _search(anchors.select("*", *whole), rows, zones, True, positives).select(
        "anchor", F.struct(F.col("candidate").alias("positive"), "score").alias("found")
    )
    best = best.groupBy("anchor").agg(F.array_sort(F.collect_list("found")).alias("found")).checkpoint(eager=True)
    low, high = percent
    windows = anchors.join(best.withColumnRenamed("anchor", "id"), "id").select(
        *anchors.columns,
        F.col("found.positive").alias("positives"),
        F.expr(f"transform(found.score, s -> cast(ceil(s * {low} / 100BD) as bigint))").alias("least"),
        F.expr(f"transform(found.score, s -> cast(floor(s * {high} / 100BD) as bigint))").alias("most"),
    )
    scores = best.select("anchor", F.inline("found")).withColumnRenamed("score", "positive_score")
    return (
        _search(windows, rows, zones, False, negatives)
        .join(scores, ["anchor", "positive"])
        .select(
            F.col("anchor").alias("anchor_id"),
            F.col("positive").alias("positive_id"),
            F.col("rank").cast("int").alias("rank"),
            F.col("candidate").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
