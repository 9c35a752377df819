"""Near-duplicate vectors: an exact range join in cells around pivots.

Equal vectors are joined first and count as one. Every vector belongs to the cell of its nearest
pivot. By the triangle inequality a neighbour within the search radius can lie in another cell
only if the vector is that near to the border between the two cells, so vectors near a border
are copied across, and each cell is joined on its own. Large cells are joined block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.columns import attach
from statline.operators.components import connected_components
from statline.session import ensure_checkpoint_dir

#: The most pivots, which bounds what every task receives.
MAX_PIVOTS = 256


def _units(values: list) -> list[bytes | None]:
    """Vectors scaled to length 1, packed as doubles; None for those that link with nothing."""
    units = []
    for value in values:
        vector = np.array(value if value is not None and None not in value else [], float)
        length = np.linalg.norm(vector)
        units.append((vector / length).tobytes() if 0 < length < np.inf else None)
    return units


def _cells(df: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Each vector in its own cell (home) and in the cells that need it at their border."""
    gaps = np.linalg.norm(pivots[:, None] - pivots[None, :], axis=2)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                units = [np.frombuffer(u) for u in part.column("unit").to_pylist()]
                row, cell, home = [], [], []
                for i, unit in enumerate(units):
                    if len(unit) != pivots.shape[1]:  # other lengths meet in a cell of their own
                        row.append(i), cell.append(-1), home.append(True)
                        continue
                    square = 2 - 2 * (pivots @ unit)
                    own = int(square.argmin())
                    near = np.flatnonzero(square - square[own] <= 2 * gaps[own] * radius + 1e-9)
                    row += [i] * len(near)
                    cell += near.tolist()
                    home += (near == own).tolist()
                chosen = part.take(pa.array(row, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*chosen.columns, pa.array(cell, pa.int32()), pa.array(home, pa.bool_())],
                    names=[*chosen.schema.names, "cell", "home"],
                )

    return df.mapInArrow(deal, f"id bigint, label {df.schema['label'].dataType.simpleString()}, unit binary, copies bigint, cell int, home boolean")


def _join_block(min_cosine: float):
    def join(table: pa.Table) -> pa.Table:
        """Links inside one block of a cell, or between its two halves."""
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        half, home = table.column("half").to_numpy(), table.column("home").to_numpy()
        units = table.column("unit").to_pylist()
        links, hub = np.zeros(len(ids), np.int64), ids.copy()
        within = table.column("i")[0].as_py() == table.column("j")[0].as_py()
        for size in {len(unit) for unit in units}:
            own = np.array([i for i, unit in enumerate(units) if len(unit) == size])
            x = np.frombuffer(b"".join([units[i] for i in own])).reshape(len(own), -1)
            left = np.arange(len(own)) if within else np.flatnonzero(half[own] == 0)
            right = left if within else np.flatnonzero(half[own] == 1)
            a, b = np.nonzero(x[left] @ x[right].T >= min_cosine)
            a, b = own[left[a]], own[right[b]]
            a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            if not within:
                links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
            while len(a):
                before = hub.copy()
                np.minimum.at(hub, a, hub[b])
                np.minimum.at(hub, b, hub[a])
                if (before == hub).all():
                    break
        links[~home] = 0  # counted in the vector's own cell, which holds all its neighbours
        some = (links > 0) | (hub != ids)
        return pa.table({"id": ids[some], "links": links[some], "hub": hub[some]})

    return join


def link_near(
    df: DataFrame,
    min_cosine: float = 0.98,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cell_rows: int = 1024,
) -> DataFrame:
    """Add n_links, component_id and kept: links join vectors of one label at ``min_cosine`` or more.

    n_links counts the other vectors linked directly, component_id is the smallest id reachable,
    kept marks the vector with that id. Rows whose label is NULL and vectors that are NULL,
    empty, zero or hold NULL or non-finite components link with nothing. Every row stays.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    named = df.select(F.col(vector_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = (
        attach(named, "unit binary", lambda: lambda batch: [pa.array(_units(batch.column("vector").to_pylist()), pa.binary())])
        .drop("vector")
        .where("unit is not null and label is not null")
        .checkpoint(eager=True)
    )
    distinct = usable.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = distinct.select("id", "label", "unit", "copies").checkpoint(eager=True)
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    count = min(MAX_PIVOTS, max(1, -(-largest // cell_rows)))
    chosen = [np.frombuffer(r.unit) for r in distinct.orderBy(F.xxhash64("id"), "id").limit(count).select("unit").collect()]
    pivots = np.array([p for p in chosen if len(p) == len(chosen[0])]) if chosen else np.zeros((1, 1))
    cells = _cells(distinct, pivots, float(np.sqrt(2 - 2 * min_cosine)))

    sizes = cells.groupBy("label", "cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("parts"))
    blocks = (
        cells.join(sizes, ["label", "cell"])
        .withColumn("part", F.expr("int(pmod(xxhash64(id), parts))"))
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .withColumn("i", F.least("part", "other"))
        .withColumn("j", F.greatest("part", "other"))
        .withColumn("half", F.expr("int(part = j and i <> j)"))
    )
    found = (
        blocks.select("id", "unit", "copies", "home", "half", "label", "cell", "i", "j")
        .groupBy("label", "cell", "i", "j")
        .applyInArrow(_join_block(min_cosine), "id bigint, links bigint, hub bigint")
        .checkpoint(eager=True)
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(
        found.select(F.col("id").alias("node")), found.select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    )
    per_vector = (
        distinct.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "unit",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    linked = usable.join(per_vector, ["label", "unit"]).select("id", "n_links", "component_id").distinct()
    kept = df.select(*[c for c in df.columns if c.lower() not in ("n_links", "component_id", "kept")])
    return (
        kept.join(linked.withColumnRenamed("id", "_id"), F.col(vector_id) == F.col("_id"), "left")
        .drop("_id")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0).cast("bigint")))
        .withColumn("component_id", F.coalesce("component_id", F.col(vector_id)))
        .withColumn("kept", F.col("component_id") == F.col(vector_id))
    )
