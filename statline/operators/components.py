"""Connected components of an undirected graph given as an edge DataFrame.

Groups of nodes that share a value (a spelling, a batting line) are linked as a star to the
group's smallest node instead of pairwise, so a group of n nodes adds n - 1 edges, never
n * (n - 1) / 2. Components are found by turning the graph into stars: in each round every node
links its neighbours to the smallest node it knows, which shortens chains by a factor, so the
number of rounds grows with the logarithm of the longest chain. A round is two aggregations and
two joins (skewed hub nodes are split by adaptive skew-join handling), and the edges are
checkpointed every round so the lineage stays short and a lost executor only costs the current
round.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def star_edges(df: DataFrame, node: str, by: Sequence[str]) -> DataFrame:
    """Edges (src, dst) linking every node of a group to the group's smallest node."""
    groups = df.select(node, *by).distinct()
    smallest = groups.groupBy(*by).agg(F.min(node).alias("__hub"))
    return (
        groups.join(smallest, list(by))
        .where(F.col(node) != F.col("__hub"))
        .select(F.col(node).alias("src"), F.col("__hub").alias("dst"))
    )


def _checksum(edges: DataFrame) -> tuple:
    # Unequal edge sets that agree in both figures are as good as impossible.
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node; the component is its smallest reachable node.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (either direction). Edges
    with a NULL end are ignored. Runs until no edge changes, however long the chains are.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    stars = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
        .checkpoint(eager=True)
    )
    before = _checksum(stars)
    while before[0]:
        # Every node hands its larger neighbours to the smallest node it knows.
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        wide = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then it hands itself and its smaller neighbours to the smallest of them.
        smallest = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = near.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct().checkpoint(eager=True)
        after = _checksum(stars)
        if after == before:
            break
        before = after
    labels = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (
        nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    )
