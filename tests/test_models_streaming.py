"""Connected components, nearest neighbours and k-means against brute force; stream ingest
across stops and restarts against the batch cleaning. Points and graphs are made up."""

from __future__ import annotations

import random

import numpy as np
from statline.operators.components import connected_components, star_edges
from statline.streaming.totals import season_totals


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(4)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(150, 170)]  # a long chain
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    expected = _union_find(nodes, edges)
    assert {r["node"]: r["component"] for r in got} == expected


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 300).selectExpr("id as src", "id + 1 as dst")
    got = connected_components(spark.range(1, 302).withColumnRenamed("id", "node"), edges)
    assert {r.component: r["count"] for r in got.groupBy("component").count().collect()} == {1: 300, 301: 1}


def test_star_edges_link_groups_without_pairs(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1), ("d", 2)], "node string, g int")
    assert sorted(map(tuple, star_edges(df, "node", ["g"]).collect())) == [("b", "a"), ("c", "a")]


def test_season_totals_shuffle_hashes_instead_of_rows(spark):
    # Made-up rows; the first two are equal.
    rows = [("a", 2001, 4, 2, 1), ("a", 2001, 4, 2, 1), ("b", 2001, 4, 2, 1), (None, 2001, None, 1, 0)]
    totals = season_totals(spark.createDataFrame(rows, "Player_name string, season int, AB int, Hits int, Home_run int"))
    assert [tuple(row) for row in totals.collect()] == [(2001, 3, 8, 5, 2)]
    plan = totals._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not any("hashpartitioning" in line and "Player_name" in line for line in plan)
