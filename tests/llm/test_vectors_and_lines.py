"""Line deduplication, whitening and hard negatives against plain versions on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.llm.hard_negatives import hilbert_keys, mine
from statline.llm.line_dedup import drop_repeated_lines
from statline.llm.whitening import learn, orthogonal_columns, triangular_factor, whiten


def _line_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts from a pool of lines, some of them around the length and count limits."""
    rng = random.Random(5)
    pool = [f"line {i} " + "x" * rng.choice((31, 32, 33, 60)) for i in range(30)] + ["é" * 39, "é" * 40, "É" * 40]
    texts: list[str | None] = [None, "", "\n", "\n\n" + pool[0], pool[0]]
    for _ in range(60):
        lines = [rng.choice(pool) for _ in range(rng.randrange(1, 9))]
        texts.append("\n".join(rng.choice((" {}\t", "{}", "\v{}\r")).format(rng.choice((str, str.upper))(line)) for line in lines))
    texts.append("\n".join(pool * 200))
    return [(3 * i, text) for i, text in enumerate(texts)]


def _without_repeated(rows, least=5):
    space = " \t\n\v\f\r"
    folded = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(space))
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(folded(line)) >= 40 and i is not None:
                holders[folded(line)].add(i)
    gone = lambda i, key: i is not None and i in holders[key] and len(holders[key]) >= least and i != max(holders[key])
    return [(i, "\n".join(x for x in (text or "").split("\n") if not gone(i, folded(x)))) for i, text in rows]


def test_lines_match_a_plain_version(spark):
    rows = _line_texts()
    rows += [rows[10], rows[10], (None, rows[11][1])]
    frame = spark.createDataFrame([(*r, "kept", 7, 8) for r in rows], "doc_id long, text string, row string, keys int, N_lines int")
    got = drop_repeated_lines(frame)
    assert got.columns == ["doc_id", "text", "row", "keys", "n_lines", "n_dropped"]
    found = got.collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([(r.doc_id, r.text) for r in found], key=key) == sorted(_without_repeated(rows), key=key)
    assert sum(r.n_dropped for r in found) > 100
    assert all(r.n_lines - r.n_dropped == len(r.text.split("\n")) or r.n_lines == r.n_dropped for r in found)
    assert drop_repeated_lines(frame.limit(0)).collect() == []


def test_factor_and_rotations_give_the_eigenvectors():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (5, 5), (8, 3), (33, 33)):
        x = rng.normal(size=(200, rank)) @ rng.normal(size=(rank, size)) * np.logspace(0, 3, size)
        matrix = x.T @ x
        factor = triangular_factor(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix, rtol=1e-9, atol=1e-9 * matrix.max())
        columns = orthogonal_columns(factor)
        assert np.allclose(np.sort((columns**2).sum(0))[::-1], np.sort(np.linalg.eigvalsh(matrix))[::-1][:rank], rtol=1e-8)
    assert triangular_factor(np.zeros((3, 3))).shape == (3, 0)


def test_whitening_matches_a_dense_one(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(900 + i, vectors[0], None) for i in range(40)]
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0], []]
    frame = spark.createDataFrame(rows + [(-1 - i, v, "odd") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, codes string")
    model = learn(frame, steps=64, shift=1_000_000, components=4)
    grid = np.unique(np.floor(np.array(vectors) * 64).astype(int) + 1_000_000, axis=0)
    offsets = grid - grid.mean(axis=0)
    values, directions = np.linalg.eigh(offsets.T @ offsets / len(grid))
    assert model.count == len(grid) and model.sums == grid.sum(axis=0).tolist()
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert np.allclose(np.abs((model.components * directions.T[::-1][:4]).sum(axis=1)), 1)
    assert model.identity_error < 1e-9
    got = {r.vec_id: r for r in whiten(frame, model).collect()}
    assert len(got) == len(rows) + len(odd) and got[0].codes == "x"
    assert all(got[-1 - i].whitened is None and got[-1 - i].deviation is None for i in range(len(odd)))
    code = np.floor(np.array(vectors[7]) * 64).astype(int) + 1_000_000
    assert np.allclose(got[7].whitened, (code - grid.mean(axis=0)) @ model.components.T / np.sqrt(model.variances))
    assert got[7].deviation == sum((len(grid) * int(x) - s) ** 2 for x, s in zip(code, model.sums))
    assert got[900].whitened == got[0].whitened


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 1.0])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])], [(1, [])]])
def test_whitening_without_variance_has_no_component(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert all(not r.whitened for r in whiten(frame, learn(frame)).collect())


def test_curve_steps_to_the_cell_beside():
    for dims, bits in ((2, 1), (2, 4), (3, 2), (5, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims), axis=-1).reshape(-1, dims)
        keys = hilbert_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(keys)), key=lambda i: keys[i])]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def _negatives(rows, anchors):
    """Every score of every anchor, by whole numbers."""
    codes = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    want = set()
    for a in anchors:
        scores = sorted(((-sum(x * y for x, y in zip(codes[a], codes[i])), i) for i in codes if i != a))
        for positive, p in [s for s in scores if labels[s[1]] == labels[a]][:5]:
            suited = [(s, i) for s, i in scores if labels[i] != labels[a] and -50 * positive <= -100 * s <= -95 * positive]
            want |= {(a, p, rank, i, -positive, -s) for rank, (s, i) in enumerate(suited[:3], 1)}
    return want


def test_negatives_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.4, size=5)).tolist(), int(rng.integers(4)) if i % 5 else 0) for i in range(400)]
    rows += [(1000 + i, rows[i][1], rows[i + 1][2]) for i in range(0, 60, 2)]
    odd = [(None, rows[0][1], 1), (2000, rows[0][1], None), (2001, None, 1), (2002, [1.0, None, 1.0, 1.0, 1.0], 1), (2003, [float("nan")] * 5, 1), (2004, [1.0], 1), (2005, [], 1), (2006, [1e12] * 5, 1)]
    frame = spark.createDataFrame([(*r, 5) for r in rows + odd + rows[:3]], "vec_id long, embedding array<double>, label int, block int")
    got = mine(frame, F.col("vec_id") % 10 == 0, block_rows=16).collect()
    want = _negatives(rows, [i for i, _, _ in rows if i % 10 == 0])
    assert len(want) > 200 and len(got) == len(want) and {tuple(r) for r in got} == want
    assert mine(frame.limit(0), F.lit(True)).collect() == []
    assert mine(frame, F.lit(False)).collect() == []
