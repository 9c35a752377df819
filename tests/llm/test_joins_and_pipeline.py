"""Similarity joins against brute force, and the corpus pipeline from end to end."""

from __future__ import annotations

import random

import numpy as np
import pytest

from statline.llm import near_text
from statline.llm.near_text import link_similar, shingles
from statline.llm.near_vectors import link_near


def _groups(ids: list[int], linked) -> dict[int, int]:
    """Smallest reachable id of each, by comparing all pairs."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def _documents() -> list[tuple[int, str | None]]:
    """Made-up texts: copies, edited copies around the threshold, shared passages, odd ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \n", "one two", "One  TWO", "one two three"]
    for size in (8, 40, 70, 300):
        base = [word() for _ in range(size)]
        texts += [" ".join(base)] * 2 + [" ".join(passage + base)]
        for edits in range(1, 7):
            copy = list(base)
            for _ in range(max(1, edits * size // 80)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_similar_documents_match_brute_force(spark):
    rows = _documents()
    frame = spark.createDataFrame([(i, t, "x") for i, t in [*rows, rows[7]]], "doc_id long, text string, component string")
    sets = {i: set(shingles(t or "").tolist()) for i, t in rows}
    want = _groups(list(sets), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = link_similar(frame).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    assert link_similar(frame.limit(0)).count() == 0


def test_similar_documents_of_common_passages(spark):
    """Texts made up of 9 out of 24 passages: every block is shared by hundreds, few texts are similar."""
    rng = random.Random(8)
    passages = [" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(20)) for _ in range(24)]
    chosen = sorted({tuple(sorted(rng.sample(range(24), 9))) for _ in range(2000)}, key=lambda c: rng.random())
    rows = [(i, " ".join(passages[p] for p in c)) for i, c in enumerate(chosen)]
    sets = [set(shingles(t).tolist()) for _, t in rows]
    has = np.array([[p in c for p in range(24)] for c in chosen], int)
    close = [(a, b) for a, b in np.argwhere(has @ has.T >= 7).tolist() if a < b]
    links = [(a, b) for a, b in close if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = list(range(len(rows)))
    for _ in rows:
        before = list(want)
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
        if want == before:
            break
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(links) > 50 and {r.doc_id: r.component_id for r in got} == dict(enumerate(want))


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    vectors = [(c + rng.normal(scale=0.12, size=6)).tolist() for c in centres for _ in range(12)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(900, vectors[0], 0), (901, vectors[0], None)]
    rows += [(902, None, 0), (903, [0.0] * 6, 0), (904, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (905, [float("nan")] * 6, 0), (906, [], 0)]
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and i <= 900}
    labels = {i: label for i, _, label in rows}
    linked = lambda a, b: a in good and b in good and labels[a] == labels[b] and good[a] @ good[b] >= 0.98
    want = _groups([i for i, _, _ in rows], linked)
    links = {i: sum(linked(i, j) for j in labels if j != i) for i in labels}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_near(frame, cell_rows=20).collect()}
    assert got == {i: (links[i], want[i], want[i] == i) for i in labels}
    assert link_near(frame.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, sf0001):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and [t for _, t in kept.dtypes] == [t for _, t in docs.dtypes]
    packed = pipeline.run(spark, sf0001)
    assert 0.7 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()


def test_crowded_groups_in_several_parts(spark, monkeypatch):
    """Made-up family: every text differs from one base, most too much to be linked with it."""
    monkeypatch.setattr(near_text, "JOINED", 1)
    monkeypatch.setattr(near_text, "PART", 16)
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(150)]
    rows = []
    for i in range(120):
        copy = list(base)
        for _ in range(rng.randrange(1, 12)):
            copy[rng.randrange(150)] = word()
        rows.append((i, " ".join(copy)))
    sets = {i: set(shingles(t).tolist()) for i, t in rows}
    want = _groups(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 5 < len(set(want.values())) < 100 and {r.doc_id: r.component_id for r in got} == want


def test_crowded_documents_meet_in_tasks_of_bounded_size(spark, monkeypatch):
    """Made-up texts that share a passage: each pair still meets, but no task gets the whole group."""
    compare = near_text._match

    def bounded(percent):
        match = compare(percent)

        def check(table):
            if table.num_rows > 60:
                raise ValueError(f"{table.num_rows} documents in one task")
            return match(table)

        return check

    monkeypatch.setattr(near_text, "JOINED", 1)
    monkeypatch.setattr(near_text, "PART", 16)
    monkeypatch.setattr(near_text, "_match", bounded)
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = [word() for _ in range(110)]
    rows = [(i, " ".join(passage + [word() for _ in range(60)])) for i in range(150)]
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i, _ in rows}
