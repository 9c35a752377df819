"""Completing rows, finding misspelt names and lasting ids, against plain versions."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from statline.baseball import HITTING
from statline.operators.similar_text import within_two_edits
from statline.plans.players import misspellings
from statline.plans.repair import COUNTS, OBP, OPS, RATES, SLG, repair


def _holds(row: dict) -> bool:
    ab, hits, walks, doubles, triples, homers = (row[c] for c in COUNTS)
    if not ab or not ab + walks:
        return False
    half = Fraction(1, 2000)
    return row[OPS] == row[OBP] + row[SLG] and (
        abs(row[OBP] - Fraction(hits + walks, ab + walks)) <= half
        and abs(row[SLG] - Fraction(hits + doubles + 2 * triples + 3 * homers, ab)) <= half
    )


def _lines(count: int) -> list[dict]:
    """Made-up batting lines, small ones too, some with rates that disagree."""
    rng = random.Random(9)
    lines = []
    while len(lines) < count:
        ab = rng.choice((1, 2, 7, 60, 400, 600))
        hits = rng.randint(0, ab)
        doubles, triples, homers = rng.randint(0, hits // 2), rng.choice((0, 0, 1)), rng.choice((0, 2))
        walks = rng.randint(0, 80)
        rate = lambda top, bottom: Fraction(round(Fraction(top * 1000, bottom)), 1000)
        line = dict(zip(COUNTS, (ab, hits, walks, doubles, triples, homers)))
        line[OBP], line[SLG] = rate(hits + walks, ab + walks), rate(hits + doubles + 2 * triples + 3 * homers, ab)
        line[OPS] = line[OBP] + line[SLG] + (Fraction(1, 1000) if rng.random() < 0.1 else 0)
        lines.append(line)
    return lines


def test_cells_come_back_where_one_value_fits(spark):
    text = lambda name, value: f"{float(value):.3f}" if name in RATES else str(value)
    rows, want = [], {}
    for number, line in enumerate(_lines(150)):
        for lost in line:
            if lost in RATES:
                fitting = [v for i in range(13000) if _holds(line | {lost: (v := Fraction(i, 1000))})]
            else:
                fitting = [v for v in range(900) if _holds(line | {lost: v})]
            key = f"{number} {lost}"
            want[key] = text(lost, fitting[0]) if len(fitting) == 1 else None
            cells = {c: text(c, v) for c, v in line.items()} | {lost: "NaN" if lost in RATES and number % 2 else None}
            rows.append([key, *[cells.get(f.source, "1") for f in HITTING.fields[1:]]])
    rows += [["whole", *["1"] * 17], ["two", None, None, *["1"] * 15], ["games", "C", None, *["1"] * 15], [None, *["1"] * 17]]
    raw = spark.createDataFrame(rows, ", ".join(f"{f.source} string" for f in HITTING.fields))
    got = {r.player_name: r for r in repair(raw).collect()}
    assert set(got) == {*want, "games", None} and not got["games"].repaired and not got[None].repaired
    found = {key: got[key][got[key].empty_column] if got[key].repaired else None for key in want}
    assert found == want
    assert sum(v is not None for v in want.values()) > 600 and sum(v is None for v in want.values()) > 200


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _names() -> list[str]:
    """Made-up names of every length around the limits, and texts one to three edits from them."""
    rng = random.Random(3)
    names = {"", "a", "é", "ab"}
    for size in [2, 3, 5, 8, 12, 20, 21, 22, 23, 24, 25, 26, 27, 28, 60, 300]:
        base = [rng.choice("abcdé") for _ in range(size)]
        names.add("".join(base))
        for edits in (1, 1, 2, 2, 2, 3):
            text = list(base)
            for _ in range(edits):
                at = rng.randrange(len(text) + 1)
                text[at : at + rng.randint(0, 1)] = rng.choice(("", "x", "y"))
            names.add("".join(text))
    return sorted(names)


def test_pairs_within_two_edits_match_all_pairs(spark):
    names = _names()
    frame = spark.createDataFrame([(n,) for n in names], "text string")
    got = within_two_edits(frame, frame).collect()
    want = {(a, b, d) for a in names for b in names if 1 <= (d := _distance(a, b)) <= 2}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_found_pairs_are_not_joined_with_their_counts_again(spark):
    counts = spark.createDataFrame([("k marenquist", 50), ("k marenqist", 2)], "player_key string, rows bigint")
    found = misspellings(counts)
    assert [tuple(row) for row in found.collect()] == [("k marenqist", 2, "k marenquist", 50, 1)]
    plan = found._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join ") == 1 and "Distinct" not in plan and "Deduplicate" not in plan


def test_misspellings_match_all_pairs(spark, sf0001):
    from statline.functions.names import player_key
    from statline.plans.players import raw_names

    counts = raw_names(spark, sf0001).groupBy(player_key(F.col("spelling")).alias("player_key")).agg(F.count("*").alias("rows"))
    rows = {r.player_key: r.rows for r in counts.collect()}
    rows |= {"m varnquis": 1, "m vornqist": 2, "k varnquist": 3}  # made up: certain to be near a frequent name
    want = {}
    for name, count in rows.items():
        near = [(_distance(name, o), -n, o) for o, n in rows.items() if n >= 10 * count and abs(len(o) - len(name)) <= 2 and o != name]
        if near and min(near)[0] <= 2:
            want[name] = (count, min(near)[2], -min(near)[1], min(near)[0])
    got = misspellings(spark.createDataFrame(list(rows.items()), "player_key string, rows bigint")).collect()
    assert len(want) > 3 and {r[0]: tuple(r[1:]) for r in got} == want
