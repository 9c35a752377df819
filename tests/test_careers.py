"""Careers of players who share a name."""

from __future__ import annotations

from statline.plans.players import shared_name_careers, split_careers
from statline.plans.seasons import hitting_lines, pitching_lines


def test_lines_of_one_name_are_told_apart(spark):
    hitters = [
        ("a", 1950, "1B", 90), ("a", 1953, "OF", 80), ("a", 1970, "OF", 70),  # returns too late
        ("b", 1990, "SS", 60), ("b", 1990, "C", 50), ("b", 1991, "C", 40),  # two fielders at once
        ("c", 2000, "P", 30), ("c", 2001, None, 20),
    ]
    batting = spark.createDataFrame(hitters, "player_key string, season int, position string, games int")
    pitching = spark.createDataFrame([("c", 2000, 31), ("c", 2002, 32)], "player_key string, season int, games int")
    got = {(r.player_key, r.season, r.games): (r.career, r.first_season, r.last_season) for r in split_careers(batting, pitching).collect()}
    assert got == {
        ("a", 1950, 90): (1, 1950, 1953), ("a", 1953, 80): (1, 1950, 1953), ("a", 1970, 70): (2, 1970, 1970),
        ("b", 1990, 50): (1, 1990, 1991), ("b", 1991, 40): (1, 1990, 1991), ("b", 1990, 60): (2, 1990, 1990),
        ("c", 2000, 30): (1, 2000, 2002), ("c", 2000, 31): (1, 2000, 2002), ("c", 2002, 32): (1, 2000, 2002),
        ("c", 2001, 20): (2, 2001, 2001),
    }


def test_every_season_line_has_one_career(spark, sf0001):
    lines = hitting_lines(spark, sf0001).count() + pitching_lines(spark, sf0001).count()
    assert shared_name_careers(spark, sf0001).count() == lines
