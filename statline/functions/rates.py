"""Baseball rates computed from counts, as Spark column expressions.

Division by zero or by NULL gives NULL (``try_divide``), regardless of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double"))


def batting_avg(hits: Column, ab: Column) -> Column:
    return ratio(hits, ab)


def on_base(hits: Column, walks: Column, ab: Column) -> Column:
    """(hits + walks) / (ab + walks)."""
    return ratio(hits.cast("bigint") + walks, ab.cast("bigint") + walks)


def total_bases(hits: Column, doubles: Column, triples: Column, home_runs: Column) -> Column:
    return hits.cast("bigint") + doubles + 2 * triples.cast("bigint") + 3 * home_runs.cast("bigint")


def slugging(hits: Column, doubles: Column, triples: Column, home_runs: Column, ab: Column) -> Column:
    """(hits + doubles + 2*triples + 3*home_runs) / ab."""
    return ratio(total_bases(hits, doubles, triples, home_runs), ab)


def ops(hits, walks, doubles, triples, home_runs, ab) -> Column:
    """On-base plus slugging, both from counts."""
    return on_base(hits, walks, ab) + slugging(hits, doubles, triples, home_runs, ab)


def era(earned_runs: Column, outs: Column) -> Column:
    """Earned runs per nine innings: 27 * earned_runs / outs."""
    return ratio(27 * earned_runs.cast("bigint"), outs)


def whip(walks: Column, hits: Column, outs: Column) -> Column:
    """Walks plus hits per inning: 3 * (walks + hits) / outs."""
    return ratio(3 * (walks.cast("bigint") + hits), outs)


def per_nine(count: Column, outs: Column) -> Column:
    return ratio(27 * count.cast("bigint"), outs)


def outs_from_innings_text(innings: Column) -> Column:
    """Innings written in thirds ('200.1' is 200 1/3) to outs (601).

    NULL unless the trimmed text is digits optionally followed by .0, .1 or .2.
    """
    t = F.regexp_replace(innings, r"^\s+|\s+$", "")
    whole = F.regexp_extract(t, r"^([0-9]+)(\.[012])?$", 1)
    third = F.regexp_extract(t, r"^[0-9]+\.([012])$", 1)
    ok = t.rlike(r"^[0-9]+(\.[012])?$")
    outs = 3 * whole.try_cast("bigint") + F.coalesce(third.try_cast("bigint"), F.lit(0))
    return F.when(ok & (outs <= F.lit(2**31 - 1)), outs.cast("int"))


def outs_from_innings_value(innings: Column) -> Column:
    """Innings as a double in thirds notation (42.2 is 42 2/3) to outs: 3*whole + first decimal.

    NULL where the outs would not fit an int.
    """
    whole = F.floor(innings)
    tenth = F.floor(F.round((innings - whole) * 10, 6))
    return F.when(F.abs(innings) < 2**31 // 3, (3 * whole + tenth).cast("int"))
