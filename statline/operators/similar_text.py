"""Pairs of texts within two edits of each other, found through an index instead of all pairs.

An edit inserts, deletes or replaces one character. Two short texts within two edits become equal
when up to two characters are deleted from each, so each text is indexed under everything that
such deletions leave. A long text would leave too much: it is cut into three parts instead, and as
two edits spoil at most two of them, the third is found in the other text, at most two places off.
Every pair found is then measured.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
#: Pairs of texts up to this length meet through deletions, all others through parts.
SHORT = 24


def _deletions(text: Column) -> Column:
    """Hashes of what is left of a text after deleting up to two characters."""
    one = lambda t: F.transform(F.sequence(F.lit(0), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
    return F.transform(F.array_distinct(F.flatten(F.transform(one(text), one))), lambda t: F.xxhash64(t))


def _part(length: Column, number: int) -> tuple[Column, Column]:
    """Start and length of one of the three parts of a text of this length."""
    third = F.floor(length / 3).cast("int")
    return 1 + number * third, third if number < 2 else length - 2 * third


def _own_parts(text: Column) -> Column:
    length = F.length(text)
    return F.array(*[F.xxhash64(length, F.lit(n), F.substring(text, *_part(length, n))) for n in range(3)])


def _sought_parts(text: Column) -> Column:
    """Hashes of all places where a part of a text within two edits can lie."""
    sought = []
    for longer in range(-EDITS, EDITS + 1):
        length = F.length(text) + longer
        for number in range(3):
            start, size = _part(length, number)
            sought += [
                F.when(start + shift >= 1, F.xxhash64(length, F.lit(number), F.substring(text, start + shift, size)))
                for shift in range(-EDITS, EDITS + 1)
            ]
    return F.array_distinct(F.array_compact(F.array(*sought)))


def _index(df: DataFrame, text: str, parts: Callable[[Column], Column]) -> DataFrame:
    """The rows of ``df`` for each ``key`` of their text."""
    none = F.array().cast("array<bigint>")
    keys = F.concat(
        F.when(F.length(text) <= SHORT, _deletions(F.col(text))).otherwise(none),
        F.when(F.length(text) > SHORT - EDITS, parts(F.col(text))).otherwise(none),
    )
    return df.select("*", F.explode(keys).alias("key"))


def pairs_within_two_edits(left: DataFrame, right: DataFrame, where: Column | None = None) -> DataFrame:
    """Rows whose texts, ``left`` in one table and ``right`` in the other, are 1 or 2 edits apart.

    Adds their ``distance``. All other columns are kept, and ``where`` may compare them. The texts are
    never NULL. A pair comes once for each index entry that its texts share.
    """
    met = _index(left, "left", _sought_parts).join(_index(right, "right", _own_parts), "key").drop("key")
    wanted = met if where is None else met.where(where)
    return wanted.withColumn("distance", F.levenshtein("left", "right", EDITS)).where("distance between 1 and 2")


def within_two_edits(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left, right, distance): different texts of the two tables, 1 or 2 edits apart, each pair once.

    Both tables have one column ``text`` without NULLs.
    """
    return pairs_within_two_edits(left.withColumnRenamed("text", "left"), right.withColumnRenamed("text", "right")).distinct()
