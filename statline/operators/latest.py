"""Keep one row per key: the latest delivery wins.

Implemented as a grouped ``max`` over a struct whose leading fields are the tie-break order
(arrival time, file, then the remaining values). A hash aggregate with map-side partial
aggregation does the work, so a hot key is pre-reduced on every map task before the shuffle
and never needs a per-key sort. Struct comparison puts NULL fields first, which is the
"greatest, NULLs first" rule.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order`` (NULLs least).

    ``columns`` is the output column order (default: the input order). NULL keys match.
    """
    out = list(columns) if columns else list(df.columns)
    carried = [c for c in dict.fromkeys(list(order) + [c for c in out if c not in keys])]
    winner = F.max(F.struct(*[F.col(c) for c in carried])).alias("__w")
    agg = df.groupBy(*keys).agg(winner)
    return agg.select(*[F.col(c) if c in keys else F.col("__w")[c].alias(c) for c in out])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that is least by ``order`` (NULLs least)."""
    out = list(columns) if columns else list(df.columns)
    carried = [c for c in dict.fromkeys(list(order) + [c for c in out if c not in keys])]
    loser = F.min(F.struct(*[F.col(c) for c in carried])).alias("__w")
    agg = df.groupBy(*keys).agg(loser)
    return agg.select(*[F.col(c) if c in keys else F.col("__w")[c].alias(c) for c in out])
