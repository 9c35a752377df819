"""Top-k per group with ties kept: rank = 1 + rows of the group with a strictly better value.

Spark recognises the filter on ``rank()`` and cuts every group to its best rows inside each
task before the shuffle, so a hot group reaches its final task as a few rows per input task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame, groups: Sequence[str], value: str, k: int, descending: bool = True, rank_name: str = "rank"
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``; adds an int ``rank`` column.

    Rows with a NULL value are not ranked. Without ``groups`` the whole table is one group.
    """
    ordered = F.col(value).desc() if descending else F.col(value).asc()
    window = Window.partitionBy(*groups).orderBy(ordered)
    ranked = df.where(F.col(value).isNotNull()).withColumn(rank_name, F.rank().over(window))
    return ranked.where(F.col(rank_name) <= k).withColumn(rank_name, F.col(rank_name).cast("int"))
