"""Extreme years and innings (made up) end no job; values that fit no int are NULL."""

from __future__ import annotations

from pyspark.sql import functions as F

from statline.functions.rates import outs_from_innings_value
from statline.plans.players import season_span
from statline.plans.seasons import hitting_lines

LAST = 2**31 - 1


def test_outs_of_any_innings(spark):
    innings = [42.2, 0.0, 715827881.0, 715827882.2, 3e9, 1e30, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(innings)], "i int, innings double")
    got = rows.select("i", outs_from_innings_value(F.col("innings")).alias("outs")).orderBy("i").collect()
    assert [r.outs for r in got] == [128, 0, 2147483643, None, None, None, None]
