"""Rows that lack one cell, completed from their other cells instead of dropped.

A hitting line states its rates twice: as figures, and through the counts they are made of. With
one cell missing, the rest often leaves a single value for it. Nothing is guessed: a cell is only
filled if exactly one value makes all three relations hold, in exact decimal arithmetic.

- on-base percentage is (hits + walks) / (at-bats + walks), rounded to three decimals
- slugging percentage is total bases / at-bats, rounded likewise
- on-base plus slugging is the sum of the two
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..baseball import HITTING
from ..functions.parsing import is_nan_text, lenient
from ..operators.cleaning import clean_rows, raw_col
from ..session import new_run_folder, read_table

COUNTS = ("at_bat", "hits", "a_walk", "double_2b", "third_baseman", "home_run")
OBP, SLG, OPS = RATES = ("on_base_percentage", "slugging_percentage", "on_base_plus_slugging")
Cells = dict[str, Column]
#: Typed copies of the cells stand in columns of their own, so that each is parsed once.
TYPED = "__{}".format


def _holds(cells: Cells) -> Column:
    """Whether all three relations hold; not true where a value is missing or a divisor is 0."""
    rounding = F.lit("0.0005").cast("decimal(4,4)")

    def agrees(rate: Column, top: Column, bottom: Column) -> Column:
        return (bottom != 0) & (F.abs(rate * bottom.cast("decimal(12,0)") - top) <= rounding * F.abs(bottom))

    at_bats, hits, walks, doubles, triples, home_runs = (cells[c] for c in COUNTS)
    return F.coalesce(
        agrees(cells[OBP], hits + walks, at_bats + walks)
        & agrees(cells[SLG], hits + doubles + 2 * triples + 3 * home_runs, at_bats)
        & (cells[OPS] == cells[OBP] + cells[SLG]),
        F.lit(False),
    )


def _about_least() -> Column:
    """About the least value of the missing count that agrees with the rates."""
    at_bats, hits, walks, doubles, triples, home_runs = (F.coalesce(F.col(TYPED(c)), F.lit(0)).cast("double") for c in COUNTS)
    obp, slg, half = F.col(TYPED(OBP)).cast("double"), F.col(TYPED(SLG)).cast("double"), F.lit(0.0005)
    total = hits + doubles + 2 * triples + 3 * home_runs
    lacking = (slg - half) * at_bats - total
    least = {
        "at_bat": F.greatest(F.try_divide(hits + walks, obp + half) - walks, F.try_divide(total, slg + half)),
        "hits": F.greatest((obp - half) * (at_bats + walks) - walks, lacking),
        # More walks bring the rate nearer to 1, from below or from above.
        "a_walk": F.when(hits < at_bats, F.try_divide((obp - half) * at_bats - hits, 1 - obp + half)).otherwise(
            F.try_divide(hits - (obp + half) * at_bats, obp + half - 1)
        ),
        "double_2b": lacking,
        "third_baseman": lacking / 2,
        "home_run": lacking / 3,
    }
    return F.coalesce(*[F.when(F.col("empty_column") == c, F.greatest(value, F.lit(0.0))) for c, value in least.items()])


def _possible() -> Column:
    """The values to try for the missing cell: around the least count, or the rate that the sum leaves."""
    obp, slg, ops = (F.col(TYPED(c)) for c in RATES)
    rate = F.coalesce(*[F.when(F.col("empty_column") == c, v) for c, v in ((OBP, ops - slg), (SLG, ops - obp), (OPS, obp + slg))])
    # Fitting counts follow one another, so the first ones tell whether there is a second.
    counts = F.array(*[F.ceil("__least").try_cast("decimal(11,0)") + i for i in range(-1, 3)])
    numbers = F.when(F.col("empty_column").isin(*RATES), F.array(rate)).otherwise(counts)
    return F.transform(numbers, lambda v: v.try_cast("decimal(24,12)"))


def _fits(value: Column) -> Column:
    """Whether a value, put into the missing cell, is possible and makes all relations hold."""
    cells = {c: F.when(F.col("empty_column") == c, value.try_cast("decimal(11,0)")).otherwise(F.col(TYPED(c))) for c in COUNTS}
    cells |= {c: F.when(F.col("empty_column") == c, value).otherwise(F.col(TYPED(c))) for c in RATES}
    return (value >= 0) & (value.try_cast("decimal(15,3)") == value) & _holds(cells)


def repair(raw: DataFrame) -> DataFrame:
    """Raw hitting rows with exactly one empty cell: their columns, empty_column and repaired.

    A cell is empty if it is NULL or, in a rate column, reads NaN. Columns are expected under
    their header keys. Where ``repaired`` is false the row is as it was.
    """
    types = dict(raw.dtypes)
    empty = {c: raw_col(c).isNull() | is_nan_text(raw_col(c)) if c in RATES and types[c] == "string" else raw_col(c).isNull() for c in raw.columns}
    empties = reduce(Column.__add__, [F.coalesce(flag, F.lit(False)).cast("int") for flag in empty.values()])
    which = F.coalesce(*[F.when(flag, F.lit(c)) for c, flag in empty.items()])
    typed = {TYPED(c): lenient(raw_col(c), "int", types[c]).cast("decimal(11,0)") for c in COUNTS}
    typed |= {TYPED(c): lenient(raw_col(c), "double", types[c]).try_cast("decimal(24,12)") for c in RATES}
    fitting = (
        raw.where(empties == 1)
        .withColumns({"empty_column": which, **typed})
        .withColumn("__least", _about_least())
        .withColumn("__possible", _possible())
        .withColumn("__fitting", F.when(F.col("empty_column").isin(*COUNTS, *RATES), F.filter("__possible", _fits)))
        .withColumn("__value", F.when(F.size("__fitting") == 1, F.element_at("__fitting", 1)))
    )
    written = F.when(F.col("empty_column").isin(*RATES), F.col("__value").cast("decimal(15,3)").cast("string")).otherwise(
        F.col("__value").cast("decimal(11,0)").cast("string")
    )
    filled = [F.when(F.col("empty_column") == c, F.coalesce(written, raw_col(c))).otherwise(raw_col(c)).alias(c) if c in (*COUNTS, *RATES) else raw_col(c) for c in raw.columns]
    return fitting.select(*filled, "empty_column", F.col("__value").isNotNull().alias("repaired"))


def repair_incomplete_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw hitting row that lacks one cell, completed where the others determine it.

    The completed rows are cleaned like any other and written beside the report.
    """
    folder = new_run_folder(spark, "repair")
    repair(read_table(spark, source_dir, "batting_raw")).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    saved = report.where("repaired").drop("empty_column", "repaired")
    clean_rows(saved, HITTING).write.parquet(f"{folder}/{HITTING.parquet_table}")
    return report
