"""Batting analytics over the current hitting season lines.

All of these start from season lines (one current row per line) and aggregate with built-in
functions. Per-player windows run only after aggregating to one row per player season, so
a common name holding many lines never makes a large window partition; per-season rankings
go through the top-k operator.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rates import batting_avg, on_base, ops, ratio, slugging
from ..operators.ids import with_sequential_id
from ..operators.ranking import top_k_with_ties
from .seasons import HITTING_LINE_COLUMNS, HITTING_LINE_KEY, hitting_lines

c = F.col
QUANTILE_LEVELS = (0.1, 0.25, 0.5, 0.75, 0.9)


def _sum0(name: str) -> F.Column:
    """Sum with NULLs skipped, 0 when there is nothing to add."""
    return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")


def career_totals(lines: DataFrame) -> DataFrame:
    """One row per player_key: seasons, span, summed counts and rates from the totals."""
    sums = ["games", "ab", "hits", "doubles", "triples", "home_runs", "rbi", "walks",
            "strikeouts", "stolen_bases", "caught_stealing"]
    agg = lines.groupBy("player_key").agg(
        F.countDistinct("season").cast("int").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        *[F.sum(s).cast("bigint").alias(s) for s in sums],
    )
    return agg.select(
        "player_key", "seasons", "first_season", "last_season", *sums,
        batting_avg(c("hits"), c("ab")).alias("batting_avg"),
        on_base(c("hits"), c("walks"), c("ab")).alias("obp"),
        slugging(c("hits"), c("doubles"), c("triples"), c("home_runs"), c("ab")).alias("slg"),
    )


def player_seasons(lines: DataFrame) -> DataFrame:
    """Counts summed per player_key and season (NULLs skipped), with ops from the sums."""
    agg = lines.groupBy("player_key", "season").agg(
        *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s)
          for s in ["ab", "hits", "doubles", "triples", "home_runs", "walks"]]
    )
    return agg.withColumn(
        "ops", ops(c("hits"), c("walks"), c("doubles"), c("triples"), c("home_runs"), c("ab"))
    )


def ops_by_experience(lines: DataFrame) -> DataFrame:
    """OPS by number of seasons played, pooled over hitters, and its mean change on the season before.

    Seasons without an at-bat and missing seasons do not count as experience.
    """
    seasons = player_seasons(lines).where(c("ab") > 0)
    career = Window.partitionBy("player_key").orderBy("season")
    placed = seasons.select(
        "*", F.row_number().over(career).alias("experience"), (c("ops") - F.lag("ops").over(career)).alias("change")
    )
    counts = ["ab", "hits", "doubles", "triples", "home_runs", "walks"]
    pooled = placed.groupBy("experience").agg(
        F.count(F.lit(1)).alias("hitters"), *[F.sum(s).alias(s) for s in counts], F.avg("change").alias("mean_ops_change")
    )
    return pooled.select(
        "experience", "hitters", "ab",
        ops(c("hits"), c("walks"), c("doubles"), c("triples"), c("home_runs"), c("ab")).alias("ops"),
        "mean_ops_change",
    )


def season_leaders(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top k home-run lines of every season, ties kept."""
    ranked = top_k_with_ties(lines, ["season"], "home_runs", k)
    return ranked.select("season", "rank", "player_key", "position", "games", "ab", "home_runs")


def qualified_leaders(lines: DataFrame, min_ab: int = 300, k: int = 25) -> DataFrame:
    """Season OPS leaders among lines with at least ``min_ab`` at-bats, OPS from counts."""
    needed = ["hits", "walks", "doubles", "triples", "home_runs"]
    present = reduce(lambda a, b: a & b, [c(n).isNotNull() for n in needed])
    qualified = lines.where((c("ab") >= min_ab) & present)
    scored = qualified.withColumn(
        "ops", ops(c("hits"), c("walks"), c("doubles"), c("triples"), c("home_runs"), c("ab"))
    )
    ranked = top_k_with_ties(scored, ["season"], "ops", k)
    return ranked.select("season", "rank", "player_key", "position", "games", "ab", "ops")


def position_summary(lines: DataFrame) -> DataFrame:
    """Lines, players, at-bats, hits, home runs and average by season and position."""
    agg = lines.groupBy("season", "position").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("player_key").alias("players"),
        _sum0("ab").alias("ab"), _sum0("hits").alias("hits"), _sum0("home_runs").alias("home_runs"),
    )
    return agg.withColumn("batting_avg", ratio(c("hits"), c("ab")))


def league_batting(lines: DataFrame) -> DataFrame:
    """League-wide batting totals of every season, with rates from the sums."""
    sums = ["ab", "hits", "doubles", "triples", "home_runs", "walks", "strikeouts"]
    agg = lines.groupBy("season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("player_key").alias("players"),
        *[_sum0(s).alias(s) for s in sums],
    )
    return agg.select(
        "season", "lines", "players", *sums,
        batting_avg(c("hits"), c("ab")).alias("batting_avg"),
        on_base(c("hits"), c("walks"), c("ab")).alias("obp"),
        slugging(c("hits"), c("doubles"), c("triples"), c("home_runs"), c("ab")).alias("slg"),
    )


def ops_change(lines: DataFrame) -> DataFrame:
    """Change in OPS from each player's previous kept season (ab above 0)."""
    ps = player_seasons(lines).where(c("ab") > 0)
    w = Window.partitionBy("player_key").orderBy("season")
    prev = ps.select(
        "player_key", "season", "ops",
        F.lag("season").over(w).alias("prev_season"),
        F.lag("ops").over(w).alias("prev_ops"),
    )
    return prev.where(c("prev_season").isNotNull()).select(
        "player_key", "season", "prev_season", "ops", "prev_ops", (c("ops") - c("prev_ops")).alias("ops_change")
    )


def rolling_ops(lines: DataFrame) -> DataFrame:
    """Three-season rolling OPS pooled from counts over seasons S-2..S that exist."""
    ps = player_seasons(lines).where(c("ab") > 0)
    w = Window.partitionBy("player_key").orderBy("season").rangeBetween(-2, 0)
    pooled = ps.select(
        "player_key", "season",
        F.count(F.lit(1)).over(w).cast("int").alias("seasons_in_window"),
        F.sum("ab").over(w).alias("ab_window"),
        F.sum(c("hits") + c("walks")).over(w).alias("on_base_num"),
        F.sum(c("ab") + c("walks")).over(w).alias("on_base_den"),
        F.sum(c("hits") + c("doubles") + 2 * c("triples") + 3 * c("home_runs")).over(w).alias("tb"),
    )
    return pooled.select(
        "player_key", "season", "seasons_in_window", c("ab_window").cast("bigint").alias("ab_window"),
        (ratio(c("on_base_num"), c("on_base_den")) + ratio(c("tb"), c("ab_window"))).alias("ops_window"),
    )


def regular_seasons(lines: DataFrame, min_ab: int = 100) -> DataFrame:
    """Player-seasons with at least ``min_ab`` at-bats, with OPS from counts."""
    return player_seasons(lines).where(c("ab") >= min_ab).select("player_key", "season", "ab", "ops")


def ops_percentiles(lines: DataFrame, min_ab: int = 100) -> DataFrame:
    """Percent rank of each regular player-season's OPS within its season.

    pct_rank = (player-seasons of the season with a strictly smaller OPS) / (n - 1), 0 when
    n is 1. Instead of a window over each whole season, rows are numbered in (season, ops)
    order by the range-partitioned numbering; the first number of an OPS value minus the
    first number of its season is the count of smaller values. Only aggregates and joins
    follow, so no season is ever sorted by a single task.
    """
    # Materialize the player-seasons once: the numbering reads its input twice (range
    # sampling, then the shuffle), and the upstream cleaning and dedup should run only once.
    regular = regular_seasons(lines, min_ab).checkpoint(eager=True)
    numbered = with_sequential_id(regular, ["season", "ops"], name="__n")
    firsts = numbered.groupBy("season", "ops").agg(F.min("__n").alias("__first"))
    seasons = numbered.groupBy("season").agg(F.min("__n").alias("__start"), F.count(F.lit(1)).alias("__size"))
    ranked = numbered.join(firsts, ["season", "ops"]).join(seasons, "season")
    pct = F.when(c("__size") > 1, (c("__first") - c("__start")) / (c("__size") - 1)).otherwise(F.lit(0.0))
    return ranked.select("player_key", "season", "ab", "ops", pct.cast("double").alias("pct_rank"))


def ops_outliers(lines: DataFrame, min_ab: int = 100, threshold: float = 3.0) -> DataFrame:
    """Player-seasons whose OPS is more than ``threshold`` population SDs from the season mean."""
    regular = regular_seasons(lines, min_ab)
    stats = regular.groupBy("season").agg(
        F.avg("ops").alias("season_mean"), F.stddev_pop("ops").alias("season_sd")
    )
    joined = regular.join(stats, "season").where(c("season_sd") > 0)
    z = joined.withColumn("z", (c("ops") - c("season_mean")) / c("season_sd"))
    return z.where(F.abs(c("z")) > threshold).select(
        "player_key", "season", "ab", "ops", "season_mean", "season_sd", "z"
    )


def home_run_bands(lines: DataFrame) -> DataFrame:
    """Lines by decade and five-home-run band (50 and more in one band)."""
    hr = lines.where(c("home_runs").isNotNull())
    binned = hr.select(
        (F.floor(c("season") / 10) * 10).cast("int").alias("decade"),
        F.least(F.floor(c("home_runs") / 5) * 5, F.lit(50)).cast("int").alias("band"),
    )
    return binned.groupBy("decade", "band").agg(F.count(F.lit(1)).alias("lines"))


def stolen_base_rates(lines: DataFrame, min_attempts: int = 20) -> DataFrame:
    """Career stolen-base success where caught stealing was recorded, ``min_attempts``+."""
    recorded = lines.where(c("stolen_bases").isNotNull() & c("caught_stealing").isNotNull())
    agg = recorded.groupBy("player_key").agg(
        F.sum("stolen_bases").cast("bigint").alias("stolen_bases"),
        F.sum("caught_stealing").cast("bigint").alias("caught_stealing"),
    ).withColumn("attempts", c("stolen_bases") + c("caught_stealing"))
    return agg.where(c("attempts") >= min_attempts).withColumn(
        "success_rate", ratio(c("stolen_bases"), c("attempts"))
    )


def decade_position_rollup(lines: DataFrame) -> DataFrame:
    """Lines, at-bats and home runs by (decade, position), by decade, and overall."""
    d = lines.withColumn("decade", (F.floor(c("season") / 10) * 10).cast("int"))
    agg = d.rollup("decade", "position").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("lines"),
        _sum0("ab").alias("ab"),
        _sum0("home_runs").alias("home_runs"),
    )
    level = F.when(c("gid") == 0, 2).when(c("gid") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), "decade", "position", "lines", "ab", "home_runs")


def approx_players(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct player keys per season (about 1% standard error)."""
    return lines.groupBy("season").agg(
        F.approx_count_distinct("player_key", rsd).cast("bigint").alias("players_estimate")
    )


def approx_quantiles(lines: DataFrame, levels=QUANTILE_LEVELS, accuracy: int = 10000, min_ab: int = 100) -> DataFrame:
    """Per-season OPS quantiles of regular hitters from a mergeable sketch (rank error n/accuracy)."""
    regular = regular_seasons(lines, min_ab)
    agg = regular.groupBy("season").agg(
        F.percentile_approx("ops", list(levels), accuracy).alias("values")
    )
    zipped = agg.select("season", F.arrays_zip(F.array(*[F.lit(q) for q in levels]).alias("q"), c("values").alias("value")).alias("z"))
    return zipped.select("season", F.explode("z").alias("z")).select(
        "season", c("z.q").alias("q"), c("z.value").alias("value")
    )


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each line independently with probability ``fraction``, decided by a seeded hash
    of the line key, so the same seed always keeps the same lines."""
    h = F.xxhash64(F.lit(seed), *[c(k) for k in HITTING_LINE_KEY])
    u = (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)
    return lines.where(u < fraction).select(*HITTING_LINE_COLUMNS)


# Jobs over a source folder ------------------------------------------------------------------


def career_batting_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career batting totals per player key, with rates computed from the totals."""
    return career_totals(hitting_lines(spark, source_dir))


def season_batting_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten home-run lines of every season, ties kept."""
    return season_leaders(hitting_lines(spark, source_dir))


def qualified_ops_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season OPS leaders (computed from counts) among lines with 300+ at-bats, top 25 with ties."""
    return qualified_leaders(hitting_lines(spark, source_dir))


def position_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, players, at-bats, hits, home runs and average by season and position."""
    return position_summary(hitting_lines(spark, source_dir))


def league_season_batting(spark: SparkSession, source_dir: str) -> DataFrame:
    """League-wide batting totals and rates of every season."""
    return league_batting(hitting_lines(spark, source_dir))


def player_ops_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hitter's OPS change from the previous season they played."""
    return ops_change(hitting_lines(spark, source_dir))


def experience_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """How OPS develops with a hitter's seasons of experience."""
    return ops_by_experience(hitting_lines(spark, source_dir))


def rolling_three_season_ops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-season rolling OPS per hitter, pooled from counts."""
    return rolling_ops(hitting_lines(spark, source_dir))


def ops_percentile_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent rank of each regular hitter-season's OPS within its season."""
    return ops_percentiles(hitting_lines(spark, source_dir))


def ops_outlier_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regular hitter-seasons more than three standard deviations from their season's mean OPS."""
    return ops_outliers(hitting_lines(spark, source_dir))


def home_run_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batting lines counted by decade and five-home-run band."""
    return home_run_bands(hitting_lines(spark, source_dir))


def stolen_base_success(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career stolen-base success rate where caught stealing was recorded (20+ attempts)."""
    return stolen_base_rates(hitting_lines(spark, source_dir))


def position_decade_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, at-bats and home runs by decade and position, with decade subtotals and a grand total."""
    return decade_position_rollup(hitting_lines(spark, source_dir))


def approx_distinct_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct hitters per season."""
    return approx_players(hitting_lines(spark, source_dir))


def approx_ops_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate per-season OPS quantiles of regular hitters from a mergeable sketch."""
    return approx_quantiles(hitting_lines(spark, source_dir))


def season_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible, seeded one-percent sample of season lines."""
    return sample_lines(hitting_lines(spark, source_dir))
