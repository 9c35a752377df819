"""Reconciliation: reported rates against counts, the database against this run, and
correction deliveries against what they replaced.

Line comparisons never join rows pairwise. Both sides are tagged, unioned and grouped by the
line (NULL matches NULL in a grouping key), so copies on either side are counted by one
map-side combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..baseball import HITTING, PITCHING
from ..functions.names import strip_outer
from ..functions.rates import outs_from_innings_value, ratio
from ..operators.cleaning import clean_rows
from ..session import read_table
from .seasons import (
    HITTING_LINE_KEY,
    PITCHING_LINE_KEY,
    hitting_lines,
    hitting_lines_from_raw,
    pitching_lines,
    pitching_lines_from_raw,
)
from .transform import cleaned_rows_numbered

c = F.col

HITTING_LINE_COLUMNS_DB = (
    "player_name", "position", "games", "ab", "runs", "hits", "double_baseman", "third_baseman",
    "home_run", "rbi", "walks", "strikeouts", "stolen_base", "caught_stealing", "obp", "sp", "ops",
)
PITCHING_LINE_COLUMNS_DB = (
    "player_name", "win", "loss", "earned_run_average", "games_played", "games_started",
    "complete_game", "shutout", "save", "save_opportunity", "innings_pitched", "hit", "run",
    "earned_run", "home_run", "hit_batsmen", "base_on_balls", "strikeouts", "whip", "avg",
)


def _failed_checks(rows: DataFrame, checks: list[tuple[str, Column, Column]], tolerance: float) -> DataFrame:
    """One row per failed check: id, Player_name, Year, check, reported, expected, diff."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), reported.cast("double").alias("reported"),
                 expected.cast("double").alias("expected"))
        for name, reported, expected in checks
    ]))
    out = rows.select("id", "Player_name", "Year", stacked.alias("k")).select(
        "id", "Player_name", "Year", "k.check", "k.reported", "k.expected",
        (c("k.reported") - c("k.expected")).alias("diff"),
    )
    return out.where(c("reported").isNotNull() & c("expected").isNotNull() & (F.abs(c("diff")) > tolerance))


def hitting_rates(cleaned: DataFrame, tolerance: float = 0.0015) -> DataFrame:
    # Counts reach the int limit, their sums go beyond it.
    ab, h, bb, doubles, triples, home_runs = (
        c(x).cast("bigint") for x in ("AB", "Hits", "Walks", "Double_baseman", "Third_baseman", "Home_run")
    )
    tb = h + doubles + 2 * triples + 3 * home_runs
    return _failed_checks(cleaned, [
        ("obp", c("OBP"), F.when(ab + bb > 0, ratio(h + bb, ab + bb))),
        ("slg", c("SP"), F.when(ab > 0, ratio(tb, ab))),
        ("ops", c("OPS"), c("OBP") + c("SP")),
    ], tolerance)


def pitching_rates(cleaned: DataFrame, tolerance: float = 0.006) -> DataFrame:
    outs = outs_from_innings_value(c("Innings_Pitched"))
    usable = F.when(outs > 0, outs)
    return _failed_checks(cleaned, [
        ("era", c("Earned_run_Average"), ratio(27 * c("Earned_run").cast("bigint"), usable)),
        ("whip", c("WHIP"), ratio(3 * (c("Base_on_balls").cast("bigint") + c("Hit")), usable)),
    ], tolerance)


def run_master_lines(raw: DataFrame, spec=HITTING) -> DataFrame:
    """This run's master rows without ids, lower-case names, player name trimmed."""
    rows = clean_rows(raw, spec)
    cols = [f.name for f in spec.required]
    out = rows.select(*[c(n) for n in cols])
    lowered = out.toDF(*[n.lower() for n in cols])
    return lowered.withColumn("player_name", strip_outer(c("player_name")))


def line_copies(run_lines: DataFrame, db_rows: DataFrame, columns) -> DataFrame:
    """Copies of every line in this run and in the database, by one grouped union."""
    run = run_lines.select(*columns, F.lit(1).alias("r"), F.lit(0).alias("d"))
    db = db_rows.select(strip_outer(c("player_name")).alias("player_name"), *columns[1:], F.lit(0).alias("r"), F.lit(1).alias("d"))
    return run.unionByName(db).groupBy(*columns).agg(
        F.sum("r").cast("bigint").alias("run_copies"), F.sum("d").cast("bigint").alias("db_copies")
    )


def load_diff(run_lines: DataFrame, db_rows: DataFrame, columns=HITTING_LINE_COLUMNS_DB) -> DataFrame:
    copies = line_copies(run_lines, db_rows, list(columns))
    status = (
        F.when(c("db_copies") == 0, "new")
        .when(c("run_copies") == 0, "gone")
        .when(c("run_copies") == c("db_copies"), "same")
        .when(c("run_copies") > c("db_copies"), "more")
        .otherwise("fewer")
    )
    return copies.withColumn("status", status).where(c("status") != "same")


def duplicate_lines(db_rows: DataFrame, columns=HITTING_LINE_COLUMNS_DB) -> DataFrame:
    """Lines the database holds two or more times, with their ids in ascending order."""
    agg = db_rows.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return agg.where(c("copies") >= 2)


VERSION_COLUMNS = (
    "runs", "hits", "doubles", "triples", "home_runs", "rbi", "walks", "strikeouts",
    "stolen_bases", "caught_stealing", "obp", "slg", "ops",
)


def _plain_text(col: Column, kind: str) -> Column:
    """Number as text in shortest plain form: no exponent, no trailing zeros (1.0 is "1")."""
    if kind == "int":
        return col.cast("string")
    fixed = col.cast("decimal(38,15)").cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


PITCHING_VERSION_COLUMNS = (
    "games_started", "wins", "losses", "complete_games", "shutouts", "saves",
    "save_opportunities", "hits", "runs", "earned_runs", "home_runs", "hit_batsmen", "walks",
    "strikeouts", "era", "whip", "avg",
)
DOUBLE_COLUMNS = {"obp", "slg", "ops", "era", "whip", "avg"}


def corrections(line_rows: DataFrame, key=HITTING_LINE_KEY, values=VERSION_COLUMNS) -> DataFrame:
    """Changed columns between the earliest and the latest delivery of each line.

    Only lines delivered in two or more distinct versions of ``values`` are compared; the
    earliest and latest deliveries come from min/max over (arrival, file, values), so a line
    with many re-deliveries is reduced map-side like any other aggregate.
    """
    order = ["ingested_at", "source_file", *values]
    version = F.struct(*[c(v) for v in values])
    agg = line_rows.groupBy(*key).agg(
        F.min(F.struct(*[c(o) for o in order])).alias("first"),
        F.max(F.struct(*[c(o) for o in order])).alias("last"),
        F.count_distinct(version).alias("versions"),
    ).where(c("versions") >= 2)
    changes = F.explode(F.array(*[
        F.struct(
            F.lit(v).alias("column"),
            _plain_text(c(f"first.{v}"), "double" if v in DOUBLE_COLUMNS else "int").alias("old_value"),
            _plain_text(c(f"last.{v}"), "double" if v in DOUBLE_COLUMNS else "int").alias("new_value"),
            (~c(f"first.{v}").eqNullSafe(c(f"last.{v}"))).alias("changed"),
        )
        for v in values
    ]))
    exploded = agg.select(*key, c("first.ingested_at").alias("first_at"),
                          c("last.ingested_at").alias("last_at"), changes.alias("x"))
    return exploded.where(c("x.changed")).select(
        *key, "x.column", "x.old_value", "x.new_value", "first_at", "last_at"
    )


BALANCED_STATISTICS = ("runs", "hits", "home_runs", "walks", "strikeouts")


def feed_balance(batting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Season totals of what batters did and pitchers allowed, one row per season and statistic.

    A season that one feed lacks has NULL for that feed's total, the difference and the ratio.
    """
    def totals(lines: DataFrame, side: str) -> DataFrame:
        sums = [F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in BALANCED_STATISTICS]
        return lines.groupBy("season").agg(*sums).select("season", F.struct(*BALANCED_STATISTICS).alias(side))

    both = totals(batting, "batting").join(totals(pitching, "pitching"), "season", "full")
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("statistic"), c(f"batting.{s}").alias("batting"), c(f"pitching.{s}").alias("pitching"))
        for s in BALANCED_STATISTICS
    ]))
    return both.select("season", rows.alias("x")).select(
        "season", "x.statistic",
        c("x.batting").alias("batting_total"), c("x.pitching").alias("pitching_total"),
        (c("x.batting") - c("x.pitching")).alias("difference"),
        ratio(c("x.batting"), c("x.pitching")).alias("ratio"),
    )


# Jobs over a source folder ------------------------------------------------------------------


def hitting_rate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned hitting rows whose reported OBP, SLG or OPS disagree with their counts."""
    return hitting_rates(cleaned_rows_numbered(spark, source_dir, HITTING))


def pitching_rate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned pitching rows whose reported ERA or WHIP disagree with their counts."""
    return pitching_rates(cleaned_rows_numbered(spark, source_dir, PITCHING))


def db_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hitting lines the database master table holds more than once, with their ids."""
    return duplicate_lines(read_table(spark, source_dir, "hitting_db_rows"))


def master_load_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """This run's master hitting lines against the database table, line by line."""
    run = run_master_lines(read_table(spark, source_dir, "batting_raw"))
    return load_diff(run, read_table(spark, source_dir, "hitting_db_rows"))


def correction_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns each hitting correction re-delivery changed against the earlier delivery."""
    return corrections(hitting_lines_from_raw(read_table(spark, source_dir, "batting_raw")))



def pitching_db_duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pitching lines that repeated appends left more than once, with their copies and range of ids."""
    lines = read_table(spark, source_dir, "pitching_db_rows").groupBy(*PITCHING_LINE_COLUMNS_DB)
    copies = lines.agg(F.count("*").alias("copies"), F.min("id").alias("least_id"), F.max("id").alias("greatest_id"))
    return copies.where(c("copies") > 1)


def pitching_load_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """This run's master pitching lines against the database table, line by line."""
    run = run_master_lines(read_table(spark, source_dir, "pitching_raw"), PITCHING)
    return load_diff(run, read_table(spark, source_dir, "pitching_db_rows"), PITCHING_LINE_COLUMNS_DB)


def pitching_correction_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each pitching correction re-delivery changed against the line's earlier delivery."""
    rows = pitching_lines_from_raw(read_table(spark, source_dir, "pitching_raw"))
    return corrections(rows, PITCHING_LINE_KEY, PITCHING_VERSION_COLUMNS)


def feed_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """What batters did against what pitchers allowed, per season and statistic."""
    return feed_balance(hitting_lines(spark, source_dir), pitching_lines(spark, source_dir))
