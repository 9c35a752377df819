"""Season lines: one current row per player season line across all deliveries.

The raw feeds are append-only deliveries: files arrive per season, and correction files
re-deliver lines later. A season line is identified by the folded player key, season and a
few values that do not change between deliveries; the latest delivery of each line wins.

Everything downstream (career totals, leaders, league trends) starts from these lines, which
are built from the cleaned rows without ids, so no numbering is needed for analytics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..baseball import HITTING, PITCHING
from ..functions.names import player_key
from ..functions.parsing import parse_strict_int_text
from ..functions.rates import outs_from_innings_text
from ..operators.cleaning import clean_rows
from ..operators.latest import latest_per_key
from ..session import new_run_folder, read_table

HITTING_LINE_KEY = ("player_key", "season", "position", "games", "ab")
HITTING_LINE_COLUMNS = (
    "player_key", "season", "position", "games", "ab", "runs", "hits", "doubles", "triples",
    "home_runs", "rbi", "walks", "strikeouts", "stolen_bases", "caught_stealing", "obp", "slg",
    "ops", "source_file", "ingested_at",
)
# Tie-break after arrival: the remaining published values in master order.
HITTING_TIEBREAK = (
    "ingested_at", "source_file", "runs", "hits", "doubles", "triples", "home_runs", "rbi",
    "walks", "strikeouts", "stolen_bases", "caught_stealing", "obp", "slg", "ops",
)

PITCHING_LINE_KEY = ("player_key", "season", "games", "outs")
PITCHING_LINE_COLUMNS = (
    "player_key", "season", "games", "games_started", "wins", "losses", "complete_games",
    "shutouts", "saves", "save_opportunities", "outs", "hits", "runs", "earned_runs",
    "home_runs", "hit_batsmen", "walks", "strikeouts", "era", "whip", "avg", "source_file",
    "ingested_at",
)
PITCHING_TIEBREAK = (
    "ingested_at", "source_file", "wins", "losses", "era", "games_started", "complete_games",
    "shutouts", "saves", "save_opportunities", "hits", "runs", "earned_runs", "home_runs",
    "hit_batsmen", "walks", "strikeouts", "whip", "avg",
)


def hitting_line_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned hitting rows (published names) as curated line rows, before deduplication.

    Rows whose Year is not an integer are dropped.
    """
    c = F.col
    return cleaned.select(
        player_key(c("Player_name")).alias("player_key"),
        parse_strict_int_text(c("Year")).alias("season"),
        F.upper(F.trim(c("Position"))).alias("position"),
        c("Games").alias("games"),
        c("AB").alias("ab"),
        c("Runs").alias("runs"),
        c("Hits").alias("hits"),
        c("Double_baseman").alias("doubles"),
        c("Third_baseman").alias("triples"),
        c("Home_run").alias("home_runs"),
        c("RBI").alias("rbi"),
        c("Walks").alias("walks"),
        c("Strikeouts").alias("strikeouts"),
        c("Stolen_base").alias("stolen_bases"),
        c("Caught_stealing").alias("caught_stealing"),
        c("OBP").alias("obp"),
        c("SP").alias("slg"),
        c("OPS").alias("ops"),
        c("source_file"),
        c("ingested_at"),
    ).where(c("season").isNotNull())


def pitching_line_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned pitching rows (with ``raw_Innings_Pitched`` kept) as curated line rows."""
    c = F.col
    return cleaned.select(
        player_key(c("Player_name")).alias("player_key"),
        parse_strict_int_text(c("Year")).alias("season"),
        c("Games_played").alias("games"),
        c("Games_started").alias("games_started"),
        c("Win").alias("wins"),
        c("Loss").alias("losses"),
        c("Complete_Game").alias("complete_games"),
        c("Shutout").alias("shutouts"),
        c("Save").alias("saves"),
        c("Save_Opportunity").alias("save_opportunities"),
        outs_from_innings_text(c("raw_Innings_Pitched")).alias("outs"),
        c("Hit").alias("hits"),
        c("Run").alias("runs"),
        c("Earned_run").alias("earned_runs"),
        c("Home_run").alias("home_runs"),
        c("Hit_Batsmen").alias("hit_batsmen"),
        c("Base_on_balls").alias("walks"),
        c("Strikeouts").alias("strikeouts"),
        c("Earned_run_Average").alias("era"),
        c("WHIP").alias("whip"),
        c("AVG").alias("avg"),
        c("source_file"),
        c("ingested_at"),
    ).where(c("season").isNotNull())


def hitting_lines_from_raw(raw: DataFrame) -> DataFrame:
    """Curated hitting line rows (not yet deduplicated) from a raw hitting feed."""
    return hitting_line_rows(clean_rows(raw, HITTING))


def pitching_lines_from_raw(raw: DataFrame) -> DataFrame:
    """Curated pitching line rows (not yet deduplicated) from a raw pitching feed."""
    return pitching_line_rows(clean_rows(raw, PITCHING, keep_raw=("Innings_Pitched",)))


def latest_hitting_lines(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, HITTING_LINE_KEY, HITTING_TIEBREAK, HITTING_LINE_COLUMNS)


def latest_pitching_lines(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, PITCHING_LINE_KEY, PITCHING_TIEBREAK, PITCHING_LINE_COLUMNS)


def hitting_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current hitting season lines of the raw hitting feed (lazy, not written)."""
    return latest_hitting_lines(hitting_lines_from_raw(read_table(spark, source_dir, "batting_raw")))


def pitching_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current pitching season lines of the raw pitching feed (lazy, not written)."""
    return latest_pitching_lines(pitching_lines_from_raw(read_table(spark, source_dir, "pitching_raw")))


def by_season(lines: DataFrame) -> DataFrame:
    """Rows grouped by season before a season-partitioned write.

    The rebalance hint lets adaptive execution gather each season into few tasks, splitting a
    season too big for one task and merging small ones, so the table gets a few files per
    season instead of one per task and season.
    """
    return lines.hint("rebalance", "season")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write season lines as a table partitioned by season (replacing it)."""
    by_season(lines).write.mode("overwrite").partitionBy("season").parquet(path)


def merge_lines(spark: SparkSession, path: str, new_rows: DataFrame, kind: str = "hitting") -> None:
    """Merge a new delivery's curated rows into a season-partitioned lines table.

    Only seasons the delivery touches are rewritten (dynamic partition overwrite), and in
    them only the lines the delivery carries can change: existing rows of those seasons
    compete with the new rows under the same latest-wins rule. The merged seasons are
    checkpointed before the overwrite, because a job cannot read and replace the same files.
    """
    latest = latest_hitting_lines if kind == "hitting" else latest_pitching_lines
    existing = spark.read.parquet(path)
    touched = new_rows.select("season").distinct()
    old = existing.join(touched, "season", "left_semi").select(*new_rows.columns)
    merged = latest(old.unionByName(new_rows)).checkpoint(eager=True)
    writer = by_season(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("season").parquet(path)


def merge_delivery(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Merge a delivery's hitting rows into a lines table; return the table with what changed.

    A line the delivery carries takes the delivery's row ("added" if the table lacked it, else
    "replaced"); all other lines stay as they were ("kept"). Only seasons the delivery touches
    are read and rewritten.
    """
    carried = latest_hitting_lines(rows).withColumn("new", F.lit(True))
    table = spark.read.parquet(path)
    old = table.join(carried.select("season").distinct(), "season", "left_semi").withColumn("new", F.lit(False))
    values = [name for name in HITTING_LINE_COLUMNS if name not in HITTING_LINE_KEY]
    merged = (
        old.unionByName(carried)
        .groupBy(*HITTING_LINE_KEY)
        .agg(F.max(F.struct("new", *values)).alias("row"), F.min("new").alias("only_new"))
        .select(
            *HITTING_LINE_KEY,
            *[F.col(f"row.{name}") for name in values],
            F.when(F.col("only_new"), "added").when(F.col("row.new"), "replaced").otherwise("kept").alias("change"),
        )
        .checkpoint(eager=True)
    )
    writer = by_season(merged.drop("change")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("season").parquet(path)
    untouched = spark.read.parquet(path).join(merged.select("season").distinct(), "season", "left_anti")
    return untouched.withColumn("change", F.lit("kept")).unionByName(merged).select(*HITTING_LINE_COLUMNS, "change")


def withdraw_files(spark: SparkSession, path: str, rows: DataFrame, files: DataFrame) -> DataFrame:
    """Take files delivered in error out of a hitting lines table; return the lines this changed.

    ``rows`` are the curated rows of all deliveries and ``files`` lists the withdrawn source_file
    values. A line whose current row came from one of them gets the latest row of the other files
    ("restored") or goes ("removed"). Only seasons that hold such lines are rewritten.
    """
    values = [name for name in HITTING_LINE_COLUMNS if name not in HITTING_LINE_KEY]
    line = F.struct(*HITTING_LINE_KEY).alias("line")  # as one value, NULL matches NULL
    files = files.select("source_file").distinct()
    table = spark.read.parquet(path).select(*HITTING_LINE_COLUMNS)
    withdrawn = table.join(files, "source_file", "left_semi").select(line, F.col("source_file").alias("withdrawn_file"))
    others = rows.join(files, "source_file", "left_anti").select("*", line).join(withdrawn, "line", "left_semi")
    restored = latest_hitting_lines(others).select(line, *values, F.lit("restored").alias("outcome"))
    changed = (
        withdrawn.join(restored, "line", "left")
        .select("line.*", F.coalesce("outcome", F.lit("removed")).alias("outcome"), "withdrawn_file", *values)
        .checkpoint(eager=True)
    )
    seasons = changed.select("season").distinct()
    kept = table.join(seasons, "season", "left_semi").join(files, "source_file", "left_anti")
    merged = (
        kept.select(*HITTING_LINE_COLUMNS)
        .unionByName(changed.where("outcome = 'restored'").select(*HITTING_LINE_COLUMNS))
        .checkpoint(eager=True)
    )
    writer = by_season(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("season").parquet(path)
    # A season without any line left is not among the written ones.
    for (season,) in seasons.join(merged, "season", "left_anti").collect():
        merged.where("false").drop("season").write.mode("overwrite").parquet(f"{path}/season={season}")
    return changed


def line_versions(rows: DataFrame) -> DataFrame:
    """Every version of each hitting line with its period of validity.

    Rows of a line that arrive together count as one, chosen as for the current lines. Successive
    arrivals with equal statistics are one version, valid until the next one begins.
    """
    statistics = HITTING_TIEBREAK[2:]
    arrivals = latest_per_key(rows, (*HITTING_LINE_KEY, "ingested_at"), HITTING_TIEBREAK[1:])
    line = Window.partitionBy(*HITTING_LINE_KEY).orderBy("ingested_at")
    now = F.struct(*statistics)
    begins = arrivals.withColumn("same", now.eqNullSafe(F.lag(now).over(line))).where(~F.col("same"))
    return begins.select(
        *HITTING_LINE_KEY,
        F.row_number().over(line).alias("version"),
        *statistics,
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(line).alias("valid_to"),
    )


def _published(spark: SparkSession, lines: DataFrame, label: str, columns) -> DataFrame:
    path = new_run_folder(spark, label)
    write_lines(lines, path)
    return spark.read.parquet(path).select(*columns)


def hitting_season_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current hitting lines, written as a season-partitioned table and read back."""
    return _published(spark, hitting_lines(spark, source_dir), "hitting_season_lines", HITTING_LINE_COLUMNS)


def pitching_season_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current pitching lines, written as a season-partitioned table and read back."""
    return _published(spark, pitching_lines(spark, source_dir), "pitching_season_lines", PITCHING_LINE_COLUMNS)


def hitting_line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each hitting line since its first delivery, with its period of validity."""
    return line_versions(hitting_lines_from_raw(read_table(spark, source_dir, "batting_raw")))
