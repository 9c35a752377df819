"""Player-level views across both feeds: two-way seasons, season spans and name spellings.

Both feeds are first reduced to one row per (player_key, season) or per (player_key,
spelling) with map-side combined aggregations; joins then run between these reduced tables,
so a common name holding a tenth of all lines is one row per season by the time it meets a
join or a per-key aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..baseball import RAW_TABLES
from ..functions.names import player_key
from ..operators.similar_text import pairs_within_two_edits
from ..session import ensure_checkpoint_dir, read_table
from .seasons import hitting_lines, pitching_lines

c = F.col


def two_way(batting_lines: DataFrame, pitching_lines_df: DataFrame) -> DataFrame:
    """Player-seasons present in both feeds, with both sides summarised."""
    bat = batting_lines.groupBy("player_key", "season").agg(
        F.count(F.lit(1)).alias("batting_lines"),
        F.coalesce(F.sum("ab"), F.lit(0)).cast("bigint").alias("ab"),
        F.max((c("position") != F.lit("P")).cast("int")).alias("fielder"),
    )
    pit = pitching_lines_df.groupBy("player_key", "season").agg(
        F.count(F.lit(1)).alias("pitching_lines"),
        F.coalesce(F.sum("outs"), F.lit(0)).cast("bigint").alias("pitching_outs"),
    )
    return bat.join(pit, ["player_key", "season"]).select(
        "player_key", "season", "batting_lines", "ab", "pitching_lines", "pitching_outs",
        (c("fielder") == 1).alias("as_fielder"),
    )


def season_span(batting_lines: DataFrame, pitching_lines_df: DataFrame) -> DataFrame:
    """First and last season, seasons played, per-feed seasons and gaps, per player_key."""
    seasons = batting_lines.select("player_key", "season", F.lit(1).alias("bat"), F.lit(0).alias("pit")).unionByName(
        pitching_lines_df.select("player_key", "season", F.lit(0).alias("bat"), F.lit(1).alias("pit"))
    )
    per_season = seasons.groupBy("player_key", "season").agg(F.max("bat").alias("bat"), F.max("pit").alias("pit"))
    agg = per_season.groupBy("player_key").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count(F.lit(1)).cast("int").alias("seasons"),
        F.sum("bat").cast("int").alias("batting_seasons"),
        F.sum("pit").cast("int").alias("pitching_seasons"),
    )
    return agg.select(
        "player_key", "first_season", "last_season", "seasons", "batting_seasons", "pitching_seasons",
        (c("last_season").cast("bigint") - c("first_season") + 1 - c("seasons")).try_cast("int").alias("gap_seasons"),
        ((c("batting_seasons") > 0) & (c("pitching_seasons") > 0)).alias("both_feeds"),
    )


def raw_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-NULL raw player name of both feeds, repeats included."""
    frames = [
        read_table(spark, source_dir, table).select(c("player_name").alias("spelling"))
        for table in RAW_TABLES.values()
    ]
    return frames[0].unionByName(frames[1]).where(c("spelling").isNotNull())


def spelling_variants(names: DataFrame) -> DataFrame:
    """Player keys delivered under two or more exact spellings."""
    per_spelling = names.groupBy("spelling").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "player_key", player_key(c("spelling"))
    )
    agg = per_spelling.groupBy("player_key").agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min(F.struct((-c("n")).alias("neg_rows"), c("spelling"))).alias("top"),
        F.sort_array(F.collect_list("spelling")).alias("spellings"),
    )
    return agg.where(c("variants") >= 2).select(
        "player_key", "variants", "rows", c("top.spelling").alias("display_name"), "spellings"
    )


def feed_spellings(hitting: DataFrame, pitching: DataFrame) -> DataFrame:
    """Spellings of every player key that has two or more, with rows and first arrival per feed.

    Both frames are raw feeds. Rows are reduced to one per exact spelling before the key is folded.
    """
    names = hitting.select("player_name", "ingested_at", F.lit(True).alias("hits")).unionByName(
        pitching.select("player_name", "ingested_at", F.lit(False).alias("hits"))
    )
    per_spelling = names.where(c("player_name").isNotNull()).groupBy(c("player_name").alias("spelling")).agg(
        F.count_if(c("hits")).alias("hitting_rows"),
        F.count_if(~c("hits")).alias("pitching_rows"),
        F.min(F.when(c("hits"), c("ingested_at"))).alias("hitting_first_at"),
        F.min(F.when(~c("hits"), c("ingested_at"))).alias("pitching_first_at"),
    )
    keyed = per_spelling.select(player_key(c("spelling")).alias("player_key"), "*")
    variants = F.count(F.lit(1)).over(Window.partitionBy("player_key"))
    introduced_by = (
        F.when(c("hitting_first_at") == c("pitching_first_at"), "both")
        .when(c("pitching_first_at").isNull() | (c("hitting_first_at") < c("pitching_first_at")), "hitting")
        .otherwise("pitching")
    )
    return (
        keyed.withColumn("variants", variants)
        .where(c("variants") >= 2)
        .drop("variants")
        .withColumn("introduced_by", introduced_by)
    )


def split_careers(batting: DataFrame, pitching: DataFrame, max_gap: int = 5) -> DataFrame:
    """Season lines of both feeds with the career they belong to, numbered from 1 for each name.

    Pitchers and fielders of one name are different players. So are fielders at different positions
    if the name ever has two of them in one season. A player who is missing for more than
    ``max_gap`` seasons does not return: later lines are a new player's.
    """
    lines = batting.select("player_key", "season", F.lit("hitting").alias("feed"), "position", "games").unionByName(
        pitching.select("player_key", "season", F.lit("pitching").alias("feed"), F.lit("P").alias("position"), "games")
    ).withColumn("place", F.coalesce("position", F.lit("")))
    # All rules need only the places a name played at in each season, however many lines it has.
    places = lines.select("player_key", "season", "place").distinct()
    name, season = Window.partitionBy("player_key"), Window.partitionBy("player_key", "season")
    player = Window.partitionBy("player_key", "role")
    returns_late = c("season").cast("bigint") - F.lag("season").over(player.orderBy("season")) > max_gap
    careers = (
        places.withColumn("fielders", F.count_if(c("place") != "P").over(season))
        .withColumn("shared", F.max("fielders").over(name) > 1)
        .withColumn("role", F.when((c("place") == "P") | c("shared"), c("place")).otherwise("fielder"))
        .withColumn("late", F.coalesce(returns_late, F.lit(False)).cast("int"))
        .withColumn("stint", F.sum("late").over(player.orderBy("season")))
        .withColumn("first_season", F.min("season").over(Window.partitionBy("player_key", "role", "stint")))
        .withColumn("last_season", F.max("season").over(Window.partitionBy("player_key", "role", "stint")))
        .withColumn("career", F.dense_rank().over(name.orderBy("first_season", "role")))
    )
    return lines.join(careers, ["player_key", "season", "place"]).select(
        "player_key", "career", "first_season", "last_season", "season", "feed", "position", "games"
    )


def frequent_keys(names: DataFrame, share: float = 0.01) -> DataFrame:
    """Player keys holding more than ``share`` of all named raw rows, with their row counts.

    Rows are first reduced per exact spelling (map-side combined), so the key folding runs
    once per distinct spelling; the total is one scalar.
    """
    per_spelling = names.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_spelling.groupBy(player_key(c("spelling")).alias("player_key")).agg(
        F.sum("n").cast("bigint").alias("rows_estimate")
    )
    total = per_spelling.agg(F.sum("n")).collect()[0][0] or 0
    return per_key.where(c("rows_estimate") > F.lit(share * total))


# Jobs over a source folder ------------------------------------------------------------------


def two_way_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player-seasons present in both feeds, with both sides summarised."""
    return two_way(hitting_lines(spark, source_dir), pitching_lines(spark, source_dir))


def player_season_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player key's first and last season, seasons per feed and gaps."""
    return season_span(hitting_lines(spark, source_dir), pitching_lines(spark, source_dir))


def shared_name_careers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season lines told apart by the players who share a name."""
    return split_careers(hitting_lines(spark, source_dir), pitching_lines(spark, source_dir))


def name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player keys delivered under two or more exact spellings."""
    return spelling_variants(raw_names(spark, source_dir))


def pitching_name_spellings_by_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which feed delivered which spelling of a player's name, and which one introduced it."""
    hitting, pitching = (read_table(spark, source_dir, RAW_TABLES[feed]) for feed in ("hitting", "pitching"))
    return feed_spellings(hitting, pitching)


def approx_frequent_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player keys holding more than one percent of all named raw rows."""
    return frequent_keys(raw_names(spark, source_dir))


def misspellings(counts: DataFrame, times: int = 10) -> DataFrame:
    """Names within two edits of one that has at least ``times`` as many rows, with the likeliest.

    ``counts`` has player_key and rows. The suggestion is the nearest name, then the one with most
    rows, then the first in byte order.
    """
    pairs = pairs_within_two_edits(
        counts.select(c("player_key").alias("left"), "rows"),
        counts.where(c("rows") >= times).select(c("player_key").alias("right"), c("rows").alias("suggestion_rows")),
        where=c("suggestion_rows") >= times * c("rows"),
    )
    # The least of repeated pairs is the same, so they need not be made distinct first.
    return (
        pairs.groupBy(c("left").alias("player_key"), "rows")
        .agg(F.min(F.struct("distance", (-c("suggestion_rows")).alias("fewer"), "right")).alias("best"))
        .select("player_key", "rows", c("best.right").alias("suggestion"), (-c("best.fewer")).alias("suggestion_rows"), "best.distance")
    )


def misspelt_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player names of both feeds that are probably misspellings of a much more frequent one."""
    ensure_checkpoint_dir(spark)
    names = raw_names(spark, source_dir).groupBy("spelling").count()
    counts = names.groupBy(player_key(c("spelling")).alias("player_key")).agg(F.sum("count").alias("rows"))
    return misspellings(counts.checkpoint(eager=True))
