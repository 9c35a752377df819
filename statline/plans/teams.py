"""Season lines linked to the team rosters: the player behind each line, the teams and the age.

Feeds know players by name only. A line is linked where the roster of its season has one player of
that name; a name that several players share stays ambiguous. Rosters are reduced to one row per
name and season first, so a common name never multiplies the lines it meets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import player_key, strip_outer
from ..functions.rates import era
from ..session import read_table
from .seasons import HITTING_LINE_KEY, hitting_lines, pitching_lines


def rostered_players(rosters: DataFrame) -> DataFrame:
    """One row per player_key and season: how many players bear the name, the least number, teams and birth year."""
    team = F.upper(strip_outer(F.col("team")))
    return (
        rosters.where("player_name is not null")
        .groupBy(player_key(F.col("player_name")).alias("player_key"), "season")
        .agg(
            F.min("player_no").alias("player_no"),
            (F.min("player_no") == F.max("player_no")).alias("single"),
            F.array_sort(F.collect_set(team)).alias("teams"),
            F.year(F.min("birth_date")).alias("birth_year"),
        )
    )


def link_to_roster(lines: DataFrame, rosters: DataFrame) -> DataFrame:
    """Add status, player_no, teams and age to season lines.

    status is 'linked', 'ambiguous' (several players) or 'missing'; the rest is NULL unless linked.
    """
    single = F.col("single")
    return lines.join(rostered_players(rosters), ["player_key", "season"], "left").select(
        *lines.columns,
        F.when(single, "linked").when(~single, "ambiguous").otherwise("missing").alias("status"),
        F.when(single, F.col("player_no")).alias("player_no"),
        F.when(single, F.col("teams")).alias("teams"),
        F.when(single, (F.col("season").cast("bigint") - F.col("birth_year")).try_cast("int")).alias("age"),
    )


def team_totals(hitting: DataFrame, pitching: DataFrame, rosters: DataFrame) -> DataFrame:
    """What each team's hitters produced and its pitchers allowed, by season.

    Lines without exactly one known team count under team NULL, so that all teams add up to the season.
    """

    def with_team(lines: DataFrame) -> DataFrame:
        return link_to_roster(lines, rosters).withColumn("team", F.when(F.size("teams") == 1, F.element_at("teams", 1)))

    bat, pitch = {"runs": "runs", "hits": "hits", "home_runs": "home_runs"}, {
        "wins": "wins", "losses": "losses", "outs": "outs", "runs_allowed": "runs", "earned_runs": "earned_runs"
    }
    none = lambda names: [F.lit(None).cast("int").alias(name) for name in names]
    hit_rows = with_team(hitting).select("season", "team", F.lit(1).alias("hitting_lines"), *bat, F.lit(0).alias("pitching_lines"), *none(pitch))
    pitch_rows = with_team(pitching).select(
        "season", "team", F.lit(0).alias("hitting_lines"), *none(bat), F.lit(1).alias("pitching_lines"), *[F.col(c).alias(name) for name, c in pitch.items()]
    )
    names = ["hitting_lines", *bat, "pitching_lines", *pitch]
    totals = hit_rows.unionByName(pitch_rows).groupBy("season", "team")
    summed = totals.agg(*[F.coalesce(F.sum(F.col(name).cast("bigint")), F.lit(0)).cast("bigint").alias(name) for name in names])
    return summed.withColumn("era", era(F.col("earned_runs"), F.col("outs")))


def hitting_lines_with_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hitting season line with the rostered player behind it, the teams and the age."""
    lines = hitting_lines(spark, source_dir).select(*HITTING_LINE_KEY)
    return link_to_roster(lines, read_table(spark, source_dir, "rosters"))


def team_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every team's season from both feeds and the rosters."""
    return team_totals(hitting_lines(spark, source_dir), pitching_lines(spark, source_dir), read_table(spark, source_dir, "rosters"))
