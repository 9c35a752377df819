"""The two baseball feeds: season hitting lines and season pitching lines.

Published column names, their types and their order are interface facts of the target
database; they are listed here in master-table order.
"""

from __future__ import annotations

from .spec import DatasetSpec, Field

# Hitting: raw header key, published name, type, and whether the column moves to the end.
HITTING = DatasetSpec(
    name="hitting",
    raw_file="baseball_hitting.csv",
    fields=(
        Field("player_name", "Player_name", "string", moved=True),
        Field("position", "Position", "string"),
        Field("games", "Games", "int"),
        Field("at_bat", "AB", "int", moved=True),
        Field("runs", "Runs", "int"),
        Field("hits", "Hits", "int"),
        Field("double_2b", "Double_baseman", "int", moved=True),  # doubles
        Field("third_baseman", "Third_baseman", "int", moved=True),  # triples
        Field("home_run", "Home_run", "int", moved=True),
        Field("run_batted_in", "RBI", "int", moved=True),
        Field("a_walk", "Walks", "int", moved=True),
        Field("strikeouts", "Strikeouts", "int"),
        Field("stolen_base", "Stolen_base", "int", moved=True),
        Field("caught_stealing", "Caught_stealing", "int", moved=True, sentinels=("--",)),
        Field("on_base_percentage", "OBP", "double", moved=True, rate=True),
        Field("slugging_percentage", "SP", "double", moved=True, rate=True),  # slugging
        Field("on_base_plus_slugging", "OPS", "double", moved=True, rate=True),
        Field("year", "Year", "string", required=False),
    ),
    # Rows whose player name is exactly one of these values are removed.
    exclusions={"player_name": ("? Mercado",)},
    # Columns left behind by earlier runs; dropped when present under exactly these names.
    stale_columns=(
        "Player_name", "AB", "Double", "Third_baseman", "Home_run",
        "RBI", "Walks", "Stolen_base", "SP", "OPS",
    ),
    cleaned_table="hitting_cleaned",
    parquet_table="hitting",
    master_table="master_hitting",
    query_table="query_hitting",
    query_columns=("id", "Player_name", "Position", "AB", "Hits", "Home_run", "RBI", "OBP", "OPS"),
)

PITCHING = DatasetSpec(
    name="pitching",
    raw_file="baseball_pitcher.csv",
    fields=(
        Field("player_name", "Player_name", "string", moved=True),
        Field("win", "Win", "int"),
        Field("loss", "Loss", "int"),
        Field("earned_run_average", "Earned_run_Average", "double", moved=True, rate=True),
        Field("games_played", "Games_played", "int", moved=True),
        Field("games_started", "Games_started", "int", moved=True),
        Field("complete_game", "Complete_Game", "int", moved=True),
        Field("shutout", "Shutout", "int"),
        Field("save", "Save", "int"),
        Field("save_opportunity", "Save_Opportunity", "int", moved=True, sentinels=("--",)),
        Field("innings_pitched", "Innings_Pitched", "double", moved=True, rate=True),
        Field("hit", "Hit", "int"),
        Field("run", "Run", "int"),
        Field("earned_run", "Earned_run", "int", moved=True),
        Field("home_run", "Home_run", "int", moved=True),
        Field("hit_batsmen", "Hit_Batsmen", "int", moved=True),
        Field("base_on_balls", "Base_on_balls", "int", moved=True),
        Field("strikeouts", "Strikeouts", "int"),
        Field("whip", "WHIP", "double", rate=True),
        Field("avg", "AVG", "double", rate=True),
        Field("year", "Year", "string", required=False),
    ),
    exclusions={},
    stale_columns=(
        "Earned_run_Average", "Games_played", "Games_started", "Complete_Game",
        "Save_Opportunity", "Innings_Pitched", "Earned_run", "Home_run",
        "Hit_Batsmen", "Base_on_balls",
    ),
    cleaned_table="pitching_cleaned",
    parquet_table="pitching",
    master_table="master_pitching",
    query_table="query_pitching",
    query_columns=(
        "id", "Player_name", "Games_played", "Win", "Loss",
        "Earned_run_Average", "Strikeouts", "WHIP", "AVG",
    ),
)

SPECS = {"hitting": HITTING, "pitching": PITCHING}

# Raw tables that carry each feed.
RAW_TABLES = {"hitting": "batting_raw", "pitching": "pitching_raw"}
