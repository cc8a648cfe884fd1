"""Transform raw log rows into scored starts with the opposing starting pitcher."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatecraft.functions.cells import parse_away_flag, parse_number, trim_whitespace
from slatecraft.functions.games import (
    BATTER_POINTS,
    PITCHER_POINTS,
    fantasy_score,
    game_date,
    is_start,
    innings_to_outs,
    count_singles,
    parse_starter_name,
)
from slatecraft.operators.groups import join_lookup, latest_per_key

GAME_KEYS = ["player_id", "season", "row_no"]
TEAM_GAME_KEYS = ["team", "season", "row_no"]
# Join keys between player logs and team logs. `team` comes from the game, so it can differ from
# the roster team for a traded player.
TEAM_DAY_KEYS = ["team", "season", "date_text"]

COUNT_COLUMNS = (
    "pa",
    "ab",
    "r",
    "h",
    "doubles",
    "triples",
    "hr",
    "rbi",
    "bb",
    "so",
    "hbp",
    "sf",
    "sb",
    "bop",
)


def get_latest_games(game_logs: DataFrame) -> DataFrame:
    """Deduplicate player log rows, keeping the latest fetch of each."""
    return latest_per_key(game_logs, GAME_KEYS, "fetched_at")


def get_latest_team_games(team_logs: DataFrame) -> DataFrame:
    """Deduplicate team log rows, keeping the latest fetch of each."""
    return latest_per_key(team_logs, TEAM_GAME_KEYS, "fetched_at")


def with_scores(
    games: DataFrame, points: Mapping[str, float] = BATTER_POINTS
) -> DataFrame:
    """Add `singles` and `fantasy_score` to parsed games."""
    return games.withColumn("singles", count_singles()).withColumn(
        "fantasy_score", fantasy_score(points)
    )


def score_games(
    raw_games: DataFrame, points: Mapping[str, float] = BATTER_POINTS
) -> DataFrame:
    """Parse and score raw log rows. Stateless, so it also works on streaming DataFrames."""
    parsed_columns = {
        name: parse_number(name)
        for name in (*COUNT_COLUMNS, *points)
        if name != "singles"
    }
    parsed_columns |= {
        "away": parse_away_flag("away"),
        "game_date": game_date("date_text", "season"),
    }
    return with_scores(raw_games.withColumns(parsed_columns), points)


def score_batter_starts(
    game_logs: DataFrame, points: Mapping[str, float] = BATTER_POINTS
) -> DataFrame:
    """Parse and score the games that batters started, using the latest fetch of each."""
    return score_games(
        get_latest_games(game_logs).filter(is_start("inngs")), points
    ).selectExpr(
        *GAME_KEYS,
        "team",
        "opp",
        "date_text",
        "game_date",
        "away",
        *COUNT_COLUMNS,
        "singles",
        "fantasy_score",
    )


def score_pitcher_starts(
    pitcher_logs: DataFrame, points: Mapping[str, float] = PITCHER_POINTS
) -> DataFrame:
    """Parse and score the games that pitchers started, using the latest fetch of each."""
    starts = get_latest_games(pitcher_logs).filter(is_start("inngs"))
    return starts.select(
        *GAME_KEYS,
        "name",
        "team",
        "opp",
        game_date("date_text", "season").alias("game_date"),
        innings_to_outs("ip").alias("outs"),
        trim_whitespace("decision").eqNullSafe("W").cast("int").alias("win"),
        *(
            parse_number(column).alias(column)
            for column in ("h", "er", "bb", "so", "hbp")
        ),
    ).withColumn("fantasy_score", F.round(fantasy_score(points), 6))


def with_hand(games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Add `hand`: `L` if any roster marks the player as left-handed, else `R`."""
    lefties = rosters.filter("is_lefty").select("player_id", "is_lefty").distinct()
    return join_lookup(games, lefties, ["player_id"], "left").selectExpr(
        "* EXCEPT (is_lefty)", "if(is_lefty, 'L', 'R') AS hand"
    )


def get_opposing_starters(team_logs: DataFrame) -> DataFrame:
    """Return the opposing starting pitcher for each team game."""
    return (
        get_latest_team_games(team_logs)
        .selectExpr(
            *TEAM_DAY_KEYS, "row_no AS team_row_no", "starter_hand", "opposing_starter"
        )
        .withColumn("starter_name", parse_starter_name("opposing_starter"))
    )


def build_matchups(
    game_logs: DataFrame, team_logs: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Enrich `score_batter_starts` with the batter's handedness and the opposing starter.

    The inner join drops starts without a team log row and duplicates those whose date appears
    twice in the team log; `checks.find_unmatched_starts` reports both cases.
    """
    return with_hand(
        score_batter_starts(game_logs).join(
            get_opposing_starters(team_logs), TEAM_DAY_KEYS
        ),
        rosters,
    )
