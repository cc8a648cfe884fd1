"""Consistency checks between player logs and team logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from slatecraft.functions import exprs
from slatecraft.functions.cells import parse_number
from slatecraft.functions.games import is_start
from slatecraft.operators.groups import join_lookup
from slatecraft.operators.seasons.starts import (
    GAME_KEYS,
    TEAM_DAY_KEYS,
    get_latest_games,
    get_latest_team_games,
)

_RECONCILED_COLUMNS = ("r", "h", "hr")


def find_unmatched_starts(game_logs: DataFrame, team_logs: DataFrame) -> DataFrame:
    """Return the starts that do not match exactly one team log row, with the reason."""
    team_day_counts = (
        get_latest_team_games(team_logs)
        .filter("date_text IS NOT NULL")
        .groupBy(*TEAM_DAY_KEYS)
        .count()
    )
    team_seasons = team_logs.selectExpr("team", "season", "true AS has_log").distinct()
    starts = get_latest_games(game_logs).filter(is_start("inngs"))
    unmatched = join_lookup(starts, team_day_counts, TEAM_DAY_KEYS, "left").filter(
        "NOT count <=> 1"
    )
    return join_lookup(unmatched, team_seasons, ["team", "season"], "left").selectExpr(
        *GAME_KEYS,
        "team",
        "date_text",
        "coalesce(count, 0) AS n_matches",
        """CASE
            WHEN count > 1 THEN 'repeated_date'
            WHEN (team != '' AND date_text != '') IS NOT TRUE THEN 'no_key'
            WHEN has_log IS NULL THEN 'no_team_log'
            ELSE 'no_date'
        END AS reason""",
    )


def reconcile_team_totals(game_logs: DataFrame, team_logs: DataFrame) -> DataFrame:
    """Return the team days where batters' runs, hits or home runs do not sum to the team totals."""

    def select_stats(logs: DataFrame, source: str) -> DataFrame:
        stats = [parse_number(column).alias(column) for column in _RECONCILED_COLUMNS]
        return logs.filter("team != '' AND date_text != ''").select(
            *TEAM_DAY_KEYS, lit(source).alias("side"), *stats
        )

    sources = ("player", "team")
    mismatch_condition = " OR ".join(
        f"round(player_{column} - team_{column}, 9) != 0"
        for column in _RECONCILED_COLUMNS
    )
    return (
        select_stats(get_latest_games(game_logs), "player")
        .unionByName(select_stats(get_latest_team_games(team_logs), "team"))
        .groupBy(*TEAM_DAY_KEYS)
        .agg(
            *exprs(
                *(
                    f"count_if(side = '{source}') AS n_{source}_rows"
                    for source in sources
                ),
                *(
                    f"coalesce(sum(if(side = '{source}', {column}, 0)), 0) AS {source}_{column}"
                    for source in sources
                    for column in _RECONCILED_COLUMNS
                ),
            )
        )
        .selectExpr(
            *TEAM_DAY_KEYS,
            f"""CASE WHEN n_team_rows = 0 THEN 'no_team_row'
                WHEN n_player_rows = 0 THEN 'no_player_rows'
                WHEN {mismatch_condition} THEN 'differs' END AS status""",
            f"* EXCEPT ({', '.join(TEAM_DAY_KEYS)})",
        )
        .filter("status IS NOT NULL")
    )
