"""Build player pools from a slate's starting batters and its pitchers; filter them per request."""

from pyspark.sql import DataFrame

from slatecraft.sources.projections import get_fields_by_name, build_typed_rows

POOL_COLUMNS = (
    "name",
    "position",
    "team",
    "opposing_team",
    "salary",
    "proj_points",
    "woba",
)
# Page columns used to build and filter pools.
POOL_INPUT_COLUMNS = (*POOL_COLUMNS, "batting_order", "ab")
# Columns on which a request filters a pool's players.
REQUEST_FILTER_COLUMNS = ("team", "batting_order", "ab")

DEFAULT_AB_MIN = 50


def build_player_pools(parsed_pages: DataFrame) -> DataFrame:
    """Build a pool for each folder with both pages: batters in the batting order, then pitchers.

    `player_no` numbers the players in page order. Each window partition is bounded by the size of
    the folder's two pages.
    """
    return (
        build_typed_rows(parsed_pages, get_fields_by_name(POOL_INPUT_COLUMNS))
        .selectExpr(
            "*",
            "min(kind) OVER (PARTITION BY folder) < max(kind) OVER (PARTITION BY folder) AS paired",
        )
        .filter("paired AND (kind = 'pitching' OR batting_order > 0)")
        .selectExpr(
            "folder",
            "row_number() OVER (PARTITION BY folder ORDER BY kind, row_no) - 1 AS player_no",
            *POOL_INPUT_COLUMNS,
        )
    )


def is_not_denied(player: str) -> str:
    """Return a SQL predicate that the team of `player` is not in `deny_teams`; never null."""
    return f"array_contains(deny_teams, {player}.team) IS NOT TRUE"


def is_qualified(player: str) -> str:
    """Return a SQL predicate that `player` is in the batting order and passes a request's filters.

    Requests filter on at-bats and team. A null or empty `allow_teams` allows every team.
    """
    return f"""{player}.batting_order > 0 AND {player}.ab >= coalesce(ab_min, {DEFAULT_AB_MIN})
        AND (coalesce(array_size(allow_teams), 0) = 0 OR array_contains(allow_teams, {player}.team))
        AND {is_not_denied(player)}"""


def get_qualified_batters(requests: DataFrame, batters: DataFrame) -> DataFrame:
    """Join each request to the batters in its folder that satisfy `is_qualified`."""
    return requests.join(batters.alias("batter"), "folder").filter(
        is_qualified("batter")
    )
