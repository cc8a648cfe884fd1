"""Build the season table from crawled pages: rostered batters' scored starts and team games."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from slatecraft.functions import exprs
from slatecraft.functions.games import BATTER_POINTS, is_start
from slatecraft.functions.paths import (
    PLAYER_LINK,
    WIDE_PLAYER_LINK,
    build_player_log_url,
)
from slatecraft.operators.groups import join_lookup
from slatecraft.operators.seasons.starts import TEAM_DAY_KEYS, with_scores
from slatecraft.session import checkpoint, write_and_reread
from slatecraft.sources import season_pages
from slatecraft.sources.stored import ParquetTable

# By default, combine this season's rosters with last season's games.
ROSTER_SEASON = 2016
LOG_SEASON = 2015

KEY_COLUMNS = ("root", "roster_team", "player_id", "row_no", "team_row_no")


def resolve_team_season_links(
    pages: DataFrame, roster_season: int = ROSTER_SEASON
) -> DataFrame:
    """Resolve each team's roster URL for a season by following links from its site's team index."""
    return season_pages.season_links(
        pages, write_and_reread(season_pages.extract_team_links(pages)), roster_season
    )


def find_unfetched_pages(
    pages: DataFrame,
    roster_season: int = ROSTER_SEASON,
    season: int = LOG_SEASON,
    link_pattern: str = PLAYER_LINK,
) -> DataFrame:
    """Return the URLs required by the season table that are missing from the crawl."""
    links = write_and_reread(resolve_team_season_links(pages, roster_season))
    batters = season_pages.roster_links(
        pages, links.selectExpr("roster_url AS url"), link_pattern
    )
    return season_pages.find_unfetched_urls(
        season_pages.get_required_urls(links, batters, season), pages
    )


def _get_report_table(report: DataFrame, path: str) -> ParquetTable:
    """Return a season-partitioned report table holding the latest findings for each page."""
    return ParquetTable(report.sparkSession, path, report.schema, ["season"])


def load_rosters(
    pages: DataFrame,
    output_dir: str,
    urls: DataFrame | None = None,
    link_pattern: str = PLAYER_LINK,
) -> DataFrame:
    """Load batters from all or the given roster pages; report bad links to `links_without_id`."""
    links = write_and_reread(season_pages.roster_links(pages, urls, link_pattern))
    processed_keys = season_pages.get_roster_pages(pages, urls).select(
        "root", "team", "season"
    )
    dropped_links = season_pages.find_dropped_links(links)
    _get_report_table(dropped_links, f"{output_dir}/links_without_id").replace_keys(
        dropped_links, processed_keys
    )
    return season_pages.get_roster_batters(links)


def load_player_games(pages: DataFrame, output_dir: str) -> DataFrame:
    """Load games from all player log pages; report pages with no log to `pages_without_log`."""
    logs = checkpoint(season_pages.parse_player_log_pages(pages))
    empty_pages = logs.filter("rows IS NULL").drop("rows")
    _get_report_table(empty_pages, f"{output_dir}/pages_without_log").replace_keys(
        empty_pages, logs.select("url", "season")
    )
    return season_pages.player_games(logs)


def find_players_without_log(batters: DataFrame, logs: DataFrame) -> DataFrame:
    """Return batters whose log `url` was not fetched (`no_page`) or has no log (`no_table`)."""
    return (
        batters.join(
            logs.selectExpr("url", "rows IS NOT NULL AS has_table"), "url", "left"
        )
        .filter("has_table IS NOT TRUE")
        .selectExpr(
            *batters.columns, "if(has_table IS NULL, 'no_page', 'no_table') AS reason"
        )
    )


def build_season_rows(
    batters: DataFrame,
    games: DataFrame,
    team_games: DataFrame,
    scoring_weights: Mapping[str, float] = BATTER_POINTS,
) -> DataFrame:
    """Score the batters' starts and join them to the roster and team log columns."""
    starts = with_scores(games.filter(is_start("inngs")), scoring_weights)
    starters = team_games.selectExpr(
        "root",
        *TEAM_DAY_KEYS,
        "row_no AS team_row_no",
        "starter_hand",
        "opposing_starter",
    )
    leading_cols = [
        "root",
        "roster_team",
        "player_id",
        "name",
        "hand",
        "season",
        "row_no",
        "team_row_no",
    ]
    game_cols = [column for column in starts.columns if column not in leading_cols]
    return (
        starts.join(batters, ["root", "player_id"])
        .join(starters, ["root", *TEAM_DAY_KEYS])
        .selectExpr(*leading_cols, *game_cols, "starter_hand", "opposing_starter")
    )


class _SeasonInputs(NamedTuple):
    """Season table inputs: rostered batters with their log `url`, parsed logs and team games."""

    batters: DataFrame
    logs: DataFrame
    team_games: DataFrame


def _load_season(
    pages: DataFrame,
    output_dir: str,
    roster_season: int,
    season: int,
    link_pattern: str,
) -> _SeasonInputs:
    roster_urls = resolve_team_season_links(pages, roster_season).selectExpr(
        "roster_url AS url"
    )
    batters = load_rosters(
        pages, output_dir, write_and_reread(roster_urls), link_pattern
    ).select(
        *exprs("root", "team AS roster_team", "player_id", "name", "hand"),
        build_player_log_url("root", "player_id", season).alias("url"),
    )
    log_pages = pages.filter(col("url").endswith(f"={season:d}"))
    logs = checkpoint(season_pages.parse_player_log_pages(log_pages, batters))
    missing = find_players_without_log(batters, logs).withColumn("season", lit(season))
    _get_report_table(missing, f"{output_dir}/players_without_log").replace_partitions(
        missing, scope=[season]
    )
    return _SeasonInputs(batters, logs, season_pages.team_games(log_pages))


def _store_season(
    inputs: _SeasonInputs, output_dir: str, season: int, scoring_weights: Mapping
) -> DataFrame:
    games = season_pages.player_games(inputs.logs)
    season_df = build_season_rows(
        inputs.batters, games, inputs.team_games, scoring_weights
    )
    table = ParquetTable(
        season_df.sparkSession,
        f"{output_dir}/season_table",
        season_df.schema,
        ["season"],
    )
    table.replace_partitions(season_df, scope=[season], rebalance=False)
    return table.read([season])


def build_season_table(
    pages: DataFrame,
    output_dir: str,
    roster_season: int = ROSTER_SEASON,
    season: int = LOG_SEASON,
    scoring_weights: Mapping[str, float] = BATTER_POINTS,
    link_pattern: str = PLAYER_LINK,
) -> DataFrame:
    """Overwrite only the given season's partition of `season_table` and read it back.

    The player ID is capture group 1 of `link_pattern` applied to the roster link. Excluded records
    are reported to `links_without_id` and `players_without_log`.
    """
    inputs = _load_season(pages, output_dir, roster_season, season, link_pattern)
    return _store_season(inputs, output_dir, season, scoring_weights)


def audit_season_table(
    pages: DataFrame,
    output_dir: str,
    roster_season: int = ROSTER_SEASON,
    season: int = LOG_SEASON,
    scoring_weights: Mapping[str, float] = BATTER_POINTS,
    link_pattern: str = WIDE_PLAYER_LINK,
) -> DataFrame:
    """Build the season table and reconcile source and output row counts for each rostered batter.

    A batter is `recovered` if the standard `PLAYER_LINK` pattern would have missed their ID.
    `status` names the first step at which games were dropped or duplicated, or is `complete`.
    """
    inputs = _load_season(pages, output_dir, roster_season, season, link_pattern)
    inputs = inputs._replace(team_games=write_and_reread(inputs.team_games))
    batter_keys = list(KEY_COLUMNS[:3])
    player_keys = ["root", "player_id"]
    day_keys = ["root", *TEAM_DAY_KEYS]
    output_totals = (
        _store_season(inputs, output_dir, season, scoring_weights)
        .groupBy(*batter_keys)
        .agg(*exprs("count(*) AS n_rows", "sum(fantasy_score) AS points"))
    )
    team_game_days = (
        inputs.team_games.selectExpr(*day_keys, "true AS is_listed").dropna().distinct()
    )
    started = is_start("inngs")
    game_counts = (
        join_lookup(
            season_pages.player_games(inputs.logs), team_game_days, day_keys, "left"
        )
        .groupBy(*player_keys)
        .agg(
            count("*").alias("n_games"),
            count_if(started).alias("n_starts"),
            count_if(started & isnull("is_listed")).alias("n_unmatched"),
        )
    )
    count_cols = ["n_games", "n_starts", "n_unmatched", "n_rows"]
    status_expr = """CASE WHEN is_fetched IS NULL THEN 'unfetched' WHEN n_games = 0 THEN 'no_games'
        WHEN n_starts = 0 THEN 'no_starts' WHEN n_unmatched > 0 THEN 'unmatched'
        WHEN n_rows > n_starts THEN 'multiplied' ELSE 'complete' END AS status"""
    is_recovered = col("player_id").rlike("[.']").alias("recovered")
    return (
        inputs.batters.join(
            inputs.logs.selectExpr("url", "true AS is_fetched"), "url", "left"
        )
        .join(game_counts, player_keys, "left")
        .join(output_totals, batter_keys, "left")
        .fillna(0, count_cols)
        .select(
            *batter_keys, "name", is_recovered, *count_cols, "points", expr(status_expr)
        )
    )


def preview_season_table(season_table: DataFrame, n_rows: int = 50) -> DataFrame:
    """Return the first `n_rows` rows in key order."""
    return season_table.orderBy(*KEY_COLUMNS).limit(n_rows)
