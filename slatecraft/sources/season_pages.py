"""Parse crawled statistics pages: team indexes, histories, rosters and game logs.

This module does no fetching. Links are resolved by joining against the table of fetched pages,
and pages are filtered by URL before they are parsed.
"""

from collections.abc import Sequence
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_extract

from slatecraft.functions import exprs, paths
from slatecraft.functions.cells import parse_away_flag, numbers
from slatecraft.operators.groups import latest_per_key, filter_by_keys
from slatecraft.sources.markup import scrape_html_column, get_text
from slatecraft.sources.tables import GAME_CELLS

# HTML ids of the tables on roster and player log pages.
_ROSTER_TABLE = "team_batting"
_PLAYER_LOG_TABLE = "batting_gamelogs"
# Player log columns kept as strings. `away` is a flag and all others are numeric.
_TEXT_CELLS = ("gtm", "date_text", "team", "opp", "rslt", "inngs", "pos")
# A team log's first 32 headers are its column names; the fourth is blank and marks away games.
_TEAM_LOG_HEADERS = 32
_AWAY_INDEX = 3
_TEAM_LOG_COLUMNS = {
    "date_text": "Date",
    "away": "Away",
    "opp": "Opp",
    "rslt": "Rslt",
    "starter_hand": "Thr",
    "opposing_starter": "Opp. Starter (GmeSc)",
}

_LINK = ".//a[@href]"


def _get_first_href(element: Element) -> str | None:
    link = element.find(_LINK)
    return None if link is None else link.get("href")


def _get_body_rows(element: Element) -> list[Element]:
    body = element.find(".//tbody")
    return [] if body is None else list(body.iter("tr"))


def _extract_body_cells(element: Element) -> list[list[str]]:
    return [
        [get_text(cell) for cell in row.iter("td")] for row in _get_body_rows(element)
    ]


def _extract_index_rows(page: Element) -> list[tuple]:
    return [
        (row.get("class", "").strip(), _get_first_href(row))
        for row in _get_body_rows(page)
    ]


def _extract_history_cells(page: Element) -> list[tuple]:
    return [(get_text(cell), _get_first_href(cell)) for cell in page.iter("td")]


def _extract_roster_links(page: Element) -> list[tuple]:
    table = page.find(f".//table[@id='{_ROSTER_TABLE}']")
    if table is None:
        return []
    parents = {child: parent for parent in table.iter() for child in parent}
    positions = {}
    for row in table.iter("tr"):
        cells = row.findall("td")
        for prev_cell, cell in zip([None, *cells], cells):
            positions.update(dict.fromkeys(cell.iter("a"), get_text(prev_cell)))
    return [
        (link.get("href"), get_text(link), get_text(parents[link]), positions.get(link))
        for link in table.iterfind(_LINK)
    ]


def _extract_player_log(page: Element) -> list[list[str]] | None:
    table = page.find(f".//table[@id='{_PLAYER_LOG_TABLE}']")
    return (
        None
        if table is None or table.find(".//tbody") is None
        else _extract_body_cells(table)
    )


def _extract_team_log(page: Element) -> tuple:
    return [get_text(header) for header in page.iter("th")], _extract_body_cells(page)


def get_latest_pages(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Return the latest successful fetch of each page, optionally restricted to `urls`."""
    fetched = pages.filter("html IS NOT NULL")
    filtered = fetched if urls is None else filter_by_keys(fetched, urls, "url")
    return latest_per_key(filtered, ["url"], "fetched_at")


def _get_season_pages(
    pages: DataFrame, pattern: str, entity_col: str, urls: DataFrame | None
) -> DataFrame:
    """Return the latest pages matching `pattern`, with root, entity and season from the URL."""
    return get_latest_pages(pages.filter(col("url").rlike(pattern)), urls).select(
        "url",
        regexp_extract("url", pattern, 1).alias("root"),
        regexp_extract("url", pattern, 2).alias(entity_col),
        regexp_extract("url", pattern, 3).try_cast("int").alias("season"),
        "html",
    )


def extract_team_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct history URLs from each site's team index, numbered in page order."""
    index_pages = get_latest_pages(pages.filter(col("url").rlike(paths.TEAM_INDEX_URL)))
    hrefs_expr = (
        "array_distinct(array_compact(filter(rows, row -> row.class = '').href))"
    )
    return (
        index_pages.select(
            regexp_extract("url", paths.TEAM_INDEX_URL, 1).alias("root"),
            scrape_html_column(
                _extract_index_rows, "array<struct<class: string, href: string>>"
            ).alias("rows"),
        )
        .selectExpr("root", f"posexplode({hrefs_expr}) AS (link_no, href)")
        .selectExpr("root", "concat(root, href) AS team_url", "link_no")
    )


def season_links(pages: DataFrame, teams: DataFrame, season: int) -> DataFrame:
    """Add the season's roster URL from each team's history page to `extract_team_links` rows."""
    cells = scrape_html_column(
        _extract_history_cells, "array<struct<text: string, href: string>>"
    )
    histories = (
        get_latest_pages(pages, teams.selectExpr("team_url AS url"))
        .select(col("url").alias("team_url"), cells.alias("cells"))
        .selectExpr(
            "team_url",
            f"get(filter(cells, c -> c.text = '{season:d}'), 0).href AS href",
        )
    )
    return teams.join(histories, "team_url", "left").select(
        *exprs("root", "team_url", "link_no", "concat(root, href) AS roster_url"),
        paths.team_from_link("href").alias("team"),
    )


def get_roster_pages(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Return the latest roster pages with `root`, `team` and `season`, optionally only `urls`."""
    return _get_season_pages(pages, paths.ROSTER_URL, "team", urls)


def roster_links(
    pages: DataFrame,
    urls: DataFrame | None = None,
    player_link_pattern: str = paths.PLAYER_LINK,
) -> DataFrame:
    """Extract non-pitcher links from roster pages; `player_id` is null if a link has no id."""
    schema = "array<struct<href: string, name: string, surrounding: string, position: string>>"
    return (
        get_roster_pages(pages, urls)
        .select(
            "root",
            "team",
            "season",
            scrape_html_column(_extract_roster_links, schema).alias("links"),
        )
        .selectExpr("root", "team", "season", "posexplode(links) AS (link_no, link)")
        .filter("NOT link.position <=> 'P'")
        .select(
            *exprs(
                "root",
                "team",
                "season",
                "link_no",
                "link.href",
                "link.name",
                "link.position",
            ),
            expr("contains(link.surrounding, '*') AS is_lefty"),
            paths.player_id_from_link("link.href", player_link_pattern).alias(
                "player_id"
            ),
        )
    )


def get_roster_batters(links: DataFrame) -> DataFrame:
    """Deduplicate links to one row per roster and player id.

    The name comes from the last link. A batter is left-handed if any link is marked `is_lefty`.
    """
    return (
        links.filter("player_id IS NOT NULL")
        .groupBy("root", "team", "season", "player_id")
        .agg(
            *exprs(
                "max_by(name, link_no) AS name", "if(max(is_lefty), 'L', 'R') AS hand"
            )
        )
    )


def find_dropped_links(links: DataFrame) -> DataFrame:
    """Return the roster links that `get_roster_batters` drops because `player_id` is null."""
    return links.filter("player_id IS NULL").select(
        "root", "team", "season", "link_no", "href", "name"
    )


def parse_player_log_pages(
    pages: DataFrame, urls: DataFrame | None = None
) -> DataFrame:
    """Parse each player log page's cell texts into `rows`, null if the log table is missing."""
    logs = _get_season_pages(pages, paths.PLAYER_LOG_URL, "player_id", urls)
    return logs.withColumn(
        "rows", scrape_html_column(_extract_player_log, "array<array<string>>")
    ).drop("html")


def _explode_log_rows(
    logs: DataFrame, passthrough_cols: Sequence[str], keep: str
) -> DataFrame:
    explode_expr = f"posexplode(filter(rows, cells -> {keep})) AS (index, cells)"
    return logs.selectExpr(*passthrough_cols, explode_expr).selectExpr(
        *passthrough_cols, "index + 1 AS row_no", "cells"
    )


def player_games(log_pages: DataFrame) -> DataFrame:
    """Return a typed row per game in `parse_player_log_pages`, including substitute appearances."""
    keys = ["root", "player_id", "season"]
    # Thirty separate conversions would generate a method too large for the JVM to compile.
    cell_exprs = [
        f"get({'cells' if name in (*_TEXT_CELLS, 'away') else 'numbers'}, {i}) AS {name}"
        for i, name in enumerate(GAME_CELLS)
    ]
    return (
        _explode_log_rows(log_pages, keys, "get(cells, 0) != ''")
        .withColumn("numbers", numbers("cells"))
        .selectExpr(*keys, "row_no", *cell_exprs)
        .withColumn("away", parse_away_flag("away"))
    )


def team_games(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Return one row per game in each team log, locating columns by that log's headers."""
    keys = ["root", "team", "season"]
    log = scrape_html_column(
        _extract_team_log, "struct<headers: array<string>, rows: array<array<string>>>"
    )
    names_expr = f"""transform(slice(log.headers, 1, {_TEAM_LOG_HEADERS}),
        (header, i) -> if(i = {_AWAY_INDEX}, 'Away', header))"""
    headers = ", ".join(f"'{header}'" for header in _TEAM_LOG_COLUMNS.values())
    indices_expr = (
        f"transform(array({headers}), header -> int(array_position(names, header)) - 1)"
    )
    logs = (
        _get_season_pages(pages, paths.TEAM_LOG_URL, "team", urls)
        .select(*keys, log.alias("log"))
        .selectExpr(*keys, "log.rows", f"{names_expr} AS names")
        .selectExpr(*keys, "rows", f"{indices_expr} AS places")
    )
    cell_exprs = [
        f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(_TEAM_LOG_COLUMNS)
    ]
    games = _explode_log_rows(logs, [*keys, "places"], "size(cells) > 0")
    return games.selectExpr(*keys, "row_no", *cell_exprs).withColumn(
        "away", parse_away_flag("away")
    )


def get_required_urls(links: DataFrame, batters: DataFrame, season: int) -> DataFrame:
    """Return each `url` and `kind` required by the `season_links` and `get_roster_batters` rows."""
    team_urls = links.select(
        col("team_url").alias("history"),
        col("roster_url").alias("roster"),
        paths.build_team_log_url("root", "team", season).alias("team_log"),
    ).unpivot([], None, "kind", "url")
    player_urls = batters.select(
        lit("player_log").alias("kind"),
        paths.build_player_log_url("root", "player_id", season).alias("url"),
    )
    return team_urls.unionByName(player_urls).filter("url IS NOT NULL").distinct()


def find_unfetched_urls(required_urls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the required URLs with no successful fetch, with their number of failed attempts."""
    fetch_stats = pages.groupBy("url").agg(
        *exprs(
            "count(DISTINCT fetched_at) AS n_tries",
            "max(html IS NOT NULL) AS delivered",
        )
    )
    return (
        required_urls.join(fetch_stats, "url", "left")
        .filter("delivered IS NOT TRUE")
        .selectExpr("url", "kind", "coalesce(n_tries, 0) AS n_failed")
    )
