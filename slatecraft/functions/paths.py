"""Column expressions for saved-page paths and statistics site URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    expr,
    lit,
    nullif,
    regexp_extract,
)

# URL patterns for a statistics site. Group 1 captures the base URL (scheme and host).
_ROOT = r"\A([A-Za-z][A-Za-z0-9+.-]*://[^/]+)"
TEAM_INDEX_URL = _ROOT + r"/teams/\z"
ROSTER_URL = _ROOT + r"/teams/([^/]+)/(\d{4})\.shtml\z"
PLAYER_LOG_URL = _ROOT + r"/players/gl\.cgi\?id=([^&]+)&t=b&year=(\d{4})\z"
TEAM_LOG_URL = _ROOT + r"/teams/tgl\.cgi\?team=([^&]+)&t=b&year=(\d{4})\z"
PLAYER_LINK = r"\A/players/\w/(\w+)\.shtml"
# Like PLAYER_LINK, but also allows periods and apostrophes in the id.
WIDE_PLAYER_LINK = r"\A/players/\w/([\w.']+)\.shtml"


def extract_folder(path: str) -> Column:
    """Return the part of the path before the last slash."""
    return expr(
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )


def extract_site(folder: str) -> Column:
    """Extract the site from a `data/<site>/...` folder."""
    return expr(rf"nullif(regexp_extract({folder}, r'\Adata/([^/]+)/', 1), '')")


def extract_date(folder: str) -> Column:
    """Extract the date from `data/<site>/<MM-dd-yy>` or a subpath. Invalid dates become null."""
    date_text = rf"regexp_extract({folder}, r'\Adata/[^/]+/(\d\d-\d\d-\d\d)(/|\z)', 1)"
    return expr(
        f"try_cast(concat('20', right({date_text}, 2), '-', left({date_text}, 5)) AS date)"
    )


def extract_year_month(folder: str) -> Column:
    """Return the folder's date as a `yyyyMM` integer, or 0 if it has none.

    As a partition key, this confines newly saved pages to their month's partition.
    """
    return coalesce(date_format(extract_date(folder), "yyyyMM").cast("int"), lit(0))


def player_id_from_link(href: str, pattern: str = PLAYER_LINK) -> Column:
    """Extract the id from a player page link, returning null for any other link."""
    return nullif(regexp_extract(expr(href), pattern, 1), lit(""))


def team_from_link(href: str) -> Column:
    """Extract the team code from a link, e.g. `ABC` from `/teams/ABC/2016.shtml`."""
    return expr(f"get(split({href}, '/'), 2)")


def build_player_log_url(base_url: str, player_id: str, season: int) -> Column:
    """Build the URL of a player's batting log for one season."""
    return expr(
        f"concat({base_url}, '/players/gl.cgi?id=', {player_id}, '&t=b&year={season:d}')"
    )


def build_team_log_url(base_url: str, team: str, season: int) -> Column:
    """Build the URL of a team's batting log for one season."""
    return expr(
        f"concat({base_url}, '/teams/tgl.cgi?team=', {team}, '&t=b&year={season:d}')"
    )
