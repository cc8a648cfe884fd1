"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

# The 38 columns of a player log row, in page order.
GAME_CELLS = tuple(
    """rk gcar gtm date_text team away opp rslt inngs pa ab r h doubles triples hr rbi bb ibb so
    hbp sh sf roe gdp sb cs ba obp slg ops bop ali wpa re24 dfs_dk dfs_fd pos""".split()
)

SCHEMAS = {
    "slate_pages": "path string, saved_at timestamp, html string",
    "listing_pages": "path string, saved_at timestamp, html string",
    "season_pages": "url string, fetched_at timestamp, html string",
    "lineup_requests": """request_id bigint, folder string, ab_min int, iters int,
        allow_teams array<string>, deny_teams array<string>""",
    "lineup_slots": "template_id string, slot string, position string",
    "slates": "slate_id bigint, site string, slate_date date, template_id string, tag string",
    "pool_players": """slate_id bigint, player_no int, name string, position string, team string,
        opposing_team string, salary decimal(18,2), proj_points double, woba double""",
    "search_runs": """run_id bigint, slate_id bigint, template_id string, metric string,
        alpha double, beta double, evaporation_rate double, iters int, cap decimal(18,2), q double,
        requested_at timestamp""",
    "ant_lineups": """run_id bigint, slate_id bigint, iter int, ant int, finished_at timestamp,
        picks array<struct<slot: string, player_no: int>>""",
    "rosters": "player_id string, team string, season int, name string, is_lefty boolean",
    "game_logs": "player_id string, season int, row_no int, fetched_at timestamp, "
    + ", ".join(f"{cell} string" for cell in GAME_CELLS),
    "team_logs": """team string, season int, row_no int, fetched_at timestamp, date_text string,
        away string, opp string, rslt string, r string, h string, hr string, starter_hand string,
        opposing_starter string""",
    "pitcher_logs": """player_id string, season int, row_no int, fetched_at timestamp, name string,
        date_text string, team string, away string, opp string, inngs string, decision string,
        ip string, h string, r string, er string, bb string, so string, hr string, hbp string""",
    "pool_matchups": """slate_id bigint, player_no int, hand string, batting_order int,
        opposing_pitcher string, opposing_pitcher_hand string""",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]
