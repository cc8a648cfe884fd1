"""Player salary analysis across sites, over time and against projections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, regexp_extract

from slatecraft.functions import exprs
from slatecraft.functions.cells import is_finite, trim_whitespace
from slatecraft.functions.fragments import MONEY
from slatecraft.functions.names import folded_name
from slatecraft.functions.positions import parse_positions, role_from_position
from slatecraft.operators.groups import join_lookup, top_k_per_group, window_spec_sql
from slatecraft.operators.search.colonies import get_template_positions
from slatecraft.operators.search.skyline import filter_undominated
from slatecraft.session import write_and_reread


def _get_priced_players(slates: DataFrame, pool: DataFrame) -> DataFrame:
    return pool.filter(expr("salary IS NOT NULL") & is_finite("proj_points")).join(
        slates, "slate_id"
    )


def _get_priced_players_by_position(
    slates: DataFrame, pool: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return one row per priced player and eligible position in the slate's template."""
    player_positions = _get_priced_players(slates, pool).withColumn(
        "position", explode(parse_positions("position"))
    )
    return player_positions.join(
        get_template_positions(slots), ["template_id", "position"]
    )


def get_value_leaders(
    slates: DataFrame, pool: DataFrame, slots: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` players per slate and position by projected points per 1000 of salary."""
    players = _get_priced_players_by_position(
        slates, pool.filter("salary > 0"), slots
    ).selectExpr("*", "1000 * proj_points / salary AS points_per_1k")
    order = "round(points_per_1k, 9) DESC, salary, player_no"
    return top_k_per_group(players, ["slate_id", "position"], order, k).select(
        "slate_id",
        "position",
        "place",
        "player_no",
        "name",
        "salary",
        "proj_points",
        "points_per_1k",
    )


def get_undominated_players(
    slates: DataFrame, pool: DataFrame, slots: DataFrame
) -> DataFrame:
    """Keep players dominated on salary and points by fewer others than their position has slots."""
    keys = ["slate_id", "position"]
    players = _get_priced_players_by_position(slates, pool, slots).selectExpr(
        *keys, "player_no", "salary", "proj_points AS metric_value", "n_slots AS needed"
    )
    max_slots = get_template_positions(slots).agg(F.max("n_slots")).first()[0] or 1
    return filter_undominated(players, keys, max_slots).selectExpr(
        *keys, "player_no", "salary", "metric_value AS proj_points", "n_better"
    )


def compute_salary_changes(slates: DataFrame, pool: DataFrame) -> DataFrame:
    """Compute each player's maximum salary per site and date, and the change from their prior date.

    Window partitions hold one row per date, which bounds their size.
    """
    player_keys = ["site", "team", "name"]
    date_window = window_spec_sql(player_keys, "slate_date")
    return (
        join_lookup(pool, slates, ["slate_id"])
        .withColumn("name", trim_whitespace("name"))
        .filter("team IS NOT NULL AND salary IS NOT NULL AND name != ''")
        .groupBy(*player_keys, "slate_date")
        .agg(*exprs("max(salary) AS salary", "count(DISTINCT slate_id) AS n_slates"))
        .selectExpr(
            "*",
            f"lag(slate_date) OVER ({date_window}) AS previous_date",
            f"try_cast(salary - lag(salary) OVER ({date_window}) AS {MONEY}) AS salary_change",
        )
    )


def fit_salary_value_model(slates: DataFrame, pool: DataFrame) -> DataFrame:
    """Compare each salary with a least-squares fit of salary on points for its site and role."""
    players = _get_priced_players(slates, pool).withColumn(
        "role", role_from_position("position")
    )
    model_params = players.groupBy("site", "role").agg(
        *exprs(
            "avg(double(salary)) AS mean_salary",
            "avg(proj_points) AS mean_points",
            "if(min(proj_points) < max(proj_points), regr_slope(salary, proj_points), 0) AS slope",
        )
    )
    # Materialize the small parameter table so Spark knows its size and plans a broadcast up front.
    return (
        join_lookup(players, write_and_reread(model_params), ["site", "role"])
        .selectExpr(
            "*", "mean_salary + slope * (proj_points - mean_points) AS expected_salary"
        )
        .selectExpr(
            "slate_id",
            "player_no",
            "site",
            "role",
            "salary",
            "expected_salary",
            "if(expected_salary > 0, salary / expected_salary, NULL) AS price_ratio",
        )
    )


def _normalize_salaries(
    players: DataFrame, source_col: str, id_col: str, games_pattern: str, prefix: str
) -> DataFrame:
    """Divide salaries by their page or pool mean and derive the games, team and name join keys."""
    salary_index = f"try_divide(double(salary), avg(double(salary)) OVER (PARTITION BY {source_col}))"
    return (
        players.select(
            *exprs(
                source_col,
                id_col,
                f"salary AS {prefix}_salary",
                f"{salary_index} AS {prefix}_index",
            ),
            regexp_extract(source_col, games_pattern, 1).alias("games"),
            trim_whitespace("team").alias("team"),
            "name",
        )
        .withColumn("name", folded_name("name"))
        .filter("games != '' AND name != ''")
    )


def compare_cross_site_prices(starters: DataFrame, pools: DataFrame) -> DataFrame:
    """Compare each listed starter's salary with their salary in the pools for the same games."""
    listing_salaries = _normalize_salaries(
        starters,
        "path",
        "row_no",
        r"\Adata/list/([^/]+/[^/]+)/listing\.html\z",
        "listing",
    )
    pool_salaries = _normalize_salaries(
        pools, "folder", "player_no", r"\Adata/[^/]+/([^/]+/[^/]+)\z", "pool"
    )
    return listing_salaries.join(pool_salaries, ["games", "team", "name"]).select(
        "path",
        "row_no",
        "folder",
        "player_no",
        "listing_salary",
        "pool_salary",
        "listing_index",
        "pool_index",
    )
