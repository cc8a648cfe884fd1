"""Derive colonies from requested runs: usable players, ant counts and initial state."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatecraft.functions import exprs
from slatecraft.functions.cells import is_finite
from slatecraft.functions.fragments import MONEY
from slatecraft.functions.positions import parse_positions
from slatecraft.operators.groups import join_lookup
from slatecraft.operators.search.settings import DEPOSIT_DIVISORS, METRICS, Settings


def get_usable_players(pool: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot to one row per player and metric, requiring a salary and a finite `metric_value`."""
    map_entries = ", ".join(f"'{metric}', double(`{metric}`)" for metric in metrics)
    return (
        pool.filter("salary IS NOT NULL")
        .select(
            *exprs("slate_id", "player_no", "position AS position_text"),
            expr(f"cast(salary AS {MONEY}) AS salary"),
            parse_positions("position").alias("held"),
            expr(f"explode(map({map_entries})) AS (metric, metric_value)"),
        )
        .filter(is_finite("metric_value"))
    )


def explode_player_positions(players: DataFrame) -> DataFrame:
    """Explode the output of `get_usable_players` to one row per eligible `position`."""
    return players.selectExpr("*", "explode(held) AS position")


def get_template_positions(slots: DataFrame) -> DataFrame:
    """Return each template's distinct positions with their slot counts."""
    return slots.groupBy("template_id", "position").agg(expr("count(*) AS n_slots"))


def build_templates(slots: DataFrame) -> DataFrame:
    """Return one row per template with sorted arrays of its `slots` and distinct `positions`."""
    return slots.groupBy("template_id").agg(
        *exprs(
            "sort_array(collect_list(struct(slot, position AS slot_position))) AS slots",
            "sort_array(collect_set(position)) AS positions",
        )
    )


def compute_colony_sizes(
    runs: DataFrame, players: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return one row per run with a known template, adding the template and player counts.

    `n_players` maps each position to its number of usable players, and `ant_count` is the largest
    of these counts. `default_count` is the fallback for players whose position text is not one of
    the template's positions, such as `1B/OF`.
    """
    join_keys = ["slate_id", "metric", "position"]
    position_counts = (
        explode_player_positions(players)
        .groupBy(*join_keys)
        .agg(*exprs("count(*) AS n", "max(position_text = position) AS is_whole_text"))
    )
    run_configs = Settings().fill(runs).join(build_templates(slots), "template_id")
    return (
        join_lookup(
            run_configs.selectExpr("*", "explode(positions) AS position"),
            position_counts,
            join_keys,
            "left",
        )
        .groupBy(*run_configs.columns)
        .agg(
            *exprs(
                "map_from_entries(collect_list(struct(position, coalesce(n, 0)))) AS n_players",
                "coalesce(max(n), 0) AS ant_count",
                "coalesce(max(n) FILTER (WHERE is_whole_text), max(n), 0) AS default_count",
            )
        )
    )


def explode_position_counts(colonies: DataFrame) -> DataFrame:
    """Explode the player counts from `compute_colony_sizes` to one row per run and position."""
    return colonies.selectExpr(
        "run_id", "slots", "ant_count", "explode(n_players) AS (position, n)"
    ).selectExpr(
        "run_id",
        "position",
        "bigint(size(filter(slots, slot -> slot.slot_position = position))) AS n_slots",
        "n AS n_players",
        "ant_count",
    )


def deposit_share_expr(
    position_count: str, positions: str, divisors: Mapping[str, float]
) -> str:
    """Return SQL for the fraction of a complete lineup's score deposited on a player as pheromone.

    The fraction grows with the number of players at the same position, which offsets each one's
    lower selection probability.
    """
    divisor = "".join(
        f" * if(array_contains({positions}, '{p}'), {d}, 1)"
        for p, d in divisors.items()
    )
    return f"try_divide({position_count}, q * size(slots) * ant_count{divisor})"


def build_initial_state(
    colonies: DataFrame,
    players: DataFrame,
    divisors: Mapping[str, float] = DEPOSIT_DIVISORS,
) -> DataFrame:
    """Return the usable players of each non-empty colony with their initial `pheromone`."""
    return (
        colonies.filter("ant_count > 0")
        .join(players, ["slate_id", "metric"])
        .selectExpr(
            "*", "coalesce(n_players[position_text], default_count) AS position_count"
        )
        .selectExpr(
            "run_id",
            "player_no",
            "salary",
            "metric_value",
            "position_count",
            f"{deposit_share_expr('position_count', 'held', divisors)} AS deposit_share",
            "boost",
            "evaporation_rate",
            "initial_pheromone AS pheromone",
        )
    )
