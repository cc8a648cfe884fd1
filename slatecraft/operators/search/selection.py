"""Candidates, selection probabilities and per-slot sampling for an ant's first pick."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from slatecraft.functions import exprs
from slatecraft.functions.probability import weighted_sampling_key
from slatecraft.operators.groups import join_lookup
from slatecraft.operators.search.colonies import (
    explode_player_positions,
    get_template_positions,
)
from slatecraft.operators.search.settings import Settings


def selection_weight(pheromone: str) -> Column:
    """Return a player's sampling weight. The terms are added, not multiplied as in Ant System."""
    return expr(
        f"pow(greatest({pheromone}, 0), alpha) + pow(greatest(metric_value, 0), beta)"
    )


def get_affordable_candidates(
    runs: DataFrame, players: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the players within the cap, per run and `positions` row (`template_id`, `position`)."""
    return (
        Settings()
        .fill(runs)
        .join(explode_player_positions(players), ["slate_id", "metric"])
        .filter("salary <= cap")
        .withColumn("weight", selection_weight("initial_pheromone"))
        .join(positions, ["template_id", "position"])
    )


def compute_selection_probabilities(
    runs: DataFrame, players: DataFrame, slots: DataFrame
) -> DataFrame:
    """Compute each candidate's selection probability, assuming the position is filled first."""
    keys = ["run_id", "position"]
    candidates = get_affordable_candidates(runs, players, get_template_positions(slots))
    totals = candidates.groupBy(*keys).agg(expr("sum(weight) AS total"))
    return join_lookup(candidates, totals, keys).selectExpr(
        *keys, "player_no", "weight", "try_divide(weight, total) AS probability"
    )


def sample_slot_candidates(
    runs: DataFrame, players: DataFrame, slots: DataFrame, seed: int = 0
) -> DataFrame:
    """Independently sample one candidate per run and slot, in proportion to selection weight."""
    sampling_key = weighted_sampling_key(
        "weight", f"{seed:d}L", "run_id", "slot", "player_no"
    )
    return (
        get_affordable_candidates(runs, players, slots)
        .withColumn("time", sampling_key)
        .groupBy("run_id", "slot")
        .agg(
            *exprs(
                "count(*) AS n_candidates",
                "min_by(player_no, time) AS player_no",
                "try_divide(min_by(weight, time), sum(weight)) AS probability",
            )
        )
    )
