"""Exact solvers for the best and the cheapest lineup, used as baselines for the randomized search.

Players with the same eligible positions can fill at most k slots between them, so Spark first drops
any player dominated by k others in that group. Each problem is then solved on a shortlist of a few
dozen players, regardless of pool size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from slatecraft.functions.fragments import array_sum, cents, let, cents_to_money
from slatecraft.operators.groups import join_lookup, repartition_evenly, top_k_per_group
from slatecraft.operators.search.colonies import build_templates
from slatecraft.operators.search.knapsack import solve_assignments
from slatecraft.operators.search.skyline import build_shortlists

POOL_KEYS = ["slate_id", "template_id", "metric"]


def _get_eligible_players(
    problems: DataFrame, players: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return each problem's players with their positions (`held`) and slot count (`needed`)."""
    return (
        players.join(problems.select(*POOL_KEYS).distinct(), ["slate_id", "metric"])
        .join(build_templates(slots), "template_id")
        .selectExpr(
            *POOL_KEYS,
            "player_no",
            "salary",
            "metric_value",
            "array_intersect(positions, held) AS held",
            "size(filter(slots, slot -> array_contains(held, slot.slot_position))) AS needed",
        )
    )


def _shortlist_candidates(
    problems: DataFrame, players: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return the `players` an optimal lineup may need, per pool, template and metric."""
    eligible = _get_eligible_players(problems, players, slots)
    # Sort multi-position players first, while the solver has few partial lineups to branch from.
    player_struct = "struct(-size(held) AS rank, p.player_no, p.salary, p.cents, p.metric_value, held)"
    return (
        build_shortlists(
            eligible, [*POOL_KEYS, "held"], "other.metric_value >= player.metric_value"
        )
        .groupBy(*POOL_KEYS)
        .agg(
            expr(
                f"sort_array(flatten(collect_list(transform(players, p -> {player_struct})))) AS players"
            )
        )
    )


def _solve(problems: DataFrame, players: DataFrame, slots: DataFrame) -> DataFrame:
    solve_udf = arrow_udf(solve_assignments, "array<int>").asNondeterministic()
    with_candidates = problems.join(
        _shortlist_candidates(problems, players, slots), POOL_KEYS
    )
    return (
        repartition_evenly(with_candidates.join(build_templates(slots), "template_id"))
        .withColumn(
            "chosen", solve_udf("slots.slot_position", "players", expr(cents("cap")))
        )
        .filter("chosen IS NOT NULL")
        .selectExpr(
            *problems.columns,
            """zip_with(slots, chosen, (s, i) -> struct(s.slot, s.slot_position,
                players[i].player_no, players[i].salary, players[i].metric_value)) AS lineup""",
        )
    )


def find_optimal_lineups(
    runs: DataFrame, players: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return an optimal `lineup` and its `score` per distinct pool, template, metric and cap."""
    return _solve(runs.select(*POOL_KEYS, "cap").distinct(), players, slots).selectExpr(
        "*", f"round({array_sum('lineup.metric_value')}, 6) AS score"
    )


def check_run_feasibility(
    runs: DataFrame, players: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return each run's `min_salary` for a complete lineup and whether it is within the cap.

    The sets of players that fit a template form a matroid, so a greedy algorithm finds the cheapest
    lineup: in ascending salary order, add every player who still fits. This runs as a single fold,
    with `ways` tracking every set of slots that the selected players could leave vacant.
    """
    max_slots = slots.groupBy("template_id").count().agg(F.max("count")).first()[0] or 1
    eligible = _get_eligible_players(runs, players, slots)
    cheapest = top_k_per_group(eligible, [*POOL_KEYS, "held"], "salary", max_slots)
    candidates = (
        f"sort_array(collect_list(struct({cents('salary')} AS cents, held))) AS offers"
    )
    next_vacancies = """array_distinct(array_compact(flatten(transform(so_far.ways, vacant ->
        transform(offer.held, position ->
            array_remove(vacant, get(filter(vacant, s -> s.slot_position = position), 0)))))))"""
    next_state = "if(size(ways) > 0, struct(ways AS ways, so_far.cents + offer.cents AS cents), so_far)"
    total_cents = f"""aggregate(offers, struct(array(slots) AS ways, 0L AS cents),
        (so_far, offer) -> {let("ways", next_vacancies, next_state)},
        so_far -> if(size(so_far.ways[0]) = 0, so_far.cents, NULL))"""
    min_salaries = (
        cheapest.filter("place <= needed")
        .groupBy(*POOL_KEYS)
        .agg(expr(candidates))
        .join(build_templates(slots), "template_id")
        .selectExpr(*POOL_KEYS, f"{cents_to_money(total_cents)} AS min_salary")
    )
    return join_lookup(runs, min_salaries, POOL_KEYS, "left").selectExpr(
        "run_id", "min_salary", "coalesce(min_salary <= cap, false) AS feasible"
    )
