"""Progress and solution quality metrics for logged searches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatecraft.functions import exprs
from slatecraft.operators.groups import join_lookup, window_spec_sql
from slatecraft.operators.lineups.attempts import (
    ATTEMPT_KEYS,
    SearchLog,
    get_valid_attempts,
    score_attempts,
)
from slatecraft.operators.search.colonies import (
    build_initial_state,
    compute_colony_sizes,
    get_usable_players,
)
from slatecraft.operators.search.optimum import POOL_KEYS, find_optimal_lineups
from slatecraft.operators.search.pheromone import update_pheromone
from slatecraft.operators.search.records import get_winning_attempts
from slatecraft.session import checkpoint, write_and_reread

# Runs that match on these columns form a parameter sweep in which only alpha varies.
_SWEEP_KEYS = [
    "slate_id",
    "template_id",
    "metric",
    "beta",
    "evaporation_rate",
    "iters",
    "cap",
    "q",
]


def summarize_search_history(attempts: DataFrame) -> DataFrame:
    """Summarize `score_attempts` output per run and iteration: ant counts, scores, running best."""
    iterations = attempts.groupBy("run_id", "iter").agg(
        *exprs(
            "count(*) AS n_ants",
            "count_if(complete) AS n_complete",
            "avg(score) FILTER (WHERE complete) AS mean_score",
            "max(score) AS iter_best",
        )
    )
    running_best = f"max(iter_best) OVER ({window_spec_sql(['run_id'], 'iter')})"
    return iterations.selectExpr("*", f"greatest({running_best}, 0D) AS best_so_far")


def replay_pheromone(log: SearchLog) -> DataFrame:
    """Rebuild the state of each logged run with a positive `q` from all its logged iterations."""
    attempts = write_and_reread(
        score_attempts(log, "player_nos").select(*ATTEMPT_KEYS, "score", "player_nos")
    )
    players = get_usable_players(log.pool, log.metrics)
    runs = log.runs.filter("q > 0").join(
        attempts.select("run_id").distinct(), "run_id", "left_semi"
    )
    return update_pheromone(
        build_initial_state(compute_colony_sizes(runs, players, log.slots), players),
        attempts,
    )


def find_pending_runs(log: SearchLog) -> DataFrame:
    """Return the runs with iterations remaining, with their `status`, `next_iter` and `n_logged`.

    An iteration is finished when all of its ants are logged. A run resumes at its first unfinished
    iteration.
    """
    colonies = compute_colony_sizes(
        log.runs, get_usable_players(log.pool, log.metrics), log.slots
    )
    run_keys = ["run_id", "slate_id", "iters"]
    logged_ants = log.ants.select("run_id", "slate_id", "iter", "ant").distinct()
    # Null-ant placeholder rows keep unstarted runs; an outer join could not split a skewed run.
    logged_ants = logged_ants.unionByName(
        log.runs.select("run_id", "slate_id"), allowMissingColumns=True
    )
    iterations = (
        join_lookup(
            logged_ants, colonies.filter("ant_count > 0"), ["run_id", "slate_id"]
        )
        .groupBy(*run_keys, "iter", "ant_count")
        .agg(
            *exprs(
                "count(ant) AS n",
                "count_if(iter >= 0 AND ant >= 0 AND ant < ant_count) AS n_due",
            )
        )
        .selectExpr("*", "n_due = ant_count AS finished")
        .selectExpr(
            "*",
            f"count_if(finished) OVER ({window_spec_sql(['run_id'], 'iter')}) AS n_finished",
        )
    )
    return (
        iterations.groupBy(*run_keys)
        .agg(
            *exprs(
                "int(count_if(finished AND n_finished - 1 = iter)) AS next_iter",
                "sum(n) AS n_logged",
            )
        )
        .filter("next_iter < iters")
        .selectExpr(
            "run_id",
            "slate_id",
            "if(n_logged = 0, 'new', 'stopped') AS status",
            "next_iter",
            "n_logged",
        )
    )


def compute_optimality_gap(log: SearchLog) -> DataFrame:
    """Compare the best score found to the optimum, for each logged run with a feasible lineup."""
    started_runs = log.runs.join(
        log.ants.select("run_id", "slate_id").distinct(),
        ["run_id", "slate_id"],
        "left_semi",
    )
    optima = find_optimal_lineups(
        started_runs, get_usable_players(log.pool, log.metrics), log.slots
    )
    best_scores = (
        get_valid_attempts(log).groupBy("run_id").agg(expr("max(score) AS found_score"))
    )
    return (
        started_runs.join(optima, [*POOL_KEYS, "cap"])
        .join(best_scores, "run_id", "left")
        .selectExpr(
            "run_id",
            "found_score",
            "score AS optimal_score",
            "if(score > 0, found_score / score, NULL) AS ratio",
        )
    )


def build_alpha_leaderboard(log: SearchLog) -> DataFrame:
    """Compare each alpha's results with those of the other alphas in the same parameter sweeps."""
    winners = get_winning_attempts(score_attempts(log)).select(
        "run_id", "iter", "score"
    )
    run_results = checkpoint(
        winners.join(log.runs, "run_id").select(*_SWEEP_KEYS, "alpha", "iter", "score")
    )
    sweeps = run_results.groupBy(*_SWEEP_KEYS).agg(
        *exprs("max(score) AS top", "min(alpha) < max(alpha) AS varies")
    )
    return (
        join_lookup(run_results, sweeps.filter("varies"), _SWEEP_KEYS)
        .groupBy("alpha")
        .agg(
            *exprs(
                "count(*) AS n_runs",
                "count_if(score = top) AS n_wins",
                "avg(score / top) AS mean_ratio",
                "avg(iter) AS mean_best_iter",
            )
        )
    )
