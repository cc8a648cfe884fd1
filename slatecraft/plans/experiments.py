"""Experiments on historical slates: hyperparameter tuning and two-stage search backtesting."""

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
)

from slatecraft.functions import exprs
from slatecraft.functions.fragments import MONEY
from slatecraft.operators.groups import window_spec_sql
from slatecraft.operators.results import with_actual_points
from slatecraft.operators.search.colony_search import ColonySearch
from slatecraft.operators.search.packing import pack_pools
from slatecraft.operators.search.settings import Settings
from slatecraft.operators.search.stages import StageSettings, search_in_two_stages
from slatecraft.session import checkpoint, write_and_reread

# Combinations of alpha, beta and evaporation rate, around and including the defaults.
TUNING_GRID = tuple(itertools.product((0.8, 1.2, 1.6), (0.5, 1.0, 2.0), (0.05, 0.2)))
BACKTEST_CAPS = (45000, 50000, 55000)

_TUNED_PARAMS = ["alpha", "beta", "evaporation_rate"]
_STAGES = ("first", "second")


def _evaluate_settings(
    runs: DataFrame, pools: DataFrame, slots: DataFrame, seed: int
) -> DataFrame:
    """Score each parameter combination against the best score of any combination per slate."""
    runs = runs.selectExpr(
        "*", f"concat_ws('|', slate_id, {', '.join(_TUNED_PARAMS)}) AS run_id"
    )
    results = ColonySearch(runs, pools, slots).best(seed)
    # A slate has one row per combination, so the grid size bounds each window partition.
    max_score_expr = "max(score) OVER (PARTITION BY slate_id)"
    return (
        results.selectExpr(*_TUNED_PARAMS, "iters", "score", f"{max_score_expr} AS top")
        .filter("top IS NOT NULL")
        .groupBy(*_TUNED_PARAMS, "iters")
        .agg(
            *exprs("count(*) AS n_slates", "count_if(score = top) AS n_wins"),
            expr("round(avg(coalesce(score, 0) / top), 9) AS mean_ratio"),
        )
    )


def tune_settings(
    slates: DataFrame,
    pool: DataFrame,
    slots: DataFrame,
    grid: Sequence[tuple[float, float, float]] = TUNING_GRID,
    budgets: Sequence[int] = (3, 9, 27),
    reduction_factor: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Tune alpha, beta and evaporation rate by successive halving (Jamieson and Talwalkar, 2016).

    Each stage searches every slate with every remaining combination for the stage's iteration
    budget, and the top 1 / `reduction_factor` advance. Returns one row per stage and combination;
    `is_kept` flags those that advance and, in the last stage, the single best.
    """
    candidates = lit([[float(value) for value in row] for row in grid])
    param_exprs = [f"setting[{i}] AS {name}" for i, name in enumerate(_TUNED_PARAMS)]
    rank_window = window_spec_sql(
        ["iters"], ", ".join(["mean_ratio DESC", *_TUNED_PARAMS])
    )
    pools = pack_pools(pool, [Settings.metric])
    n_kept = len(grid)
    stage_results = []
    for stage, iters in enumerate(budgets, 1):
        runs = (
            slates.withColumn("settings", candidates)
            .withColumn("setting", explode("settings"))
            .selectExpr("slate_id", "template_id", f"{iters:d} AS iters", *param_exprs)
        )
        n_kept = 1 if stage == len(budgets) else math.ceil(n_kept / reduction_factor)
        ranked = checkpoint(
            _evaluate_settings(runs, pools, slots, seed)
            .selectExpr(
                f"{stage} AS stage", "*", f"row_number() OVER ({rank_window}) AS place"
            )
            .selectExpr("*", f"place <= {n_kept} AS is_kept")
        )
        candidates = (
            ranked.filter("is_kept").agg(collect_list(array(*_TUNED_PARAMS))).scalar()
        )
        stage_results.append(ranked)
    return reduce(DataFrame.unionByName, stage_results)


def _sum_actual_points_by_stage(
    run_lineups: DataFrame, results: DataFrame
) -> DataFrame:
    """Sum the actual points of both stages' lineups per run, in one pass over the slate results."""
    map_args = ", ".join(
        f"'{stage}', concat(pitchers, {stage}_batters).player_no" for stage in _STAGES
    )
    lineups = run_lineups.selectExpr(
        "run_id", "slate_id", f"explode(map({map_args})) AS (stage, player_nos)"
    )
    points = with_actual_points(
        lineups, results.join(run_lineups, "slate_id", "left_semi")
    )
    pivot_exprs = (
        f"max(if(stage = '{s}', actual_points, NULL)) AS {s}_actual" for s in _STAGES
    )
    return points.groupBy("run_id").agg(*exprs(*pivot_exprs))


def backtest_two_stages(
    slates: DataFrame,
    pool: DataFrame,
    results: DataFrame,
    slots: DataFrame,
    output_dir: str,
    caps: Sequence[float] = BACKTEST_CAPS,
    stages: StageSettings = StageSettings(),
    seed: int = 0,
) -> DataFrame:
    """Return both stages' lineups and `slate_results` points per two-pitcher slate and salary cap.

    Writes mean actual points per cap to `two_stage_report`, over slates that have both lineups.
    """
    cap_col = explode(lit(sorted(set(map(float, caps)))).cast(f"array<{MONEY}>")).alias(
        "cap"
    )
    runs = slates.filter(col("template_id") == stages.first.template_id)
    runs = runs.select("slate_id", cap_col)
    runs = runs.withColumn("run_id", concat_ws("|", "slate_id", "cap"))
    pools = pack_pools(pool.join(runs, "slate_id", "left_semi"))
    search_results = search_in_two_stages(runs, pools, slots, stages, seed)
    run_lineups = write_and_reread(runs.join(search_results, "run_id", "left"))
    outcomes = run_lineups.join(
        _sum_actual_points_by_stage(run_lineups, results), "run_id", "left"
    )
    columns = ["slate_id", "cap", "sort_array(pitchers.player_no) AS pitcher_nos"]
    for stage in _STAGES:
        batters_expr = f"sort_array({stage}_batters.player_no) AS {stage}_batter_nos"
        columns += [batters_expr, f"{stage}_score", f"{stage}_actual"]
    outcomes = write_and_reread(outcomes.selectExpr(*columns))
    mean_exprs = (f"avg({stage}_actual) AS {stage}_mean" for stage in _STAGES)
    complete_runs = outcomes.filter("second_score IS NOT NULL")
    report = complete_runs.groupBy("cap").agg(
        *exprs("count(*) AS n_slates", *mean_exprs)
    )
    report.write.parquet(f"{output_dir}/two_stage_report", mode="overwrite")
    return outcomes
