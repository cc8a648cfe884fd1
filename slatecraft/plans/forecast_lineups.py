"""Compare lineups built from model forecasts and from site projections by actual points."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from slatecraft.functions import exprs
from slatecraft.models.daily_forecasts import forecast_pools
from slatecraft.operators.groups import join_lookup
from slatecraft.operators.results import slate_results
from slatecraft.operators.search.colony_search import ColonySearch
from slatecraft.operators.search.packing import pack_pools
from slatecraft.session import write_and_reread

# Maps each lineup source to the pool column that its search maximizes.
_METRIC_BY_SOURCE = {"forecast": "forecast", "site": "proj_points"}
_PLAYER = ["slate_id", "player_no"]


def compare_lineups(
    slates: DataFrame,
    players: DataFrame,
    slots: DataFrame,
    output_dir: str,
    seed: int = 0,
) -> DataFrame:
    """Search every slate on `forecast` and on `proj_points`, using common random numbers.

    Returns `players` with their slot in each best lineup and each lineup's total `actual` points.
    Writes the mean totals to `forecast_report`, over slates that have both lineups.
    """
    metrics = list(_METRIC_BY_SOURCE.values())
    runs = slates.select(
        "slate_id", "template_id", explode(lit(metrics)).alias("metric")
    )
    runs = runs.selectExpr(
        "*", "concat_ws('|', slate_id, metric) AS run_id", "slate_id AS draw_id"
    )
    best = (
        ColonySearch(runs, pack_pools(players, metrics), slots)
        .best(seed)
        .filter("status = 'ok'")
    )
    slot_exprs = (
        f"max(if(metric = '{m}', slot, NULL)) AS {source}_slot"
        for source, m in _METRIC_BY_SOURCE.items()
    )
    picks = best.selectExpr("slate_id", "metric", "inline(lineup)")
    players_with_slots = write_and_reread(
        players.join(picks.groupBy(*_PLAYER).agg(*exprs(*slot_exprs)), _PLAYER, "left")
    )
    total_exprs = (
        f"round(sum(coalesce(actual, 0)) FILTER (WHERE {source}_slot IS NOT NULL), 6) AS {source}_total"
        for source in _METRIC_BY_SOURCE
    )
    totals = players_with_slots.groupBy("slate_id").agg(*exprs(*total_exprs))
    mean_exprs = (
        f"avg({source}_total) AS {source}_mean" for source in _METRIC_BY_SOURCE
    )
    report = totals.dropna().agg(*exprs("count(*) AS n_slates", *mean_exprs))
    report.write.parquet(f"{output_dir}/forecast_report", mode="overwrite")
    return join_lookup(players_with_slots, totals, ["slate_id"])


def build_forecast_lineups(
    slates: DataFrame,
    pool: DataFrame,
    matchups: DataFrame,
    slots: DataFrame,
    game_logs: DataFrame,
    team_logs: DataFrame,
    pitcher_logs: DataFrame,
    rosters: DataFrame,
    output_dir: str,
    dates: Sequence[datetime.date] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Forecast every pool player, optionally filtered by `dates`, and run `compare_lineups`."""
    if dates is not None:
        slates = slates.filter(col("slate_date").isin(list(dates)))
    results = slate_results(slates, pool, rosters, game_logs, pitcher_logs)
    players = write_and_reread(
        pool.join(results, _PLAYER).join(matchups, _PLAYER, "left")
    )
    forecasts = forecast_pools(players, game_logs, team_logs, pitcher_logs, rosters)
    comparison = compare_lineups(
        slates, players.join(forecasts, _PLAYER), slots, output_dir, seed
    )
    lineup_cols = (
        f"{source}_{suffix}"
        for suffix in ("slot", "total")
        for source in _METRIC_BY_SOURCE
    )
    return comparison.select(*_PLAYER, "role", "forecast", "actual", *lineup_cols)
