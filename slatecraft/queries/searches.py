"""Queries that prepare, run and evaluate lineup searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slatecraft.operators.search import colonies, optimum, selection
from slatecraft.operators.search.colony_search import ColonySearch, get_ant_steps
from slatecraft.operators.search.packing import pack_pools
from slatecraft.operators.search.settings import Settings
from slatecraft.plans import experiments, requests, searches, slates
from slatecraft.queries.search_logs import read_search_log
from slatecraft.session import new_work_folder
from slatecraft.sources.tables import read_tables


def _read_run_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the requested runs, usable players and lineup slots."""
    runs, pool, slots = read_tables(
        spark, data_dir, "search_runs", "pool_players", "lineup_slots"
    )
    return runs, colonies.get_usable_players(pool), slots


def _read_archive(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "slates", "pool_players", "lineup_slots")


def _build_default_runs(archived_slates: DataFrame) -> DataFrame:
    return Settings().fill(
        archived_slates.selectExpr("slate_id AS run_id", "slate_id", "template_id")
    )


def single_stage_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load saved pages and search for the best nine-player lineup for each one-pitcher slate."""
    pages, slots = read_tables(spark, data_dir, "slate_pages", "lineup_slots")
    return slates.search_single_stage_lineups(
        pages, slots, new_work_folder(spark, "lineups")
    )


def two_stage_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a roster per lineup request, selecting pitchers by points, then batters by wOBA."""
    inputs = read_tables(
        spark, data_dir, "slate_pages", "lineup_requests", "lineup_slots"
    )
    return requests.serve_requests(*inputs, new_work_folder(spark, "rosters"))


def alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best lineup found per one-pitcher slate for each alpha from 0.6 to 1.6."""
    pages, slots = read_tables(spark, data_dir, "slate_pages", "lineup_slots")
    lineups = slates.run_alpha_sweep(pages, slots, new_work_folder(spark, "sweep"))
    return lineups.withColumn("alpha", col("alpha").cast("decimal(2,1)"))


def saved_pool_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search each requested run's saved pool and return its best lineup, one row per slot."""
    inputs = read_tables(spark, data_dir, "search_runs", "pool_players", "lineup_slots")
    results = searches.search_saved_pools(*inputs, new_work_folder(spark, "searches"))
    return results.selectExpr("run_id", "ant_count", "score", "inline(lineup)").select(
        "run_id", "slot", "ant_count", "player_no", "salary", "metric_value", "score"
    )


def resume_stopped_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted searches and return their final results."""
    return searches.resume_stopped_searches(
        read_search_log(spark, data_dir), new_work_folder(spark, "resumed")
    )


def position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's eligible players per position and derive its ant count."""
    return colonies.explode_position_counts(
        colonies.compute_colony_sizes(*_read_run_inputs(spark, data_dir))
    )


def initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable player's position count and initial pheromone level per run."""
    runs, players, slots = _read_run_inputs(spark, data_dir)
    state = colonies.build_initial_state(
        colonies.compute_colony_sizes(runs, players, slots), players
    )
    return state.select("run_id", "player_no", "position_count", "pheromone")


def selection_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each affordable candidate's probability of being an ant's first pick per position."""
    return selection.compute_selection_probabilities(*_read_run_inputs(spark, data_dir))


def weighted_slot_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one candidate per run and slot by weighted sampling."""
    return selection.sample_slot_candidates(*_read_run_inputs(spark, data_dir))


def random_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one search iteration per archived slate and return every ant's steps."""
    archived_slates, pool, slots = _read_archive(spark, data_dir)
    runs = _build_default_runs(archived_slates).withColumn("iters", lit(1))
    steps = get_ant_steps(
        ColonySearch(runs, pack_pools(pool, [Settings.metric]), slots)
    )
    return steps.withColumnRenamed("run_id", "slate_id").drop("iter")


def build_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ant's steps in the first iteration of each requested run."""
    runs, pool, slots = read_tables(
        spark, data_dir, "search_runs", "pool_players", "lineup_slots"
    )
    search = ColonySearch(runs.withColumn("iters", lit(1)), pack_pools(pool), slots)
    return get_ant_steps(search).drop("iter")


def run_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run has a feasible lineup and compute the minimum lineup cost."""
    return optimum.check_run_feasibility(*_read_run_inputs(spark, data_dir))


def optimal_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the globally optimal lineup for each archived slate."""
    archived_slates, pool, slots = _read_archive(spark, data_dir)
    players = colonies.get_usable_players(pool, [Settings.metric])
    return (
        optimum.find_optimal_lineups(
            _build_default_runs(archived_slates), players, slots
        )
        .selectExpr("slate_id", "score", "inline(lineup)")
        .selectExpr(
            "slate_id",
            "slot",
            "slot_position",
            "score",
            "player_no",
            "salary",
            "metric_value AS proj_points",
        )
    )


def search_settings_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune alpha, beta and evaporation rate on all archived slates and return results by stage."""
    return experiments.tune_settings(*_read_archive(spark, data_dir))
