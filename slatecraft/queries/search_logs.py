"""Queries on the lineup attempts logged by previous search runs."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.operators.lineups import attempts, itemsets, progress, swaps, variety
from slatecraft.operators.lineups.attempts import ATTEMPT_KEYS, SearchLog
from slatecraft.operators.search import pheromone
from slatecraft.operators.search.colonies import get_usable_players
from slatecraft.plans import searches
from slatecraft.session import new_work_folder
from slatecraft.sources.tables import read_table, read_tables


def read_search_log(spark: SparkSession, data_dir: str) -> SearchLog:
    """Read the logged attempts with their runs, player pools and lineup templates."""
    return SearchLog(
        *read_tables(
            spark,
            data_dir,
            "ant_lineups",
            "search_runs",
            "pool_players",
            "lineup_slots",
        )
    )


def lineup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total salary and score of each logged attempt."""
    scored = attempts.score_attempts(read_search_log(spark, data_dir))
    return scored.select(
        *ATTEMPT_KEYS, "slate_id", "n_picks", "complete", "score", "salary"
    )


def record_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the attempts that set a new best score in their run."""
    records = pheromone.find_record_lineups(lineup_scores(spark, data_dir))
    return records.select(*ATTEMPT_KEYS, "record_no", "score", "previous_best")


def search_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's progress by iteration."""
    return progress.summarize_search_history(lineup_scores(spark, data_dir))


def pheromone_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each run's logged attempts to compute the final pheromone level per player."""
    state = progress.replay_pheromone(read_search_log(spark, data_dir))
    return state.select("run_id", "player_no", "position_count", "pheromone")


def best_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's best lineup in display order and read it back."""
    log = read_search_log(spark, data_dir)
    return searches.store_best_lineups(log, new_work_folder(spark, "winners")).drop(
        "slate_id"
    )


def lineup_names_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's best lineup as a text line of player names and read it back."""
    return searches.export_lineup_names(
        read_search_log(spark, data_dir), new_work_folder(spark, "names")
    )


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unfinished runs and the iteration each should resume from."""
    return progress.find_pending_runs(read_search_log(spark, data_dir))


def lineup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged attempt and violated contest rule."""
    audited = attempts.audit_attempts(read_search_log(spark, data_dir))
    return audited.selectExpr(*ATTEMPT_KEYS, "explode(broken_rules) AS rule")


def search_optimality_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each logged run's best lineup and the optimal lineup."""
    return progress.compute_optimality_gap(read_search_log(spark, data_dir))


def alpha_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alpha values across all logged parameter sweeps."""
    return progress.build_alpha_leaderboard(read_search_log(spark, data_dir))


def top_distinct_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 distinct lineups found for each slate."""
    top_lineups = variety.top_lineups(
        variety.distinct_lineups(read_search_log(spark, data_dir))
    )
    return top_lineups.select(
        "slate_id", "place", "player_nos", "score", "salary", "n_ants"
    )


def diverse_lineup_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five high-scoring lineups per slate, any two sharing at most six players."""
    return variety.diverse_portfolio(
        variety.distinct_lineups(read_search_log(spark, data_dir))
    )


def late_swap_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three affordable replacements for each player in a run's best lineup."""
    log = read_search_log(spark, data_dir)
    return swaps.find_late_swap_options(
        attempts.get_winning_picks(log), get_usable_players(log.pool)
    )


def polished_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply greedy single-player swaps to each run's best lineup until none improves it."""
    log = read_search_log(spark, data_dir)
    return swaps.apply_greedy_swaps(
        attempts.get_winning_picks(log), get_usable_players(log.pool)
    )


def player_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each player appears in a slate's complete lineups."""
    log = read_search_log(spark, data_dir)
    return variety.player_exposure(variety.complete_lineups(log), log.pool)


def frequent_player_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four players in each slate's lineups."""
    return itemsets.find_frequent_player_sets(
        variety.complete_lineups(read_search_log(spark, data_dir))
    )


def approx_distinct_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct lineups explored for each slate."""
    return variety.approx_distinct_lineups(read_table(spark, data_dir, "ant_lineups"))


def approx_lineup_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of attempt scores for each slate."""
    return variety.approx_score_quantiles(read_search_log(spark, data_dir))
