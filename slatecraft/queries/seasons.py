"""Queries on the archived player and team logs."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.models import bootstrap, forecasts, ratings, styles
from slatecraft.operators.seasons import checks, significance, starts, summaries
from slatecraft.operators.seasons.starts import GAME_KEYS
from slatecraft.plans import training
from slatecraft.plans.merges import StartsTable, split_by_time
from slatecraft.session import new_work_folder
from slatecraft.sources.tables import read_table, read_tables


def _read_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "game_logs", "team_logs")


def _load_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    return starts.build_matchups(
        *_read_logs(spark, data_dir), read_table(spark, data_dir, "rosters")
    )


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.build_start_features(
        *_read_logs(spark, data_dir), read_table(spark, data_dir, "rosters")
    )


def scored_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batter starts with typed columns and fantasy scores."""
    return starts.score_batter_starts(read_table(spark, data_dir, "game_logs"))


def pitcher_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pitcher starts with typed columns and fantasy scores."""
    return starts.score_pitcher_starts(read_table(spark, data_dir, "pitcher_logs"))


def opposing_starter_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scored start to the batter's handedness and the opposing starting pitcher."""
    return _load_matchups(spark, data_dir).select(
        *GAME_KEYS,
        "team_row_no",
        "team",
        "opp",
        "date_text",
        "away",
        "fantasy_score",
        "hand",
        "starter_hand",
        "opposing_starter",
        "starter_name",
    )


def season_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the game logs in three batches and return the resulting starts table."""
    table = StartsTable(spark, new_work_folder(spark, "starts"))
    for batch in split_by_time(read_table(spark, data_dir, "game_logs"), "fetched_at"):
        table.apply(batch)
    return table.read()


def unmatched_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find starts that are dropped or duplicated by the opposing starter join."""
    return checks.find_unmatched_starts(*_read_logs(spark, data_dir))


def team_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which the aggregated batter logs do not match the team totals."""
    return checks.reconcile_team_totals(*_read_logs(spark, data_dir))


def team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each batter's season into stints of consecutive games with the same team."""
    return summaries.team_stints(
        starts.get_latest_games(read_table(spark, data_dir, "game_logs"))
    )


def batter_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize points, consistency, batting rates and rank per batter and season."""
    return summaries.batter_season_totals(scored_starts(spark, data_dir))


def batter_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's recent form before each start."""
    return summaries.batter_recent_form(scored_starts(spark, data_dir))


def platoon_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fantasy scores by batter and starter handedness and venue, with all subtotals."""
    return summaries.platoon_splits(_load_matchups(spark, data_dir))


def starter_points_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank starting pitchers by fantasy points allowed to opposing batters."""
    return summaries.starter_points_allowed(_load_matchups(spark, data_dir))


def platoon_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each batter scores differently against left- and right-handed starters."""
    return significance.platoon_t_test(_load_matchups(spark, data_dir))


def home_away_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each team's batters score differently at home and away."""
    return significance.home_away_rank_test(scored_starts(spark, data_dir))


def batting_order_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether scores differ by batting order position."""
    return significance.batting_order_rank_test(scored_starts(spark, data_dir))


def teammate_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between teammates' scores by batting order position."""
    return significance.teammate_score_correlation(scored_starts(spark, data_dir))


def batter_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each regular batter's mean score."""
    return bootstrap.batter_mean_intervals(scored_starts(spark, data_dir))


def batter_starter_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit opponent-adjusted ratings for batters and starting pitchers."""
    return ratings.fit_batter_starter_ratings(_load_matchups(spark, data_dir))


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batter seasons into five hitting styles."""
    return styles.cluster_batter_styles(scored_starts(spark, data_dir))


def start_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each start's fantasy score with a model trained on the previous season."""
    return training.evaluate_score_model(
        _load_features(spark, data_dir), new_work_folder(spark, "scores")
    )


def home_run_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each start's home run probability with a model trained on the previous season."""
    return training.evaluate_home_run_model(
        _load_features(spark, data_dir), new_work_folder(spark, "homers")
    )
