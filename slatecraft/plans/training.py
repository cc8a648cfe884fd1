"""Train forecast models on one season and evaluate them on the next."""

from pyspark.sql import DataFrame

from slatecraft.models import forecasts
from slatecraft.models.forecasts import TRAINING_SEASON
from slatecraft.operators.seasons.starts import GAME_KEYS
from slatecraft.sources.stored import ParquetTable


def _store_report(report: DataFrame, path: str) -> None:
    table = ParquetTable(report.sparkSession, path, report.schema, ["season"])
    table.replace_partitions(report, rebalance=False)


def evaluate_score_model(
    features: DataFrame, output_dir: str, training_season: int = TRAINING_SEASON
) -> DataFrame:
    """Return next season's actual and predicted scores; write metrics to `score_model_report`."""
    held_out = forecasts.forecast_scores(features, training_season).filter(
        f"season = {training_season + 1:d} AND fantasy_score IS NOT NULL"
    )
    _store_report(
        forecasts.score_report(held_out, features, training_season),
        f"{output_dir}/score_model_report",
    )
    return held_out.select(*GAME_KEYS, "fantasy_score", "predicted_score")


def evaluate_home_run_model(
    features: DataFrame, output_dir: str, training_season: int = TRAINING_SEASON
) -> DataFrame:
    """Return next season's home run labels and probabilities; write `home_run_model_report`."""
    held_out = forecasts.forecast_home_runs(features, training_season).filter(
        f"season = {training_season + 1:d} AND homered IS NOT NULL"
    )
    _store_report(
        forecasts.home_run_report(held_out), f"{output_dir}/home_run_model_report"
    )
    return held_out.select(*GAME_KEYS, "homered", "probability")
