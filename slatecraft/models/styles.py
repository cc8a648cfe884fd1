"""Cluster batter seasons into hitting styles by their event rates per plate appearance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit

from slatecraft.functions import exprs
from slatecraft.operators.seasons.summaries import PLAYER_SEASON
from slatecraft.session import checkpoint_and_measure

_EVENTS = ("h", "hr", "bb", "so", "sb")
_RATES = [f"{event}_rate" for event in _EVENTS]
_MIN_TASKS = 4
_ROWS_PER_TASK = 500_000


def _compute_season_rates(starts: DataFrame, min_pa: int) -> DataFrame:
    rates = [f"try_divide(sum({event}), sum(pa)) AS {event}_rate" for event in _EVENTS]
    return (
        starts.dropna(subset=["pa", *_EVENTS])
        .groupBy(*PLAYER_SEASON)
        .agg(*exprs("sum(pa) AS pa", *rates))
        .filter(f"pa >= {min_pa:d}")
        .drop("pa")
    )


def cluster_batter_styles(
    starts: DataFrame, k: int = 5, min_pa: int = 50, seed: int = 0
) -> DataFrame:
    """Return event rates and a k-means `cluster` for each batter season.

    Seasons with fewer than `min_pa` plate appearances are excluded.
    """
    season_rates, metrics = checkpoint_and_measure(
        _compute_season_rates(starts, min_pa),
        "count(*) AS n",
        *(f"array(avg({rate}), stddev_pop({rate})) AS {rate}" for rate in _RATES),
    )
    if not metrics["n"]:
        return season_rates.withColumn("cluster", lit(0))

    def standardize(rate: str) -> Column:
        mean, stddev = metrics[rate]
        return expr(f"({rate} - {mean:.12e}) / {stddev or 1:.12e}")

    # Seeded initialization samples per partition, so partitioning and row order must depend only
    # on the data for results to be reproducible.
    features_df = (
        season_rates.repartition(
            _MIN_TASKS + metrics["n"] // _ROWS_PER_TASK, *PLAYER_SEASON
        )
        .sortWithinPartitions(*PLAYER_SEASON)
        .withColumn("features", array_to_vector(array(*map(standardize, _RATES))))
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
