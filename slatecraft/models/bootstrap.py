"""Percentile bootstrap confidence intervals for batters' mean scores (Efron, 1979)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from slatecraft.functions import exprs
from slatecraft.operators.groups import repartition_evenly


def batter_mean_intervals(
    starts: DataFrame,
    min_starts: int = 20,
    confidence_level: float = 0.9,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return each batter's mean score and its confidence interval (`low_score`, `high_score`).

    Batters with fewer than `min_starts` scored starts are excluded. Sampling n scores with
    replacement is equivalent to one multinomial draw over the distinct scores, so Spark aggregates
    each batter's scores into a histogram before resampling, regardless of career length.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def compute_interval(
        scores: np.ndarray, counts: np.ndarray, player_seed: int
    ) -> np.ndarray:
        n = counts.sum()
        draws = np.random.default_rng(player_seed % 2**64).multinomial(
            n, counts / n, n_resamples
        )
        return np.quantile((draws * scores).sum(axis=1) / n, quantiles).clip(
            scores[0], scores[-1]
        )

    def compute_batch_intervals(
        scores: pa.Array, counts: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        rows = zip(
            scores.to_numpy(zero_copy_only=False),
            counts.to_numpy(zero_copy_only=False),
            seeds.to_pylist(),
        )
        return pa.array(
            [compute_interval(*row) for row in rows], pa.list_(pa.float64())
        )

    bootstrap_udf = arrow_udf(compute_batch_intervals, "array<double>")
    histograms = (
        starts.filter("fantasy_score IS NOT NULL")
        .groupBy("player_id", "fantasy_score")
        .agg(expr("count(*) AS n"))
        .groupBy("player_id")
        .agg(
            *exprs(
                "sum(n) AS n_starts", "sum(n * fantasy_score) / sum(n) AS mean_score"
            ),
            expr("sort_array(collect_list(struct(fantasy_score, n))) AS bars"),
        )
        .filter(f"n_starts >= {min_starts:d}")
    )
    return (
        repartition_evenly(histograms)
        .withColumn(
            "ends",
            bootstrap_udf(
                "bars.fantasy_score", "bars.n", expr(f"xxhash64({seed:d}L, player_id)")
            ),
        )
        .selectExpr(
            "player_id",
            "n_starts",
            "mean_score",
            "ends[0] AS low_score",
            "ends[1] AS high_score",
        )
    )
