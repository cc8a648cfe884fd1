"""Opponent-adjusted ratings for batters and starting pitchers.

Given the starter effects, a batter's effect is the shrunken mean of their residual scores.
Substituting this into the starter equations gives one sparse linear system for all seasons. The
solver is matrix-free: each matrix-vector product is one pass from starters to batters and one back.
Batter-starter pairs are partitioned once by batter, with `lane` as the partition ID, so each
iteration shuffles only one value per starter and partition in each direction.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatecraft.functions import exprs
from slatecraft.operators.groups import join_lookup
from slatecraft.operators.seasons.summaries import against_known_starter
from slatecraft.session import (
    checkpoint,
    checkpoint_and_measure,
    rebind_to_session,
    fork_session,
    write_and_reread,
)

_BATTER = ["season", "batter"]
_STARTER = ["season", "starter"]
_STATE_COLUMNS = ("diagonal", "effect", "residual", "direction", "image")
_PAIRS_PER_PARTITION = 2_000_000
_MIN_PAIRS_PER_PARTITION = 50_000


def _aggregate_matchup_pairs(matchups: DataFrame, penalty: float) -> DataFrame:
    """Aggregate matchups by season, batter and starter into the normal equation terms."""
    pairs = write_and_reread(
        against_known_starter(matchups)
        .groupBy(
            *exprs(
                "season",
                "player_id AS batter",
                "concat(opp, '/', starter_name) AS starter",
            )
        )
        .agg(*exprs("count(*) AS n", "sum(fantasy_score) AS total"))
    )
    # Materialize this small table so Spark knows its size and plans a broadcast join up front.
    means = write_and_reread(
        pairs.groupBy("season").agg(expr("sum(total) / sum(n) AS mean"))
    )
    batter_totals = pairs.groupBy(*_BATTER).agg(
        *exprs("sum(n) AS batter_n", "sum(total) AS batter_total")
    )
    return write_and_reread(
        join_lookup(
            join_lookup(pairs, means, ["season"]), batter_totals, _BATTER
        ).selectExpr(
            "season",
            "batter",
            "starter",
            "n",
            "mean",
            "total - n * mean AS excess",
            f"n / (batter_n + {penalty}D) AS share",
            "batter_total - batter_n * mean AS batter_excess",
        )
    )


def _partition_pairs(pairs: DataFrame) -> DataFrame:
    """Partition pairs by `lane` and checkpoint them in a session that preserves partitioning."""
    spark, n_pairs = pairs.sparkSession, pairs.count()
    n_cores = min(
        spark.sparkContext.defaultParallelism, 1 + n_pairs // _MIN_PAIRS_PER_PARTITION
    )
    n_partitions = n_cores * (1 + n_pairs // (n_cores * _PAIRS_PER_PARTITION))
    spark_conf = {
        # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(n_partitions),
    }
    partition_id = f"pmod(hash(season, batter), {n_partitions}) AS lane"
    residual = "excess - share * batter_excess AS residual"
    pairs = pairs.selectExpr(
        partition_id, "season", "batter", "starter", "n", "share", residual
    )
    return checkpoint(
        _repartition_by_id(rebind_to_session(fork_session(spark, spark_conf), pairs))
    )


def _repartition_by_id(rows: DataFrame) -> DataFrame:
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(n_partitions, "lane")


def _with_matrix_product(
    state: DataFrame, pairs: DataFrame, starter_partitions: DataFrame
) -> DataFrame:
    """Add `step` (the preconditioned residual) and `product` (the system matrix times `step`)."""
    steps = state.join(starter_partitions, _STARTER).selectExpr(
        "explode(lanes) AS lane", *_STARTER, "residual / diagonal AS step"
    )
    batter_sums = (
        pairs.join(_repartition_by_id(steps).hint("shuffle_hash"), ["lane", *_STARTER])
        .groupBy("lane", *_BATTER)
        .agg(expr("sum(n * step) AS faced"))
    )
    corrections = pairs.join(batter_sums.hint("shuffle_hash"), ["lane", *_BATTER])
    corrections = corrections.groupBy("lane", *_STARTER).agg(
        expr("sum(share * faced) AS echo")
    )
    return (
        state.unionByName(corrections, allowMissingColumns=True)
        .groupBy(*_STARTER)
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in (*_STATE_COLUMNS, "echo"))))
        .selectExpr(
            *_STARTER,
            *_STATE_COLUMNS,
            "residual / diagonal AS step",
            "residual - echo AS product",
        )
    )


def _solve_starter_effects(
    pairs: DataFrame, penalty: float, tolerance: float, max_iter: int
) -> DataFrame:
    """Solve for starter effects by preconditioned conjugate gradients, with batters eliminated.

    The Chronopoulos and Gear (1989) variant makes both inner products of an iteration available
    together, so they are computed while checkpointing. Only scalar metrics reach the driver.
    """
    spark = pairs.sparkSession
    pairs = _partition_pairs(pairs)
    starter_partitions = checkpoint(
        pairs.groupBy(*_STARTER).agg(expr("collect_set(lane) AS lanes"))
    )
    state = pairs.groupBy(*_STARTER).agg(
        *exprs(
            f"sum(n) + {penalty}D AS diagonal",
            "sum(residual) AS residual",
            "0D AS effect",
            "0D AS direction",
            "0D AS image",
        )
    )
    previous_norm, alpha = float("inf"), 1.0
    for _ in range(max_iter):
        state, metrics = checkpoint_and_measure(
            _with_matrix_product(state, pairs, starter_partitions),
            "sum(residual * step) AS norm",
            "sum(product * step) AS energy",
            "max(abs(residual)) AS worst",
        )
        # The penalty makes the system diagonally dominant, so this bounds the error in each effect.
        if (metrics["worst"] or 0) / penalty <= tolerance:
            return rebind_to_session(spark, state.select(*_STARTER, "effect"))
        beta = metrics["norm"] / previous_norm
        alpha = metrics["norm"] / (metrics["energy"] - beta * metrics["norm"] / alpha)
        previous_norm = metrics["norm"]
        direction = f"step + {beta!r}D * direction"
        direction_product = f"product + {beta!r}D * image"
        state = state.selectExpr(
            *_STARTER,
            "diagonal",
            f"{direction} AS direction",
            f"{direction_product} AS image",
            f"effect + {alpha!r}D * ({direction}) AS effect",
            f"residual - {alpha!r}D * ({direction_product}) AS residual",
        )
    raise ArithmeticError(f"The ratings did not converge in {max_iter} steps.")


def fit_batter_starter_ratings(
    matchups: DataFrame,
    penalty: float = 20.0,
    tolerance: float = 1e-7,
    max_iter: int = 500,
) -> DataFrame:
    """Rate batters and starters per season as the mean score plus their ridge regression effect.

    Lower ratings are better for pitchers. Regularization shrinks each effect towards 0, equivalent
    to adding `penalty` average starts.
    """
    pairs = _aggregate_matchup_pairs(matchups, penalty)
    with_effects = join_lookup(
        pairs, _solve_starter_effects(pairs, penalty, tolerance, max_iter), _STARTER
    )

    def compute_ratings(role: str, effect_sql: str) -> DataFrame:
        return with_effects.groupBy(
            *exprs("season", f"'{role}' AS role", f"{role} AS id")
        ).agg(*exprs("sum(n) AS n_starts", f"max(mean) + {effect_sql} AS rating"))

    batter_ratings = compute_ratings(
        "batter", f"sum(excess - n * effect) / (sum(n) + {penalty}D)"
    )
    return batter_ratings.unionByName(compute_ratings("starter", "max(effect)"))
