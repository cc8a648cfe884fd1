"""Find the record-setting and winning attempts of a search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatecraft.operators.groups import (
    PRECEDING_ROWS_FRAME,
    first_per_group,
    window_spec_sql,
)


def get_winning_attempts(attempts: DataFrame) -> DataFrame:
    """Return each run's highest-scoring attempt if its score is positive, the earliest on ties."""
    return first_per_group(
        attempts.filter("score > 0"), ["run_id"], "score DESC, iter, ant"
    )


def previous_best_expr(keys: list[str], score_threshold: str) -> str:
    """Return SQL for the greater of `score_threshold` and the best earlier score per `keys`."""
    return f"greatest(max(score) OVER ({window_spec_sql(keys, 'iter, ant')} {PRECEDING_ROWS_FRAME}), {score_threshold})"


def _filter_improving_attempts(
    attempts: DataFrame, keys: list[str], score_threshold: str
) -> DataFrame:
    with_previous_best = attempts.withColumn(
        "previous_best", expr(previous_best_expr(keys, score_threshold))
    )
    return with_previous_best.filter("score > previous_best")


def find_record_lineups(attempts: DataFrame, score_threshold: str = "0D") -> DataFrame:
    """Return the attempts that beat `score_threshold` and all earlier attempts in their run.

    Results are numbered by `record_no`. A record of the run is also a record within its bucket, so
    buckets of at most 256 iterations by 256 ants are pre-filtered, and only the few remaining
    candidates are sorted per run.
    """
    bucket_keys = ["run_id", "shiftright(iter, 8)", "shiftright(ant, 8)"]
    candidates = _filter_improving_attempts(
        attempts.filter(f"score > {score_threshold}"), bucket_keys, score_threshold
    )
    return _filter_improving_attempts(
        candidates, ["run_id"], score_threshold
    ).selectExpr(
        "*",
        f"row_number() OVER ({window_spec_sql(['run_id'], 'iter, ant')}) AS record_no",
    )
