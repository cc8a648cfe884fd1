"""Streaming jobs over the attempts logged by running searches."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import sort_array

from slatecraft.functions import exprs
from slatecraft.operators.lineups.attempts import (
    ATTEMPT_KEYS,
    SearchLog,
    score_attempts,
)
from slatecraft.operators.search.records import get_winning_attempts
from slatecraft.streaming.runtime import (
    BatchLog,
    StreamJob,
    for_each_batch,
    make_upsert_resolver,
)


def live_best_lineups(log: SearchLog, output: str) -> StreamJob:
    """Maintain a leaderboard of each run's best lineup. `log.ants` is a stream; the rest is static.

    Each micro-batch upserts its best attempts without a leaderboard lookup. Conflicts within a run
    resolve to the best row rather than the latest, so arrival order does not matter.
    """
    schema = """run_id bigint, iter int, ant int, score double, salary decimal(18,2),
        player_nos array<int>"""
    spark = log.ants.sparkSession
    leaderboard = BatchLog(spark, f"{output}/live_best", schema, get_winning_attempts)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        best_attempts = get_winning_attempts(
            score_attempts(replace(log, ants=batch), "player_nos")
        )
        leaderboard.write(
            best_attempts.withColumn("player_nos", sort_array("player_nos")), batch_id
        )

    attempts = log.ants.select(*ATTEMPT_KEYS, "slate_id", "picks")
    writer = for_each_batch(attempts, process_batch, f"{output}/live_best_progress")
    return StreamJob(spark, writer, leaderboard.read)


def live_search_throughput(
    ants: DataFrame, output: str, max_delay: str | None = None
) -> StreamJob:
    """Count attempts, dead ends and active runs per slate and minute.

    By default late attempts are never dropped. `max_delay` (such as "1 day") sets a watermark so
    the state store can evict older windows.
    """
    window_keys = ["slate_id", "window_start"]
    schema = "slate_id bigint, window_start timestamp, n_ants bigint, n_dead_ends bigint, n_runs bigint"
    throughput_log = BatchLog(
        ants.sparkSession,
        f"{output}/throughput",
        schema,
        make_upsert_resolver(window_keys),
    )
    # Emit two events per attempt: one for the attempt and one for its run. After deduplication,
    # plain counts are enough, so the aggregation needs no set of run ids per window.
    events = ants.selectExpr(
        "slate_id",
        "run_id",
        "timestamp_seconds(floor(unix_seconds(finished_at) / 60) * 60) AS window_start",
        """stack(2, iter, ant, coalesce(array_size(picks), 0) = 0, int(NULL), int(NULL), false)
            AS (iter, ant, is_dead_end)""",
    )
    counts = (
        (events.withWatermark("window_start", max_delay) if max_delay else events)
        .distinct()
        .groupBy(*window_keys)
        .agg(
            *exprs(
                "count(ant) AS n_ants",
                "count_if(is_dead_end) AS n_dead_ends",
                "count_if(ant IS NULL) AS n_runs",
            )
        )
    )
    return StreamJob(
        ants.sparkSession,
        for_each_batch(counts, throughput_log.write, f"{output}/throughput_progress"),
        throughput_log.read,
    )
