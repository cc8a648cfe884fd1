"""Streaming jobs, backfilled from the archived tables in several micro-batches."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from slatecraft.queries.search_logs import read_search_log
from slatecraft.session import new_work_folder
from slatecraft.sources.tables import get_table_path
from slatecraft.streaming import attempts, logs, pages
from slatecraft.streaming.runtime import StreamJob, replay_as_stream


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_as_stream(
        spark, get_table_path(data_dir, table), table, new_work_folder(spark, "inbox")
    )


def _run_streaming_job(job: StreamJob) -> DataFrame:
    """Run a job with one state partition per core, since each writes files in every micro-batch."""
    return job.catch_up(state_partitions=job.spark.sparkContext.defaultParallelism)


def stream_player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each slate's player pool as page snapshots arrive."""
    stream_df = _replay_table(spark, data_dir, "slate_pages")
    job = pages.live_player_pools(stream_df, new_work_folder(spark, "live-pools"))
    return _run_streaming_job(job).drop("opposing_team", "woba")


def stream_slate_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each slate has both of the pages required to start its searches."""
    stream_df = _replay_table(spark, data_dir, "slate_pages")
    return _run_streaming_job(
        pages.live_slate_readiness(stream_df, new_work_folder(spark, "readiness"))
    )


def stream_batter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each batter's season point totals as game log rows and corrections arrive."""
    stream_df = _replay_table(spark, data_dir, "game_logs")
    return _run_streaming_job(
        logs.live_batter_totals(stream_df, new_work_folder(spark, "totals"))
    )


def stream_starter_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of starts and team log rows, which may arrive in either order."""
    streams = [
        _replay_table(spark, data_dir, table) for table in ("game_logs", "team_logs")
    ]
    return _run_streaming_job(
        logs.stream_starter_pairs(*streams, new_work_folder(spark, "pairs"))
    )


def stream_best_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the best lineup from each search."""
    search_log = replace(
        read_search_log(spark, data_dir),
        ants=_replay_table(spark, data_dir, "ant_lineups"),
    )
    return _run_streaming_job(
        attempts.live_best_lineups(search_log, new_work_folder(spark, "board"))
    )


def stream_search_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, dead ends and active runs per slate in one-minute windows."""
    stream_df = _replay_table(spark, data_dir, "ant_lineups")
    job = attempts.live_search_throughput(
        stream_df, new_work_folder(spark, "throughput")
    )
    return _run_streaming_job(job)
