"""Tests for streaming job restarts and failure recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from slatecraft.queries import streams, streams_sql
from slatecraft.queries.search_logs import read_search_log
from slatecraft.streaming import attempts, logs, pages, runtime
from slatecraft.streaming.runtime import (
    BatchLog,
    read_file_stream,
    make_upsert_resolver,
)
from tests.support import page_model
from tests.support.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.support.tables import (
    timestamp_at,
    write_stream_file,
    group_rows,
    make_slate_snapshots,
)


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    [
        (
            pages.live_slate_readiness,
            ["slate_pages"],
            streams_sql.STREAM_SLATE_READINESS,
        ),
        (logs.live_batter_totals, ["game_logs"], streams_sql.STREAM_BATTER_TOTALS),
        (
            logs.stream_starter_pairs,
            ["game_logs", "team_logs"],
            streams_sql.STREAM_STARTER_JOIN,
        ),
        (
            attempts.live_search_throughput,
            ["ant_lineups"],
            streams_sql.STREAM_SEARCH_THROUGHPUT,
        ),
    ],
    ids=["readiness", "totals", "pairs", "throughput"],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, odd_tables, odd_dir, tmp_path, output, job, tables, sql
):
    for half in (0, 1):
        for name in tables:
            write_stream_file(
                tmp_path / name, name, odd_tables[name][half::2] + odd_tables[name][:5]
            )
        result = job(
            *(read_file_stream(spark, str(tmp_path / name), name) for name in tables),
            output,
        ).catch_up()
    assert_same_rows(result, run_duckdb_query(odd_dir, sql))


def test_batch_retry_is_idempotent_after_post_write_failure(
    spark, odd_tables, odd_dir, tmp_path, output, monkeypatch
):
    for half in (0, 1):
        write_stream_file(
            tmp_path / "inbox", "ant_lineups", odd_tables["ant_lineups"][half::2]
        )
    input_stream = read_file_stream(
        spark, str(tmp_path / "inbox"), "ant_lineups", files_per_batch=1
    )
    search_log = replace(read_search_log(spark, odd_dir), ants=input_stream)
    original_write = BatchLog.write

    def write_then_fail(batch_log, df, batch_id):
        original_write(batch_log, df, batch_id)
        if batch_id == 1:
            raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "write", write_then_fail)
        attempts.live_best_lineups(search_log, output).catch_up()
    best_lineups = attempts.live_best_lineups(search_log, output).catch_up()
    assert_same_rows(
        best_lineups, run_duckdb_query(odd_dir, streams_sql.STREAM_BEST_LINEUPS)
    )


@pytest.mark.parametrize(
    ("job", "tables", "sql"),
    [
        (
            logs.stream_starter_pairs,
            ["game_logs", "team_logs"],
            streams_sql.STREAM_STARTER_JOIN,
        ),
        (
            attempts.live_search_throughput,
            ["ant_lineups"],
            streams_sql.STREAM_SEARCH_THROUGHPUT,
        ),
    ],
    ids=["pairs", "throughput"],
)
def test_late_rows_within_watermark_delay_are_included(
    spark, odd_tables, odd_dir, tmp_path, output, job, tables, sql
):
    for name in tables:
        for half in (0, 1):
            write_stream_file(tmp_path / name, name, odd_tables[name][half::2])
    input_streams = [
        read_file_stream(spark, str(tmp_path / name), name, files_per_batch=1)
        for name in tables
    ]
    assert_same_rows(
        job(*input_streams, output, max_delay="10 days").catch_up(),
        run_duckdb_query(odd_dir, sql),
    )


def test_completed_batches_are_compacted_into_fewer_files(spark, output, monkeypatch):
    monkeypatch.setattr(runtime, "_MERGE_WIDTH", 3)
    batch_log = BatchLog(
        spark, output, "key long, value long", make_upsert_resolver(["key"])
    )
    # Batch 9 compacts all earlier batches and is written twice to simulate a retry after a failure.
    for batch_id in [*range(10), 9, 10]:
        batch_log.write(
            spark.range(batch_id, batch_id + 1).selectExpr(
                "id % 4 AS key", "id AS value"
            ),
            batch_id,
        )
    assert dict(batch_log.read().collect()) == {0: 8, 1: 9, 2: 10, 3: 7}
    assert len(batch_log.read().inputFiles()) == 3


def test_streamed_pools_match_reference_model(spark, data_dir):
    expected = page_model.build_pools(page_model.load_projection_history(data_dir))
    streamed_df = streams.stream_player_pools(spark, data_dir)
    assert_same_rows(
        streamed_df,
        [{name: row[name] for name in streamed_df.columns} for row in expected],
    )


def test_pools_are_upserted_deleted_and_not_restored_by_stale_snapshots(
    spark, tmp_path, output
):
    def ingest_snapshots(snapshots: list) -> dict[str, set[str]]:
        write_stream_file(tmp_path / "inbox", "slate_pages", snapshots)
        job = pages.live_player_pools(
            read_file_stream(spark, str(tmp_path / "inbox"), "slate_pages"), output
        )
        return {
            folder: {p["name"][:3] for p in pool}
            for folder, pool in group_rows(
                collect_rows(job.catch_up()), "folder"
            ).items()
        }

    def make_snapshots(folder: str, hours: int, prefix: str) -> list:
        return make_slate_snapshots(folder, hours=hours, prefix=prefix)

    first_batch = (
        make_snapshots("a", 1, "one")
        + make_snapshots("b", 1, "one")
        + make_snapshots("c", 1, "one")[:1]
        + make_snapshots("d", 1, "one")
    )
    assert ingest_snapshots(first_batch) == {"a": {"one"}, "b": {"one"}, "d": {"one"}}
    second_batch = [
        *make_snapshots("a", 2, "two"),
        ("b/batting.html", timestamp_at(3), ""),
        *make_snapshots("c", 0, "old")[1:],
        *make_snapshots("d", 0, "old"),
    ]
    expected = {"a": {"two"}, "c": {"one", "old"}, "d": {"one"}}
    assert ingest_snapshots(second_batch) == expected
    assert ingest_snapshots(make_snapshots("b", 2, "two")) == expected
    assert (
        spark.read.parquet(f"{output}/live_pools/data").filter("folder = 'd'").count()
        == 1
    )
    assert {
        row.path
        for row in pages.get_rejected_snapshot_log(spark, output).read().collect()
    } == {"b/batting.html"}
