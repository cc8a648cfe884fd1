"""Streaming jobs over projection page snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, map_from_entries, struct

from slatecraft.functions import exprs
from slatecraft.operators.pools import (
    POOL_COLUMNS,
    POOL_INPUT_COLUMNS,
    build_player_pools,
)
from slatecraft.plans.loading import FAULTS_SCHEMA
from slatecraft.session import ScratchSpace
from slatecraft.sources import projections
from slatecraft.streaming.runtime import (
    BatchLog,
    StreamJob,
    for_each_batch,
    make_upsert_resolver,
)

_POOLS_SCHEMA = """folder string, players array<struct<player_no: int, name: string, position: string,
    team: string, opposing_team: string, salary: decimal(18,2), proj_points: double,
    woba: double>>"""
_READINESS_SCHEMA = """folder string, batting_at timestamp, pitching_at timestamp, ready_at timestamp,
    n_refreshes bigint"""


def _track_latest_snapshots(pages: DataFrame) -> DataFrame:
    """Track each folder's latest parsed snapshots (`saves`) and whether the batch changed them.

    A rejected snapshot also gets its own state key, `rejected`, so it is reported even if late.
    """
    parsed = projections.parse_snapshots(projections.get_projection_snapshots(pages))
    keys_expr = "if(size(faults) = 0, array(NULL), array(NULL, struct(kind, saved_at)))"
    # Negate the arrival time so that ties on `saved_at` resolve to the earliest arrival.
    snapshot_expr = """struct(saved_at, -arrival AS seniority, kind, path, faults,
        map_entries(cells) AS cells)"""
    latest_per_kind = ", ".join(
        f"max(if(kind = '{kind}', save, NULL))" for kind in projections.PAGE_KINDS
    )
    return (
        projections.prune_cells(parsed, POOL_INPUT_COLUMNS)
        .selectExpr("*", "unix_micros(current_timestamp()) AS arrival")
        .selectExpr(
            "folder",
            "kind",
            "arrival",
            f"{snapshot_expr} AS save",
            f"explode({keys_expr}) AS rejected",
        )
        .groupBy("folder", "rejected")
        .agg(
            *exprs(
                f"array_compact(array({latest_per_kind})) AS saves",
                "max(arrival) AS arrival",
            )
        )
        .selectExpr("*", "array_contains(saves.seniority, -arrival) AS is_changed")
    )


def get_rejected_snapshot_log(spark: SparkSession, output: str) -> BatchLog:
    """Return the log of snapshots rejected by `live_player_pools`, one row per invalid header."""
    return BatchLog(spark, f"{output}/rejected_saves", FAULTS_SCHEMA)


def live_player_pools(pages: DataFrame, output: str) -> StreamJob:
    """Maintain each folder's player pool from its latest batting and pitching snapshots.

    The state store holds the snapshots without their HTML, and each micro-batch rebuilds the pools
    whose snapshots changed. A removed pool is stored as a tombstone row with no players.
    """
    spark = pages.sparkSession
    quarantine = get_rejected_snapshot_log(spark, output)
    pools_log = BatchLog(
        spark, f"{output}/live_pools", _POOLS_SCHEMA, make_upsert_resolver(["folder"])
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark) as scratch:
            updates = scratch.save(batch.filter("is_changed"))
            rejected = updates.filter("rejected IS NOT NULL").selectExpr(
                "inline(saves)"
            )
            quarantine.write(projections.get_page_errors(rejected), batch_id)
            updated_folders = updates.filter("rejected IS NULL")
            latest_snapshots = updated_folders.selectExpr("folder", "inline(saves)")
            players = collect_list(struct("player_no", *POOL_COLUMNS)).alias("players")
            pool_players = build_player_pools(
                latest_snapshots.withColumn("cells", map_from_entries("cells"))
            )
            players_by_folder = pool_players.groupBy("folder").agg(players)
            pools_log.write(
                updated_folders.select("folder").join(
                    players_by_folder, "folder", "left"
                ),
                batch_id,
            )

    writer = for_each_batch(
        _track_latest_snapshots(pages), process_batch, f"{output}/live_pools_progress"
    )
    return StreamJob(
        spark, writer, lambda: pools_log.read().selectExpr("folder", "inline(players)")
    )


def live_slate_readiness(pages: DataFrame, output: str) -> StreamJob:
    """Track per folder when each page was first saved, when both existed, and refreshes since.

    A late-arriving snapshot can move a folder's `ready_at` earlier, so the state store holds the
    timestamps of all of the folder's snapshots.
    """
    readiness_log = BatchLog(
        pages.sparkSession,
        f"{output}/readiness",
        _READINESS_SCHEMA,
        make_upsert_resolver(["folder"]),
    )
    timestamp_exprs = (
        f"collect_set(if(kind = '{kind}', saved_at, NULL)) AS {kind}"
        for kind in projections.PAGE_KINDS
    )
    updates = (
        projections.get_projection_snapshots(pages)
        .groupBy("folder")
        .agg(*exprs(*timestamp_exprs))
        .selectExpr(
            "folder",
            "array_min(batting) AS batting_at",
            "array_min(pitching) AS pitching_at",
            """if(batting_at IS NULL OR pitching_at IS NULL, NULL,
                greatest(batting_at, pitching_at)) AS ready_at""",
            "bigint(size(filter(concat(batting, pitching), at -> at > ready_at))) AS n_refreshes",
        )
    )
    writer = for_each_batch(
        updates, readiness_log.write, f"{output}/readiness_progress"
    )
    return StreamJob(pages.sparkSession, writer, readiness_log.read)
