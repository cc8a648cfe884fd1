"""Tests for the query plan properties and session settings required on a large cluster."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from slatecraft.operators.groups import (
    PrecedingSum,
    PrecedingValues,
    join_lookup,
    with_preceding,
    with_rank,
)
from slatecraft.queries import search_logs, seasons
from slatecraft.session import (
    ScratchSpace,
    build_session,
    new_work_folder,
    get_shared_folder,
    fork_session,
)
from slatecraft.sources import projections, season_pages
from slatecraft.sources.page_files import filter_slate_pages
from slatecraft.sources.tables import read_table
from tests.support.tables import frame


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def nothing_is_small(spark):
    """Configure Spark to plan small test inputs as it would large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def test_lookup_join_splits_skewed_partition(spark, nothing_is_small):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 500) AS key"
    )
    joined_df = (
        join_lookup(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .max("id", "count")
    )
    assert {row.key: row[2] for row in joined_df.collect()}[None] == 30_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_running_aggregates_propagate_across_blocks(spark):
    values = [1, None, 2, 3, None, None, None, None, 4, 5, None, 6]
    df = frame(
        spark,
        "key int, i int, value int",
        [(key, *row) for key in (0, 1) for row in enumerate(values)],
    )
    result = with_preceding(
        df,
        ["key"],
        "i",
        "i div 2",
        total=PrecedingSum("value"),
        last=PrecedingValues("value", 3),
    ).collect()
    assert len(result) == 2 * len(values)
    for row in result:
        preceding = [value for value in values[: row.i] if value]
        assert (row.total, row.last) == (sum(preceding), preceding[::-1][:3])


def test_ranks_continue_across_blocks(spark):
    values = [1e9, 7.01, 7.0, 7.0, 0.0, -0.0, -1e-9, -50.0]
    df = frame(spark, "key int, value double", [(0, value) for value in values])
    assert sorted(
        row.place for row in with_rank(df, ["key"], "value", "place").collect()
    ) == [
        1,
        2,
        3,
        3,
        5,
        5,
        7,
        8,
    ]


def test_versions_are_deduplicated_before_shuffle_and_columns_are_pruned(
    spark, data_dir, nothing_is_small
):
    plan = get_executed_plan(seasons.team_stints(spark, data_dir))
    assert "row_number(), 1, Partial" in plan
    assert (
        "season:int,row_no:int,fetched_at:timestamp,team:string,inngs:string>" in plan
    )


def test_picks_are_partially_aggregated_before_shuffle(
    spark, data_dir, nothing_is_small
):
    plan = get_executed_plan(search_logs.lineup_scores(spark, data_dir))
    assert "Exchange" not in plan[plan.index("partial_sum") : plan.index("posexplode")]
    assert "picks:array<struct<player_no:int>>" in plan


def test_site_filter_is_pushed_down_to_scan(spark, data_dir, nothing_is_small):
    pages = filter_slate_pages(read_table(spark, data_dir, "slate_pages"), ["solo"])
    assert "StringStartsWith(path,data/solo/)" in get_executed_plan(pages)


def test_pages_are_filtered_before_html_is_shuffled(spark, data_dir, nothing_is_small):
    crawled_pages, requests = (
        read_table(spark, data_dir, t) for t in ("season_pages", "lineup_requests")
    )
    snapshots = projections.get_projection_snapshots(
        read_table(spark, data_dir, "slate_pages")
    )
    for latest_df in (
        season_pages.get_latest_pages(
            crawled_pages, requests.selectExpr("folder AS url")
        ),
        projections.get_latest_snapshots(snapshots, requests),
    ):
        plan_above_scan = get_executed_plan(latest_df).partition("FileScan")[0]
        assert (
            "BroadcastHashJoin"
            in plan_above_scan.rpartition("Exchange hashpartitioning")[2]
        )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        data_file = Path(
            scratch.save(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert data_file.exists()
    assert not data_file.parents[1].exists()


def test_forked_session_inherits_modifiable_config_without_changing_parent(
    spark, nothing_is_small
):
    build_session(settings={"spark.task.maxFailures": "7"})
    forked = fork_session(spark, {"spark.sql.adaptive.enabled": "false"})
    assert forked.conf.get("spark.sql.shuffle.partitions") == "32"
    assert [s.conf.get("spark.sql.adaptive.enabled") for s in (spark, forked)] == [
        "true",
        "false",
    ]


def test_work_folder_is_under_checkpoint_dir(spark):
    assert new_work_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
