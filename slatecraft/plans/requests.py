"""Lineup requests: pick pitchers by projected points, then batters by wOBA on remaining salary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slatecraft.operators.lineups.attempts import concat_player_names, with_line_no
from slatecraft.operators.pools import (
    DEFAULT_AB_MIN,
    REQUEST_FILTER_COLUMNS,
    is_not_denied,
    is_qualified,
)
from slatecraft.operators.search.packing import pack_pools
from slatecraft.operators.search.settings import Settings
from slatecraft.operators.search.stages import StageSettings, search_in_two_stages
from slatecraft.plans.loading import load_pools
from slatecraft.session import checkpoint, write_and_reread
from slatecraft.sources.committed import CommittedLines, CommittedTable
from slatecraft.sources.projections import get_projection_snapshots
from slatecraft.sources.stored import IDS_PER_PARTITION, id_range_partition
from slatecraft.sources.tables import SCHEMAS

_ROSTER_KEYS = ("folder", "request_id")
_PLAYER_COLUMNS = (
    "player_no",
    "name",
    "team",
    "opposing_team",
    "salary",
    "proj_points",
    "woba",
)


def get_roster_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    """Return the roster table, with one row per successful request and slot."""
    schema = """folder string, request_id bigint, slot string, slot_position string, line_no int,
        player_no int, name string, team string, opposing_team string, salary decimal(18,2),
        proj_points double, woba double, request_range bigint"""
    return CommittedTable(
        spark, f"{output_dir}/rosters", schema, ["request_range"], sort_by=_ROSTER_KEYS
    )


def get_roster_text_store(spark: SparkSession, output_dir: str) -> CommittedLines:
    """Return the store of single-line player name files, one per roster, by request ID."""
    schema = "request_range bigint, request_id bigint, line string"
    index_cols = ["request_range", "request_id"]
    return CommittedLines(
        spark, f"{output_dir}/roster_names", schema, index_cols, in_folders=True
    )


def _explode_roster_slots(
    results: DataFrame, pools: DataFrame, template: DataFrame
) -> DataFrame:
    """Explode each request into its template slots and join the pool columns for its `picks`."""
    template = template.selectExpr(
        "collect_list(struct(slot, position AS slot_position))"
    )
    roster_slots = (
        results.withColumn("template", template.scalar())
        .selectExpr("* EXCEPT (template)", "inline(template)")
        .selectExpr(
            "*",
            "get(filter(picks, pick -> pick.slot = slot), 0).player_no AS player_no",
        )
        .join(pools, ["folder", "player_no"], "left")
    )
    return with_line_no(roster_slots, "request_id").selectExpr(
        "folder",
        "request_id",
        "slot",
        "slot_position",
        "status",
        "if(status = 'ok', line_no, NULL) AS line_no",
        *_PLAYER_COLUMNS,
    )


def build_two_stage_rosters(
    requests: DataFrame,
    pools: DataFrame,
    slots: DataFrame,
    seed: int = 0,
    stages: StageSettings = StageSettings(),
) -> DataFrame:
    """Return one row per request and slot, with the request's `status` and, if `ok`, the player.

    The deny list applies to both stages; the allow list and the at-bat minimum only to batters.
    """
    requests = requests.fillna({"iters": Settings.iters}).withColumn(
        "run_id", col("request_id")
    )
    runs, players = (
        df.withColumnRenamed("folder", "slate_id") for df in (requests, pools)
    )
    packed_pools = pack_pools(players, traits=REQUEST_FILTER_COLUMNS)
    player_filters = is_not_denied("player"), is_qualified("player")
    pool_folders = pools.filter("player_no = 0").selectExpr(
        "folder", "true AS has_pool"
    )
    results = (
        requests.join(pool_folders, "folder", "left")
        .join(
            search_in_two_stages(
                runs, packed_pools, slots, stages, seed, *player_filters
            ),
            "run_id",
            "left",
        )
        .selectExpr(
            "folder",
            "request_id",
            "concat(pitchers, second_batters) AS picks",
            """CASE WHEN has_pool IS NULL THEN 'no_pool' WHEN pitchers IS NULL THEN 'no_pitchers'
                WHEN second_batters IS NULL THEN 'no_batters' ELSE 'ok' END AS status""",
        )
    )
    template = slots.filter(col("template_id") == stages.first.template_id)
    return _explode_roster_slots(results, pools, template)


def serve_requests(
    pages: DataFrame,
    requests: DataFrame,
    slots: DataFrame,
    output_dir: str,
    seed: int = 0,
    stages: StageSettings = StageSettings(),
    requests_per_partition: int = IDS_PER_PARTITION,
) -> DataFrame:
    """Process `requests`, overwrite their stored rosters and return the results.

    Writes to the roster table and the roster text store. If a request no longer yields a roster,
    its previous one is deleted. Output for other requests is unchanged.
    """
    spark = pages.sparkSession
    pools = write_and_reread(
        load_pools(get_projection_snapshots(pages), output_dir, requests)
    )
    results = checkpoint(build_two_stage_rosters(requests, pools, slots, seed, stages))
    request_range = id_range_partition("request_id", requests_per_partition).alias(
        "request_range"
    )
    request_keys = requests.select(request_range, "request_id")
    rosters = results.filter("status = 'ok'").select("*", request_range)
    get_roster_table(spark, output_dir).replace(rosters, request_keys)
    lines = rosters.groupBy(*request_keys.columns).agg(
        concat_player_names().alias("line")
    )
    get_roster_text_store(spark, output_dir).replace(lines, request_keys)
    return results.drop("folder")


def serve_request(
    pages: DataFrame,
    slots: DataFrame,
    output_dir: str,
    folder: str,
    ab_min: int = DEFAULT_AB_MIN,
    iters: int = Settings.iters,
    allow_teams: Sequence[str] = (),
    deny_teams: Sequence[str] = (),
    seed: int = 0,
    request_id: int = 0,
    stages: StageSettings = StageSettings(),
) -> DataFrame:
    """Build a single request from the arguments and run `serve_requests` on it."""
    request = (request_id, folder, ab_min, iters, list(allow_teams), list(deny_teams))
    requests = pages.sparkSession.createDataFrame([request], SCHEMAS["lineup_requests"])
    folder_pages = pages.filter(col("path").startswith(f"{folder}/"))
    return serve_requests(folder_pages, requests, slots, output_dir, seed, stages)
