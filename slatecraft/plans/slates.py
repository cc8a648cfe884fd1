"""Build lineups from page snapshots with one search per slate or a parameter sweep over alpha."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit

from slatecraft.functions.paths import extract_year_month
from slatecraft.operators.search.colony_search import ColonySearch
from slatecraft.operators.search.packing import pack_pools
from slatecraft.operators.search.settings import (
    DEPOSIT_DIVISORS,
    SETTING_NAMES,
    Settings,
)
from slatecraft.plans.loading import add_pools, load_pools
from slatecraft.plans.searches import in_waves, wave_searches, winner_schema
from slatecraft.session import SnapshotStore, checkpoint, write_and_reread
from slatecraft.sources.committed import CommittedTable
from slatecraft.sources.page_files import filter_slate_pages
from slatecraft.sources.projections import get_projection_snapshots, get_slate_folders
from slatecraft.sources.stored import ParquetTable

# The site whose lineups have one pitcher.
ONE_PITCHER_SITE = "solo"
# A sweep tries alpha from 0.6 to 1.6, for 100 iterations each.
SWEEP_ALPHAS = tuple(tenths / 10 for tenths in range(6, 17))
SWEEP_SETTINGS = Settings(iters=100)


def get_unsolved_table(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Return the table of folders whose latest search had no pool or found no lineup."""
    schema = "folder string, reason string, month int"
    return ParquetTable(spark, f"{output_dir}/unsolved_slates", schema, ["month"])


def get_sweep_winner_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    """Return the table of completed searches from all sweeps, indexed by slate date."""
    schema = f"{winner_schema('string')}, slate_date date"
    return CommittedTable(
        spark, f"{output_dir}/sweep_winners", schema, ["slate_date"], ["run_id"]
    )


def _explode_lineups_with_names(results: DataFrame, pool: DataFrame) -> DataFrame:
    """Return one row per result and slot, with the player's name."""
    player_lookup = pool.select("slate_id", "player_no", "name", "proj_points")
    return (
        results.selectExpr("slate_id", "alpha", "score", "inline(lineup)")
        .join(player_lookup, ["slate_id", "player_no"], "left")
        .selectExpr(
            "slate_id AS folder",
            "alpha",
            "slot",
            "slot_position",
            "player_no",
            "name",
            "salary",
            "proj_points",
            "score",
        )
    )


def search_single_stage_lineups(
    pages: DataFrame,
    slots: DataFrame,
    output_dir: str,
    dates: Sequence[datetime.date] | None = None,
    seed: int = 0,
    site: str = ONE_PITCHER_SITE,
    settings: Settings = Settings(),
    divisors: Mapping[str, float] = DEPOSIT_DIVISORS,
) -> DataFrame:
    """Search each of a site's slates once and return its best lineup, one row per slot.

    `dates` defaults to all dates. Folders with no lineup are reported to `unsolved_slates`.
    """
    pages = filter_slate_pages(pages, [site], dates)
    pool = write_and_reread(
        load_pools(get_projection_snapshots(pages), output_dir).withColumnRenamed(
            "folder", "slate_id"
        )
    )
    runs = settings.fill(
        pool.filter("player_no = 0").selectExpr("slate_id AS run_id", "slate_id")
    )
    search = ColonySearch(runs, pack_pools(pool, [settings.metric]), slots, divisors)
    results = checkpoint(search.best(seed))
    folders = get_slate_folders(pages).withColumn("month", extract_year_month("folder"))
    unsolved = (
        folders.join(
            results.selectExpr("slate_id AS folder", "status"), "folder", "left"
        )
        .filter("NOT status <=> 'ok'")
        .selectExpr("*", "coalesce(status, 'no_pool') AS reason")
    )
    get_unsolved_table(pages.sparkSession, output_dir).replace_keys(unsolved, folders)
    return _explode_lineups_with_names(results, pool).drop("alpha")


def run_alpha_sweep(
    pages: DataFrame,
    slots: DataFrame,
    output_dir: str,
    dates: Sequence[datetime.date] | None = None,
    seed: int = 0,
    site: str = ONE_PITCHER_SITE,
    settings: Settings = SWEEP_SETTINGS,
    alphas: Sequence[float] = SWEEP_ALPHAS,
    wave_size: int | None = None,
    divisors: Mapping[str, float] = DEPOSIT_DIVISORS,
) -> DataFrame:
    """Search each of a site's slates once per alpha, reusing the slate's stored pool.

    A search is keyed by its folder, all of its settings and the seed. Pools and searches that are
    already stored are skipped, and interrupted searches resume from their last snapshot. Stored
    files for other dates are not read.
    """
    partition_filter = col("site") == site
    if dates is not None:
        partition_filter &= col("slate_date").isin(list(dates))
    stored_pools = add_pools(filter_slate_pages(pages, [site], dates), output_dir).read(
        partition_filter
    )
    pool = write_and_reread(stored_pools.withColumnRenamed("folder", "slate_id"))

    alpha_col = explode(lit(sorted(set(map(float, alphas))))).alias("alpha")
    runs = settings.fill(
        pool.filter("player_no = 0").select("slate_id", "slate_date", alpha_col)
    )
    shared_key_parts = [
        seed,
        *(f"{position}:{float(n)}" for position, n in sorted(divisors.items())),
    ]
    run_id = concat_ws("|", "slate_id", *SETTING_NAMES, *map(lit, shared_key_parts))
    runs = runs.withColumn("run_id", run_id)
    winner_table = get_sweep_winner_table(pages.sparkSession, output_dir)
    waves = in_waves(runs, winner_table, wave_size)
    for _, search in wave_searches(waves, pool, slots, [settings.metric], divisors):
        with SnapshotStore(pages.sparkSession, f"{output_dir}/snapshots") as snapshots:
            winner_table.append(search.best(seed, snapshots))
    return _explode_lineups_with_names(
        winner_table.read(runs.select("slate_date", "run_id")), pool
    )
