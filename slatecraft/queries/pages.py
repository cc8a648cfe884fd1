"""Queries on projection page snapshots and contest listings."""

from pyspark.sql import DataFrame, SparkSession

from slatecraft.functions import cells
from slatecraft.operators import pools, prices, saves
from slatecraft.plans import loading
from slatecraft.plans.merges import ProjectionTable, split_by_time
from slatecraft.session import checkpoint, new_work_folder
from slatecraft.sources import listings, projections
from slatecraft.sources.layouts import ColumnLayout, RowLayout
from slatecraft.sources.tables import read_table, read_tables


def _read_current_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "slate_pages")
    return projections.get_latest_snapshots(projections.get_projection_snapshots(pages))


def header_column_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw cells by header from the latest projection pages, including rejected pages."""
    return projections.explode_header_columns(
        projections.parse_snapshots(_read_current_saves(spark, data_dir))
    )


def batting_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest batting pages into a single typed table."""
    pages = read_table(spark, data_dir, "slate_pages")
    return loading.load_player_table(
        pages, "batting", new_work_folder(spark, "batting")
    )


def pitching_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest pitching pages into a single typed table."""
    pages = read_table(spark, data_dir, "slate_pages")
    return loading.load_player_table(
        pages, "pitching", new_work_folder(spark, "pitching")
    )


def listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw player fields from the latest contest listings, including non-starters."""
    return listings.extract_listed_players(
        read_table(spark, data_dir, "listing_pages")
    ).drop("saved_at")


def listing_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the starting players from the latest contest listings."""
    pages = read_table(spark, data_dir, "listing_pages")
    return loading.load_listings(pages, new_work_folder(spark, "listings"))


def declared_layout_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cells using two declarative layouts: projection venues and listing prices."""
    slate_pages, listing_pages = read_tables(
        spark, data_dir, "slate_pages", "listing_pages"
    )
    venue_layout = ColumnLayout(
        {"player": "Name", "home": "Home?", "price": "Salary", "points": "Points"},
        numbers={
            "home": cells.parse_presence_flag,
            "price": cells.parse_salary_in_thousands,
            "points": cells.parse_number_or_zero,
        },
    )
    selectors = listings.FIELD_SELECTORS
    price_layout = RowLayout(
        listings.PLAYER_ROW_SELECTOR,
        {
            "player": selectors["name"],
            "price": selectors["salary"],
            "points": selectors["fppg"],
        },
        numbers={"price": cells.parse_salary_in_dollars, "points": cells.parse_number},
    )
    layouts = {
        "venue": (projections.get_projection_snapshots(slate_pages), venue_layout),
        "prices": (listing_pages, price_layout),
    }
    return loading.load_layouts(layouts, new_work_folder(spark, "layouts"))


def player_pool_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a player pool for each folder with both batting and pitching pages."""
    pages = read_table(spark, data_dir, "slate_pages")
    return loading.store_pools(pages, new_work_folder(spark, "pools")).drop(
        "site", "slate_date"
    )


def slate_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the saved files by site, date, time slot and kind."""
    return saves.build_file_catalog(read_table(spark, data_dir, "slate_pages"))


def missing_slate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages missing from known or requested slates."""
    return saves.find_missing_pages(
        *read_tables(spark, data_dir, "slate_pages", "lineup_requests")
    )


def rejected_projection_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages and read back their rejection reasons."""
    output_dir = new_work_folder(spark, "rejects")
    quarantine = loading.get_page_quarantine(spark, output_dir)
    quarantine.append(
        projections.get_page_errors(
            projections.parse_snapshots(_read_current_saves(spark, data_dir))
        )
    )
    return quarantine.read().drop("saved_at")


def unreadable_projection_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric cells that fail to parse and are loaded as null."""
    return projections.find_unparseable_cells(
        projections.parse_snapshots(_read_current_saves(spark, data_dir))
    )


def qualified_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batters that qualify for each lineup request."""
    pages, requests = read_tables(spark, data_dir, "slate_pages", "lineup_requests")
    requested_snapshots = projections.get_latest_snapshots(
        projections.get_projection_snapshots(pages, ["batting"]), requests
    )
    batters = projections.build_player_table(
        projections.parse_snapshots(requested_snapshots),
        "batting",
        pools.POOL_INPUT_COLUMNS,
    )
    return pools.get_qualified_batters(requests, batters).select(
        "request_id",
        "row_no",
        "name",
        "position",
        "team",
        "opposing_team",
        "salary",
        "woba",
        "proj_points",
    )


def projection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes between consecutive snapshots of each batting page."""
    pages = read_table(spark, data_dir, "slate_pages")
    parsed = projections.parse_snapshots(
        projections.deduplicate_snapshots(
            projections.get_projection_snapshots(pages, ["batting"])
        )
    )
    return saves.detect_projection_changes(
        checkpoint(
            projections.prune_cells(parsed, ["team", "name", *saves.TRACKED_COLUMNS])
        )
    )


def projection_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots in three batches and return the table of all players ever listed."""
    table = ProjectionTable(spark, new_work_folder(spark, "projections"))
    for batch in split_by_time(read_table(spark, data_dir, "slate_pages"), "saved_at"):
        table.apply(batch)
    return table.read()


def cross_site_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each starter's price on the listing site with those on the projection sites."""
    listed_players = listings.extract_listed_players(
        read_table(spark, data_dir, "listing_pages")
    )
    player_pools = pools.build_player_pools(
        projections.parse_snapshots(_read_current_saves(spark, data_dir))
    )
    return prices.compare_cross_site_prices(
        listings.get_valid_starters(listings.validate_players(listed_players)),
        player_pools,
    )
