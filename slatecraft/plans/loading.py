"""Ingest page snapshots: parse once, quarantine invalid pages, and store the player pools."""

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slatecraft.functions.paths import extract_date, extract_site
from slatecraft.operators.pools import POOL_INPUT_COLUMNS, build_player_pools
from slatecraft.session import checkpoint
from slatecraft.sources import listings, projections
from slatecraft.sources.committed import CommittedTable
from slatecraft.sources.layouts import Layout
from slatecraft.sources.page_files import read_page_files
from slatecraft.sources.stored import ParquetTable

FAULTS_SCHEMA = "path string, saved_at timestamp, header string, reason string, n_cells int, n_names int"


def get_page_quarantine(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Return the table of rejected projection snapshots, with one row per invalid header."""
    return ParquetTable(spark, f"{output_dir}/rejected_pages", FAULTS_SCHEMA)


def get_listing_quarantine(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Return the table of rejected contest listing snapshots, one row per invalid player row."""
    schema = "path string, saved_at timestamp, row_no int, reason string"
    return ParquetTable(spark, f"{output_dir}/rejected_listings", schema)


def get_pool_table(spark: SparkSession, output_dir: str) -> CommittedTable:
    """Return the player pool table, partitioned by site and date."""
    schema = """folder string, player_no int, name string, position string, team string,
        opposing_team string, salary decimal(18,2), proj_points double, woba double,
        site string, slate_date date"""
    index_cols = ["site", "slate_date"]
    sort_cols = ["folder", "player_no"]
    return CommittedTable(
        spark, f"{output_dir}/pools", schema, index_cols, sort_cols, in_folders=True
    )


def load_saves(
    snapshots: DataFrame, output_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse projection snapshots, optionally pruned to `columns`, and quarantine invalid ones."""
    parsed = projections.parse_snapshots(snapshots)
    parsed = checkpoint(
        parsed if columns is None else projections.prune_cells(parsed, columns)
    )
    quarantine = get_page_quarantine(snapshots.sparkSession, output_dir)
    quarantine.append_new(
        projections.get_page_errors(parsed), ["path", "saved_at", "header"]
    )
    return parsed


def load_player_table(pages: DataFrame, kind: str, output_dir: str) -> DataFrame:
    """Build a typed table from the latest snapshot of each `batting` or `pitching` page."""
    snapshots = projections.get_latest_snapshots(
        projections.get_projection_snapshots(pages, [kind])
    )
    return projections.build_player_table(load_saves(snapshots, output_dir), kind).drop(
        "path", "saved_at", "kind"
    )


def load_listings(pages: DataFrame, output_dir: str) -> DataFrame:
    """Return the starters from the latest contest listings, quarantining invalid listings."""
    validated = checkpoint(
        listings.validate_players(listings.extract_listed_players(pages))
    )
    quarantine = get_listing_quarantine(pages.sparkSession, output_dir)
    quarantine.append_new(
        listings.get_listing_faults(validated), ["path", "saved_at", "row_no"]
    )
    return listings.get_valid_starters(validated)


def load_layouts(
    layouts: Mapping[str, tuple[DataFrame, Layout]], output_dir: str
) -> DataFrame:
    """Parse each named set of pages with its layout and return all `Layout.cell_report` rows.

    Each layout gets a typed table under `layouts/<name>` and its own partition of `layout_faults`
    and `unreadable_cells`. All three overwrite that layout's previous output.
    """
    if not all(name.isidentifier() for name in layouts):
        raise ValueError(
            "A layout's name becomes a folder, so it must be a plain word."
        )
    cell_reports = []
    for name, (pages, layout) in layouts.items():
        parsed = checkpoint(layout.parse(pages))
        cells = layout.cell_report(parsed).select(lit(name).alias("layout"), "*")
        layout.table(parsed).write.parquet(
            f"{output_dir}/layouts/{name}", mode="overwrite"
        )
        error_reports = {
            "layout_faults": projections.get_page_errors(parsed).withColumn(
                "layout", lit(name)
            ),
            "unreadable_cells": cells.filter("status = 'unreadable'").drop(
                "status", "value"
            ),
        }
        for report_name, errors in error_reports.items():
            table = ParquetTable(
                errors.sparkSession,
                f"{output_dir}/{report_name}",
                errors.schema,
                ["layout"],
            )
            table.replace_partitions(errors, scope=[name])
        cell_reports.append(cells)
    return reduce(DataFrame.unionByName, cell_reports)


def load_pools(
    snapshots: DataFrame, output_dir: str, folders: DataFrame | None = None
) -> DataFrame:
    """Build player pools from the latest projection snapshots, optionally filtered by `folders`."""
    return build_player_pools(
        load_saves(
            projections.get_latest_snapshots(snapshots, folders),
            output_dir,
            POOL_INPUT_COLUMNS,
        )
    )


def add_pools(pages: DataFrame, output_dir: str) -> CommittedTable:
    """Append pools for folders that are not stored yet and return the pool table.

    Existing folders are not parsed again. The existence check only reads files for the sites and
    dates present in `pages`.
    """
    table = get_pool_table(pages.sparkSession, output_dir)
    index_cols = {"site": extract_site("folder"), "slate_date": extract_date("folder")}
    new_snapshots = table.missing(
        projections.get_projection_snapshots(pages).withColumns(index_cols), ["folder"]
    )
    table.append(
        load_pools(new_snapshots.drop(*index_cols), output_dir).withColumns(index_cols)
    )
    return table


def store_pools(pages: DataFrame, output_dir: str) -> DataFrame:
    """Run `add_pools` and return all stored pools."""
    return add_pools(pages, output_dir).read()


def store_pools_from_files(
    spark: SparkSession,
    root: str,
    output_dir: str,
    sites: Sequence[str] | None = None,
    dates: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Run `store_pools` on the pages saved under `<root>/data/<site>/<MM-dd-yy>`."""
    return store_pools(read_page_files(spark, root, sites, dates), output_dir)
