"""Page snapshot history: file catalog, missing pages and change detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from slatecraft.functions import exprs
from slatecraft.functions.paths import extract_date, extract_folder, extract_site
from slatecraft.operators.groups import PrecedingValues, with_preceding
from slatecraft.sources.projections import (
    PAGE_KINDS,
    filter_valid_snapshots,
    build_player_table,
)

# Columns whose changes can affect a lineup that has already been chosen.
TRACKED_COLUMNS = ("batting_order", "salary", "proj_points")

_PAGE_KIND_EXPR = (
    "CASE "
    + " ".join(f"WHEN endswith(path, '/{k}.html') THEN '{k}'" for k in PAGE_KINDS)
    + " END"
)


def build_file_catalog(pages: DataFrame) -> DataFrame:
    """Summarize each path's snapshots and size, and parse `data/<site>/<date>/<tag>/<kind>.html`."""
    files = pages.groupBy("path", "saved_at").agg(
        expr("bigint(max(octet_length(html))) AS size")
    )
    files = files.groupBy("path").agg(
        *exprs(
            "count(*) AS n_saves",
            "max(saved_at) FILTER (WHERE size IS NOT NULL) AS saved_at",
            "max_by(size, saved_at) FILTER (WHERE size IS NOT NULL) AS n_bytes",
        )
    )
    is_page = expr(
        rf"path RLIKE r'\Adata(/[^/]+){{4}}\z' AND {_PAGE_KIND_EXPR} IS NOT NULL"
    )
    path_parts = {
        "site": extract_site("path"),
        "slate_date": extract_date("path"),
        "tag": expr("split_part(path, '/', 4)"),
        "kind": expr(_PAGE_KIND_EXPR),
    }
    is_well_formed = is_page & path_parts["slate_date"].isNotNull()
    path_cols = [
        when(is_well_formed, part).alias(name) for name, part in path_parts.items()
    ]
    return files.select("path", *path_cols, "n_saves", "saved_at", "n_bytes")


def find_missing_pages(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the page kinds with no content in each folder referenced by a page or request."""
    page_folders = pages.filter(f"{_PAGE_KIND_EXPR} IS NOT NULL").select(
        extract_folder("path").alias("folder"),
        *exprs(
            f"if(html IS NULL, NULL, {_PAGE_KIND_EXPR}) AS saved_kind",
            "false AS is_request",
        ),
    )
    requested_folders = requests.selectExpr(
        "folder", "NULL AS saved_kind", "true AS is_request"
    )
    missing_kinds_sql = ", ".join(
        f"if(count_if(saved_kind = '{kind}') = 0, '{kind}', NULL)"
        for kind in PAGE_KINDS
    )
    return (
        page_folders.unionByName(requested_folders)
        .groupBy("folder")
        .agg(
            *exprs(
                f"array_compact(array({missing_kinds_sql})) AS absent",
                "count_if(is_request) AS n_requests",
            )
        )
        .selectExpr("folder", "explode(absent) AS kind", "n_requests")
    )


def detect_projection_changes(
    parsed_pages: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return the batters added, removed or changed between consecutive valid snapshots of a page.

    `parsed_pages` must contain distinct snapshots and is read more than once.
    """
    snapshots = filter_valid_snapshots(parsed_pages).select("path", "saved_at")
    hour_block = "floor(unix_seconds(saved_at) / 3600)"
    diff_sides = (
        with_preceding(
            snapshots,
            ["path"],
            "saved_at",
            hour_block,
            before=PrecedingValues("saved_at"),
        )
        .filter("size(before) > 0")
        .selectExpr(
            "path",
            "saved_at AS changed_at",
            "stack(2, 'old', before[0], 'new', saved_at) AS (side, saved_at)",
        )
    )
    tracked_values = f"min_by(struct({', '.join(tracked_cols)}), row_no)"
    pages_to_compare = parsed_pages.join(diff_sides, ["path", "saved_at"])
    return (
        build_player_table(pages_to_compare, "batting", ["team", "name", *tracked_cols])
        .groupBy("path", "changed_at", "team", "name")
        .agg(
            expr(f"{tracked_values} FILTER (WHERE side = 'old') AS old"),
            expr(f"{tracked_values} FILTER (WHERE side = 'new') AS new"),
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "path",
            "changed_at AS saved_at",
            "team",
            "name",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in tracked_cols
                for side in ("old", "new")
            ),
        )
    )
