"""Parse projection pages, which list a slate's batters or pitchers in a columnar layout."""

from collections.abc import Callable, Sequence
from itertools import islice
from typing import NamedTuple
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_entries

from slatecraft.functions.cells import (
    parse_number_or_zero,
    parse_percent,
    parse_presence_flag,
    parse_salary_in_thousands,
    parse_team_code,
)
from slatecraft.functions.paths import extract_folder
from slatecraft.operators.groups import latest_per_key, filter_by_keys
from slatecraft.sources.markup import COMMENT, scrape_html_column, get_text


class Field(NamedTuple):
    """A column definition: output column name, page header and conversion function."""

    name: str
    header: str
    convert: Callable[[str], Column] = parse_number_or_zero


# Column definitions for the batting and pitching pages.
_SHARED_FIELDS = (
    Field("name", "Name", expr),
    Field("salary", "Salary", parse_salary_in_thousands),
    Field("team", "Team", parse_team_code),
    Field("position", "Position", expr),
    Field("hand", "Hand", expr),
    Field("opposing_team", "Opp", expr),
    Field("vegas_total", "Total"),
    Field("vegas_movement", "Movement"),
    Field("proj_points", "Points"),
    Field("points_per_1k", "Pt/$/K"),
)
PAGE_LAYOUTS = {
    "batting": (
        *_SHARED_FIELDS,
        Field("batting_order", "Order"),
        Field("opposing_pitcher", "Pitcher", expr),
        Field("opposing_pitcher_hand", "PHND", expr),
        Field("platoon_advantage", "PLTN?", parse_presence_flag),
        Field("ab", "AB"),
        Field("bat_avg", "AVG"),
        Field("woba", "wOBA"),
        Field("iso", "ISO"),
        Field("obp", "OBP"),
        Field("slg", "SLG"),
        Field("ops", "OPS"),
    ),
    "pitching": (
        *_SHARED_FIELDS,
        Field("vegas_over_under", "O/U"),
        Field("vegas_line", "Line"),
        Field("num_left", "xL"),
        Field("left_woba", "LwOBA"),
        Field("left_iso", "LISO"),
        Field("left_k9", "LK/9"),
        Field("num_right", "xR"),
        Field("right_woba", "RwOBA"),
        Field("right_iso", "RISO"),
        Field("right_k9", "RK/9"),
        Field("games", "GP"),
        Field("siera", "SIERA"),
        Field("xfip", "xFIP"),
        Field("exp_woba", "xWOBA"),
        Field("exp_k9", "xK/9"),
        Field("hr_per_flyball_pct", "HR/FB", parse_percent),
        Field("groundball_pct", "GB%", parse_percent),
        Field("flyball_pct", "FB%", parse_percent),
    ),
}
PAGE_KINDS = tuple(PAGE_LAYOUTS)


def _filter_projection_pages(pages: DataFrame, kinds: Sequence[str]) -> DataFrame:
    path_filter = " OR ".join(f"endswith(path, '/{kind}.html')" for kind in kinds)
    kind = expr("replace(substring_index(path, '/', -1), '.html')")
    return pages.filter(path_filter).withColumns(
        {"folder": extract_folder("path"), "kind": kind}
    )


def get_projection_snapshots(
    pages: DataFrame, kinds: Sequence[str] = PAGE_KINDS
) -> DataFrame:
    """Return projection page snapshots with non-null HTML, adding `folder` and `kind`."""
    return _filter_projection_pages(pages.filter("html IS NOT NULL"), kinds)


def get_slate_folders(pages: DataFrame) -> DataFrame:
    """Return each distinct `folder` with a projection page snapshot, even if its HTML is null."""
    return _filter_projection_pages(pages, PAGE_KINDS).select("folder").distinct()


def get_latest_snapshots(
    snapshots: DataFrame, folders: DataFrame | None = None
) -> DataFrame:
    """Return the latest snapshot of each page, optionally restricted to `folders`."""
    filtered = (
        snapshots if folders is None else filter_by_keys(snapshots, folders, "folder")
    )
    return latest_per_key(filtered, ["folder", "kind"], "saved_at")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots by `folder`, `kind` and `saved_at`."""
    return snapshots.dropDuplicates(["folder", "kind", "saved_at"])


def extract_cells_by_header(
    page: Element, headers: Sequence[str]
) -> list[tuple[str, list[str] | None]]:
    """Extract the cell texts for each header, or `None` if the header is missing.

    The cells are the first div after the header's first text node and that div's later siblings.
    """
    elements = list(page.iter())
    parents = {child: parent for parent in elements if len(parent) for child in parent}
    header_set, matches = set(headers), []
    for index, element in enumerate(elements):
        if element.text in header_set:
            matches.append((index + 1, element.text))
        if element.tail in header_set:
            matches.append((index + len(list(element.iter())), element.tail))
    start_by_header = {header: start for start, header in sorted(matches, reverse=True)}

    def extract_cells(start: int) -> list[str]:
        first_div = next(
            (e for e in islice(elements, start, None) if e.tag == "div"), None
        )
        if first_div is None:
            return []
        siblings = list(parents[first_div])
        return [
            get_text(cell)
            for cell in siblings[siblings.index(first_div) :]
            if cell.tag != COMMENT
        ]

    return [
        (h, extract_cells(start_by_header[h]) if h in start_by_header else None)
        for h in headers
    ]


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace `html` with `cells` (a map of header to texts) and `faults` (validation errors).

    A page is valid only if `faults` is empty: a missing header or a column shorter than the
    Name column would misalign the player rows.
    """
    headers = {
        kind: [field.header for field in fields]
        for kind, fields in PAGE_LAYOUTS.items()
    }
    columns = scrape_html_column(
        lambda page, kind: extract_cells_by_header(page, headers[kind]),
        "array<struct<header: string, cells: array<string>>>",
        "kind",
    )
    cells = map_from_entries(columns)
    errors_expr = """filter(
        transform(map_entries(cells), c -> struct(
            c.key AS header,
            if(c.value IS NULL, 'missing_header', 'short_column') AS reason,
            array_size(c.value) AS n_cells,
            array_size(cells['Name']) AS n_names)),
        c -> c.n_cells IS NULL OR c.n_cells < c.n_names)"""
    return (
        snapshots.withColumn("cells", cells)
        .drop("html")
        .withColumn("faults", expr(errors_expr))
    )


def explode_header_columns(parsed: DataFrame) -> DataFrame:
    """Return one row per page and header found, with the raw cell texts in page order."""
    exploded = parsed.selectExpr("path", "explode(cells) AS (header, cells)")
    return exploded.filter("cells IS NOT NULL")


def get_page_errors(parsed: DataFrame) -> DataFrame:
    """Return one row per rejected snapshot and header that failed validation."""
    return parsed.selectExpr("path", "saved_at", "inline(faults)")


def filter_valid_snapshots(parsed: DataFrame) -> DataFrame:
    """Return the snapshots with no validation errors."""
    return parsed.filter("size(faults) = 0")


def get_fields_by_name(names: Sequence[str]) -> list[Field]:
    """Look up fields by column name across both page layouts."""
    fields_by_name = {
        field.name: field for fields in PAGE_LAYOUTS.values() for field in fields
    }
    return [fields_by_name[name] for name in names]


def prune_cells(parsed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Prune `cells` to the named columns, for use before a checkpoint or shuffle."""
    entries = ", ".join(
        f"'{f.header}', cells['{f.header}']" for f in get_fields_by_name(names)
    )
    return parsed.withColumn("cells", expr(f"map({entries})"))


def build_typed_rows(parsed: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Build one typed row per player on each valid page, without a shuffle.

    Columns longer than the Name column are truncated. Fields not in the page's layout are null.
    """
    passthrough_cols = [
        column for column in parsed.columns if column not in ("cells", "faults")
    ]
    field_exprs = [
        f"coalesce(cells['{field.header}'], array()) AS {field.name}"
        for field in fields
    ]
    zip_expr = f"arrays_zip({', '.join(field.name for field in fields)})"
    return (
        filter_valid_snapshots(parsed)
        .selectExpr(*passthrough_cols, *field_exprs, "size(cells['Name']) AS n_names")
        .selectExpr(
            *passthrough_cols,
            f"posexplode(slice({zip_expr}, 1, n_names)) AS (row_no, cell)",
        )
        .select(
            *passthrough_cols,
            "row_no",
            *(f.convert(f"cell.{f.name}").alias(f.name) for f in fields),
        )
    )


def build_player_table(
    parsed: DataFrame, kind: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Build the typed batting or pitching table, optionally with only the named fields."""
    fields = [
        field for field in PAGE_LAYOUTS[kind] if names is None or field.name in names
    ]
    return build_typed_rows(parsed.filter(col("kind") == kind), fields)


def find_unparseable_cells(parsed: DataFrame) -> DataFrame:
    """Return the cells of valid pages that should be numeric but parse to null."""
    fields = {field for layout in PAGE_LAYOUTS.values() for field in layout}
    is_unparseable = lit(False)
    for convert in (parse_number_or_zero, parse_percent, parse_salary_in_thousands):
        headers = sorted(field.header for field in fields if field.convert is convert)
        is_unparseable |= col("header").isin(headers) & convert("cell").isNull()
    return (
        filter_valid_snapshots(parsed)
        .selectExpr(
            "path",
            "size(cells['Name']) AS n_names",
            "explode(cells) AS (header, texts)",
        )
        .selectExpr(
            "path", "header", "posexplode(slice(texts, 1, n_names)) AS (row_no, cell)"
        )
        .filter(is_unparseable)
        .select("path", "row_no", "header", "cell")
    )
