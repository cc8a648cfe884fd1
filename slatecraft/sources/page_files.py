"""Read page snapshots stored as individual HTML files in a folder tree."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from slatecraft.functions.paths import extract_date
from slatecraft.sources.files import list_files, with_content


def read_page_files(
    spark: SparkSession,
    root: str,
    sites: Sequence[str] | None = None,
    dates: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Read the HTML files under `<root>/data/<site>/<MM-dd-yy>` as `path`, `saved_at`, `html`.

    Files are listed and read on the executors, only for the given sites and dates (default: all).
    `saved_at` is the file's modification time, even if the file is empty.
    """
    date_folders = None if dates is None else [f"{date:%m-%d-%y}" for date in dates]
    files = list_files(spark, root, [["data"], sites, date_folders, None])
    pages = with_content(files.filter("path LIKE 'data/%/%/%.html'"), root)
    return pages.selectExpr(
        "path",
        "modified_at AS saved_at",
        "coalesce(make_valid_utf8(string(content)), '') AS html",
    )


def filter_slate_pages(
    pages: DataFrame,
    sites: Sequence[str] | None = None,
    dates: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Filter a table of pages by site and date. The site predicate is pushed down to the scan."""
    if sites is not None:
        site_filter = lit(False)
        for site in sites:
            site_filter |= col("path").startswith(f"data/{site}/")
        pages = pages.filter(site_filter)
    if dates is not None:
        pages = pages.filter(extract_date("path").isin(list(dates)))
    return pages
