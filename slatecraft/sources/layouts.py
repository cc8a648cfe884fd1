"""User-defined page layouts that specify how to locate and parse each field's cells."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from slatecraft.operators.groups import latest_per_key
from slatecraft.sources.listings import AttributeSelector, extract_field_texts
from slatecraft.sources.markup import scrape_html_column
from slatecraft.sources.projections import (
    filter_valid_snapshots,
    extract_cells_by_header,
)


@dataclass(frozen=True, kw_only=True)
class Layout(ABC):
    """Base class for page layouts. Fields are strings unless they have a converter in `numbers`."""

    numbers: Mapping[str, Callable[[str], Column]]

    @property
    @abstractmethod
    def fields(self) -> list[str]:
        """The field names. The first field's cell count determines a page's row count."""

    @abstractmethod
    def scrape(self, page: Element) -> list[list[str | None] | None]:
        """Return the cells of each field, or None for a field missing from the page."""

    def parse(self, pages: DataFrame) -> DataFrame:
        """Parse each page's latest snapshot into cell `columns` and validation `faults`."""
        field_literals = ", ".join(map(repr, self.fields))
        faults_expr = f"""filter(zip_with(array({field_literals}), columns, (field, cells) -> struct(
                field AS field,
                CASE WHEN cells IS NULL THEN 'missing_header'
                    WHEN size(cells) < array_size(columns[0]) THEN 'short_column'
                    WHEN exists(cells, cell -> cell IS NULL) THEN 'missing_cell' END AS reason)),
            fault -> fault.reason IS NOT NULL)"""
        columns = scrape_html_column(self.scrape, "array<array<string>>").alias(
            "columns"
        )
        latest_df = latest_per_key(
            pages.filter("html IS NOT NULL"), ["path"], "saved_at"
        )
        return latest_df.select("path", "saved_at", columns).withColumn(
            "faults", expr(faults_expr)
        )

    def _texts(self, parsed_df: DataFrame) -> DataFrame:
        rows_expr = "transform(columns[0], (first, row) -> transform(columns, cells -> cells[row]))"
        return filter_valid_snapshots(parsed_df).selectExpr(
            "path", f"posexplode({rows_expr}) AS (row_no, texts)"
        )

    def table(self, parsed_df: DataFrame) -> DataFrame:
        """Return the rows of all valid pages, with one typed column per field."""
        typed_cols = (
            self.numbers.get(field, expr)(f"texts[{index}]").alias(field)
            for index, field in enumerate(self.fields)
        )
        return self._texts(parsed_df).select("path", "row_no", *typed_cols)

    def cell_report(self, parsed_df: DataFrame) -> DataFrame:
        """Report each `cell` and its `value` as `ok` or `unreadable`, and faults as `rejected`."""
        value_col = lit(None).cast("double")
        for field, convert in self.numbers.items():
            value_col = when(
                col("field") == field, convert("cell").cast("double")
            ).otherwise(value_col)
        is_unreadable = col("field").isin(list(self.numbers)) & col("value").isNull()
        cells_df = (
            self._texts(parsed_df)
            .selectExpr("path", "row_no", "posexplode(texts) AS (number, cell)")
            .withColumn("field", lit(self.fields)[col("number")])
            .withColumn("value", value_col)
            .withColumn("status", when(is_unreadable, "unreadable").otherwise("ok"))
            .select("path", "row_no", "field", "status", "cell", "value")
        )
        rejected_df = parsed_df.selectExpr(
            "path",
            "-1 AS row_no",
            "explode(faults.field) AS field",
            "'rejected' AS status",
        )
        return cells_df.unionByName(rejected_df, allowMissingColumns=True)


@dataclass(frozen=True)
class ColumnLayout(Layout):
    """A column-oriented layout, where `headers` maps each field to its header text."""

    headers: Mapping[str, str]

    @property
    def fields(self) -> list[str]:
        return list(self.headers)

    def scrape(self, page: Element) -> list[list[str] | None]:
        return [
            cells
            for _, cells in extract_cells_by_header(page, list(self.headers.values()))
        ]


@dataclass(frozen=True)
class RowLayout(Layout):
    """A row-oriented layout: `row` selects table rows and `marks` maps fields to selectors."""

    row: AttributeSelector
    marks: Mapping[str, Sequence[AttributeSelector]]

    @property
    def fields(self) -> list[str]:
        return list(self.marks)

    def scrape(self, page: Element) -> list[list[str | None]]:
        rows = [
            extract_field_texts(row, self.marks)
            for row in page.iter("tr")
            if self.row.is_on(row)
        ]
        return [[row[field] for row in rows] for field in self.marks]
