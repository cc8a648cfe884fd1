"""Parse contest listings, which have one table row per player and flag starters with an icon."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatecraft.functions.cells import parse_number, parse_salary_in_dollars
from slatecraft.operators.groups import latest_per_key
from slatecraft.sources.markup import scrape_html_column, get_text


class AttributeSelector(NamedTuple):
    """Select elements by attribute value. For `class`, any of the element's classes can match."""

    attribute: str
    value: str

    def is_on(self, element: Element) -> bool:
        """Return whether the element matches this selector."""
        attr_value = element.get(self.attribute, "")
        return (
            self.value in attr_value.split()
            if self.attribute == "class"
            else attr_value == self.value
        )


# Selectors for a listing's player rows, fields and starter icons.
PLAYER_ROW_SELECTOR = AttributeSelector("class", "Cur-p")
FIELD_SELECTORS = {
    "position": [AttributeSelector("data-tst", "player-pos")],
    "name": [AttributeSelector("class", "Td-n")],
    "salary": [AttributeSelector("data-tst", "player-salary")],
    "fppg": [AttributeSelector("data-tst", "player-fppg")],
    "matchup": [AttributeSelector("data-tst", "player-matchup")],
    "team": [
        AttributeSelector("data-tst", "player-matchup"),
        AttributeSelector("class", "Fw-b"),
    ],
}
_STARTER_SELECTORS = (
    AttributeSelector("data-tst", "player-is-in-lineup"),
    AttributeSelector("data-tst", "player-is-starting"),
)

FIELDS = tuple(FIELD_SELECTORS)


def extract_field_texts(
    row: Element, field_selectors: Mapping[str, Sequence[AttributeSelector]]
) -> dict[str, str | None]:
    """Extract each field's text, descending to the first match of each of its selectors in turn."""
    texts = {}
    for field, selectors in field_selectors.items():
        element = row
        for selector in selectors:
            descendants = [] if element is None else list(element.iter())[1:]
            element = next(filter(selector.is_on, descendants), None)
        texts[field] = get_text(element)
    return texts


def _parse_player_row(row: Element) -> dict:
    has_starter_icon = any(
        selector.is_on(icon)
        for icon in row.iter("i")
        for selector in _STARTER_SELECTORS
    )
    return extract_field_texts(row, FIELD_SELECTORS) | {"is_marked": has_starter_icon}


def _parse_player_rows(page: Element) -> list[dict]:
    return [
        _parse_player_row(row)
        for row in page.iter("tr")
        if PLAYER_ROW_SELECTOR.is_on(row)
    ]


def extract_listed_players(pages: DataFrame) -> DataFrame:
    """Extract the raw fields of every player row from the latest snapshot of each listing."""
    fields_ddl = ", ".join(f"{field}: string" for field in FIELDS)
    players_col = scrape_html_column(
        _parse_player_rows, f"array<struct<{fields_ddl}, is_marked: boolean>>"
    )
    return (
        latest_per_key(pages.filter("html IS NOT NULL"), ["path"], "saved_at")
        .select("path", "saved_at", players_col.alias("players"))
        .selectExpr("path", "saved_at", "posexplode(players) AS (row_no, player)")
        .select("path", "saved_at", "row_no", "player.*")
    )


def validate_players(players: DataFrame) -> DataFrame:
    """Parse numeric fields and add `starts`, a per-row error `reason` and a per-page `is_rejected`.

    Listings have no player IDs, so `starts` is true if any row with the same name on the page has a
    starter icon. Each window partition is bounded by the size of one page.
    """
    missing_cases = " ".join(
        f"WHEN {field} IS NULL THEN 'missing_{field}'" for field in FIELDS
    )
    typed_df = players.withColumn(
        "reason", expr(f"CASE {missing_cases} END")
    ).withColumns(
        {"salary": parse_salary_in_dollars("salary"), "fppg": parse_number("fppg")}
    )
    reason_expr = """coalesce(reason, CASE
        WHEN starts AND salary IS NULL THEN 'unreadable_salary'
        WHEN starts AND fppg IS NULL THEN 'unreadable_fppg' END)"""
    return (
        typed_df.repartition("path")
        .withColumn("starts", expr("max(is_marked) OVER (PARTITION BY path, name)"))
        .withColumn("reason", expr(reason_expr))
        .withColumn("is_rejected", expr("count(reason) OVER (PARTITION BY path) > 0"))
    )


def get_valid_starters(validated_df: DataFrame) -> DataFrame:
    """Return the starting players from listings that passed validation."""
    return validated_df.filter("starts AND NOT is_rejected").select(
        "path", "row_no", *FIELDS
    )


def get_listing_faults(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows that caused a listing to be rejected."""
    return validated_df.filter("reason IS NOT NULL").select(
        "path", "saved_at", "row_no", "reason"
    )
