"""Parsers that convert the text of a page cell to a typed value.

Only plain signed decimals such as `.312` or `+120` count as numbers. Spark's cast also accepts
`NaN`, `1d` and `1e3`, so the text is validated before casting. An invalid cell becomes null without
affecting other cells.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from slatecraft.functions.fragments import MONEY

_NBSP = "'\xa0'"
_PADDING = "' \t\n\v\f\r\xa0'"
_NUMBER = r"r'\A[\s\xA0]*+[+-]?(\d++\.?\d*+|\.\d++)[\s\xA0]*+\z'"


def _parse_numeric_sql(text: str, data_type: str) -> str:
    # Decimals can overflow and need try_cast. Doubles cannot, and cast generates much less code.
    cast = "cast" if data_type == "double" else "try_cast"
    return f"if({text} RLIKE {_NUMBER}, {cast}(replace({text}, {_NBSP}) AS {data_type}), NULL)"


def trim_whitespace(text: str) -> Column:
    """Strip leading and trailing ASCII whitespace and non-breaking spaces."""
    return expr(f"btrim({text}, {_PADDING})")


def parse_number(text: str) -> Column:
    """Parse a cell as a double, returning null if it is invalid."""
    return expr(_parse_numeric_sql(text, "double"))


def numbers(texts: str) -> Column:
    """Apply `parse_number` to each cell in an array."""
    return expr(f"transform({texts}, _cell -> {_parse_numeric_sql('_cell', 'double')})")


def parse_number_or_zero(text: str) -> Column:
    """Parse like `parse_number`, but map the missing-value markers NBSP and `N/A` to 0."""
    return expr(
        f"if({text} IN ({_NBSP}, 'N/A'), 0D, {_parse_numeric_sql(text, 'double')})"
    )


def parse_percent(text: str) -> Column:
    """Parse `45.2%` as 45.2. A single non-breaking space maps to 0."""
    digits = f"replace({text}, '%')"
    return expr(f"if({text} = {_NBSP}, 0D, {_parse_numeric_sql(digits, 'double')})")


def parse_salary_in_thousands(text: str) -> Column:
    """Parse `$3.5K` as exactly 3500. Amounts are in thousands with or without the `K` suffix."""
    digits = f"replace(replace({text}, '$'), 'K')"
    return expr(
        f"try_cast({_parse_numeric_sql(digits, 'decimal(18,5)')} * 1000 AS {MONEY})"
    )


def parse_salary_in_dollars(text: str) -> Column:
    """Parse `$23` as 23."""
    return expr(_parse_numeric_sql(f"replace({text}, '$')", MONEY))


def parse_team_code(text: str) -> Column:
    """Return the team code without the `@` that marks the home team."""
    return trim_whitespace(f"replace({text}, '@')")


def parse_presence_flag(text: str) -> Column:
    """Return 0 for a single NBSP and 1 otherwise, since a set flag may be an icon with no text."""
    return expr(f"int({text} != {_NBSP})")


def parse_away_flag(text: str) -> Column:
    """Return 1 for the `@` that marks an away game and 0 otherwise."""
    return expr(f"int({text} <=> '@')")


def is_finite(value: str) -> Column:
    """Check that a double is not null, NaN or infinite (Spark sorts NaN above infinity)."""
    return expr(f"coalesce(abs({value}) < double('Infinity'), false)")
