"""DuckDB SQL expression builders shared by the `<area>_sql` modules."""


def trim_expr(text: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace and non-breaking spaces."""
    return rf"regexp_replace({text}, '^[\s\v\xA0]+|[\s\v\xA0]+$', '', 'g')"


def parse_number_expr(text: str) -> str:
    """Return SQL that parses a plain decimal string as a double, or null if it is invalid."""
    is_number = rf"regexp_full_match({trim_expr(text)}, '[+-]?(\d+\.?\d*|\.\d+)')"
    return f"CASE WHEN {is_number} THEN CAST({trim_expr(text)} AS DOUBLE) END"


def has_position_expr(positions: str, target: str) -> str:
    """Return SQL that checks whether the slash-separated `positions` contain `target`."""
    return f"coalesce(list_contains(string_split({positions}, '/'), {target}), false)"


def pearson_expr(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation of two columns, or null if either is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )
