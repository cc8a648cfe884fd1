"""Spark column expressions for words and lines. Only ASCII whitespace counts as whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    ltrim,
    size,
    split,
    transform,
    upper,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on whitespace."""
    return array_remove(split(text, r"\s+"), "")


def split_normalized_words(text: Column) -> Column:
    """Split text into uppercase alphanumeric words. This also maps the German sharp s to `SS`."""
    return array_remove(split(upper(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Line numbers are zero-based."""
    return split(text, "\n")


def has_word(line: Column) -> Column:
    """Check whether the line contains a non-whitespace character."""
    return ltrim(line, lit(" \t\n\x0b\x0c\r")) != ""


def indexes(n: Column, step: Column | int = 1) -> Column:
    """Return an array equivalent to Python's `range(0, n, step)`."""
    sequence = F.sequence(lit(0), n - 1, lit(step))
    return when(n > 0, sequence).otherwise(array())


def remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Drop the lines at `line_numbers` and join the rest with line feeds."""
    remaining_indices = array_except(indexes(size(lines)), line_numbers)
    return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))
