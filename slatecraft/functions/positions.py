"""Field positions, which player pools store as slash-separated strings such as `1B/OF`."""

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, expr, lit, when

# The order in which a lineup's positions are displayed.
DISPLAY_ORDER = ("SP", "C", "1B", "2B", "3B", "SS", "OF")
PITCHER_POSITIONS = ("P", "SP", "RP")


def parse_positions(position: str) -> Column:
    """Split the string into distinct positions without normalizing: `SP` does not imply `P`."""
    return expr(f"array_distinct(split({position}, '/'))")


def role_from_position(position: str) -> Column:
    """Return `pitcher` if the player has any pitching position and `batter` otherwise."""
    is_pitcher = arrays_overlap(parse_positions(position), lit(list(PITCHER_POSITIONS)))
    return when(is_pitcher, "pitcher").otherwise("batter")


def display_rank(position: str) -> Column:
    """Return a sort key that follows `DISPLAY_ORDER`, with all other positions tied for last."""
    ranks = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(DISPLAY_ORDER)
    )
    return expr(f"CASE {position} {ranks} ELSE {len(DISPLAY_ORDER)} END")
