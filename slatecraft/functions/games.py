"""Columns derived from the cells of a game log row."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, nullif, split_part, when

from slatecraft.functions.cells import trim_whitespace

# Fantasy points that a batter earns per event.
BATTER_POINTS = {
    "singles": 3,
    "doubles": 5,
    "triples": 8,
    "hr": 10,
    "rbi": 2,
    "r": 2,
    "bb": 2,
    "hbp": 2,
    "sb": 5,
}
# Fantasy points that a pitcher earns per event.
PITCHER_POINTS = {
    "outs": 0.75,
    "so": 2,
    "win": 4,
    "er": -2,
    "h": -0.6,
    "bb": -0.6,
    "hbp": -0.6,
}

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"


def count_singles() -> Column:
    """Compute singles as hits minus extra-base hits."""
    return expr("h - doubles - triples - hr")


def fantasy_score(points: Mapping[str, float] = BATTER_POINTS) -> Column:
    """Return the weighted sum of the columns named in `points`, or null if any is null."""
    return expr(" + ".join(f"{weight} * `{event}`" for event, weight in points.items()))


def is_start(innings: str) -> Column:
    """Check whether the innings cell shows a game started (`GS-8`) or a complete game (`CG`)."""
    return expr(
        f"coalesce(contains({innings}, 'GS') OR contains({innings}, 'CG'), false)"
    )


def innings_to_outs(innings_pitched: str) -> Column:
    """Convert innings pitched to outs, e.g. `6.2` to 6 * 3 + 2 = 20. Invalid text becomes null."""
    text = trim_whitespace(innings_pitched)
    innings, outs = (split_part(text, lit("."), lit(n)).try_cast("int") for n in (1, 2))
    return when(
        text.rlike(r"\A\d\d?(\.[012])?\z"), 3 * innings + coalesce(outs, lit(0))
    )


def game_date(date_text: str, season: str) -> Column:
    """Parse `Apr 6` or `Jun 3(2)` as a date in the season's year. Invalid dates become null."""
    month = f"find_in_set(left({date_text}, 3), '{_MONTHS}')"
    day = rf"regexp_extract({date_text}, r'\A\w\w\w (\d+)', 1)"
    return expr(f"try_cast(concat({season}, '-', {month}, '-', {day}) AS date)")


def parse_starter_name(opposing_starter: str) -> Column:
    """Strip the game score from a value like `K.Orvilox(55)`, returning null if no name remains."""
    name = rf"regexp_replace({opposing_starter}, r'\([+-]?\d+\)\z', '')"
    return nullif(trim_whitespace(name), lit(""))
