import math
from datetime import date

import pytest

from slatecraft.functions import games, positions, probability
from slatecraft.operators.seasons.starts import with_scores
from tests.support.tables import frame

NBSP = "\xa0"
INVALID_NUMBERS = dict.fromkeys(
    ["", ".", "--", "NaN", "1d", "1e3", "1,000", "1.2.3", "٣", "1 ", None]
)


def evaluate(spark, column, texts) -> dict:
    return dict(
        frame(spark, "text string", [(t,) for t in texts])
        .select("text", column)
        .collect()
    )


def test_parse_game_date(spark):
    expected = {
        "Apr 6": date(2015, 4, 6),
        "Jun 3(2)": date(2015, 6, 3),
        "Oct 12 susp": date(2015, 10, 12),
    }
    expected |= dict.fromkeys(
        ["Feb 29", "apr 6", "Apr", "Apr 123", " Apr 6", "April 6", "", None]
    )
    assert evaluate(spark, games.game_date("text", "2015"), expected) == expected


def test_fantasy_score_with_default_and_custom_weights(spark):
    counts = dict(h=3, doubles=1, triples=0, hr=1, rbi=2, r=2, bb=1, hbp=0, sb=1)
    game = frame(
        spark,
        ", ".join(f"{name} double" for name in counts),
        [counts, counts | {"sb": None}],
    )
    assert with_scores(game).select("singles", "fantasy_score").collect() == [
        (1, 33),
        (1, None),
    ]
    assert with_scores(game, {"singles": 0.5, "hr": 4}).first().fantasy_score == 4.5


def test_tail_probabilities_match_closed_forms(spark):
    p_value_columns = [
        probability.two_sided_normal_p("x"),
        *(probability.two_sided_t_p("x", dof) for dof in "12"),
    ]
    rows = (
        frame(spark, "x double", [(0.0,), (-0.7,), (6.0,), (None,)])
        .select("x", *p_value_columns)
        .collect()
    )
    assert rows.pop() == (None,) * 4
    for x, p_normal, p_t_dof1, p_t_dof2 in rows:
        assert p_normal == pytest.approx(math.erfc(abs(x) / math.sqrt(2)), rel=1e-9)
        assert p_t_dof1 == pytest.approx(1 - 2 * math.atan(abs(x)) / math.pi, rel=1e-9)
        assert p_t_dof2 == pytest.approx(1 - abs(x) / math.sqrt(2 + x * x), rel=1e-9)
