"""Tests for the shuffle volume of a rating iteration, using a synthetic season."""

import pytest

from slatecraft.models import ratings
from slatecraft.session import fork_session
from tests.support.shuffles import count_shuffled_rows


def test_rating_step_shuffles_starter_aggregates_instead_of_matchups(
    spark, monkeypatch
):
    session = fork_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Each of 3000 batters faces each of 20 starters once. The score equals the starter's index.
    matchups = session.range(60_000).selectExpr(
        "2016 AS season",
        "string(id div 20) AS player_id",
        "'A' AS opp",
        "string(id % 20) AS starter_name",
        "double(id % 20) AS fantasy_score",
    )
    step_dfs = []
    original_checkpoint = ratings.checkpoint_and_measure

    def spy(df, *aggregates):
        step_dfs.append(df)
        return original_checkpoint(df, *aggregates)

    monkeypatch.setattr(ratings, "checkpoint_and_measure", spy)
    starter_ratings = ratings.fit_batter_starter_ratings(matchups).filter(
        "role = 'starter'"
    )
    expected = {f"A/{n}": 9.5 + (n - 9.5) * 3000 / 3020 for n in range(20)}
    assert dict(starter_ratings.select("id", "rating").collect()) == pytest.approx(
        expected
    )
    assert (
        len(step_dfs[-1].collect()) == 20
        and 0 < count_shuffled_rows(step_dfs[-1]) < 1000
    )
