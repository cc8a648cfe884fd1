"""Tests for daily forecast features, using synthetic starts."""

import pytest

from slatecraft.models.daily_forecasts import _with_features
from slatecraft.session import ScratchSpace, fork_session
from tests.support.shuffles import count_shuffled_rows


def test_starts_are_not_shuffled_once_per_subject(spark):
    session = fork_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Two players each have 1,000 starts on each of two days. One always scores 0, the other 2.
    starts = session.range(4000).selectExpr(
        "'batter' AS role",
        "date_add(DATE '2016-06-01', int(id div 2000)) AS game_date",
        "id AS row_no",
        "id % 2 * 2D AS score",
        "array(string(id % 2), 'A', 'B', NULL, '1', 'true', '0', 'everyone') AS subjects",
    )
    with ScratchSpace(session) as scratch:
        features = _with_features(scratch.save(starts), scratch)
        rows = {row.row_no: row for row in features.collect()}
    assert len(rows) == 4000 and count_shuffled_rows(features) < 4.1 * 4000
    assert (rows[0].mean, rows[0].x) == (0, [0] * 7)
    assert [rows[3999].mean, *rows[3999].x] == pytest.approx([1, 1000 / 1025, *[0] * 6])
