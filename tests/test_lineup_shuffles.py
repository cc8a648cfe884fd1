"""Tests for how often logged lineups are shuffled, using a synthetic pool and lineups."""

from decimal import Decimal

import pytest

from slatecraft.operators.lineups.attempts import (
    SearchLog,
    get_valid_attempts,
    get_winning_picks,
)
from slatecraft.session import fork_session
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import frame

N_ANTS = 8000
# Three groups of 20 players, spanning two player-number buckets.
PLAYER_NUMBERS = [start + n for start in (0, 100, 600) for n in range(20)]


@pytest.fixture(scope="module")
def log(spark) -> SearchLog:
    session = fork_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    picks_expr = """transform(array(id % 20, 100 + id div 20 % 20, 600 + id div 400),
        (number, i) -> struct(string(i) AS slot, int(number) AS player_no)) AS picks"""
    ants = session.range(N_ANTS).selectExpr(
        "id % 2 AS run_id",
        "id div 1e9BD AS slate_id",
        "0 AS iter",
        "int(id) AS ant",
        picks_expr,
    )
    run = dict(slate_id=0, template_id="t", metric="proj_points", cap=Decimal(9))
    player = dict(slate_id=0, position="OF", salary=Decimal(1))
    pool = [
        player | dict(player_no=player_no, proj_points=player_no)
        for player_no in PLAYER_NUMBERS
    ]
    return SearchLog(
        ants,
        frame(session, "search_runs", [run | dict(run_id=n) for n in range(2)]),
        frame(session, "pool_players", pool),
        frame(session, "lineup_slots", [("t", str(i), "OF") for i in range(3)]),
    )


def test_get_valid_attempts_shuffles_attempts_once(log):
    valid_attempts = get_valid_attempts(log, "player_nos")
    rows = valid_attempts.collect()
    assert len(rows) == N_ANTS and all(row.score == sum(row.player_nos) for row in rows)
    assert N_ANTS <= count_shuffled_rows(valid_attempts) < 1.1 * N_ANTS


def test_get_winning_picks_shuffles_attempts_once(log):
    picks = get_winning_picks(log)
    assert {(row.run_id, row.score) for row in picks.collect()} == {(0, 756), (1, 757)}
    assert N_ANTS <= count_shuffled_rows(picks) < 1.1 * N_ANTS
