"""Tests for pheromone updates computed from an attempts table, using synthetic lineups."""

import itertools
import random

import pytest

from slatecraft.operators.search.pheromone import update_pheromone
from slatecraft.session import fork_session
from tests.support.shuffles import count_shuffled_rows
from tests.support.tables import frame

STATE_SCHEMA = """run_id bigint, player_no int, pheromone double, boost double, evaporation_rate double,
    deposit_share double"""
ATTEMPTS_SCHEMA = (
    "run_id bigint, iter int, ant int, score double, player_nos array<int>"
)


def compute_levels_sequentially(
    state: list[tuple], attempts: list[tuple], initial_best: float = 0.0
) -> dict:
    levels = {}
    for run_id, player_no, level, boost, rate, share in state:
        run_attempts = sorted(row[1:] for row in attempts if row[0] == run_id)
        best_score = initial_best
        for _, ants in itertools.groupby(run_attempts, lambda row: row[0]):
            total_score = 0.0
            for _, _, score, player_nos in ants:
                if player_no in player_nos:
                    level *= boost if score > best_score else 1
                    total_score += score
                best_score = max(best_score, score)
            level = (level + total_score * share) * (1 - rate)
        levels[run_id, player_no] = level
    return levels


def assert_levels(updated_df, expected: dict) -> None:
    rows = updated_df.collect()
    assert len(rows) == len(expected)
    levels = {(row.run_id, row.player_no): row.pheromone for row in rows}
    assert levels == pytest.approx(expected, rel=1e-9)


def test_picks_are_aggregated_across_iterations_before_shuffle(spark):
    session = fork_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    state = [(0, player_no, 10.0, 2.0, 0.05, 0.01) for player_no in range(200)]
    attempts = [
        (0, i, ant, 50.0 - i % 7 + ant, [(i + 10 * ant + k) % 200 for k in range(10)])
        for i in range(200)
        for ant in range(20)
    ]
    updated_df = update_pheromone(
        frame(session, STATE_SCHEMA, state), frame(session, ATTEMPTS_SCHEMA, attempts)
    )
    assert_levels(updated_df, compute_levels_sequentially(state, attempts))
    assert count_shuffled_rows(updated_df) < 3 * len(attempts)


@pytest.mark.parametrize("floor", [0.0, -5.0, 25.0])
def test_boosts_and_evaporation_propagate_across_blocks(spark, floor):
    rng = random.Random(3)
    state = [
        (run_id, player_no, 10.0, 2.0 + run_id, rate, 0.01 * (player_no + 1))
        for run_id, rate in enumerate([0.05, 0.0, 0.5, 1.0, 0.3])
        for player_no in range(12)
    ]
    # Scores trend upward, so the best score keeps improving. Edge cases: iterations 0 and 65 have
    # only failed attempts, run 4 has no attempts, player 11 is never picked, player -1 is unknown,
    # and a lineup may contain duplicate players.
    iterations = [0, 1, 2, 5, 63, 64, 65, 66, 255, 256, 257, 9000]
    attempts = []
    for run_id, (index, iteration) in itertools.product(
        range(4), enumerate(iterations)
    ):
        for ant in rng.sample([0, 1, 255, 256, 511, 512, 513, 2000], rng.randint(1, 8)):
            score = 0.0 if iteration in (0, 65) else float(rng.randint(-9, 9 * index))
            attempts.append(
                (run_id, iteration, ant, score, rng.choices(range(-1, 11), k=4))
            )
    input_dfs = frame(spark, STATE_SCHEMA, state), frame(
        spark, ATTEMPTS_SCHEMA, attempts
    )
    assert_levels(
        update_pheromone(*input_dfs, f"{floor}D"),
        compute_levels_sequentially(state, attempts, floor),
    )
