"""Brute-force reference model for lineups, for player pools small enough to enumerate."""

import itertools
import math
from collections import Counter

import pyarrow as pa

from slatecraft.operators.search.knapsack import solve_assignments
from tests.support.tables import group_rows


def solve_assignment(slot_positions, players: list[dict], cap: int) -> list[int] | None:
    """Run the library's exact solver on a single assignment problem."""
    problem = list(slot_positions), players, cap
    return solve_assignments(*(pa.array([arg]) for arg in problem))[0].as_py()


def is_eligible(player: dict, position: str | None) -> bool:
    return player["position"] is not None and position in player["position"].split("/")


def build_templates(slots: list[dict]) -> dict[str, dict[str, str]]:
    groups = group_rows(slots, "template_id")
    return {
        template_id: {row["slot"]: row["position"] for row in rows}
        for template_id, rows in groups.items()
    }


def usable(pool: list[dict], metric: str) -> dict[int, dict]:
    return {
        player["player_no"]: player | {"value": player[metric]}
        for player in pool
        if None not in (player["salary"], player.get(metric))
        and math.isfinite(player[metric])
    }


def total(lineup, column: str):
    return sum(player[column] for player in lineup)


def enumerate_lineups(
    players: dict[int, dict], template: dict[str, str]
) -> list[tuple[dict, ...]]:
    candidates = [
        [p for p in players.values() if is_eligible(p, position)]
        for position in template.values()
    ]
    return [
        lineup
        for lineup in itertools.product(*candidates)
        if lineup and len({player["player_no"] for player in lineup}) == len(lineup)
    ]


def assert_valid_lineup(
    picks: list[dict], players: dict[int, dict], template: dict[str, str], cap
) -> float:
    """Assert that a lineup meets the roster and salary cap constraints, and return its score."""
    lineup = [players[pick["player_no"]] for pick in picks]
    assert sorted(pick["slot"] for pick in picks) == sorted(template)
    assert len({pick["player_no"] for pick in picks}) == len(picks)
    assert all(
        is_eligible(player, template[pick["slot"]])
        for pick, player in zip(picks, lineup)
    )
    assert total(lineup, "salary") <= cap
    return total(lineup, "value")


def compute_outcome_probabilities(
    players: dict[int, dict], template: dict[str, str], cap, weights: dict
) -> Counter:
    """Return the exact probability of an ant building each lineup.

    Keys are sets of (slot, player_no) pairs. The empty set represents a failed attempt.
    """
    probabilities = Counter()

    def visit(
        open_slots: frozenset, picks: frozenset, budget, probability: float
    ) -> None:
        if not open_slots:
            probabilities[picks] += probability
        for slot in open_slots:
            available = players.keys() - {player_no for _, player_no in picks}
            candidates = [
                n
                for n in available
                if is_eligible(players[n], template[slot])
                and players[n]["salary"] <= budget
            ]
            if not candidates:
                probabilities[frozenset()] += probability / len(open_slots)
            for player_no in candidates:
                pick_probability = (
                    weights[player_no]
                    / sum(weights[n] for n in candidates)
                    / len(open_slots)
                )
                remaining_budget = budget - players[player_no]["salary"]
                visit(
                    open_slots - {slot},
                    picks | {(slot, player_no)},
                    remaining_budget,
                    probability * pick_probability,
                )

    visit(frozenset(template), frozenset(), cap, 1.0)
    return probabilities


def apply_improving_swaps(
    picks: list[dict], players: dict[int, dict], cap
) -> tuple[list[dict], int]:
    """Greedily apply improving single-player swaps and return the final lineup and swap count."""
    lineup = [players[pick["player_no"]] for pick in picks]
    for n_swaps in itertools.count():
        swaps = [
            (-round(new["value"] - old["value"], 6), index, new["player_no"])
            for index, old in enumerate(lineup)
            for new in players.values()
            if is_eligible(new, picks[index]["slot_position"])
            and all(new is not player for player in lineup)
            and total(lineup, "salary") - old["salary"] + new["salary"] <= cap
        ]
        loss, index, player_no = min(swaps, default=(0, None, None))
        if loss >= 0:
            return lineup, n_swaps
        lineup[index] = players[player_no]


def compute_optimal_score(
    players: dict[int, dict], template: dict[str, str], cap=50000
) -> float:
    """Return the optimal score from the exact solver, for pools too large to enumerate."""
    positions = list(template.values())
    candidates = [
        dict(
            held=eligible_positions,
            cents=int(player["salary"] * 100),
            metric_value=player["value"],
        )
        for player in players.values()
        if (
            eligible_positions := [
                position for position in set(positions) if is_eligible(player, position)
            ]
        )
    ]
    selected_indices = solve_assignment(positions, candidates, int(cap * 100))
    return sum(candidates[index]["metric_value"] for index in selected_indices)
