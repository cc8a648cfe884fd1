"""Find optimal lineups from shortlists by dynamic programming (Nemhauser and Ullmann, 1969).

Players are processed one at a time, ordered by position. Among partial lineups with the same vacant
slots, only those that outscore all cheaper ones and can be completed by the remaining players are
kept.

Problems that share a template are solved in batches, each processing its next player in the same
step. A partial lineup's state is a mixed-radix integer encoding its problem index and its vacancies
per position, so a step takes a few vectorized operations regardless of the number of problems.
"""

import itertools
import operator
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of problems whose partial lineups are held in memory at once.
_PROBLEMS_PER_BATCH = 64


def _choose_integer_dtype(bound: int) -> type:
    """Return a dtype for integers below `bound`, using Python ints if int64 would overflow."""
    return np.int64 if bound < 2**63 else object


def _find_pareto_indices(
    group: np.ndarray, cost: np.ndarray, score: np.ndarray
) -> np.ndarray:
    """Return the indices of lineups that outscore all cheaper ones in their group, by cost."""
    cost_span = 2 * int(np.abs(cost).max(initial=0)) + 1
    sort_key = (
        group.astype(_choose_integer_dtype(cost_span * (int(group.max(initial=0)) + 1)))
        * cost_span
        + cost
    )
    order = np.argsort(sort_key, kind="stable")
    # Complex numbers compare by real part first, so the running maximum resets for each group.
    group_score = group[order].astype(complex)
    group_score.imag = score[order]
    order = order[group_score > np.append(-1, np.maximum.accumulate(group_score)[:-1])]
    return np.delete(order, np.flatnonzero(sort_key[order[:-1]] == sort_key[order[1:]]))


class _CandidateBatch:
    """Flattened player arrays for a batch of problems, in processing order within each problem.

    `held` is a mask of each player's eligible positions. `left` counts, per position, the eligible
    players that come later in the same problem.
    """

    def __init__(self, players: pa.Array, positions: Sequence[str]):
        rows = players.flatten()
        problem = pc.list_parent_indices(players).to_numpy()
        position_names = rows.field("held")
        position_indices = pc.index_in(
            position_names.flatten(), pa.array(positions)
        ).to_numpy()
        eligible = np.zeros((len(rows), len(positions)), bool)
        eligible[
            pc.list_parent_indices(position_names).to_numpy(), position_indices
        ] = True
        order = np.lexsort((eligible.argmax(axis=1), problem))
        self.sizes = np.bincount(problem, minlength=len(players))
        self.starts = self.sizes.cumsum() - self.sizes
        self.indexes = order - self.starts[problem]
        self.held = eligible[order]
        self.cents = rows.field("cents").to_numpy()[order]
        self.values = rows.field("metric_value").to_numpy()[order]
        cumulative_counts = self.held.cumsum(axis=0)
        self.left = (
            cumulative_counts[(self.starts + self.sizes - 1)[problem]]
            - cumulative_counts
        )


def _solve_batch(
    n_slots: Sequence[int], candidates: _CandidateBatch, caps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of feasible problems and their chosen players, in position order."""
    bases = [n + 1 for n in n_slots]
    *strides, n_states = itertools.accumulate(bases, operator.mul, initial=1)
    dtype = _choose_integer_dtype(len(caps) * n_states)
    strides = np.array(strides, dtype)
    states = np.arange(1, len(caps) + 1).astype(dtype) * n_states - 1
    # Negative salaries could bring a partial lineup back under the cap.
    limits = caps - sum(n_slots) * np.minimum.reduceat(
        candidates.cents.clip(max=0), candidates.starts
    )
    group = np.arange(len(caps))
    cost = np.zeros_like(caps)
    score = np.zeros(len(caps))
    # A lineup is the index of its last pick in a table of (predecessor, player, position) entries.
    last_pick = np.full(len(caps), -1)
    backpointers = []
    n_picks = 0
    # Action 0 skips the player; every other action assigns the player to one position.
    actions = np.eye(len(bases) + 1, len(bases), -1, np.int64)
    for step in range(candidates.sizes.max()):
        problem = (states // n_states).astype(np.int64)
        vacancies = (states[:, None] // strides % bases).astype(np.int64)
        player = candidates.starts[problem] + np.minimum(
            step, candidates.sizes[problem] - 1
        )
        source, action = np.nonzero(
            np.insert(candidates.held[player] & (vacancies > 0), 0, True, axis=1)
        )
        can_fill = (
            vacancies[source] - actions[action] <= candidates.left[player[source]]
        ).all(axis=1)
        source = source[can_fill]
        action = action[can_fill]
        counts = np.bincount(group, minlength=len(states))
        states, target = np.unique(
            states[source] - np.insert(strides, 0, 0)[action], return_inverse=True
        )

        # Apply each state's transitions to all its lineups. Target order keeps them nearly sorted.
        by_target = np.argsort(target, kind="stable")
        lengths = counts[source[by_target]]
        ends = counts.cumsum()[source[by_target]]
        transition = np.repeat(by_target, lengths)
        parent = np.arange(len(transition)) + np.repeat(
            ends - lengths.cumsum(), lengths
        )
        cost = (
            cost[parent]
            + np.where(action, candidates.cents[player[source]], 0)[transition]
        )
        score = (
            score[parent]
            + np.where(action, candidates.values[player[source]], 0)[transition]
        )
        frontier = np.flatnonzero(cost <= limits[problem[source]][transition])
        frontier = frontier[
            _find_pareto_indices(
                target[transition[frontier]], cost[frontier], score[frontier]
            )
        ]
        transition = transition[frontier]
        cost = cost[frontier]
        score = score[frontier]
        last_pick = last_pick[parent[frontier]]
        group = target[transition]
        extended = np.flatnonzero(action[transition])
        backpointers.append(
            [
                last_pick[extended],
                player[source[transition[extended]]],
                action[transition[extended]],
            ]
        )
        last_pick[extended] = n_picks + np.arange(len(extended))
        n_picks += len(extended)

    # Only each problem's complete state remains, and its costliest lineup within the cap is optimal.
    problem = (states // n_states).astype(np.int64)[group]
    feasible = np.flatnonzero(cost <= caps[problem])[::-1]
    solved, best = np.unique(problem[feasible], return_index=True)
    (predecessor, player, position), picks = np.hstack(backpointers), [
        last_pick[feasible[best]]
    ]
    while len(picks) < sum(n_slots):
        picks.append(predecessor[picks[-1]])
    picks = np.transpose(picks)
    sorted_picks = np.take_along_axis(
        picks, np.argsort(position[picks], kind="stable"), axis=1
    )
    return solved, candidates.indexes[player[sorted_picks]]


def solve_assignments(
    slot_positions: pa.Array, players: pa.Array, caps: pa.Array
) -> pa.Array:
    """Return each problem's optimal lineup as one player index per slot, or null if infeasible.

    A problem consists of its slot positions, a salary cap in cents and at least one player. Each
    player has `cents`, `metric_value` and `held`, the subset of those positions they can fill.
    """
    rows_by_template = defaultdict(list)
    assignments = {}
    for row, template in enumerate(slot_positions.to_pylist()):
        rows_by_template[tuple(template)].append(row)
    for template, rows in rows_by_template.items():
        positions, position_indices, n_slots = np.unique(
            template, return_inverse=True, return_counts=True
        )
        slot_ranks = np.argsort(np.argsort(position_indices, kind="stable"))
        for batch in map(np.array, itertools.batched(rows, _PROBLEMS_PER_BATCH)):
            candidates = _CandidateBatch(players.take(batch), positions.tolist())
            solved, picks = _solve_batch(
                n_slots.tolist(), candidates, caps.take(batch).to_numpy()
            )
            assignments.update(
                zip(batch[solved].tolist(), picks[:, slot_ranks].tolist())
            )
    return pa.array(map(assignments.get, range(len(caps))), pa.list_(pa.int32()))
