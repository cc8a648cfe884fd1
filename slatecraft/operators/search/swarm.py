"""Vectorized ant colony search, for workloads too large for Spark's interpreted lambdas.

The steps and hashes match `ants` and `pheromone.build_next_state_sql`, so both implementations find
the same lineups. Colonies in a swarm share arrays, but their sums and random draws are independent.
"""

from collections.abc import Iterator, Mapping
from decimal import ROUND_HALF_UP, Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slatecraft.operators.search.ants import RESOLUTION
from slatecraft.operators.search.settings import OutputLevel

# Large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
_CELLS_PER_BATCH = 1 << 16
_UNAFFORDABLE = np.iinfo(np.int64).max
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P5 = 0x27D4EB2F165667C5


def _xxhash64(seeds: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Extend the Spark `xxhash64` hashes in `seeds` with one more int argument."""
    words = np.atleast_1d(values).astype(np.uint32).astype(np.uint64)
    hashes = (seeds + (_P5 + 4)) ^ (words * _P1)
    scratch = hashes >> 41
    hashes <<= 23
    hashes |= scratch
    hashes *= _P2
    hashes += _P3
    for shift, prime in ((33, _P2), (29, _P3)):
        hashes ^= np.right_shift(hashes, shift, out=scratch)
        hashes *= prime
    hashes ^= np.right_shift(hashes, 32, out=scratch)
    return hashes


def _draw_uniform(seeds: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    return ((_xxhash64(seeds, salts) >> 12).view(np.int64) + 0.5) * 2.0**-52


def _round_half_up(scores: np.ndarray) -> np.ndarray:
    """Round to six decimals like Spark: ties in the decimal representation round away from zero."""
    scaled = np.abs(scores) * 1e6
    rounded = np.where(scaled < 1e18, scores.round(6), scores)
    for index in np.flatnonzero(
        (np.abs(scaled % 1 - 0.5) < scaled * 1e-15) & (scaled < 1e18)
    ):
        rounded[index] = Decimal(str(scores[index])).quantize(
            Decimal("1e-6"), ROUND_HALF_UP
        )
    return rounded + 0.0


def _log_power(base: np.ndarray, exponent: np.ndarray) -> np.ndarray:
    return np.where(
        base <= 0, -1e9 * np.sign(exponent), exponent * np.log(np.fmin(base, 1.7e308))
    )


def _numbers(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _get_flattened_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent list index and its index within that list, given list sizes."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(sizes) - sizes)[parent_indices],
    )


def _build_list_array(
    sizes: np.ndarray, items: pa.Array, is_null: np.ndarray | None = None
) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(offsets, items, mask=mask)


class _Ants(NamedTuple):
    """Ants ordered by colony index (`homes`). `slots` and `places` have one row per step."""

    homes: np.ndarray
    numbers: np.ndarray
    scores: np.ndarray
    slots: np.ndarray
    places: np.ndarray

    def only(self, indices: np.ndarray) -> "_Ants":
        return _Ants(*(field.take(indices, axis=-1) for field in self))


class _Swarm:
    """A batch of colonies with the same number of slots.

    A place is an index into the concatenated candidates of all colonies; -1 means no player.
    The candidates (`holders`), their `costs` and their cumulative weights (`sums`) are flattened
    tables with one row of `width` cells per colony and position, addressed by its start offset.
    """

    def __init__(self, colonies: pa.RecordBatch, divisors: Mapping[str, float]):
        self.colonies = colonies
        self.best = _numbers(colonies["best_score"])
        self.keys = self._flat("keys").view(np.uint64).reshape(len(colonies), -1)
        self.homes, self.ant_nos = _get_flattened_indices(
            _numbers(colonies["ant_count"])
        )
        self.caps = _numbers(colonies["cap_cents"].fill_null(-_UNAFFORDABLE))[
            self.homes
        ]
        self.width = 1 << int(self.ant_nos.max() + 2).bit_length()
        n_positions = _numbers(colonies["positions"].value_lengths())
        self.row_owners, self.positions = _get_flattened_indices(n_positions)
        self.n_holders = self._flat("n_holders")

        # A run's candidates (`team`) are its pool's eligible players with a position in its template.
        colony_indices = _numbers(colonies["eligible"].value_parent_indices())
        player_positions = colonies["held"].flatten()
        players = _numbers(player_positions.value_parent_indices())
        rows = self._rows_of(player_positions.flatten(), colony_indices[players])
        valid_indices = np.flatnonzero((rows >= 0) & self._flat("eligible")[players])
        valid_indices = valid_indices[rows[valid_indices].argsort(kind="stable")]
        rows = rows[valid_indices]
        players = players[valid_indices]
        is_candidate = np.bincount(players, minlength=len(colony_indices)) > 0
        self.team = np.flatnonzero(is_candidate)
        places = is_candidate.cumsum()[players] - 1
        self.owners = colony_indices[self.team]
        self.n_players = np.bincount(self.owners, minlength=len(colonies))
        self.own_places = np.append(_get_flattened_indices(self.n_players)[1], -1)

        self.alpha, self.beta, self.boost, self.evaporation_rate, self.pheromone = (
            np.append(self._per_place(name), 1.0)
            for name in (
                "alpha",
                "beta",
                "boost",
                "evaporation_rate",
                "initial_pheromone",
            )
        )
        if "pheromone" in colonies.schema.names:
            self.pheromone[:-1] = self._flat("pheromone")
        metrics = self._flat("metric_values").reshape(len(colony_indices), -1)
        self.values = np.append(metrics[self.team, self._per_place("metric_no")], 0.0)
        self.appeals = np.maximum(self.values, 0) ** self.beta
        self.prices = np.append(self._flat("prices")[self.team], _UNAFFORDABLE)

        ranks = _get_flattened_indices(self.n_holders)[1]
        self.holders = np.full(len(self.positions) * self.width, -1)
        self.holders[rows * self.width + ranks] = places
        self.costs, self.before = self.prices.take(self.holders), np.roll(
            self.holders, 1
        )
        # Players ineligible for a position rank after all its candidates, in the zero-weight padding.
        self.ranks = np.full(
            (n_positions.max(), len(self.prices)), self.width - 2, np.int32
        )
        self.ranks[self.positions[rows], places] = ranks
        slots = self._flat("slot_positions").reshape(len(colonies), -1).T
        slots = slots + np.cumsum(n_positions) - n_positions
        self.slot_rows = slots.take(self.homes, axis=1) * self.width
        self.slot_spans = [
            1 << int(n - 1).bit_length() for n in self.n_holders[slots].max(axis=1)
        ]
        self.shares = np.append(self._deposit_shares(divisors), 0.0)

    def _flat(self, name: str) -> np.ndarray:
        return _numbers(self.colonies[name].flatten())

    def _per_place(self, name: str) -> np.ndarray:
        return _numbers(self.colonies[name]).repeat(self.n_players)

    def _rows_of(self, positions: pa.Array, colony_indices: np.ndarray) -> np.ndarray:
        """Return the row index for each position and colony pair, or -1 if there is none."""
        encoded = self.colonies["positions"].flatten().dictionary_encode()
        lookup = np.full((len(self.colonies), len(encoded.dictionary) + 1), -1)
        lookup[self.row_owners, _numbers(encoded.indices)] = np.arange(len(encoded))
        return lookup[
            colony_indices,
            _numbers(pc.index_in(positions, encoded.dictionary).fill_null(-1)),
        ]

    def _deposit_shares(self, divisors: Mapping[str, float]) -> np.ndarray:
        """Compute the equivalent of `colonies.deposit_share_expr` for every candidate."""
        position_texts, positions = (
            self.colonies[name].flatten().take(self.team) for name in ("texts", "held")
        )
        rows = self._rows_of(position_texts, self.owners)
        n_ants = self._per_place("ant_count")
        position_counts = np.append(self.n_holders, -1)[rows]
        max_counts = np.maximum.reduceat(
            position_counts, np.cumsum(self.n_players) - self.n_players
        )[self.owners]
        counts = np.where(
            position_counts >= 0,
            position_counts,
            np.where(max_counts >= 0, max_counts, n_ants),
        )
        denominators = self._per_place("q") * len(self.slot_rows) * n_ants
        for position, divisor in divisors.items():
            places = positions.value_parent_indices().filter(
                pc.equal(positions.flatten(), position)
            )
            denominators[_numbers(places)] *= divisor
        return np.where(denominators == 0, np.nan, counts / denominators)

    def _last_cell(
        self,
        table: np.ndarray,
        offsets: np.ndarray,
        limits: np.ndarray,
        shift=0,
        span=0,
    ):
        """Binary search each row for the last cell where `table[cell + shift]` is within the limit.

        A nonzero `span` restricts the search to the first `span` cells of each row.
        """
        cells, stride = offsets.copy(), span or self.width
        while stride := stride // 2:
            cells += (table[stride + shift :].take(cells) <= limits) * stride
        return cells

    def _may_pick(
        self, places: np.ndarray, picked: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        return (self.prices.take(places) <= budgets) & (picked != places).all(axis=0)

    def _raced(
        self,
        offsets: np.ndarray,
        picked: np.ndarray,
        budgets: np.ndarray,
        seeds: np.ndarray,
    ):
        places = self.holders[offsets + np.arange(self.width)[:, None]]
        player_seeds = _xxhash64(seeds, self.own_places[places])
        terms = (self.pheromone, self.alpha), (self.values, self.beta)
        gumbel_keys = (
            _log_power(base[places], exponent[places])
            - np.log(-np.log(_draw_uniform(player_seeds, term)))
            for term, (base, exponent) in enumerate(terms)
        )
        is_feasible = self._may_pick(places, picked[:, None], budgets)
        sampling_keys = np.where(
            is_feasible, np.nan_to_num(np.maximum(*gumbel_keys), nan=np.inf), -np.inf
        )
        return np.where(sampling_keys == sampling_keys.max(axis=0), places, -1).max(
            axis=0
        )

    def _redrawn(
        self,
        offsets: np.ndarray,
        picked: np.ndarray,
        budgets: np.ndarray,
        seeds: np.ndarray,
    ):
        """Resample each given ant's pick from the affordable, unpicked candidates in its row."""
        cum_weights = self.sums
        sentinel_rank = self.width - 2
        n_affordable = self._last_cell(self.costs, offsets, budgets, shift=-1) - offsets
        ranks = self.ranks.take(
            self.positions.take(offsets // self.width) * len(self.prices) + picked
        )
        affordable_weight = cum_weights.take(offsets + n_affordable)
        remaining_weight, n_available, gaps, ants = (
            affordable_weight.copy(),
            n_affordable.copy(),
            [],
            np.arange(len(offsets)),
        )
        # Each pass excludes one affordable, already picked candidate, for the ants that still have one.
        while (
            is_affordable := (rank := ranks.min(axis=0, initial=sentinel_rank))
            < n_affordable.take(ants)
        ).any():
            ants, rank, ranks = (
                values.compress(is_affordable, axis=-1)
                for values in (ants, rank, ranks)
            )
            cells = offsets.take(ants) + rank
            start = cum_weights.take(cells)
            end = cum_weights[1:].take(cells)
            remaining_weight[ants] -= end - start
            n_available[ants] -= 1
            gaps.append((ants, start, end))
            ranks += (ranks == rank) * (sentinel_rank - rank)
        targets = _draw_uniform(seeds, -2) * np.where(
            remaining_weight > RESOLUTION * affordable_weight, remaining_weight, np.nan
        )
        for ants, start, end in gaps:
            ant_targets = targets.take(ants)
            targets[ants] = np.where(
                start <= ant_targets, ant_targets - start + end, ant_targets
            )
        places = self.holders.take(self._last_cell(cum_weights, offsets, targets))
        places[~((targets >= 0) & self._may_pick(places, picked, budgets))] = -1
        unresolved = np.flatnonzero((places < 0) & (n_available > 0))
        batch_size = 1 + _CELLS_PER_BATCH // self.width
        for start in range(0, len(unresolved), batch_size):
            ants = unresolved[start : start + batch_size]
            places[ants] = self._raced(
                offsets[ants], picked[:, ants], budgets[ants], seeds[ants]
            )
        return places

    def _lineups(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build all lineups and return the slot indices and picked places, by step and ant."""
        weights = np.maximum(self.pheromone, 0) ** self.alpha + self.appeals
        weights[-1] = 0
        cum_weights = weights.take(self.before).reshape(-1, self.width).cumsum(axis=1)
        self.sums, (n_slots, n_ants) = cum_weights.ravel(), self.slot_rows.shape
        seeds = _xxhash64(seeds.take(self.homes), self.ant_nos)
        slot_seeds = np.stack([_xxhash64(seeds, slot) for slot in range(n_slots)])
        sort_keys = slot_seeds.view(np.int64)
        ant_indices = np.arange(n_ants)
        slots = np.empty_like(sort_keys)
        places = np.empty_like(sort_keys)
        for slot, (offsets, span) in enumerate(zip(self.slot_rows, self.slot_spans)):
            totals = self.sums[self.width - 1 :].take(offsets)
            targets = _draw_uniform(slot_seeds[slot], -1) * totals
            sampled = self.holders.take(
                self._last_cell(self.sums, offsets, targets, span=span)
            )
            sampled[~(targets < totals)] = -1
            # An ant's sort keys are unique, so a slot's step is the number of smaller keys.
            steps = (sort_keys < sort_keys[slot]).sum(
                axis=0, dtype=np.min_scalar_type(n_slots)
            )
            cells = steps.astype(np.int64) * n_ants + ant_indices
            slots.ravel()[cells], places.ravel()[cells] = slot, sampled
        budgets, is_active = self.caps.copy(), np.ones(n_ants, bool)
        for step, sampled in enumerate(places):
            picked = places[:step]
            ants = np.flatnonzero(is_active & ~self._may_pick(sampled, picked, budgets))
            if len(ants):
                offsets = self.slot_rows.take(slots[step].take(ants) * n_ants + ants)
                resample_args = (
                    values.take(ants, axis=-1)
                    for values in (picked, budgets, slot_seeds[step])
                )
                sampled[ants] = self._redrawn(offsets, *resample_args)
            is_active &= sampled >= 0
            budgets -= self.prices.take(sampled) * is_active
        return slots, np.where(is_active, places, -1)

    def _iterate(self, seeds: np.ndarray) -> tuple[_Ants, np.ndarray]:
        """Run one iteration and return its ants with a mask of those that set a record."""
        slots, places = self._lineups(seeds)
        scores = _round_half_up(sum(map(self.values.take, places)))
        running_best = np.full((len(self.colonies), self.width), -np.inf)
        cells = self.homes * self.width + self.ant_nos
        running_best[:, 0], running_best.ravel()[cells + 1] = self.best, scores
        running_best = np.fmax.accumulate(running_best, axis=1)
        is_record, self.best = scores > running_best.take(cells), running_best[:, -1]

        boosted = places.compress(is_record, axis=1).ravel()
        np.multiply.at(self.pheromone, boosted, self.boost[boosted])
        score_totals = np.zeros(len(self.prices))
        np.add.at(score_totals, places.T.ravel(), np.repeat(scores, len(places)))
        pheromone = (1 - self.evaporation_rate) * (
            self.shares * score_totals + self.pheromone
        )
        self.pheromone = np.where(np.isnan(self.shares), 0, pheromone)
        return _Ants(self.homes, self.ant_nos, scores, slots, places), is_record

    def search(self, keep: OutputLevel) -> Iterator[pa.RecordBatch]:
        """Run all iterations, yielding the requested ants, then the pheromone of unfinished runs."""
        iters = _numbers(self.colonies["iter"])
        ant_indices = np.arange(len(self.homes))
        best_ants, best_iters = None, np.zeros_like(iters)
        for seeds in self.keys.T:
            (ants, is_record), iters = self._iterate(seeds), iters + 1
            selected = ant_indices if keep.has_all_ants else np.flatnonzero(is_record)
            if keep is OutputLevel.WINNERS:
                best_ants = best_ants or ants.only(np.flatnonzero(self.ant_nos == 0))
                new_best = ants.only(
                    selected[ants.scores[selected] == self.best[self.homes[selected]]]
                )
                for old, new in zip(
                    (*best_ants, best_iters), (*new_best, iters[new_best.homes])
                ):
                    old[..., new_best.homes] = new
            else:
                yield self._state(
                    iters,
                    ants.only(selected),
                    is_record[selected] | (keep is OutputLevel.PICKS),
                )
        if best_ants:
            improved = np.flatnonzero(self.best > _numbers(self.colonies["best_score"]))
            yield self._state(
                best_iters, best_ants.only(improved), np.ones(len(improved), bool)
            )
        is_unfinished = iters < _numbers(self.colonies["iters"])
        yield self._state(
            iters, ants.only(ant_indices[:0]), is_record[:0], is_unfinished
        )

    def _state(
        self,
        iters: np.ndarray,
        ants: _Ants,
        picks_mask: np.ndarray,
        pheromone_mask: np.ndarray | bool = False,
    ) -> pa.RecordBatch:
        """Build a batch of colonies and their `ants`, with picks and pheromone per the masks."""
        pheromone_mask = np.full(len(self.colonies), pheromone_mask)
        picks = self._picks(ants.only(np.flatnonzero(picks_mask)))
        picks = _build_list_array(picks_mask * len(ants.places), picks, ~picks_mask)
        fields = [ants.numbers.astype(np.int32), ants.scores, picks]
        ant_counts = np.bincount(ants.homes, minlength=len(self.colonies))
        pheromone = pa.array(self.pheromone[:-1][pheromone_mask.repeat(self.n_players)])
        state = {
            "run_id": self.colonies["run_id"],
            "iter": iters,
            "best_score": self.best,
            "pheromone": _build_list_array(
                self.n_players * pheromone_mask, pheromone, ~pheromone_mask
            ),
            "ants": _build_list_array(
                ant_counts,
                pa.StructArray.from_arrays(fields, ["ant", "score", "picks"]),
            ),
        }
        return pa.record_batch(state).filter((ant_counts > 0) | pheromone_mask)

    def _picks(self, ants: _Ants) -> pa.Array:
        slots = (ants.slots + ants.homes * len(ants.slots)).T.ravel()
        places = ants.places.T.ravel()
        pool_indices = pa.array(self.team[places], mask=places < 0)
        player_nos, cents = (
            self.colonies[name].flatten().take(pool_indices)
            for name in ("player_nos", "prices")
        )
        values = pa.array(self.values[places], mask=places < 0)
        salaries = cents.cast(pa.decimal128(19, 0)).view(pa.decimal128(18, 2))
        return pa.StructArray.from_arrays(
            [
                *self.colonies["slots"].flatten().take(slots).flatten(),
                player_nos,
                salaries,
                values,
            ],
            ["slot", "slot_position", "player_no", "salary", "metric_value"],
        )


def advance_colonies(
    batches: Iterator[pa.RecordBatch], divisors: Mapping[str, float], keep: OutputLevel
) -> Iterator[pa.RecordBatch]:
    """Advance colonies from `partition_colonies_with_pools` by one iteration per entry in `keys`."""
    for batch in batches:
        n_slots, n_iters = (
            _numbers(batch[name].value_lengths()) for name in ("slots", "keys")
        )
        n_ants = _numbers(batch["ant_count"])
        order = np.lexsort((n_ants, n_slots, n_iters))
        chunk_ids = np.cumsum(n_ants[order] * n_slots[order]) // _CELLS_PER_BATCH
        group_keys = [
            n_iters[order],
            n_slots[order],
            np.frexp(n_ants[order] + 1)[1],
            chunk_ids,
        ]
        for colony_indices in np.split(
            order, np.flatnonzero(np.diff(group_keys).any(axis=0)) + 1
        ):
            with np.errstate(all="ignore"):
                yield from _Swarm(batch.take(colony_indices), divisors).search(keep)
