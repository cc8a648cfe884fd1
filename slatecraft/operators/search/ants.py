"""Build one iteration's lineups by weighted sampling over prefix sums of price-sorted candidates.

A slot's initial draw samples from all players eligible for its position. It is independent of the
other slots, so each (ant, slot) pair is a row and its binary search runs in generated code. Each
ant then visits its slots in random order and, if the initial draw is unaffordable or already
picked, redraws from the valid candidates. Combined, the two draws select each candidate with
probability exactly proportional to its weight.

Random values are hashes of the seed, run, iteration and ant, so they are unaffected by other runs
or task retries.

Every iteration is planned from scratch, and the analyzer traverses each new part of the plan
several times per level of lambda nesting. The flat projections are therefore combined into one SQL
statement, and the deeply nested lineup construction is a separate step.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from slatecraft.functions.fragments import chain_selects, let, uniform

# Below this fraction of a prefix sum, the weight remaining for a redraw is lost to rounding error.
RESOLUTION = 1e-9


def _bisect_step_expr(stride: int | str, predicate: Callable[[str], str]) -> str:
    return f"if({predicate(f'(low | {stride})')}, low | {stride}, low)"


@dataclass(frozen=True)
class BinarySearch:
    """SQL binary search for the last index in [0, `highest`] satisfying a monotonic predicate."""

    highest: int

    @property
    def strides(self) -> list[int]:
        """The power-of-two step sizes, in descending order."""
        return [1 << power for power in reversed(range(self.highest.bit_length()))]

    def last_index(
        self, predicate: Callable[[str], str], finish: str = "low -> low"
    ) -> str:
        """Return an expression that applies the SQL lambda `finish` to the last matching index."""
        strides = ", ".join(map(str, self.strides))
        step_expr = _bisect_step_expr("stride", predicate)
        return f"aggregate(array({strides}), 0, (low, stride) -> {step_expr}, {finish})"

    def steps(self, predicate: Callable[[str], str]) -> list[str]:
        """Return codegen-friendly projections that move `low` from 0 to the last matching index."""
        return [
            f"SELECT * EXCEPT (low), {_bisect_step_expr(n, predicate)} AS low"
            for n in self.strides
        ]


def _prefix_sums_expr(search: BinarySearch) -> str:
    """Return SQL for each position's exclusive prefix sums of weights, using a doubling scan."""
    weight = "pow(greatest(pheromone[place], 0D), alpha) + appeals[place]"
    scan_step = (
        "transform(sums, (sum, i) -> if(i < stride, sum, sum + sums[i - stride]))"
    )
    return f"""transform(holders, places -> aggregate(
        array({", ".join(map(str, reversed(search.strides)))}),
        concat(array(0D), transform(places, place -> {weight})),
        (sums, stride) -> if(stride < size(places), {scan_step}, sums)))"""


def build_initial_draws_sql(colonies_sql: str, search: BinarySearch, seed: int) -> str:
    """Build SQL that adds each ant's random slot order and initial draws to its colony.

    Rows between the explode and the aggregation only reference the colony's arrays, and use a
    numeric surrogate key because run IDs can be long. A draw is null if its position's weights sum
    to 0 or overflow.
    """
    random_value = uniform("key", "ant", "slot", "-1")
    return chain_selects(
        colonies_sql,
        f"""SELECT lane, monotonically_increasing_id() AS colony_no, struct(
            xxhash64({seed:d}L, draw_id, iter) AS key, {_prefix_sums_expr(search)} AS sums,
            struct(run_id, iter, best_score, boost, evaporation_rate) AS run,
            best_score, alpha, beta, ant_count, cap_cents, prices, slot_positions, holders, ranks,
            metric_values, pheromone, deposit_shares) AS colony""",
        "SELECT *, colony.key, explode_outer(sequence(0, colony.ant_count - 1)) AS ant",
        "SELECT *, posexplode_outer(colony.slot_positions) AS (slot, position)",
        f"""SELECT *, 0 AS low, colony.sums[position] AS sums,
            {random_value} * element_at(colony.sums[position], -1) AS point""",
        *search.steps(lambda index: f"get(sums, {index}) <= point"),
        # A plain projection would be collapsed into the aggregate, copying the colony for each row.
        """SELECT lane, colony_no, inline_outer(array(struct(
            struct(ant, xxhash64(key, ant, slot) AS lot, slot,
                get(colony.holders[position], low) AS place) AS turn,
            if(ant + slot = 0, colony, NULL) AS once)))""",
        """SELECT lane, colony_no, sort_array(collect_list(turn)) turns, collect_list(once) once
            GROUP BY lane, colony_no""",
        """SELECT lane, colony_no, turns.slot AS turn_slots, turns.place AS turn_places,
            inline_outer(once)""",
    )


def _log_power_expr(base: str, exponent: str) -> str:
    """Return SQL for `ln(max(base, 0) ** exponent)`, using a large finite value for infinity."""
    return f"if({base} > 0D, {exponent} * ln(least({base}, 1.7e308)), -1e9 * sign({exponent}))"


def _ant_slice_expr(array_expr: str) -> str:
    return f"slice({array_expr}, 1 + ant * size(slot_positions), size(slot_positions))"


def _unpack_pool_expr() -> str:
    """Return SQL that copies hot arrays into objects, which lambdas read faster than a row."""
    return """named_struct(
        'prices', transform(prices, price -> price),
        'metric_values', transform(metric_values, value -> value),
        'positions', transform(holders, (places, position) -> named_struct(
            'holders', transform(places, place -> place),
            'prices', transform(places, place -> prices[place]),
            'sums', transform(sums[position], sum -> sum),
            'ranks', ranks[position])))"""


def _may_pick(player_idx: str) -> str:
    return f"pool.prices[{player_idx}] <= so_far.money AND NOT array_contains(so_far.places, {player_idx})"


def _state_after_pick_expr(player_idx: str) -> str:
    picks = f"array_append(so_far.places, {player_idx})"
    return f"named_struct('places', {picks}, 'money', so_far.money - pool.prices[{player_idx}])"


def _state_after_redraw_expr(search: BinarySearch) -> str:
    """Return SQL for an ant's state after redrawing from a slot's affordable, unpicked candidates.

    The first `reach` candidates are affordable. A point is sampled from their total weight, minus
    that of already picked players, then shifted past the picked players' intervals and located by
    binary search. Only if the prefix sums overflow or lack precision for the remaining weight does
    it fall back to the Gumbel-max trick, which evaluates every candidate in log space. The state
    is null if there is no candidate.
    """
    sums = "position.sums"
    candidates = "position.holders"
    step = "size(so_far.places)"
    rank = "position.ranks[place]"
    candidate = f"get({candidates}, low)"
    remaining_weight = f"""aggregate(so_far.places, {sums}[reach],
        (rest, place) -> if({rank} < reach, rest - ({sums}[{rank} + 1] - {sums}[{rank}]), rest),
        rest -> if(rest > {RESOLUTION} * {sums}[reach], rest, NULL))"""
    lookup = search.last_index(
        lambda index: f"get({sums}, {index}) <= point",
        f"low -> CASE WHEN point >= 0D AND {_may_pick(candidate)} THEN {_state_after_pick_expr(candidate)} END",
    )
    prefix_sum_draw = f"""aggregate(sort_array(transform(so_far.places, place -> {rank})),
        {uniform("key", "ant", step, "-2")} * {remaining_weight},
        (point, rank) -> if({sums}[rank] <= point, point - {sums}[rank] + {sums}[rank + 1], point),
        point -> {lookup})"""
    # A weight is the sum of two terms, so each candidate gets one Gumbel sample per term.
    log_terms = _log_power_expr("pheromone[place]", "alpha"), _log_power_expr(
        "metric_values[place]", "beta"
    )
    gumbel_score = f"""array_max(transform(array({", ".join(log_terms)}),
        (term, i) -> term - ln(-ln({uniform("key", "ant", step, "place", "i")}))))"""
    gumbel_draw = f"""array_max(transform(array_except(slice({candidates}, 1, reach), so_far.places),
        place -> named_struct('speed', {gumbel_score}, 'walk', {_state_after_pick_expr("place")}))).walk"""
    next_state = search.last_index(
        lambda n: f"get(position.prices, {n} - 1) <= so_far.money",
        f"reach -> CASE WHEN reach > 0 THEN coalesce({prefix_sum_draw}, {gumbel_draw}) END",
    )
    position_idx = (
        "slot_positions[turn_slots[ant * size(slot_positions) + size(so_far.places)]]"
    )
    return let("position", f"pool.positions[{position_idx}]", next_state)


def build_lineups(initial_draws: DataFrame, search: BinarySearch) -> DataFrame:
    """Return one row per ant with its `slot_order`, its picks in that order (`places`) and `score`.

    `places` is empty for a failed ant. Only ant 0 carries `run`, `pheromone` and `deposit_shares`.
    """
    initial_state = (
        "named_struct('places', cast(array() AS array<int>), 'money', cap_cents)"
    )
    repaired_lineup = f"""aggregate(drawn, {initial_state},
        (so_far, first) -> CASE WHEN {_may_pick("first")} THEN {_state_after_pick_expr("first")}
            WHEN so_far IS NOT NULL THEN {_state_after_redraw_expr(search)} END,
        so_far -> coalesce(so_far.places, array()))"""
    is_valid_lineup = """
        aggregate(drawn, cap_cents, (money, place) -> money - abs(pool.prices[place])) >= 0L
        AND size(array_distinct(drawn)) = size(drawn)"""
    lineups = f"""transform(transform(sequence(0, ant_count - 1), ant -> {_ant_slice_expr("turn_places")}),
        (drawn, ant) -> if({is_valid_lineup}, drawn, {repaired_lineup}))"""
    # Round to six decimals so that summation order cannot produce a spurious new best score.
    score = "round(aggregate(places, 0D, (sum, place) -> sum + pool.metric_values[place]), 6)"
    ant_struct = f"""struct(ant AS ant, {_ant_slice_expr("turn_slots")} AS slot_order, places AS places,
        {score} AS score, if(ant = 0, run, NULL) AS run, if(ant = 0, pheromone, NULL) AS pheromone,
        if(ant = 0, deposit_shares, NULL) AS deposit_shares)"""
    ants = let(
        "pool",
        _unpack_pool_expr(),
        f"transform({lineups}, (places, ant) -> {ant_struct})",
    )
    return initial_draws.selectExpr(
        "lane", "colony_no", "best_score", f"inline_outer({ants})"
    )
