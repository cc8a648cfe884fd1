"""Ant colony search (Dorigo, Maniezzo and Colorni, 1996) for any number of runs in one job.

In each iteration, every ant in a colony visits the slots in random order and samples by weight from
the unpicked players it can still afford. If there is no candidate, the ant fails and scores 0.
Good lineups increase their players' pheromone, and therefore their weight in the next iteration.

All colonies advance together, in one Spark stage per iteration. They are partitioned once, using
`lane` as the partition ID. Their pools and state stay co-located in checkpoints that preserve the
partitioning, so iterations need no shuffle. Ants are aggregated into pheromone updates as they are
built, and only those the caller requests are written.

A large search instead runs one stage per snapshot interval, in which each task advances its
partition's colonies with array operations; see `swarm`.
"""

import math
from collections.abc import Mapping
from functools import partial, reduce

from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from slatecraft.functions.fragments import MONEY, array_sum, cents, cents_to_money
from slatecraft.operators.search.ants import (
    BinarySearch,
    build_lineups,
    build_initial_draws_sql,
)
from slatecraft.operators.search.packing import (
    partition_colonies,
    partition_colonies_with_pools,
    build_colonies,
)
from slatecraft.operators.search.pheromone import build_next_state_sql, update_pheromone
from slatecraft.operators.search.records import get_winning_attempts
from slatecraft.operators.search.settings import (
    DEPOSIT_DIVISORS,
    SETTING_NAMES,
    OutputLevel,
    has_valid_settings,
)
from slatecraft.operators.search.swarm import advance_colonies
from slatecraft.session import (
    ScratchSpace,
    SnapshotStore,
    checkpoint,
    checkpoint_and_measure,
    rebind_to_session,
    overlapping_checkpoints,
    fork_session,
    write_and_reread,
)

# An interrupted search loses at most this many iterations.
ITERS_PER_SNAPSHOT = 25

# The work is CPU-bound and the data is small, so partitions are sized by picks per iteration.
_FEWEST_PICKS, _MOST_PICKS = 20_000, 2_000_000
# Searches with up to this many total picks run in SQL and start no Python workers on the executors.
MOST_PICKS_IN_SQL = 250_000

_LOOP_SETTINGS = {
    # Checkpointing an adaptive plan loses its output partitioning.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Each chained SELECT and each nested lambda costs a few analyzer iterations.
    "spark.sql.analyzer.maxIterations": "1000",
    # Inferred constraints bring no benefit here and are slow to compute for long projections.
    "spark.sql.constraintPropagation.enabled": "false",
    # There are no struct fields to prune.
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "false",
    "spark.sql.optimizer.expression.nestedPruning.enabled": "false",
    # Every iteration's plan is rendered for the listeners, and the full description is slow.
    "spark.sql.ui.explainMode": "simple",
    # The pick limit bounds the colonies per partition, so aggregation needs no sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
}
_COLONY_KEYS = ["lane", "run_id"]
_STATE_COLUMNS = ["run_id", "iter", "best_score", "pheromone"]

PICKS_TYPE = """array<struct<slot: string, slot_position: string, player_no: int,
    salary: decimal(18,2), metric_value: double>>"""


def _choose_partition_count(context: SparkContext, n_picks: int) -> int:
    """Choose the partition count, reserving one core for the driver in local mode.

    An iteration takes as long as its slowest task, so no task should share a core with the driver.
    """
    cores = max(context.defaultParallelism - context.master.startswith("local["), 1)
    partitions_per_core = max(math.ceil(n_picks / (cores * _MOST_PICKS)), 1)
    return min(cores * partitions_per_core, 1 + n_picks // _FEWEST_PICKS)


def _initialize_colony_state(
    packed: DataFrame, prior_attempts: DataFrame | None
) -> DataFrame:
    """Return each colony's initial state, applying pheromone updates from any `prior_attempts`."""
    base_columns = [*_COLONY_KEYS, "first_iter", "first_best"]
    state = packed.selectExpr(
        *base_columns, "array_repeat(initial_pheromone, size(prices))"
    )
    if prior_attempts is not None:
        players = rebind_to_session(prior_attempts.sparkSession, packed).selectExpr(
            *base_columns,
            "boost",
            "evaporation_rate",
            "initial_pheromone AS pheromone",
            """inline(arrays_zip(sequence(0, size(prices) - 1), player_nos, deposit_shares))
                AS (place, player_no, deposit_share)""",
        )
        pheromone = expr("sort_array(collect_list(struct(place, pheromone))).pheromone")
        state = (
            update_pheromone(players, prior_attempts)
            .groupBy(*base_columns)
            .agg(pheromone)
        )
    return state.toDF("lane", *_STATE_COLUMNS)


def iterate(
    state: DataFrame, search: BinarySearch, seed: int, keep: OutputLevel
) -> DataFrame:
    """Build the plan for the next state of all unfinished colonies, in the session of `state`."""
    spark = state.sparkSession
    state.createOrReplaceTempView("state")
    colonies_sql = (
        "SELECT * FROM state JOIN packed USING (lane, run_id) WHERE iter < iters"
    )
    initial_draws = spark.sql(build_initial_draws_sql(colonies_sql, search, seed))
    build_lineups(initial_draws, search).createOrReplaceTempView("ants")
    return spark.sql(
        build_next_state_sql("TABLE ants", keep.has_all_ants, keep is OutputLevel.PICKS)
    )


def _build_snapshot(
    states: list[DataFrame], packed: DataFrame, n_partitions: int, keep: OutputLevel
) -> DataFrame:
    """Combine consecutive states into the requested `ants`, decoded, and the final pheromone."""
    *prior_states, combined = states
    if prior_states:
        with_ants = reduce(DataFrame.union, prior_states).filter("size(shown) > 0")
        combined = combined.unionByName(
            with_ants.drop("pheromone"), allowMissingColumns=True
        )
    picks = f"""cast(zip_with(ant.lineup.slot_order, ant.lineup.places, (slot, place) -> struct(
        slots[slot].slot, slots[slot].slot_position,
        player_nos[place], {cents_to_money("prices[place]")}, metric_values[place])) AS {PICKS_TYPE})"""
    is_new_best = "array_contains(records, ant.ant)"
    ants = f"""transform(filter(shown, ant -> {is_new_best} OR {keep.has_all_ants}), ant ->
        struct(ant.ant, ant.score, if({is_new_best} OR {keep is OutputLevel.PICKS}, {picks}, NULL) picks))"""
    partitioned = combined.coalesce(n_partitions).repartitionById(n_partitions, "lane")
    return partitioned.join(packed, _COLONY_KEYS).selectExpr(
        *_STATE_COLUMNS, f"{ants} AS ants"
    )


def _run_swarm_iterations(
    partitioned_colonies: DataFrame,
    state: DataFrame | None,
    n_iters: int,
    seed: int,
    keep: OutputLevel,
    divisors: Mapping[str, float],
) -> DataFrame:
    """Return the snapshot after `n_iters` iterations from `state`, or the initial state if None."""
    if state is None:
        colonies = partitioned_colonies.selectExpr(
            "*", "first_iter AS iter", "first_best AS best_score"
        )
    else:
        colonies = partitioned_colonies.join(state, _COLONY_KEYS).filter("iter < iters")
    rng_keys = f"""transform(sequence(iter, least(iter + {n_iters:d}, iters) - 1),
        i -> xxhash64(xxhash64({seed:d}L, draw_id, i))) AS keys"""
    return colonies.selectExpr("* EXCEPT (draw_id)", rng_keys).mapInArrow(
        partial(advance_colonies, divisors=dict(divisors), keep=keep),
        f"""run_id {dict(partitioned_colonies.dtypes)["run_id"]}, iter int, best_score double,
            pheromone array<double>,
            ants array<struct<ant int, score double, picks {PICKS_TYPE}>>""",
    )


class ColonySearch:
    """Ant colony search over a table of runs, with colonies sized once at construction.

    `pools` is the output of `pack_pools`. `may_pick` is a SQL predicate on a run's columns and on
    `player`, a struct with `player_no` and the pools' traits. Runs may include `first_iter` and
    `best_score` to resume an earlier search. Runs that share a `draw_id` get the same random
    numbers.
    """

    def __init__(
        self,
        runs: DataFrame,
        pools: DataFrame,
        slots: DataFrame,
        divisors: Mapping[str, float] = DEPOSIT_DIVISORS,
        may_pick: str = "true",
    ):
        self._pools, self._divisors = pools, divisors
        defaults = {
            "first_iter": lit(0),
            "best_score": lit(0.0),
            "draw_id": col("run_id"),
        }
        runs = runs.withColumns(
            {k: v for k, v in defaults.items() if k not in runs.columns}
        )
        digest_columns = [
            "run_id",
            "slots",
            "pool_digest",
            "eligible",
            *defaults,
            *SETTING_NAMES,
        ]
        derived_columns = {
            "is_valid": has_valid_settings(),
            "digest": xxhash64(*digest_columns, lit(repr(sorted(divisors.items())))),
        }
        colonies = (
            build_colonies(runs, pools, slots, may_pick)
            .withColumns(derived_columns)
            .selectExpr(
                "*", "is_valid AND ant_count > 0 AND iters > first_iter AS is_active"
            )
        )
        self.colonies, self._size = checkpoint_and_measure(
            colonies,
            "coalesce(sum(if(is_active, ant_count * size(slots), 0)), 0) AS n_picks",
            "greatest(max(if(is_active, iters - first_iter, 0)), 1) AS n_iters",
            "greatest(max(ant_count), 1) AS n_holders",
            "coalesce(bit_xor(digest), 0) AS digest",
            save=write_and_reread,
        )

    def attempts(
        self,
        seed: int = 0,
        keep: OutputLevel = OutputLevel.RECORDS,
        prior_attempts: DataFrame | None = None,
        snapshots: SnapshotStore | None = None,
    ) -> DataFrame:
        """Run the search and return `run_id`, `iter`, `ant`, `score`, `best_so_far` and `picks`.

        `best_so_far` is the run's best score at the end of the iteration, and `picks` are in
        visiting order. Runs with invalid settings are skipped. Pheromone is initialized from the
        scored attempts in `prior_attempts`, if given. For a given seed, a run's output does not
        depend on the other runs. A search over the same runs and pools resumes from the latest of
        its `snapshots`.
        """
        spark = self.colonies.sparkSession
        stats = self._size
        n_partitions = _choose_partition_count(spark.sparkContext, stats["n_picks"])
        search = BinarySearch(stats["n_holders"])
        loop_session = fork_session(spark, _LOOP_SETTINGS)
        active = rebind_to_session(loop_session, self.colonies).filter("is_active")
        active = active.selectExpr("*", f"int(copy_no % {n_partitions}) AS lane")
        pools = rebind_to_session(loop_session, self._pools)
        packed = partition_colonies(active, pools, n_partitions, search, self._divisors)
        if use_sql := stats["n_picks"] * stats["n_iters"] <= MOST_PICKS_IN_SQL:
            packed = checkpoint(packed)
            packed.createTempView("packed")

        def run_iterations(start_state: DataFrame | None, n_iters: int) -> DataFrame:
            partitioned_state = rebind_to_session(
                loop_session,
                (
                    _initialize_colony_state(packed, None)
                    if start_state is None
                    else start_state
                ),
            )
            partitioned_state = partitioned_state.repartitionById(n_partitions, "lane")
            if not use_sql:
                colonies = partition_colonies_with_pools(active, pools, n_partitions)
                resume_state = None if start_state is None else partitioned_state
                return _run_swarm_iterations(
                    colonies, resume_state, n_iters, seed, keep, self._divisors
                )
            states = [partitioned_state]
            with overlapping_checkpoints(loop_session) as save:
                for _ in range(n_iters):
                    states.append(save(iterate(states[-1], search, seed, keep)))
                return _build_snapshot(states[1:], packed, n_partitions, keep)

        with ScratchSpace(spark) as scratch:
            snapshots = snapshots or SnapshotStore(spark, scratch.new_path())
            state, snapshot_dfs = None, []
            if prior_attempts is not None:
                state = scratch.save(_initialize_colony_state(packed, prior_attempts))
            for n_done in range(0, stats["n_iters"], ITERS_PER_SNAPSHOT):
                name = f"{stats['digest'] % 2**64:016x}-{seed:d}-{keep.name}-{n_done}"
                n_iters = min(ITERS_PER_SNAPSHOT, stats["n_iters"] - n_done)
                snapshot = snapshots.find(name) or snapshots.save(
                    name, run_iterations(state, n_iters)
                )
                latest_state = snapshot.filter("pheromone IS NOT NULL").select(
                    *_STATE_COLUMNS
                )
                state = latest_state.join(active.select(*_COLONY_KEYS), "run_id")
                snapshot_dfs.append(snapshot)
            ants = reduce(DataFrame.unionByName, snapshot_dfs).selectExpr(
                "*", "inline(ants)"
            )
            attempt_columns = [
                "iter - 1 AS iter",
                "ant",
                "score",
                "best_score AS best_so_far",
                "picks",
            ]
            ants = ants.selectExpr("run_id", *attempt_columns)
            return write_and_reread(
                get_winning_attempts(ants) if keep is OutputLevel.WINNERS else ants
            )

    def results(self, attempts: DataFrame) -> DataFrame:
        """Return one row per colony with its `status`, winning attempt and winning `lineup`.

        Without a winner, `iter`, `ant` and `score` are null and the lineup's slots are unfilled.
        """
        empty_lineup = f"""cast(transform(slots, s -> struct(s.slot, s.slot_position, NULL, NULL, NULL))
            AS {PICKS_TYPE})"""
        winners = get_winning_attempts(attempts).select(
            "run_id", "iter", "ant", "score", "picks"
        )
        return self.colonies.join(winners, "run_id", "left").selectExpr(
            "* EXCEPT (picks)",
            f"coalesce(picks, {empty_lineup}) AS lineup",
            """CASE WHEN NOT is_valid THEN 'invalid_settings' WHEN score IS NULL THEN 'no_winner'
                ELSE 'ok' END AS status""",
        )

    def best(self, seed: int = 0, snapshots: SnapshotStore | None = None) -> DataFrame:
        """Run the search and return only the `results`."""
        return self.results(
            self.attempts(seed, OutputLevel.WINNERS, snapshots=snapshots)
        )


def get_ant_steps(search: ColonySearch, seed: int = 0) -> DataFrame:
    """Run the search and return one row per ant and `step` with its pick and `remaining` budget.

    A failed ant's rows have its slot order but no players.
    """
    cumulative_cost = array_sum("slice(prices, 1, step + 1)", "bigint")
    return (
        search.attempts(seed, OutputLevel.PICKS)
        .join(search.colonies.select("run_id", "cap"), "run_id")
        .selectExpr("*", f"transform(picks, pick -> {cents('pick.salary')}) AS prices")
        .selectExpr("*", "posexplode(picks) AS (step, pick)")
        .selectExpr(
            "run_id",
            "iter",
            "ant",
            "pick.slot",
            "pick.slot_position",
            "step",
            "pick.player_no",
            f"cast(cap - {cents_to_money(cumulative_cost)} AS {MONEY}) AS remaining",
        )
    )
