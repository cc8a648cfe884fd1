"""Score and audit logged attempts, and find each run's winner."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr

from slatecraft.functions import exprs
from slatecraft.functions.cells import is_finite
from slatecraft.functions.fragments import cents, cents_to_money
from slatecraft.functions.positions import display_rank, parse_positions
from slatecraft.operators.groups import join_lookup
from slatecraft.operators.search.records import get_winning_attempts
from slatecraft.operators.search.settings import METRICS
from slatecraft.operators.sheets import (
    build_pool_chunks,
    chunk_index_expr,
    chunk_start_expr,
)

ATTEMPT_KEYS = ["run_id", "iter", "ant"]

# Split each run into parts of at most 16 iterations by 512 ants to spread large runs across tasks.
_PARTITION_KEYS = ["run_id", "slate_id", "part"]
_PARTITION_EXPR = "hash(shiftright(iter, 4), shiftright(ant, 9)) AS part"
# Number of attempts that one task can sort and aggregate in memory.
_ATTEMPTS_PER_TASK = 200_000


@dataclass(frozen=True)
class SearchLog:
    """Logged attempts and the reference tables needed to resolve their picks."""

    ants: DataFrame
    runs: DataFrame
    pool: DataFrame
    slots: DataFrame
    metrics: Sequence[str] = METRICS

    def metric_value(self, prefix: str = "") -> str:
        """Return a SQL expression that selects the pool column named by a row's `metric`."""
        cases = " ".join(
            f"WHEN '{name}' THEN {prefix}`{name}`" for name in self.metrics
        )
        return f"CASE metric {cases} END"


def _prepare_attempts(log: SearchLog, player_cols: Sequence[Column] = ()) -> DataFrame:
    """Deduplicate the attempts of known runs and add each run's metric, cap and slot `template`.

    Also adds the pool chunks (`sheets`) referenced by the attempt's part of the run, and their
    offsets (`starts`). These are collected per part first, so that deduplication, the join and
    the pick aggregation share a single shuffle of the attempts.
    """
    pick_exprs = ["picks.player_no AS player_nos", "picks.slot AS slots"]
    attempts = log.ants.selectExpr(
        *ATTEMPT_KEYS, "slate_id", _PARTITION_EXPR, *pick_exprs
    )
    n_cores = attempts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, attempts.count() // _ATTEMPTS_PER_TASK)
    templates = log.slots.groupBy("template_id").agg(
        expr("map_from_entries(collect_list(struct(slot, position))) AS template")
    )
    runs = log.runs.select("run_id", "slate_id", "template_id", "metric", "cap")
    required_chunks = (
        attempts.selectExpr(*_PARTITION_KEYS, "explode_outer(player_nos) AS player_no")
        .selectExpr(*_PARTITION_KEYS, f"{chunk_start_expr('player_no')} AS start")
        .distinct()
        .join(
            join_lookup(runs, templates, ["template_id"], "left"),
            ["run_id", "slate_id"],
        )
    )
    pool_chunks = build_pool_chunks(
        log.pool, [expr(cents("salary")).alias("cents"), *log.metrics, *player_cols]
    )
    run_aggs = (
        f"first({name}) AS {name}"
        for name in ("template_id", "metric", "cap", "template")
    )
    part_lookup = (
        join_lookup(required_chunks, pool_chunks, ["slate_id", "start"], "left")
        .repartition(n_tasks, *_PARTITION_KEYS)
        .groupBy(*_PARTITION_KEYS)
        .agg(*exprs(*run_aggs, "collect_list(struct(start, sheet)) AS found"))
        .selectExpr(
            "* EXCEPT (found)", "found.start AS starts", "found.sheet AS sheets"
        )
    )
    return (
        attempts.repartition(n_tasks, *_PARTITION_KEYS)
        .dropDuplicates([*_PARTITION_KEYS, "iter", "ant"])
        .join(part_lookup.hint("merge"), _PARTITION_KEYS)
        .selectExpr(
            "*",
            "coalesce(array_size(player_nos), 0) AS n_picks",
            "array_size(map_keys(template)) AS n_slots",
        )
    )


def _explode_picks(attempts: DataFrame) -> DataFrame:
    """Explode attempts to one row per pick, with a `player` struct (null if not in the pool)."""
    chunk_expr = (
        f"get(sheets, int(array_position(starts, {chunk_start_expr('player_no')})) - 1)"
    )
    picks = attempts.selectExpr(
        "*", "posexplode_outer(player_nos) AS (pick_no, player_no)"
    )
    return picks.selectExpr(
        "*", f"get({chunk_expr}, {chunk_index_expr('player_no')}) AS player"
    )


def _aggregate_picks(
    attempts: DataFrame,
    log: SearchLog,
    extra_cols: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each attempt's picks, including any `extra_aggs` over the player attributes."""
    keys = [*ATTEMPT_KEYS, "slate_id", "part", "n_picks", "n_slots", *extra_cols]
    is_usable = is_finite("value") & expr("player.cents IS NOT NULL")
    return (
        _explode_picks(attempts)
        .selectExpr("*", f"{log.metric_value('player.')} AS value")
        .groupBy(*keys)
        .agg(
            count_if(is_usable).alias("n_usable"),
            *exprs("sum(value) AS total", "sum(player.cents) AS cents"),
            *extra_aggs,
        )
        .selectExpr(
            "*",
            # Compare by subtraction: filtering on direct equality adds a join key and a shuffle.
            "n_picks > 0 AND (n_picks - n_slots) <=> 0 AND n_usable = n_picks AS complete",
            f"{cents_to_money('cents')} AS spent",
        )
        .selectExpr(
            "* EXCEPT (part, n_slots, n_usable, total, cents)",
            "if(complete, round(total, 6), 0D) AS score",
            "if(complete, spent, 0) AS salary",
        )
    )


def score_attempts(log: SearchLog, *extra_cols: str) -> DataFrame:
    """Compute each logged attempt's `score` and `salary`, both 0 unless it is `complete`.

    An attempt is complete if it has one usable player for every template slot. `extra_cols` names
    additional columns to keep: any of `metric`, `cap`, `template_id`, `player_nos` and `slots`.
    """
    return _aggregate_picks(_prepare_attempts(log), log, extra_cols).drop("spent")


def audit_attempts(log: SearchLog, *extra_cols: str) -> DataFrame:
    """Score the attempts that have picks and list contest rule violations in `broken_rules`."""
    attempts = (
        _prepare_attempts(log, [parse_positions("position").alias("held")])
        .filter("n_picks > 0")
        .selectExpr(
            "*",
            "size(array_except(player_nos, array(NULL))) AS n_different",
            """NOT (n_picks <=> n_slots AND size(array_except(map_keys(template), slots)) = 0)
                AS wrong_slots""",
        )
    )
    required_position = "template[slots[pick_no]]"
    audit_aggs = exprs(
        "count(player) AS n_known",
        "count(player_no) AS n_numbered",
        f"""max(player IS NOT NULL AND array_contains(player.held, {required_position}) IS NOT TRUE
            AND {required_position} IS NOT NULL) AS misplaced""",
    )
    scored = _aggregate_picks(
        attempts, log, [*extra_cols, "cap", "wrong_slots", "n_different"], audit_aggs
    )
    return scored.selectExpr(
        "* EXCEPT (wrong_slots, n_different, n_numbered, n_known, misplaced, spent)",
        """array_compact(array(
            if(wrong_slots, 'slots', NULL),
            if(n_known < n_picks, 'unknown_player', NULL),
            if(n_different < n_numbered, 'repeated_player', NULL),
            if(misplaced, 'position', NULL),
            if(spent > cap, 'cap', NULL))) AS broken_rules""",
    )


def get_valid_attempts(log: SearchLog, *extra_cols: str) -> DataFrame:
    """Return the complete attempts with no rule violations."""
    return audit_attempts(log, *extra_cols).filter(
        "complete AND size(broken_rules) = 0"
    )


def with_line_no(picks: DataFrame, lineup_key: str) -> DataFrame:
    """Number the picks of each lineup from 1 in display order."""
    order = "_rank, player_no NULLS LAST, slot NULLS LAST"
    return picks.withColumn("_rank", display_rank("slot_position")).selectExpr(
        "* EXCEPT (_rank)",
        f"row_number() OVER (PARTITION BY {lineup_key} ORDER BY {order}) AS line_no",
    )


def concat_player_names() -> Column:
    """Aggregate a lineup's player names into one comma-separated line, in `line_no` order."""
    clean_name = r"translate(coalesce(name, ''), '\r\n', '')"
    return expr(
        f"array_join(sort_array(collect_list(struct(line_no, {clean_name} AS name))).name, ',')"
    )


def get_winning_picks(log: SearchLog) -> DataFrame:
    """Return one row per pick of each run's winner, with `line_no` and the run and pool columns."""
    winners = get_winning_attempts(
        score_attempts(log, "template_id", "metric", "cap", "player_nos", "slots")
    )
    picks = (
        winners.selectExpr(
            "run_id",
            "iter",
            "ant",
            "score",
            "slate_id",
            "template_id",
            "metric",
            "player_nos",
            "cap - salary AS unspent",
            "inline(arrays_zip(slots, player_nos)) AS (slot, player_no)",
        )
        .join(
            log.slots.withColumnRenamed("position", "slot_position"),
            ["template_id", "slot"],
            "left",
        )
        .join(log.pool, ["slate_id", "player_no"])
        .selectExpr("*", f"{log.metric_value()} AS metric_value")
    )
    return with_line_no(picks, "run_id")
