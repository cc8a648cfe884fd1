"""Pack each player pool into a single row and co-partition it with the runs that use it.

A slate's pool is packed once, regardless of how many runs search it. A run stores only a bitmap of
its eligible players. Its own arrays are built after the last shuffle, in the partition where it
then stays.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from slatecraft.functions import exprs
from slatecraft.functions.fragments import MONEY, cents
from slatecraft.functions.positions import parse_positions
from slatecraft.operators.search.ants import BinarySearch
from slatecraft.operators.search.colonies import deposit_share_expr, build_templates
from slatecraft.operators.search.settings import METRICS, Settings
from slatecraft.session import write_and_reread

# A pool is replicated to one more partition per this many runs, up to the number of partitions.
_RUNS_PER_POOL_COPY = 32

_RUN_COLUMNS = (
    *"lane run_id draw_id alpha beta boost evaporation_rate iters slots initial_pheromone".split(),
    "int(first_iter) AS first_iter",
    "double(best_score) AS first_best",
    "int(ant_count) AS ant_count",
    f"{cents('cap')} AS cap_cents",
    """transform(slots, slot -> int(array_position(positions, slot.slot_position)) - 1)
        AS slot_positions""",
)


def pack_pools(
    pool: DataFrame, metrics: Sequence[str] = METRICS, traits: Sequence[str] = ()
) -> DataFrame:
    """Materialize one row per slate with its `players` sorted by salary, excluding null salaries.

    Runs can maximize the columns in `metrics` and filter players on the columns in `traits`.
    """
    player_struct = struct(
        *exprs(
            f"{cents(f'cast(salary AS {MONEY})')} AS cents", "player_no", "position"
        ),
        parse_positions("position").alias("held"),
        array(*(col(metric).cast("double") for metric in metrics)).alias(
            "metric_values"
        ),
        *traits,
    )
    pools = (
        pool.filter("salary IS NOT NULL")
        .groupBy("slate_id")
        .agg(sort_array(collect_list(player_struct)).alias("players"))
        .sortWithinPartitions(size("players").desc())
    )
    # Assign pools round-robin in size order, with a different offset per task, to avoid skew.
    pool_no = monotonically_increasing_id() + spark_partition_id()
    return write_and_reread(
        pools.withColumns({"metrics": lit(list(metrics)), "pool_no": pool_no})
    )


def build_colonies(
    runs: DataFrame, pools: DataFrame, slots: DataFrame, may_pick: str
) -> DataFrame:
    """Return one row per run with a known template, with a bitmap of its pool's `eligible` players.

    Eligible players have a finite metric and satisfy `may_pick`, a SQL predicate on `player` and
    the run's columns. `n_holders` counts them per template position, and `ant_count` is the largest
    count.
    """
    replica_counts = runs.groupBy("slate_id").agg(
        expr(f"ceil(count(*) / {_RUNS_PER_POOL_COPY}) AS n_copies")
    )
    has_finite_metric = "abs(get(player.metric_values, metric_no)) < double('Infinity')"
    eligible_positions = (
        "flatten(filter(players.held, (held, i) -> eligible[i] AND held IS NOT NULL))"
    )
    position_count = "array_size(_offered) - array_size(array_remove(_offered, wanted))"
    return (
        Settings()
        .fill(runs)
        .join(build_templates(slots), "template_id")
        .join(pools.join(replica_counts, "slate_id"), "slate_id", "left")
        .selectExpr(
            "* EXCEPT (players, metrics, n_copies)",
            "pool_no + pmod(xxhash64(run_id), n_copies) AS copy_no",
            "xxhash64(players) AS pool_digest",
            "int(array_position(metrics, metric)) - 1 AS metric_no",
            f"transform(players, player -> ({has_finite_metric} AND ({may_pick})) IS TRUE) AS eligible",
            f"{eligible_positions} AS _offered",
            f"transform(positions, wanted -> coalesce({position_count}, 0)) AS n_holders",
            "bigint(array_max(n_holders)) AS ant_count",
        )
        .drop("_offered")
    )


def _assign_partitions(
    colonies: DataFrame, pools: DataFrame, n_partitions: int, *pool_columns: str
) -> DataFrame:
    """Repartition `colonies` by `lane` and join each to the `pool_columns` of its pool."""
    pools = pools.selectExpr("pool_no", *pool_columns)
    pool_replicas = colonies.select("lane", "pool_no").distinct().join(pools, "pool_no")
    partitioned_colonies, partitioned_pools = (
        df.repartitionById(n_partitions, "lane") for df in (colonies, pool_replicas)
    )
    return partitioned_colonies.join(partitioned_pools, ["lane", "pool_no"])


def partition_colonies_with_pools(
    colonies: DataFrame, pools: DataFrame, n_partitions: int
) -> DataFrame:
    """Partition `colonies` by `lane`, each with its bitmap and its full pool as plain arrays.

    Unlike `partition_colonies`, this evaluates no lambda per run and player; `swarm` filters the
    eligible players instead.
    """
    pool_arrays = """struct(players.player_no AS player_nos, players.cents AS prices, players.held,
        players.position AS texts, flatten(players.metric_values) AS metric_values) AS players"""
    return _assign_partitions(colonies, pools, n_partitions, pool_arrays).selectExpr(
        *_RUN_COLUMNS, *"q metric_no positions n_holders eligible players.*".split()
    )


def partition_colonies(
    colonies: DataFrame,
    pools: DataFrame,
    n_partitions: int,
    search: BinarySearch,
    divisors: Mapping[str, float],
) -> DataFrame:
    """Partition `colonies` by `lane` and build the arrays needed to construct lineups.

    The arrays are sorted by ascending price, and `place` is a player's index in them. For each
    position, `holders` lists the eligible players' indices and `ranks` maps each player index to
    its offset in that list.
    """
    candidates = "filter(players, (player, i) -> eligible[i] AND arrays_overlap(player.held, positions))"
    indices_by_position = """transform(positions, wanted -> array_compact(transform(team,
        (player, place) -> if(array_contains(player.held, wanted), place, NULL))))"""
    rank = search.last_index(lambda index: f"get(places, {index}) <= place")
    ranks = f"""zip_with(positions, holders, (wanted, places) -> transform(team,
        (player, place) -> if(array_contains(player.held, wanted), {rank}, NULL)))"""
    # Players whose position text is not a single template position fall back to the largest count.
    exact_match_counts = (
        "filter(n_holders, (n, i) -> array_contains(team.position, positions[i]))"
    )
    position_count = (
        "get(n_holders, int(array_position(positions, player.position)) - 1)"
    )
    deposit_share = deposit_share_expr(
        f"coalesce({position_count}, default_count)", "player.held", divisors
    )
    return (
        _assign_partitions(colonies, pools, n_partitions, "players")
        .selectExpr("*", f"{candidates} AS team")
        .selectExpr(
            "*",
            f"explode(array(nvl(array_max({exact_match_counts}), ant_count))) AS default_count",
        )
        .selectExpr(
            *_RUN_COLUMNS,
            "team.player_no AS player_nos",
            "team.cents AS prices",
            "transform(team, player -> player.metric_values[metric_no]) AS metric_values",
            "transform(metric_values, value -> pow(greatest(value, 0), beta)) AS appeals",
            f"transform(team, player -> {deposit_share}) AS deposit_shares",
            f"{indices_by_position} AS holders",
            f"{ranks} AS ranks",
        )
        .sortWithinPartitions("lane", "run_id")
    )
