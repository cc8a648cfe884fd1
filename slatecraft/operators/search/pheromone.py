"""Pheromone updates: apply boosts, deposits and evaporation from a table of attempts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatecraft.functions import exprs
from slatecraft.functions.fragments import chain_selects
from slatecraft.operators.groups import join_lookup, window_spec_sql
from slatecraft.operators.search.records import find_record_lineups

# Aggregate in buckets of at most 64 iterations by 512 ants to spread a large run across tasks.
_BUCKET_KEYS = ["run_id", "part"]
_BUCKET_EXPR = "hash(shiftright(iter, 6), shiftright(ant, 9))"
# Sized so that the aggregation state fits in a task's memory.
_ATTEMPTS_PER_TASK = 200_000


def build_next_state_sql(
    ants_query: str, include_all_ants: bool, include_all_picks: bool
) -> str:
    """Build a query for each colony's next `iter`, `pheromone` and `best_score` from its ants.

    Picks are exploded into rows and aggregated per player. The result also has `records`, the
    numbers of the record-setting ants, and `shown`, which holds either all ants or only those
    that beat the best score of earlier iterations.
    """
    colony_keys = "own_lane, colony_no"
    output_condition = f"(score > best_score OR {include_all_ants})"
    output_ant_expr = f"""if(place < 0 AND {output_condition}, struct(ant, score,
        if(score > best_score OR {include_all_picks}, struct(slot_order, places), NULL) AS lineup),
        NULL)"""
    return chain_selects(
        ants_query,
        # Ant 0 also emits every player's previous pheromone. Place -1 marks the ant-level row.
        f"""SELECT * EXCEPT (lane), lane AS own_lane, explode_outer(
            CASE WHEN ant = 0 THEN sequence(-1, size(pheromone) - 1)
                WHEN {output_condition} THEN concat(places, array(-1)) ELSE places END) AS place""",
        f"""SELECT {colony_keys}, place, {output_ant_expr} AS shown, if(place < 0, run, NULL) AS run,
            max(get(pheromone, place)) AS level,
            max(get(deposit_shares, place))
                * sum(if(ant > 0 OR array_contains(places, place), score, 0D)) AS earned
            GROUP BY ALL""",
        f"""SELECT {colony_keys}, collect_list(run)[0] AS run, sort_array(collect_list(shown)) AS shown,
            sort_array(collect_list(if(place >= 0, struct(place, level, earned), NULL))) AS players
            GROUP BY {colony_keys}""",
        """SELECT *, aggregate(shown, slice(shown, 1, 0), (records, ant) ->
            if(ant.score > greatest(run.best_score, try_element_at(records, -1).score),
                array_append(records, ant), records)) AS records""",
        # A checkpoint read through a view only keeps its partitioning on a column aliased last here.
        """SELECT own_lane AS lane, run.run_id, run.iter + 1 AS iter, records.ant AS records, shown,
            greatest(run.best_score, array_max(records.score)) AS best_score,
            transform(players, player -> (1D - run.evaporation_rate) * (player.earned
                + aggregate(records, player.level, (level, record) -> if(
                    array_contains(record.lineup.places, player.place), level * run.boost, level))
            )) AS pheromone""",
    )


def _summarize_iterations(
    state: DataFrame, attempts: DataFrame, score_threshold: str
) -> DataFrame:
    """Return a `step` struct summarizing the attempts of each bucket and `iter`.

    Its fields are the record-setting ants (`records`), the fraction of a deposit left after the
    run's last iteration (`remaining`), and a segment ID that increases at every iteration with a
    record (`stretch`).
    """
    keys = [*_BUCKET_KEYS, "iter"]
    records = find_record_lineups(attempts, score_threshold).selectExpr(
        *keys, "struct(ant) AS record"
    )
    evaporation_rates = state.groupBy("run_id").agg(
        expr("max(evaporation_rate) AS rate")
    )
    return (
        attempts.select(*keys)
        .distinct()
        .unionByName(records, allowMissingColumns=True)
        .join(evaporation_rates, "run_id")
        .groupBy(*keys, "rate")
        .agg(expr("collect_list(record) AS records"))
        .selectExpr(
            "*",
            f"pow(1 - rate, dense_rank() OVER ({window_spec_sql(['run_id'], 'iter DESC')})) AS remaining",
            f"sum(size(records)) OVER ({window_spec_sql(['run_id'], 'iter')}) AS stretch",
        )
        .selectExpr(*keys, "struct(records, remaining, stretch) AS step")
    )


def _aggregate_player_updates(
    state: DataFrame, attempts: DataFrame, score_threshold: str
) -> DataFrame:
    """Aggregate `boosts` and decayed scores (`earned`) per bucket, player and segment (`stretch`).

    No boost occurs between the deposits of a segment, so they can be summed directly. Attempts are
    shuffled first, so their picks are exploded and aggregated within each partition.
    """
    attempts = attempts.withColumn("part", expr(_BUCKET_EXPR))
    n_cores = attempts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, attempts.count() // _ATTEMPTS_PER_TASK)
    bucket_steps = (
        _summarize_iterations(state, attempts, score_threshold)
        .filter("iter IS NOT NULL")
        .repartition(n_partitions, *_BUCKET_KEYS)
        .groupBy(*_BUCKET_KEYS)
        .agg(expr("map_from_entries(collect_list(struct(iter, step))) AS steps"))
    )
    return (
        attempts.filter(f"score != 0 OR score > {score_threshold}")
        .repartition(n_partitions, *_BUCKET_KEYS)
        .join(bucket_steps.hint("shuffle_hash"), _BUCKET_KEYS)
        .selectExpr(
            *_BUCKET_KEYS,
            "player_nos",
            "steps[iter].stretch AS stretch",
            "score * steps[iter].remaining AS earned",
            "array_contains(steps[iter].records, struct(ant)) AS is_record",
        )
        .selectExpr("*", "explode(array_distinct(player_nos)) AS player_no")
        .groupBy(*_BUCKET_KEYS, "player_no", "stretch")
        .agg(*exprs("sum(earned) AS earned", "count_if(is_record) AS boosts"))
    )


def update_pheromone(
    state: DataFrame, attempts: DataFrame, score_threshold: str = "0D"
) -> DataFrame:
    """Return `state` after applying the iterations in `attempts`.

    `attempts` must be distinct and have `score` and `player_nos`. Each iteration multiplies a
    player's pheromone by `boost` for every record lineup containing the player, adds the deposits,
    and applies the run's `evaporation_rate`. The update is linear in the pheromone, so no loop is
    needed: the initial value and each deposit are scaled by all subsequent boosts and evaporation.
    Both inputs are read more than once.
    """
    player_keys = ["run_id", "player_no"]
    later_window = f"{window_spec_sql(player_keys, 'stretch DESC')} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    totals = (
        _aggregate_player_updates(state, attempts, score_threshold)
        .selectExpr(
            "*", f"coalesce(sum(boosts) OVER ({later_window}), 0) AS later_boosts"
        )
        .join(state, player_keys, "right")
        .groupBy(*state.columns)
        .agg(
            *exprs(
                "coalesce(sum(boosts), 0) AS boosts",
                "coalesce(sum(earned * pow(boost, later_boosts)), 0) AS earned",
            )
        )
    )
    iterations = attempts.select("run_id", "iter").distinct()
    iteration_counts = iterations.groupBy("run_id").agg(expr("count(*) AS age"))
    pheromone_expr = """pheromone * pow(boost, boosts) * pow(1 - evaporation_rate, coalesce(age, 0))
        + earned * deposit_share"""
    return (
        join_lookup(totals, iteration_counts, ["run_id"], "left")
        .withColumn("pheromone", expr(pheromone_expr))
        .select(*state.columns)
    )
