"""Streaming jobs over player and team game logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

from slatecraft.functions.fragments import array_sum
from slatecraft.functions.games import is_start
from slatecraft.operators.seasons.starts import GAME_KEYS, TEAM_DAY_KEYS, score_games
from slatecraft.operators.seasons.summaries import PLAYER_SEASON
from slatecraft.sources.stored import ParquetTable
from slatecraft.streaming.runtime import (
    BatchLog,
    StreamJob,
    for_each_batch,
    make_upsert_resolver,
)

_TOTALS_SCHEMA = """player_id string, season int, part int, n_starts bigint, n_scored bigint,
    total_score double, best_score double"""


def live_batter_totals(game_logs: DataFrame, output: str) -> StreamJob:
    """Maintain each batter's season totals for games started, as games and corrections arrive.

    A correction can retract a batter's best game, which a running aggregate cannot undo. The state
    store therefore holds all fetched scores, and each micro-batch recomputes the affected batters.
    Each log's state is split into buckets of 256 games, which is more than a full season.
    """
    spark = game_logs.sparkSession
    group_keys = [*PLAYER_SEASON, "part"]
    totals_log = BatchLog(
        spark,
        f"{output}/batter_totals",
        _TOTALS_SCHEMA,
        make_upsert_resolver(group_keys),
    )
    fetches_expr = (
        "sort_array(collect_set(struct(row_no, fetched_at, is_start, fantasy_score)))"
    )
    scores_expr = """filter(fetches, (own, i) ->
        own.is_start AND NOT own.row_no <=> get(fetches, i + 1).row_no).fantasy_score"""
    updates = (
        score_games(game_logs)
        .withColumns({"is_start": is_start("inngs"), "part": shiftright("row_no", 8)})
        .groupBy(*group_keys)
        .agg(expr(f"{fetches_expr} AS fetches"))
        .selectExpr(*group_keys, f"{scores_expr} AS scores")
        .selectExpr(
            *group_keys,
            "bigint(size(scores)) AS n_starts",
            "bigint(size(array_compact(scores))) AS n_scored",
            f"if(n_scored > 0, {array_sum('array_compact(scores)')}, NULL) AS total_score",
            "array_max(scores) AS best_score",
        )
    )

    def read_totals() -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in ("n_starts", "n_scored", "total_score")
        )
        bucket_totals = totals_log.read().filter("n_starts > 0")
        return bucket_totals.groupBy(*PLAYER_SEASON).agg(
            *sums, F.max("best_score").alias("best_score")
        )

    writer = for_each_batch(
        updates, totals_log.write, f"{output}/batter_totals_progress"
    )
    return StreamJob(spark, writer, read_totals)


def stream_starter_pairs(
    game_logs: DataFrame,
    team_logs: DataFrame,
    output: str,
    max_gap_hours: int = 72,
    max_delay: str | None = None,
    n_salts: int = 4,
) -> StreamJob:
    """Join fetched starts to team log rows for the same game and append each pair exactly once.

    Either side may arrive first, provided they were fetched within `max_gap_hours` of each other.
    By default late rows are never dropped and state is unbounded; `max_delay` (such as "30 days")
    sets a watermark to evict older rows. A game's starts are salted over `n_salts` state partitions.
    """

    def deduplicate(df: DataFrame, event_time_col: str) -> DataFrame:
        return (
            df.withWatermark(event_time_col, max_delay) if max_delay else df
        ).distinct()

    starts = score_games(game_logs.filter(is_start("inngs"))).selectExpr(
        *GAME_KEYS, "fetched_at", "team", "date_text", "fantasy_score"
    )
    opposing_starters = team_logs.selectExpr(
        *TEAM_DAY_KEYS,
        "row_no AS team_row_no",
        "fetched_at AS team_fetched_at",
        "starter_hand",
        "opposing_starter",
    )
    # Replicate each team row to every time bucket its join window overlaps, so a start is compared
    # only with fetches close in time, however often the game was fetched.
    max_gap_seconds = 3600 * max_gap_hours
    bucket_template = (
        f"floor((unix_seconds({{}}) + {{}}) / {4 * max_gap_seconds + 1:d})"
    )
    first_bucket, last_bucket = (
        bucket_template.format("team_fetched_at", offset)
        for offset in (-max_gap_seconds, max_gap_seconds)
    )
    starts = deduplicate(starts, "fetched_at").selectExpr(
        "*",
        f"{bucket_template.format('fetched_at', 0)} AS span",
        f"pmod(hash(player_id, row_no, fetched_at), {n_salts:d}) AS salt",
    )
    opposing_starters = (
        deduplicate(opposing_starters, "team_fetched_at")
        .selectExpr("*", f"explode(sequence({first_bucket}, {last_bucket})) AS span")
        .selectExpr("*", f"explode(sequence(0, {n_salts - 1:d})) AS salt")
    )
    gap = f"INTERVAL {max_gap_hours:d} HOURS"
    pairs = (
        starts.join(opposing_starters, [*TEAM_DAY_KEYS, "span", "salt"])
        .filter(
            f"team_fetched_at >= fetched_at - {gap} AND team_fetched_at <= fetched_at + {gap}"
        )
        .select(
            *GAME_KEYS,
            "fetched_at",
            "team_row_no",
            "team_fetched_at",
            "team",
            "date_text",
            "fantasy_score",
            "starter_hand",
            "opposing_starter",
        )
    )
    table = ParquetTable(
        game_logs.sparkSession, f"{output}/starter_pairs", pairs.schema
    )
    writer = pairs.writeStream.format("parquet").options(
        path=table.path, checkpointLocation=f"{table.path}_progress"
    )
    return StreamJob(table.spark, writer, table.read)
