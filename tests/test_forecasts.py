"""Tests for player forecasts and contest simulation against actual points and exact probabilities."""

import itertools
import math
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slatecraft.functions.games import game_date
from slatecraft.models.contests import (
    build_player_histories,
    estimate_win_probabilities,
)
from slatecraft.models.daily_forecasts import forecast_pools
from slatecraft.plans.forecast_lineups import compare_lineups
from slatecraft.queries import players_sql
from slatecraft.session import write_and_reread
from slatecraft.sources.tables import read_tables
from tests.support.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.support.tables import frame

PLAYER_KEYS = ["slate_id", "player_no"]


def test_lineups_match_when_forecasts_equal_projections(spark, odd_dir, output):
    slates, pool, slots = read_tables(
        spark, odd_dir, "slates", "pool_players", "lineup_slots"
    )
    forecasts = pool.selectExpr("*", "proj_points AS forecast", "1D AS actual")
    comparison = collect_rows(compare_lineups(slates, forecasts, slots, output))
    assert all(row["site_slot"] == row["forecast_slot"] for row in comparison)
    report = spark.read.parquet(f"{output}/forecast_report").first()
    assert (
        report.n_slates
        == len({row["slate_id"] for row in comparison if row["site_slot"]})
        > 0
    )


def test_forecasts_do_not_use_future_games_salaries_projections_or_results(
    spark, data_dir
):
    table_names = "slates", "pool_players", "pool_matchups", "rosters"
    slates, pool, matchups, rosters = read_tables(spark, data_dir, *table_names)
    logs = read_tables(spark, data_dir, "game_logs", "team_logs", "pitcher_logs")
    cutoff_date = (
        slates.filter("slate_date >= '2016-08-01'").agg(F.min("slate_date")).first()[0]
    )
    schema = "slate_id long, player_no int, role string, player_id string"
    slate_players = write_and_reread(
        frame(spark, schema, run_duckdb_query(data_dir, players_sql.SLATE_RESULTS))
        .join(slates.filter(col("slate_date") == cutoff_date), "slate_id")
        .join(pool.drop("salary", "proj_points", "woba"), PLAYER_KEYS)
        .join(matchups, PLAYER_KEYS, "left")
    )
    prior_logs = [
        df.filter(game_date("date_text", "season") < cutoff_date) for df in logs
    ]
    expected = collect_rows(forecast_pools(slate_players, *prior_logs, rosters))
    assert len(expected) == slate_players.count() > 0
    assert_same_rows(forecast_pools(slate_players, *logs, rosters), expected, 2e-4)


def test_simulation_approximates_exact_probabilities_regardless_of_block_size(spark):
    scores = [[0, 2, 2, 10], [5, 0], [3.5], [2, 7, 3.5], [4]]
    pool = [
        (1, player_no, "batter", f"p{player_no}", date(2016, 6, 1), 3.5)
        for player_no in range(5)
    ]
    starts = [
        ("batter", f"p{player_no}", date(2015, 5, 1 + day), score)
        for player_no in (0, 1, 3, 4)
        for day, score in enumerate(scores[player_no])
    ]
    ineligible_starts = [
        ("batter", date(2016, 6, 1), 99),
        ("pitcher", date(2016, 5, 1), 99),
    ]
    ineligible_starts += [("batter", None, 99), ("batter", date(2016, 5, 1), None)]
    starts += [(role, "p2", day, score) for role, day, score in ineligible_starts]
    player_ddl = "role string, player_id string"
    pool_schema = f"slate_id long, player_no int, {player_ddl}, slate_date date, proj_points double"
    histories = build_player_histories(
        frame(spark, pool_schema, pool),
        frame(spark, f"{player_ddl}, game_date date, fantasy_score double", starts),
    )
    lineups = list(itertools.combinations(range(5), 2))[:9]
    entry_rows = [(1, lineup) for lineup in lineups] + [(2, lineups[0])]
    entries = frame(spark, "slate_id long, player_nos array<int>", entry_rows)
    rows = collect_rows(estimate_win_probabilities(entries, histories))
    assert_same_rows(
        estimate_win_probabilities(entries, histories, entries_per_block=3), rows
    )

    outcomes = [
        [draw[i] + draw[j] for i, j in lineups] for draw in itertools.product(*scores)
    ]
    assert len(rows) == len(lineups) and sum(
        row["win_chance"] for row in rows
    ) == pytest.approx(1)
    for row in rows:
        lineup_totals = [
            totals[lineups.index(tuple(row["player_nos"]))] for totals in outcomes
        ]
        moments = statistics.fmean(lineup_totals), statistics.pstdev(lineup_totals)
        assert (row["mean_points"], row["sd_points"]) == pytest.approx(moments)
        contests = list(zip(lineup_totals, outcomes))
        wins = [
            (total == max(totals)) / totals.count(max(totals))
            for total, totals in contests
        ]
        cashes = [
            sum(t > total for t in totals) < len(totals) / 2
            for total, totals in contests
        ]
        for column, shares in (("win_chance", wins), ("cash_chance", cashes)):
            exact = statistics.fmean(shares)
            assert abs(row[column] - exact) <= 0.002 + 0.1 * math.sqrt(
                exact * (1 - exact)
            )
