"""Tests for backtesting lineups against actual slate results, using a small synthetic league."""

from datetime import date

import pytest
from slatecraft.plans.experiments import BACKTEST_CAPS, backtest_two_stages
from slatecraft.queries import players_sql
from slatecraft.sources.tables import read_tables
from tests.support import lineup_model as model
from tests.support.compare import collect_rows, run_duckdb_query
from tests.support.tables import timestamp_at, frame, group_rows, load_rows

DAYS = [date(2016, 6, 1), date(2016, 6, 2)]


def test_two_stage_backtest_lineups_are_valid_near_optimal_and_scored(
    spark, data_dir, output
):
    slates, pool, slots = read_tables(
        spark, data_dir, "slates", "pool_players", "lineup_slots"
    )
    result_rows = run_duckdb_query(data_dir, players_sql.SLATE_RESULTS)
    results_df = frame(
        spark, "slate_id long, player_no int, actual double", result_rows
    )
    rows = collect_rows(backtest_two_stages(slates, pool, results_df, slots, output))
    assert (
        len(rows) == len(BACKTEST_CAPS) * slates.filter("template_id = 'ten'").count()
    )

    actual_points = {
        (row["slate_id"], row["player_no"]): row["actual"] or 0 for row in result_rows
    }
    pools = group_rows(load_rows(data_dir, "pool_players"), "slate_id")
    batter_template = model.build_templates(load_rows(data_dir, "lineup_slots"))[
        "eight"
    ]
    ratios = []
    for row in filter(lambda row: row["second_score"], rows):
        players = {player["player_no"]: player for player in pools[row["slate_id"]]}
        for stage in ("first", "second"):
            lineup = {*row["pitcher_nos"], *row[f"{stage}_batter_nos"]}
            assert (
                len(lineup) == 10
                and sum(players[n]["salary"] for n in lineup) <= row["cap"]
            )
            points = sum(
                actual_points[row["slate_id"], player_no] for player_no in lineup
            )
            assert row[f"{stage}_actual"] == pytest.approx(points)
        remaining_cap = row["cap"] - sum(
            players.pop(n)["salary"] for n in row["pitcher_nos"]
        )
        candidates = model.usable(list(players.values()), "woba")
        ratios.append(
            row["second_score"]
            / model.compute_optimal_score(candidates, batter_template, remaining_cap)
        )
    assert len(ratios) > 0.8 * len(rows) and sum(ratios) / len(ratios) >= 0.88
    report = spark.read.parquet(f"{output}/two_stage_report").collect()
    assert sum(row.n_slates for row in report) == len(ratios)
