"""End-to-end tests for the lineup jobs: lineup validity, persisted output and rerun behavior."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from slatecraft.operators.lineups.progress import find_pending_runs
from slatecraft.operators.search import colony_search
from slatecraft.operators.search.settings import Settings
from slatecraft.operators.search.stages import StageSettings
from slatecraft.plans import requests, slates
from slatecraft.plans.merges import StartsTable, split_by_time
from slatecraft.queries import seasons_sql
from slatecraft.queries import searches as search_queries
from slatecraft.queries.pages import qualified_batters
from slatecraft.sources.tables import read_table
from tests.support import page_model
from tests.support import lineup_model as model
from tests.support.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.support.tables import (
    list_data_files,
    frame,
    group_rows,
    load_rows,
    make_slate_snapshots,
)

DUO_FOLDER = "data/duo/06-01-16/main"
SOLO_FOLDERS = [f"data/solo/06-0{day}-16/main" for day in (1, 2, 3)]


@pytest.fixture(scope="module")
def slots(spark, data_dir):
    return read_table(spark, data_dir, "lineup_slots")


@pytest.fixture(scope="module")
def templates(data_dir) -> dict:
    return model.build_templates(load_rows(data_dir, "lineup_slots"))


@pytest.fixture(scope="module")
def pools(data_dir) -> dict:
    return group_rows(
        page_model.build_pools(page_model.load_projection_history(data_dir)), "folder"
    )


@pytest.mark.parametrize(
    ("query", "keys", "per_folder", "quality"),
    [
        (search_queries.single_stage_lineup, ["folder"], 1, 0.85),
        (search_queries.alpha_sweep, ["folder", "alpha"], 11, 0.89),
    ],
)
def test_single_pitcher_slates_get_valid_near_optimal_lineups(
    spark, data_dir, pools, templates, query, keys, per_folder, quality
):
    template = templates["nine"]
    solo_pools = {
        f: model.usable(pools[f], "proj_points")
        for f in pools
        if f.startswith("data/solo/")
    }
    optimal_scores = {
        folder: model.compute_optimal_score(players, template)
        for folder, players in solo_pools.items()
    }
    ratios = []
    for picks in group_rows(collect_rows(query(spark, data_dir)), *keys).values():
        folder, score = picks[0]["folder"], picks[0]["score"]
        assert score == pytest.approx(
            model.assert_valid_lineup(picks, solo_pools[folder], template, 50000)
        )
        assert all(
            pick["name"] == solo_pools[folder][pick["player_no"]]["name"]
            for pick in picks
        )
        ratios.append(score / optimal_scores[folder])
    assert len(ratios) == per_folder * len(solo_pools)
    assert sum(ratios) / len(ratios) >= quality


def test_unsolved_slates_are_reported_until_solved(spark, slots, output):
    snapshots = (
        make_slate_snapshots(SOLO_FOLDERS[0], pitcher="SP")
        + make_slate_snapshots(SOLO_FOLDERS[1])[:1]
        + make_slate_snapshots(SOLO_FOLDERS[2])
    )
    dates = [date(2016, 6, 1), date(2016, 6, 2)]
    lineups = slates.search_single_stage_lineups(
        frame(spark, "slate_pages", snapshots), slots, output, dates
    )
    assert lineups.groupBy("folder", "player_no", "score").count().collect() == [
        (SOLO_FOLDERS[0], None, None, 9)
    ]
    unsolved_table = slates.get_unsolved_table(spark, output)
    assert sorted(unsolved_table.read().drop("month").collect()) == [
        (SOLO_FOLDERS[0], "no_winner"),
        (SOLO_FOLDERS[1], "no_pool"),
    ]
    complete_pages = frame(spark, "slate_pages", make_slate_snapshots(SOLO_FOLDERS[1]))
    slates.search_single_stage_lineups(
        complete_pages, slots, output, settings=Settings(iters=1)
    )
    assert [row.folder for row in unsolved_table.read().collect()] == [SOLO_FOLDERS[0]]


def test_restarted_sweep_skips_completed_runs_and_matches_uninterrupted_sweep(
    spark, slots, tmp_path
):
    pages = frame(
        spark,
        "slate_pages",
        make_slate_snapshots(SOLO_FOLDERS[0]) + make_slate_snapshots(SOLO_FOLDERS[1]),
    )

    def run_sweep(folder: str, alphas=(0.6, 1.6), **options):
        return slates.run_alpha_sweep(
            pages,
            slots,
            str(tmp_path / folder),
            settings=Settings(iters=3),
            alphas=alphas,
            **options,
        )

    assert run_sweep("stopped", alphas=[0.6], dates=[date(2016, 6, 1)]).count() == 9
    initial_files = list_data_files(tmp_path / "stopped")
    assert_same_rows(
        run_sweep("stopped"), collect_rows(run_sweep("unbroken", wave_size=2))
    )
    assert initial_files < list_data_files(tmp_path / "stopped")
    assert (
        slates.get_sweep_winner_table(spark, str(tmp_path / "stopped")).read().count()
        == 4
    )


def test_sweep_resumes_from_latest_snapshot_and_does_not_read_other_dates(
    spark, slots, tmp_path
):
    pages = frame(
        spark,
        "slate_pages",
        make_slate_snapshots(SOLO_FOLDERS[0]) + make_slate_snapshots(SOLO_FOLDERS[1]),
    )
    original_iterate = colony_search.iterate

    def run_sweep(folder: str, day: int, n_iters_allowed: int) -> list[dict]:
        remaining_calls = [original_iterate] * n_iters_allowed
        with patch.object(
            colony_search, "iterate", lambda *args: remaining_calls.pop()(*args)
        ):
            output = str(tmp_path / folder)
            dates = [date(2016, 6, day)]
            lineups = slates.run_alpha_sweep(
                pages, slots, output, dates, settings=Settings(iters=7)
            )
        assert not remaining_calls
        return collect_rows(lineups)

    with patch.object(colony_search, "ITERS_PER_SNAPSHOT", 2), pytest.raises(
        IndexError
    ):
        run_sweep("stopped", 1, n_iters_allowed=5)
    with patch.object(colony_search, "ITERS_PER_SNAPSHOT", 2):
        assert_same_rows(
            run_sweep("stopped", 1, n_iters_allowed=3), run_sweep("unbroken", 1, 7)
        )
    assert not list_data_files(tmp_path / "unbroken/snapshots")

    for table in ("pools", "sweep_winners"):
        for file in list_data_files(tmp_path / "unbroken" / table / "data"):
            file.write_text("corrupted on purpose, so that opening it fails")
    assert len(run_sweep("unbroken", 2, 7)) == 11 * 9


def test_rosters_satisfy_request_constraints(spark, data_dir, pools, templates):
    rosters = group_rows(
        collect_rows(search_queries.two_stage_lineup(spark, data_dir)), "request_id"
    )
    position_order = ["SP", "C", "1B", "2B", "3B", "SS", "OF"]
    batters_by_request = group_rows(
        collect_rows(qualified_batters(spark, data_dir)), "request_id"
    )
    ratios = []
    for request in load_rows(data_dir, "lineup_requests"):
        picks = rosters[request["request_id"]]
        (status,) = {pick["status"] for pick in picks}
        assert (status == "no_pool") == (request["folder"] not in pools)
        if status != "ok":
            assert [
                (pick["line_no"], pick["player_no"], pick["name"]) for pick in picks
            ] == [(None,) * 3] * 10
            continue
        players = {p["player_no"]: p | {"value": 0} for p in pools[request["folder"]]}
        model.assert_valid_lineup(picks, players, templates["ten"], 50000)
        picks.sort(
            key=lambda pick: (
                position_order.index(pick["slot_position"]),
                pick["player_no"],
            )
        )
        assert [pick["line_no"] for pick in picks] == list(range(1, 11))
        assert not {pick["team"] for pick in picks} & set(request["deny_teams"] or [])
        assert all(
            pick["team"] in (request["allow_teams"] or [pick["team"]])
            for pick in picks[2:]
        )
        batters = [
            row | dict(player_no=row["row_no"])
            for row in batters_by_request[request["request_id"]]
        ]
        remaining_cap = 50000 - picks[0]["salary"] - picks[1]["salary"]
        optimal_score = model.compute_optimal_score(
            model.usable(batters, "woba"), templates["eight"], remaining_cap
        )
        ratios.append(sum(pick["woba"] for pick in picks[2:]) / optimal_score)
    assert sum(ratios) / len(ratios) >= 0.9


def test_serve_request_supports_custom_salary_cap(spark, slots, output):
    # With these salaries, every lineup costs 66,000.
    snapshots = [
        (*metadata, html.replace("$9K", "$19K"))
        for *metadata, html in make_slate_snapshots(DUO_FOLDER, "SP")
    ]
    pages = frame(spark, "slate_pages", snapshots)
    stages = StageSettings(cap=66000, batter_q=1.0)
    roster = requests.serve_request(
        pages, slots, output, DUO_FOLDER, iters=1, stages=stages
    ).collect()
    assert sum(pick.salary for pick in roster) == 66000


def test_starts_upsert_is_order_independent_and_preserves_other_season_partitions(
    spark, odd_dir, output
):
    older, newer = split_by_time(
        read_table(spark, odd_dir, "game_logs"), "fetched_at", 2
    )
    StartsTable(spark, output).apply(newer)
    StartsTable(spark, output).apply(older.unionByName(newer.filter("row_no < 5")))
    files_2015 = list_data_files(f"{output}/starts/season=2015")
    # Simulate a crash between deleting a season partition's old files and moving in the new ones.
    shutil.rmtree(f"{output}/starts/season=2016")
    StartsTable(spark, output).apply(older.filter("season = 2016"))
    assert list_data_files(f"{output}/starts/season=2015") == files_2015
    assert_same_rows(
        StartsTable(spark, output).read(),
        run_duckdb_query(odd_dir, seasons_sql.SEASON_TABLE_UPSERT),
    )
