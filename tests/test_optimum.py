"""Tests for the exact lineup solver and local search against brute-force results."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slatecraft.operators.search.knapsack import solve_assignments
from slatecraft.queries import search_logs, search_logs_sql, searches
from tests.support import lineup_model as model
from tests.support.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.support.odd_archive import TEMPLATES
from tests.support.tables import group_rows, load_rows

_PLAYER = st.fixed_dictionaries(
    dict(
        held=st.lists(st.sampled_from("ABC"), min_size=1, unique=True),
        cents=st.integers(-2, 9),
        metric_value=st.integers(-3, 9).map(float),
    )
)
_PLAYERS = st.lists(_PLAYER, min_size=1, max_size=8)
_CAP = st.integers(0, 25)
_TEMPLATE_STRATEGY = st.sampled_from(["ABAC", "CBA", "BCCAB"]).map(list)


@settings(deadline=None, max_examples=300)
@given(_PLAYERS, _CAP)
def test_solve_assignment_is_optimal(players, cap):
    assert_optimal("ABAC", players, cap, model.solve_assignment("ABAC", players, cap))


@settings(deadline=None, max_examples=50)
@given(st.lists(st.tuples(_TEMPLATE_STRATEGY, _PLAYERS, _CAP), min_size=2, max_size=6))
def test_batched_solutions_match_individual_solutions(problems):
    assignments = solve_assignments(*map(pa.array, zip(*problems * 70))).to_pylist()
    assert (
        assignments == [model.solve_assignment(*problem) for problem in problems] * 70
    )
    for problem, assignment in zip(problems, assignments):
        assert_optimal(*problem, assignment)


def test_solver_preserves_cent_precision_for_large_salaries():
    players = [
        dict(held=["A"], cents=10**18 - n, metric_value=9.0 - n) for n in (1, 2, 3)
    ]
    problems = [(["A"], players, 10**18 - n) for n in (1, 2, 3, 4)] * 16
    assignments = solve_assignments(*map(pa.array, zip(*problems))).to_pylist()
    assert assignments == [[0], [1], [2], None] * 16


def assert_optimal(
    positions, players: list[dict], cap: int, assignment: list[int] | None
) -> None:
    template = dict(enumerate(positions))
    pool = {
        i: p
        | dict(
            player_no=i,
            position="/".join(p["held"]),
            salary=p["cents"],
            value=p["metric_value"],
        )
        for i, p in enumerate(players)
    }
    scores = [
        model.total(lineup, "value")
        for lineup in model.enumerate_lineups(pool, template)
        if model.total(lineup, "salary") <= cap
    ]
    assert (assignment is None) == (not scores)
    if scores:
        picks = [
            dict(slot=slot, player_no=player_no)
            for slot, player_no in enumerate(assignment)
        ]
        assert model.assert_valid_lineup(picks, pool, template, cap) == max(scores)


def test_solver_supports_templates_with_many_slots():
    players = [dict(held=["A"], cents=n, metric_value=float(n)) for n in range(80)]
    players += [dict(held=[str(n)], cents=0, metric_value=0.0) for n in range(70)]
    assignment = model.solve_assignment(
        ["A"] * 70 + [str(n) for n in range(70)], players, 2500
    )
    assert sum(set(assignment[:70])) == 2500 and assignment[70:] == list(range(80, 150))


def _get_run_players(tables: dict, run: dict) -> dict:
    return model.usable(
        group_rows(tables["pool_players"], "slate_id")[run["slate_id"]], run["metric"]
    )


def _enumerate_run_lineups(tables: dict, run: dict) -> list:
    return model.enumerate_lineups(
        _get_run_players(tables, run), TEMPLATES.get(run["template_id"], {})
    )


def _brute_force_optimum(tables: dict, run: dict) -> float | None:
    valid_lineups = [
        lineup
        for lineup in _enumerate_run_lineups(tables, run)
        if model.total(lineup, "salary") <= run["cap"]
    ]
    return max(
        (round(model.total(lineup, "value"), 6) for lineup in valid_lineups),
        default=None,
    )


def test_run_feasibility(spark, odd_dir, odd_tables):
    expected = []
    for run in odd_tables["search_runs"]:
        min_salary = min(
            (
                model.total(lineup, "salary")
                for lineup in _enumerate_run_lineups(odd_tables, run)
            ),
            default=None,
        )
        expected.append(
            (
                run["run_id"],
                min_salary,
                min_salary is not None and min_salary <= run["cap"],
            )
        )
    assert sorted(searches.run_feasibility(spark, odd_dir).collect()) == expected


def test_optimal_lineups(spark, odd_dir, odd_tables):
    lineups = group_rows(
        collect_rows(searches.optimal_lineups(spark, odd_dir)), "slate_id"
    )
    for slate in odd_tables["slates"]:
        run, picks = (
            slate | dict(metric="proj_points", cap=50000),
            lineups[slate["slate_id"]],
        )
        optimal_score = _brute_force_optimum(odd_tables, run)
        assert {pick["score"] for pick in picks} == {optimal_score} - {None}
        if picks:
            assert (
                model.assert_valid_lineup(
                    picks,
                    _get_run_players(odd_tables, run),
                    TEMPLATES[run["template_id"]],
                    50000,
                )
                == optimal_score
            )


def test_optimality_gap(spark, odd_dir, odd_tables):
    best_score_sql = f"""SELECT run_id, max(score) FILTER (complete AND rule IS NULL) AS found_score
        FROM ({search_logs_sql.LINEUP_SCORES}) LEFT JOIN ({search_logs_sql.LINEUP_AUDIT})
        USING (run_id, iter, ant) GROUP BY run_id"""
    expected = []
    for row in run_duckdb_query(odd_dir, best_score_sql):
        optimal_score = _brute_force_optimum(
            odd_tables, odd_tables["search_runs"][row["run_id"]]
        )
        found_score = row["found_score"]
        if optimal_score is not None:
            ratio = (
                found_score / optimal_score
                if found_score is not None and optimal_score > 0
                else None
            )
            expected.append(row | dict(optimal_score=optimal_score, ratio=ratio))
    assert_same_rows(search_logs.search_optimality_gap(spark, odd_dir), expected)


def test_polished_lineups(spark, mixed_dir):
    tables = {"pool_players": load_rows(mixed_dir, "pool_players")}
    winners = group_rows(
        run_duckdb_query(mixed_dir, f"{search_logs_sql.BEST_LINEUPS} ORDER BY line_no"),
        "run_id",
    )
    expected = []
    for run in load_rows(mixed_dir, "search_runs"):
        lineup, n_swaps = model.apply_improving_swaps(
            winners[run["run_id"]], _get_run_players(tables, run), run["cap"]
        )
        outcome = dict(
            run_id=run["run_id"], n_swaps=n_swaps, score=model.total(lineup, "value")
        )
        expected += [
            outcome | dict(line_no=i, player_no=p["player_no"])
            for i, p in enumerate(lineup, 1)
        ]
    assert_same_rows(search_logs.polished_lineups(spark, mixed_dir), expected)
