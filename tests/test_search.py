"""Tests comparing the ant colony search with exact probabilities and optimal solutions."""

import math
import re
import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr, least, lit

from slatecraft.operators.search import optimum
from slatecraft.operators.search.colonies import (
    build_initial_state,
    compute_colony_sizes,
    get_usable_players,
)
from slatecraft.operators.search.colony_search import OutputLevel, ColonySearch
from slatecraft.operators.search.packing import pack_pools
from slatecraft.operators.search.pheromone import update_pheromone
from slatecraft.operators.search.settings import Settings
from slatecraft.queries import searches
from slatecraft.sources.tables import read_tables
from tests.support import lineup_model as model
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import frame, group_rows, load_rows

TEMPLATE = {"C": "C", "OF1": "OF", "OF2": "OF"}
SALARY_CAP = 95
POOL = [
    dict(
        slate_id=1,
        player_no=index * 30_000,
        position=position,
        salary=Decimal(salary),
        proj_points=points,
    )
    for index, (position, salary, points) in enumerate(
        [
            ("C", 30, 9),
            ("C", 20, -4),
            ("OF", 40, 16),
            ("OF", 25, 9),
            ("C/OF", 25, 10),
            ("OF", 90, 25),
            ("DH", 1, 99),
        ]
    )
]
PLAYERS = model.usable(POOL, "proj_points")


def make_small_inputs(spark, n_runs: int, **settings):
    runs = Settings("small", cap=SALARY_CAP, **settings).fill(
        spark.range(n_runs).selectExpr("id AS run_id", "1L AS slate_id")
    )
    slots = frame(
        spark, "lineup_slots", [("small", *slot) for slot in TEMPLATE.items()]
    )
    return runs, pack_pools(frame(spark, "pool_players", POOL)), slots


def assert_near_expectation(observed: int, probabilities: list[float]) -> None:
    stddev = math.sqrt(sum(p * (1 - p) for p in probabilities))
    assert abs(observed - sum(probabilities)) <= 5 * stddev


def test_sampled_lineups_match_exact_probabilities(spark):
    # At beta=90, small weights are lost to rounding when summed; at beta=400, doubles overflow.
    cases = [(1.5, SALARY_CAP), (3.0, 80), (90.0, SALARY_CAP), (90.0, 89), (400.0, 89)]
    runs, pool, slots = make_small_inputs(spark, 2000 * len(cases), iters=1)
    case_index = expr(f"int(run_id % {len(cases)})")
    betas, caps = (lit(list(values)) for values in zip(*cases))
    runs = runs.withColumns({"beta": betas[case_index], "cap": caps[case_index]})
    attempts = collect_rows(
        ColonySearch(runs, pool, slots).attempts(keep=OutputLevel.PICKS)
    )
    for index, (beta, cap) in enumerate(cases):
        assert_matches_exact_probabilities(
            [a for a in attempts if a["run_id"] % len(cases) == index], beta, cap
        )


def assert_matches_exact_probabilities(
    attempts: list[dict], beta: float, cap: int
) -> None:
    weights = {
        player_no: Fraction(10**1.2)
        + Fraction(Decimal(max(player["value"], 0)) ** Decimal(beta))
        for player_no, player in PLAYERS.items()
    }
    probabilities = model.compute_outcome_probabilities(PLAYERS, TEMPLATE, cap, weights)
    outcome_counts = Counter(
        frozenset(
            (pick["slot"], pick["player_no"])
            for pick in ant["picks"]
            if pick["player_no"] is not None
        )
        for ant in attempts
    )
    slot_order_counts = Counter(
        tuple(pick["slot"] for pick in ant["picks"]) for ant in attempts
    )

    assert len(attempts) == 2000 * 4
    assert outcome_counts.keys() <= probabilities.keys()
    for outcome, probability in probabilities.items():
        assert_near_expectation(outcome_counts[outcome], [probability] * len(attempts))
    for count in slot_order_counts.values():
        assert_near_expectation(count, [1 / 6] * len(attempts))


def test_resumed_search_matches_uninterrupted_search(spark):
    n_iters = 6
    runs, pool, slots = make_small_inputs(
        spark, 40, iters=n_iters, q=0.5, evaporation_rate=0.3
    )
    uninterrupted = ColonySearch(runs, pool, slots).attempts(3, OutputLevel.PICKS)
    first_half = uninterrupted.filter(f"iter < {n_iters // 2}")
    stopped_runs = runs.join(
        first_half.groupBy("run_id").max("best_so_far").toDF("run_id", "best_score"),
        "run_id",
    )
    resumed = ColonySearch(
        stopped_runs.selectExpr("*", f"{n_iters // 2} AS first_iter"), pool, slots
    )
    history = first_half.selectExpr(
        "run_id", "iter", "ant", "score", "picks.player_no AS player_nos"
    )
    assert_same_rows(
        resumed.attempts(3, OutputLevel.PICKS, history),
        collect_rows(uninterrupted.exceptAll(first_half)),
    )


def test_tracks_running_best_and_keeps_picks_only_on_improvement(spark):
    search = ColonySearch(*make_small_inputs(spark, 30, iters=2))
    for ants in group_rows(
        collect_rows(search.attempts(keep=OutputLevel.SCORES)), "run_id"
    ).values():
        best_score = 0
        for ant in sorted(ants, key=lambda ant: (ant["iter"], ant["ant"])):
            assert ant["best_so_far"] == max(
                a["score"] for a in ants if a["iter"] <= ant["iter"]
            )
            assert (ant["picks"] is not None) == (ant["score"] > best_score)
            if ant["picks"]:
                best_score = model.assert_valid_lineup(
                    ant["picks"], PLAYERS, TEMPLATE, SALARY_CAP
                )
                assert best_score == ant["score"]


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list:
    """Capture the executed plan and resulting DataFrame of every checkpoint call."""
    df_class = type(spark.range(0))
    calls = []
    original_checkpoint = df_class.checkpoint

    def spy(df, eager=True):
        calls.append(
            (df._jdf.queryExecution().executedPlan(), original_checkpoint(df, eager))
        )
        return calls[-1][1]

    monkeypatch.setattr(df_class, "checkpoint", spy)
    return calls


def test_iteration_avoids_shuffle_and_writes_only_improving_attempts(
    spark, checkpointed
):
    ColonySearch(*make_small_inputs(spark, 4000, iters=3)).attempts()
    (first_plan, _), (_, previous_state), (final_plan, final_state) = checkpointed[1:]
    assert (
        first_plan.toString().count("Exchange") == 1
        and "Exchange" not in final_plan.toString()
    )
    assert final_state.rdd.getNumPartitions() > 1
    bisect_steps = [
        line for line in final_plan.toString().splitlines() if " AS low#" in line
    ]
    assert len(bisect_steps) >= 2 and all(
        "*(" in line.partition("Project")[0] for line in bisect_steps
    )
    written_df = final_state.selectExpr("run_id", "inline(shown)").join(
        previous_state, "run_id"
    )
    assert written_df.filter("score <= best_score").isEmpty()


def test_picks_are_grouped_by_colony_no_instead_of_run_id(spark, checkpointed):
    ColonySearch(*make_small_inputs(spark, 2, iters=1)).attempts()
    group_keys = re.findall(
        r"Aggregate\(keys=\[(\w+)#\d+, (\w+)#", checkpointed[-1][0].toString()
    )
    assert group_keys and {second_key for _, second_key in group_keys} == {"colony_no"}


def test_runs_share_packed_pool_and_use_separate_eligibility_bitmaps(
    spark, checkpointed
):
    def count_shuffled_pool_rows(plan) -> int:
        children = plan.children()
        n_rows = 0
        if plan.nodeName() == "Exchange" and "players" in plan.schema().fieldNames():
            n_rows = plan.metrics().apply("shuffleRecordsWritten").value()
        return n_rows + sum(
            count_shuffled_pool_rows(children.apply(i)) for i in range(children.size())
        )

    for n_runs in (2, 1000):
        runs, pools, slots = make_small_inputs(spark, n_runs, iters=1)
        search = ColonySearch(
            runs, pools, slots, may_pick="player.player_no != run_id % 2 * 30000"
        )
        picks = search.attempts(keep=OutputLevel.PICKS).selectExpr(
            "run_id % 2 AS kind", "inline(picks)"
        )
    catchers = picks.filter("player_no <= 30000").select("kind", "player_no").distinct()
    assert sorted(catchers.collect()) == [(0, 30_000), (1, 0)]
    small_search_rows, large_search_rows = (
        count_shuffled_pool_rows(plan) for plan, _ in checkpointed[::2]
    )
    assert 0 < small_search_rows == large_search_rows


def test_search_pheromone_matches_replay_with_custom_divisors(spark, checkpointed):
    runs, pools, slots = make_small_inputs(spark, 10, iters=3, q=0.5)
    divisors = {"OF": 2, "C": 5}
    players = get_usable_players(frame(spark, "pool_players", POOL))
    attempts = ColonySearch(runs, pools, slots, divisors).attempts(
        keep=OutputLevel.PICKS
    )
    initial_state = build_initial_state(
        compute_colony_sizes(runs, players, slots), players, divisors
    )
    replayed_state = update_pheromone(
        initial_state, attempts.selectExpr("*", "picks.player_no AS player_nos")
    )
    final_state = checkpointed[-1][1].join(checkpointed[0][1], "run_id")
    levels_expr = "inline(arrays_zip(player_nos, pheromone)) AS (player_no, pheromone)"
    assert_same_rows(
        final_state.selectExpr("run_id", levels_expr),
        collect_rows(
            replayed_state.filter("salary > 1").select(
                "run_id", "player_no", "pheromone"
            )
        ),
    )


def test_lineups_remain_valid_when_weights_overflow(spark):
    search = ColonySearch(
        *make_small_inputs(spark, 20, iters=20, alpha=150.0, boost=1e6)
    )
    for ant in collect_rows(
        search.attempts(keep=OutputLevel.PICKS).filter("score != 0")
    ):
        assert (
            model.assert_valid_lineup(ant["picks"], PLAYERS, TEMPLATE, SALARY_CAP)
            == ant["score"]
        )


def test_pheromone_is_boosted_then_deposited_then_evaporated(spark):
    (runs, _, slots), pool = make_small_inputs(spark, 1), frame(
        spark, "pool_players", POOL
    )
    state = build_initial_state(
        compute_colony_sizes(runs, get_usable_players(pool), slots),
        get_usable_players(pool),
    )
    schema = "run_id bigint, iter int, ant int, score double, player_nos array<int>"
    attempts = frame(
        spark, schema, [(0, 0, 0, 35.0, [0, 60_000, 120_000]), (0, 0, 1, 0.0, [])]
    )
    deposit = 35 / (10 * 3)
    after_deposit = {
        0: 20 + deposit * 3 / 4,
        60_000: 20 + deposit / 3,
        120_000: 20 + deposit / 3,
    }
    updated = dict(
        update_pheromone(state, attempts).select("player_no", "pheromone").collect()
    )
    assert updated == pytest.approx(
        {player_no: 0.95 * after_deposit.get(player_no, 10) for player_no in PLAYERS}
    )


def test_run_is_deterministic_for_given_seed(spark, data_dir):
    runs, pool, slots = read_tables(
        spark, data_dir, "search_runs", "pool_players", "lineup_slots"
    )
    runs = runs.withColumn("iters", least("iters", lit(10)))
    in_subset = expr("run_id % 7 = 0")
    expected = collect_rows(
        ColonySearch(runs, pack_pools(pool), slots).attempts(seed=5).filter(in_subset)
    )
    subset_search = ColonySearch(
        runs.filter(in_subset), pack_pools(pool.orderBy("name").repartition(5)), slots
    )
    assert_same_rows(subset_search.attempts(seed=5), expected)
    assert {ant["score"] for ant in collect_rows(subset_search.attempts(seed=6))} != {
        ant["score"] for ant in expected
    }


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_saved_pool_search_returns_valid_near_optimal_lineups(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    runs, pool, slots = read_tables(
        spark, input_dir, "search_runs", "pool_players", "lineup_slots"
    )
    optima = optimum.find_optimal_lineups(runs, get_usable_players(pool), slots).join(
        runs, [*optimum.POOL_KEYS, "cap"]
    )
    optima = dict(optima.select("run_id", "score").collect())
    pools = group_rows(load_rows(input_dir, "pool_players"), "slate_id")
    templates = model.build_templates(load_rows(input_dir, "lineup_slots"))
    results = group_rows(
        collect_rows(searches.saved_pool_search(spark, input_dir)), "run_id"
    )

    ratios = []
    for run in load_rows(input_dir, "search_runs"):
        picks, template = results[run["run_id"]], templates.get(run["template_id"], {})
        assert sorted(pick["slot"] for pick in picks) == sorted(template)
        has_valid_settings = (
            run["q"] > 0 and run["evaporation_rate"] < 1 and run["iters"] > 0
        )
        if not has_valid_settings or optima.get(run["run_id"], 0) <= 0:
            assert all(
                pick["score"] is None and pick["player_no"] is None for pick in picks
            )
        elif picks[0]["score"] is None:
            ratios.append(0)
        else:
            players = model.usable(pools[run["slate_id"]], run["metric"])
            assert picks[0]["score"] == pytest.approx(
                model.assert_valid_lineup(picks, players, template, run["cap"])
            )
            ratios.append(picks[0]["score"] / optima[run["run_id"]])
    assert max(ratios) <= 1
    assert ratios.count(0) <= 0.1 * len(ratios)
    assert statistics.fmean(filter(None, ratios)) >= 0.86


def assert_steps_consistent(steps: list[dict], run: dict, tables: dict) -> None:
    pool = group_rows(tables["pool_players"], "slate_id")[run["slate_id"]]
    players = model.usable(pool, run["metric"])
    template = model.build_templates(tables["lineup_slots"]).get(run["template_id"], {})
    eligible_counts = [
        sum(model.is_eligible(p, position) for p in players.values())
        for position in template.values()
    ]
    picks_by_ant = group_rows(steps, "ant")
    assert sorted(picks_by_ant) == list(range(max(eligible_counts, default=0)))
    for picks in picks_by_ant.values():
        picks.sort(key=lambda pick: pick["step"])
        assert [pick["step"] for pick in picks] == list(range(len(template)))
        if all(
            pick["player_no"] is None and pick["remaining"] is None for pick in picks
        ):
            continue
        model.assert_valid_lineup(picks, players, template, run["cap"])
        salaries = [players[pick["player_no"]]["salary"] for pick in picks]
        assert all(
            p["remaining"] == run["cap"] - sum(salaries[: p["step"] + 1]) for p in picks
        )


def test_random_lineups_returns_consistent_steps(spark, odd_dir, odd_tables):
    steps = group_rows(
        collect_rows(searches.random_lineups(spark, odd_dir)), "slate_id"
    )
    for slate in odd_tables["slates"]:
        run = slate | dict(metric="proj_points", cap=50000)
        assert_steps_consistent(steps[slate["slate_id"]], run, odd_tables)


def test_build_lineups_returns_consistent_steps_for_valid_runs(
    spark, odd_dir, odd_tables
):
    steps = group_rows(collect_rows(searches.build_lineups(spark, odd_dir)), "run_id")
    for run in odd_tables["search_runs"]:
        if run["q"] > 0 and run["evaporation_rate"] < 1:
            assert_steps_consistent(steps.pop(run["run_id"], []), run, odd_tables)
    assert not steps


def test_slot_samples_match_selection_probabilities(spark, data_dir):
    candidates = group_rows(
        collect_rows(searches.selection_probabilities(spark, data_dir)),
        "run_id",
        "position",
    )
    templates = model.build_templates(load_rows(data_dir, "lineup_slots"))
    samples = {
        (row["run_id"], row["slot"]): row
        for row in collect_rows(searches.weighted_slot_draws(spark, data_dir))
    }
    n_above_uniform, above_uniform_probs = 0, []
    for run in load_rows(data_dir, "search_runs"):
        for slot, position in templates[run["template_id"]].items():
            probabilities = {
                row["player_no"]: row["probability"]
                for row in candidates[run["run_id"], position]
            }
            if probabilities:
                sample = samples.pop((run["run_id"], slot))
                assert (sample["n_candidates"], sample["probability"]) == pytest.approx(
                    (len(probabilities), probabilities[sample["player_no"]])
                )
                n_above_uniform += probabilities[sample["player_no"]] > 1 / len(
                    probabilities
                )
                above_uniform_probs.append(
                    sum(p for p in probabilities.values() if p > 1 / len(probabilities))
                )
    assert not samples
    assert_near_expectation(n_above_uniform, above_uniform_probs)
