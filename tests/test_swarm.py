"""Tests comparing the array-based implementation for large searches with the SQL implementation."""

import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from slatecraft.operators.search import colony_search
from slatecraft.operators.search.colony_search import OutputLevel, ColonySearch
from slatecraft.operators.search.packing import pack_pools
from slatecraft.operators.search.records import get_winning_attempts
from slatecraft.session import SnapshotStore
from tests.support.compare import collect_rows
from tests.support.tables import frame
from tests.test_search import (
    SALARY_CAP,
    assert_matches_exact_probabilities,
    make_small_inputs,
)


def test_large_search_skips_sql_iterations_and_matches_exact_probabilities(
    spark, monkeypatch
):
    monkeypatch.delattr(colony_search, "iterate")
    runs, pools, slots = make_small_inputs(spark, 2000, iters=11, beta=1.5)
    attempts = ColonySearch(runs, pools, slots).attempts(keep=OutputLevel.PICKS)
    assert attempts.count() == 2000 * 11 * 4
    assert_matches_exact_probabilities(
        collect_rows(attempts.filter("iter = 0")), 1.5, SALARY_CAP
    )


@pytest.fixture(scope="module")
def varied_search(spark) -> ColonySearch:
    """Build a search over synthetic pools with tight and loose salary caps.

    The weights exercise floating-point precision loss, cancellation and overflow.
    """
    choose = random.Random(1).choice
    players = [
        dict(
            slate_id=slate_id,
            player_no=player_no,
            position=choose(["C", "OF", "OF", "C/OF", "P"]),
            salary=Decimal(choose(range(1000, 5000))) / 100,
            proj_points=choose([0, -3, 2.0000005, *range(4, 20)]),
        )
        for slate_id, pool_size in enumerate([4, 9, 14, 70])
        for player_no in range(pool_size)
    ]
    templates = {"three": ["C", "OF", "OF"], "five": ["P", "C", "OF", "OF", "OF"]}
    slots = [
        (name, f"s{i}", position)
        for name, positions in templates.items()
        for i, position in enumerate(positions)
    ]
    param_grid = {
        "slate_id long": range(4),
        "template_id string": list(templates),
        "alpha double": [0, 1.2, 150],
        "beta double": [0.5, 90, 400],
        "boost double": [2, 1e6],
        "cap int": [70, 110, 400, None],
        "iters int": [1, 2, 3],
    }
    runs = [(f"run {n}", *map(choose, param_grid.values())) for n in range(300)]
    return ColonySearch(
        frame(spark, ", ".join(["run_id string", *param_grid]), runs).withColumn(
            "q", lit(0.5)
        ),
        pack_pools(frame(spark, "pool_players", players)),
        frame(spark, "lineup_slots", slots),
    )


@pytest.mark.parametrize("keep", OutputLevel)
def test_array_implementation_matches_sql(varied_search, monkeypatch, keep):
    sql_rows = (
        varied_search.attempts(7, keep).orderBy("run_id", "iter", "ant").collect()
    )
    monkeypatch.setattr(colony_search, "MOST_PICKS_IN_SQL", 0)
    monkeypatch.setattr(colony_search, "ITERS_PER_SNAPSHOT", 2)
    array_rows = (
        varied_search.attempts(7, keep).orderBy("run_id", "iter", "ant").collect()
    )
    assert len(array_rows) == len(sql_rows) > 100
    for array_row, sql_row in zip(array_rows, sql_rows):
        assert array_row == sql_row


def test_best_writes_only_winning_attempts(spark, varied_search, monkeypatch, output):
    monkeypatch.setattr(colony_search, "MOST_PICKS_IN_SQL", 0)
    columns = ["run_id", "iter", "ant", "score"]
    expected = (
        get_winning_attempts(varied_search.attempts(7))
        .select(*columns, "picks")
        .collect()
    )
    best_df = varied_search.best(7, SnapshotStore(spark, output)).filter(
        "status = 'ok'"
    )
    assert sorted(best_df.select(*columns, "lineup").collect()) == sorted(expected)
    written_rows = (
        spark.read.parquet(f"{output}/*")
        .selectExpr("size(ants)", "pheromone")
        .collect()
    )
    assert written_rows == [(1, None)] * len(expected) and len(expected) > 50
