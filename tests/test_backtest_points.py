"""Tests for actual points in backtests, using synthetic slates and results."""

from decimal import Decimal
from unittest.mock import patch

from slatecraft.plans import experiments
from tests.support.tables import frame


def test_scores_both_stages_in_one_pass_over_filtered_results(spark, output):
    slate_rows = [(1, "ten"), (2, "ten"), (3, "nine")]
    slates = frame(spark, "slate_id long, template_id string", slate_rows)
    slot_rows = [("ten", "P1", "SP"), ("ten", "C", "C"), ("eight", "C", "C")]
    # Each stage has exactly one eligible catcher, except stage two of slate 2, which has none.
    players = [
        dict(
            slate_id=slate_id,
            player_no=n,
            position=position,
            proj_points=points,
            woba=woba,
        )
        for slate_id, catcher_woba in ((1, 0.4), (2, None), (3, 0.4))
        for n, (position, points, woba) in enumerate(
            [("SP", 20.0, None), ("C", 9.0, None), ("C", None, catcher_woba)]
        )
    ]
    pool = frame(
        spark, "pool_players", [player | dict(salary=Decimal(5)) for player in players]
    )
    results = pool.selectExpr(
        "slate_id", "player_no", "slate_id * pow(10, player_no) AS actual"
    )
    slots = frame(spark, "lineup_slots", slot_rows)
    original_fn = experiments.with_actual_points
    with patch.object(experiments, "with_actual_points", wraps=original_fn) as spy:
        backtest = experiments.backtest_two_stages(
            slates, pool, results, slots, output, caps=(9, 10)
        )
    points = backtest.select(
        "slate_id", "cap", "first_actual", "second_actual"
    ).collect()
    over_cap_rows = {(1, 9, None, None), (2, 9, None, None)}
    assert len(points) == 4 and set(points) == {
        (1, 10, 11, 101),
        (2, 10, 22, None),
        *over_cap_rows,
    }
    slate_ids = [
        {row.slate_id for row in call.args[1].collect()} for call in spy.call_args_list
    ]
    assert slate_ids == [{1, 2}]
