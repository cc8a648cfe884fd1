"""Skyline (k-skyband) filters: keep players dominated by few others on salary and metric.

A player with too many dominators within a bucket also has too many in the whole group. Groups are
therefore pruned in buckets of at most 16,384 player numbers before comparing across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatecraft.functions.fragments import cents
from slatecraft.operators.groups import PRECEDING_ROWS_FRAME, window_spec_sql

_BUCKET_EXPR = "shiftright(player_no, 14)"


def _count_dominators(players: DataFrame, keys: Sequence[str], depth: int) -> DataFrame:
    # This ordering puts a player's dominators first. The j-th highest preceding value is the running
    # maximum of least(value, the (j-1)-th highest preceding value), which avoids a self-join.
    preceding_window = f"{window_spec_sql(keys, 'salary, metric_value DESC, player_no')} {PRECEDING_ROWS_FRAME}"
    ranked, candidate_expr = players, "metric_value"
    for j in range(depth):
        ranked = ranked.selectExpr(
            "*", f"max({candidate_expr}) OVER ({preceding_window}) AS _top{j}"
        )
        candidate_expr = f"if(_top{j} IS NULL, NULL, least(metric_value, _top{j}))"
    n_preceding = " + ".join(
        f"if(_top{j} >= metric_value, 1L, 0L)" for j in range(depth)
    )
    n_dominators = f"min({n_preceding}) OVER (PARTITION BY {', '.join(keys)}, salary, metric_value)"
    return ranked.selectExpr(*players.columns, f"{n_dominators} AS n_better").filter(
        "n_better < needed"
    )


def filter_undominated(
    players: DataFrame, keys: Sequence[str], depth: int
) -> DataFrame:
    """Keep players with fewer than `needed` dominators in their group, counted in `n_better`.

    A dominator costs no more, has no lower `metric_value` and is strictly better on at least one
    of the two. `depth` must be at least the largest `needed`.
    """
    candidates = _count_dominators(players, [*keys, _BUCKET_EXPR], depth).drop(
        "n_better"
    )
    return _count_dominators(candidates, keys, depth)


def build_shortlists(
    players: DataFrame, keys: Sequence[str], dominance_condition: str
) -> DataFrame:
    """Collect players with fewer than `needed` dominators into `players`, per group and bucket.

    `dominance_condition` is a SQL predicate for whether `other`, who costs no more, is preferable
    to `player`; it must be transitive. Each player is compared only with the cheaper players
    retained so far (Chomicki et al., 2003).
    """
    entry_expr = f"""struct(salary, -metric_value AS rank, player_no, metric_value,
        {cents("salary")} AS cents)"""
    shortlist_expr = f"""aggregate(players, slice(players, 1, 0), (kept, player) ->
        if(size(filter(kept, other -> {dominance_condition})) < needed, array_append(kept, player), kept))"""
    return (
        players.groupBy(*keys, "needed", expr(_BUCKET_EXPR))
        .agg(expr(f"sort_array(collect_list({entry_expr})) AS players"))
        .selectExpr(*keys, f"{shortlist_expr} AS players")
    )
