"""Frequent itemset mining: sets of players that often appear together in a slate's lineups.

As in Apriori (Agrawal and Srikant, 1994), itemsets are counted in increasing size and only frequent
ones are extended. With a minimum support of `1 / support_denominator`, a slate has at most
`support_denominator` times as many frequent itemsets as one lineup has subsets. They therefore fit
in one row per slate, and a lineup's subsets are generated, pruned and counted in the task that
joins it to that row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_intersect, expr, xxhash64

from slatecraft.operators.groups import join_lookup
from slatecraft.session import checkpoint, write_and_reread

_COUNT_EXPR = "count(*) AS n_lineups"
_ITEMSETS_TYPE = "array<struct<player_nos: array<int>, n_lineups: bigint>>"


def _find_frequent_players(lineups: DataFrame, is_frequent: str) -> DataFrame:
    """Return each slate's lineup count (`n_all`) and frequent players (`regulars`)."""
    totals = lineups.groupBy("slate_id").agg(expr("count(*) AS n_all"))
    players = lineups.selectExpr("slate_id", "explode(player_nos) AS player_no")
    counts = players.groupBy("slate_id", "player_no").agg(expr(_COUNT_EXPR))
    return (
        join_lookup(counts, totals, ["slate_id"])
        .filter(is_frequent)
        .groupBy("slate_id", "n_all")
        .agg(expr("collect_list(player_no) AS regulars"))
    )


def _count_itemsets(lineups: DataFrame, slates: DataFrame, size: int) -> DataFrame:
    """Count itemsets of `size` frequent players, pruning prefixes by the slate's `known` hashes."""
    member_cols = [f"member{i}" for i in range(size)]
    candidates = join_lookup(lineups, slates, ["slate_id"])
    candidates = candidates.withColumn(
        "rest", array_intersect("player_nos", "regulars")
    )
    for i, member_col in enumerate(member_cols):
        if i >= 2:
            candidates = candidates.filter(
                f"array_contains(known, xxhash64({', '.join(member_cols[:i])}))"
            )
        candidates = candidates.selectExpr(
            "*", f"posexplode(rest) AS (index{i}, {member_col})"
        )
        candidates = candidates.withColumn(
            "rest", expr(f"slice(rest, index{i} + 2, size(rest))")
        )
    counts = candidates.groupBy("slate_id", "n_all", *member_cols).agg(
        expr(_COUNT_EXPR)
    )
    return counts.withColumns(
        {"player_nos": array(*member_cols), "hash": xxhash64(*member_cols)}
    )


def find_frequent_player_sets(
    lineups: DataFrame,
    max_size: int = 4,
    min_lineups: int = 20,
    support_denominator: int = 10,
) -> DataFrame:
    """Find each slate's frequent sets of 2 to `max_size` players.

    A frequent set appears in at least `min_lineups` lineups and has a support of at least
    `1 / support_denominator`. `lineups` must have `slate_id` and distinct, ascending `player_nos`.
    """
    is_frequent = (
        f"n_lineups >= {min_lineups:d} AND n_lineups * {support_denominator:d} >= n_all"
    )
    lineups = checkpoint(lineups.select("slate_id", "player_nos"))
    slates = _find_frequent_players(lineups, is_frequent).selectExpr(
        "*",
        "cast(array() AS array<bigint>) AS known",
        f"cast(array() AS {_ITEMSETS_TYPE}) AS found",
    )
    for size in range(2, max_size + 1):
        slates = write_and_reread(slates)
        new_itemsets = (
            _count_itemsets(lineups, slates, size)
            .filter(is_frequent)
            .groupBy("slate_id")
            .agg(
                expr("collect_list(hash) AS new_hashes"),
                expr("collect_list(struct(player_nos, n_lineups)) AS new_sets"),
            )
        )
        slates = slates.join(new_itemsets, "slate_id", "left").selectExpr(
            "slate_id",
            "n_all",
            "regulars",
            "concat(known, coalesce(new_hashes, array())) AS known",
            "concat(found, coalesce(new_sets, array())) AS found",
        )
    return slates.selectExpr("slate_id", "n_all", "inline(found)").selectExpr(
        "slate_id",
        "player_nos",
        "size(player_nos) AS set_size",
        "n_lineups",
        "n_lineups / n_all AS share",
    )
