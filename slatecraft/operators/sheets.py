"""Player pools as chunked lookup arrays, indexed by player number.

Joining picks to players would shuffle ten rows per lineup, twice. Instead, each lineup is joined to
whole chunks of its pool (nearly always just one), and its picks are exploded and re-aggregated
within the task. A chunk covers 512 consecutive player numbers, which bounds its size for any pool.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct


def chunk_start_expr(player_no: str) -> str:
    """Return SQL for the first player number in the player's chunk."""
    return f"({player_no} & -512)"


def chunk_index_expr(player_no: str) -> str:
    """Return SQL for the player's index within their chunk."""
    return f"int({player_no} & 511)"


def build_pool_chunks(pool: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Collect player `columns` into a `sheet` array per slate and `start`, null-padding the gaps."""
    entries = sort_array(
        collect_list(struct("player_no", struct(*columns).alias("facts")))
    )
    gap_size_expr = (
        "int(entry.player_no - if(i = 0, start, entries[i - 1].player_no + 1))"
    )
    padded_expr = f"""flatten(transform(entries,
        (entry, i) -> concat(array_repeat(NULL, {gap_size_expr}), array(entry.facts))))"""
    return (
        pool.groupBy("slate_id", expr(f"{chunk_start_expr('player_no')} AS start"))
        .agg(entries.alias("entries"))
        .selectExpr("slate_id", "start", f"{padded_expr} AS sheet")
    )
