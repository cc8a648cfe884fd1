"""Skew-tolerant per-group operations that stay parallel when one group has many of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from slatecraft.functions import exprs

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def window_spec_sql(keys: Sequence[str], order: str) -> str:
    """Return a SQL window specification partitioned by `keys` and ordered by `order`."""
    return (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
        if keys
        else f"ORDER BY {order}"
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit on the map side, so each task shuffles at most `k` rows per
    group.
    """
    ranked = rows.selectExpr(
        "*", f"row_number() OVER ({window_spec_sql(keys, order)}) AS {rank_col}"
    )
    return ranked.filter(f"{rank_col} <= {k:d}")


def first_per_group(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(rows, keys, order, 1, "_place").drop("_place")


def latest_per_key(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest row for each key."""
    return first_per_group(rows, keys, f"{time_col} DESC")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, allowing skew join optimization. Null keys match.

    Adaptive query execution splits a skewed partition only if each side has its own shuffle and
    nothing downstream relies on the join's partitioning. An aggregation on the same keys, before
    or after the join, would prevent that, so the keys are packed into a single struct join key.
    """
    join_key = expr(f"struct({', '.join(keys)})")
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return (
        rows.withColumn("_key", join_key).join(keyed_lookup, "_key", how).drop("_key")
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter large `rows` to those whose `key` is in `keys_df`, which is read twice.

    A prefilter on 22-bit key hashes drops non-matching rows at the scan, before any shuffle. The
    hash set is small enough to broadcast regardless of the number of keys. A second semi join
    removes the false positives.
    """
    key_hash = expr(f"xxhash64({key}) & {2**22 - 1}")
    hash_filter = broadcast(keys_df.select(key_hash.alias("_mark")).distinct())
    prefiltered = rows.join(hash_filter, key_hash == col("_mark"), "left_semi")
    return prefiltered.join(keys_df.select(key), key, "left_semi")


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Spread small, compute-heavy rows over all shuffle partitions; Spark won't coalesce them."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


@dataclass(frozen=True)
class PrecedingSum:
    """A `with_preceding` aggregate: the sum of `value` over preceding rows, or 0 if none exist."""

    value: str

    def within(self, window_spec: str) -> str:
        return f"coalesce(sum({self.value}) OVER ({window_spec} {PRECEDING_ROWS_FRAME}), 0)"

    def summary(self, order: str) -> str:
        return f"sum({self.value})"

    def across(self, summary_col: str, window_spec: str) -> str:
        return PrecedingSum(summary_col).within(window_spec)

    def combine(self, current_block: str, prior_blocks: str) -> str:
        return f"{prior_blocks} + {current_block}"


@dataclass(frozen=True)
class PrecedingValues:
    """A `with_preceding` aggregate: an array of the previous `n` non-null values, latest first."""

    value: str
    n: int = 1

    def within(self, window_spec: str) -> str:
        lags = (
            f"lag({self.value}, {i + 1}) IGNORE NULLS OVER ({window_spec})"
            for i in range(self.n)
        )
        return f"array_compact(array({', '.join(lags)}))"

    def summary(self, order: str) -> str:
        entry = f"struct({order} AS place, {self.value} AS value)"
        entries = f"collect_list({entry}) FILTER (WHERE {self.value} IS NOT NULL)"
        return f"slice(sort_array({entries}, false).value, 1, {self.n})"

    def across(self, summary_col: str, window_spec: str) -> str:
        non_empty_summary = f"if(size({summary_col}) > 0, {summary_col}, NULL)"
        return (
            f"flatten({PrecedingValues(non_empty_summary, self.n).within(window_spec)})"
        )

    def combine(self, current_block: str, prior_blocks: str) -> str:
        return f"slice(concat({current_block}, {prior_blocks}), 1, {self.n})"


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block_expr: str,
    **columns: PrecedingSum | PrecedingValues,
) -> DataFrame:
    """Add running aggregates over each group's preceding rows, without a single-task group sort.

    `block_expr` must be non-decreasing in `order` and split each group into moderately sized
    blocks. Each block gets its own window; a second window, over one summary row per block, adds
    the contribution of the earlier blocks. `rows` is read twice and its keys must not be null.
    """
    rows_with_block = rows.withColumn("_block", expr(block_expr))
    block_keys = [*keys, "_block"]
    row_window = window_spec_sql(block_keys, order)
    summary_window = window_spec_sql(keys, "_block")
    summaries = rows_with_block.groupBy(*block_keys).agg(
        *exprs(*(f"{agg.summary(order)} AS {name}" for name, agg in columns.items()))
    )
    across_blocks = summaries.selectExpr(
        *block_keys,
        *(
            f"{agg.across(name, summary_window)} AS _far_{name}"
            for name, agg in columns.items()
        ),
    )
    within_block = rows_with_block.selectExpr(
        "*",
        *(f"{agg.within(row_window)} AS _near_{name}" for name, agg in columns.items()),
    )
    return within_block.join(across_blocks, block_keys, "left").selectExpr(
        *rows.columns,
        *(
            f"{agg.combine(f'_near_{name}', f'_far_{name}')} AS {name}"
            for name, agg in columns.items()
        ),
    )


def value_block(value_expr: str) -> str:
    """Return a block expression that bins finite doubles into under 50,000 roughly 3% ranges."""
    return f"floor(32 * signum({value_expr}) * log1p(abs({value_expr})))"


def with_rank(
    rows: DataFrame, keys: Sequence[str], value_expr: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending `value_expr`. Ties share a rank, as in SQL `rank()`.

    Only the distinct values are sorted. `rows` is read more than once.
    """
    rows_with_value = rows.withColumn("_value", expr(f"-({value_expr})"))
    counts = rows_with_value.groupBy(*keys, "_value").count()
    ranks = with_preceding(
        counts, keys, "_value", value_block("_value"), above=PrecedingSum("count")
    )
    ranks = ranks.selectExpr(*keys, "_value", f"above + 1 AS {rank_col}")
    return join_lookup(rows_with_value, ranks, [*keys, "_value"]).drop("_value")
