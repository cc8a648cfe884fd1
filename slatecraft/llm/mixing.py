"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A sample is one copy of a document, and
its virtual finish time is its source's cumulative word count divided by the source's target. The mix
is all samples ordered by finish time and truncated at the budget, so any contiguous slice preserves
the source proportions. Prefix sums use range partitions, so no source is sorted in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from slatecraft.llm.corpus import doc_key, select_documents
from slatecraft.llm.text import text_or_empty, split_words
from slatecraft.operators.groups import PrecedingSum, join_lookup, with_preceding
from slatecraft.session import ScratchSpace, checkpoint_and_measure, write_and_reread

# Approximate maximum number of words per output partition (about 64 MB of text).
_PARTITION_WORDS = 10_000_000


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mixed corpus. Holds metadata only, no document text."""

    # One row per input row: `row_id`, `doc`, `source` and `size` in words.
    sizes: DataFrame
    # One row per `source`: `source_size` and `target`.
    targets: DataFrame
    # One row per sample: `row_id`, `doc`, and its zero-based `position` in the mix and `epoch`.
    schedule: DataFrame
    # Total number of samples and words in the schedule.
    n_copies: int
    n_words: int

    def usage(self) -> DataFrame:
        """Return each input row's size, source size, source target and sampled words (`taken`)."""
        sample_counts = self.schedule.groupBy("row_id").count()
        joined = join_lookup(
            self.sizes.join(sample_counts, "row_id", "left"), self.targets, ["source"]
        )
        sampled_words = "size * coalesce(count, 0) AS taken"
        return joined.selectExpr(
            "doc.doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: one row of `docs` per sample, with its `position` and `epoch`.

        Rows are sorted by `position` within and across partitions, so output files can be read in
        filename order. Positions are contiguous, so range partitioning needs no sampling pass.
        """
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(parallelism, 1 + self.n_words // _PARTITION_WORDS)
        partition_id = expr(f"int(position DIV {1 + self.n_copies // n_partitions})")
        samples = select_documents(
            docs, self.schedule.drop("row_id"), doc_key("source")
        )
        return samples.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            "position"
        )


def _with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchSpace,
    **sums: str,
) -> DataFrame:
    """Range-partition the rows and add exclusive prefix sums within each group of `keys`."""
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", spark_partition_id()
    )
    columns = {name: PrecedingSum(value) for name, value in sums.items()}
    summed = with_preceding(
        scratch.save(partitioned), keys, ", ".join(order_by), "range", **columns
    )
    return summed.drop("range")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.selectExpr("source IS NULL AS is_unknown", "source").distinct()
    with ScratchSpace(docs.sparkSession) as scratch:
        numbered = _with_prefix_sums(sources, [], sources.columns, scratch, number="1")
        weight = lit([float(weight) for weight in weights])[
            col("number") % len(weights)
        ]
        return write_and_reread(numbered.select("source", weight.alias("weight")))


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, capping each source at capacity and redistributing the excess."""
    capacity = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= words_per_weight * weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = least(capacity.cast("double"), words_per_weight * weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most `budget_share` times the corpus word count, by `source` and `weight`.

    Documents are never truncated or sampled more than `max_epochs` times. Null is treated as a
    regular source. Sources without a positive weight and texts without words are excluded. Duplicate
    rows count separately and are adjacent in their queue. Ties in finish time are broken by source,
    and the result is deterministic.
    """
    sizes, corpus_stats = checkpoint_and_measure(
        docs.select(
            monotonically_increasing_id().alias("row_id"),
            doc_key("source").alias("doc"),
            "source",
            size(split_words(text_or_empty())).cast("long").alias("size"),
        ),
        "coalesce(sum(size), 0) AS size",
        save=write_and_reread,
    )
    budget = budget_share * corpus_stats["size"]
    sources = (
        sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            expr("sum(size) AS source_size"),
            expr("greatest(max(weight), 0D) AS weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        targets = write_and_reread(
            _with_targets(scratch.save(sources), budget, max_epochs)
        )
        samples = (
            join_lookup(
                sizes.filter("size > 0"), targets.filter("target > 0"), ["source"]
            )
            .withColumn("queue", struct("source"))
            .withColumn("epoch", explode(lit(list(range(max_epochs)))))
            .withColumn("draw", xxhash64(lit(seed), "epoch", "doc"))
        )
        queued = _with_prefix_sums(
            samples, ["queue"], ["epoch", "draw", "row_id"], scratch, sent="size"
        )
        finish_times = queued.selectExpr(
            "row_id",
            "doc",
            "epoch",
            "size",
            "queue",
            "(sent + size) / target AS finish",
        )
        merged = _with_prefix_sums(
            finish_times, [], ["finish", "queue"], scratch, spent="size", position="1"
        )
        within_budget = merged.filter(col("spent") + col("size") <= budget)
        schedule = write_and_reread(
            within_budget.select("row_id", "doc", "position", "epoch", "size")
        )
    n_copies, n_words = schedule.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    return MixPlan(sizes, targets, schedule.drop("size"), n_copies, n_words)
