"""Benchmark decontamination using spaced seeds to match passages despite word substitutions.

A document overlaps a benchmark item when 11 of 13 consecutive words match by position, ignoring
case and punctuation. Items of up to 10 words must match in full.

A seed is a hash of the words selected by a mask. Corpus and benchmark seeds are joined, and each
hit is verified against its context. A Bloom filter of the benchmark seeds, which has a bounded size
and no false negatives, drops almost all corpus seeds before the shuffle. For hot seeds shared by
many passages, such as a question stem, the join key also includes one of the rarer context words.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from slatecraft.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    flatten_lists,
    chunk_by_size,
    mix_hash64,
    lengths_to_offsets,
)
from slatecraft.llm.bloom import build_bloom_filter, probe_bloom_filter
from slatecraft.llm.corpus import doc_key, join_doc_results
from slatecraft.llm.text import let, split_normalized_words, text_or_empty
from slatecraft.operators.groups import join_lookup, top_k_per_group
from slatecraft.session import ScratchSpace, checkpoint_and_measure, write_and_reread

WINDOW = 13
MIN_EQUAL = 11
# For any two mismatches in 13 words, one of these masks can be placed to select only matching
# words: a lossless seed family as defined by Kucherov, Noé and Roytberg (2005).
MASKS = ("11110011", "11010111")
_SPAN = len(MASKS[0])
_MARGIN = WINDOW - _SPAN
_CONTEXT = np.arange(-_MARGIN, WINDOW)
_FILTER_BITS_PER_SEED = 1024
_CHUNK_WORDS = 1 << 17
# Hot-seed threshold: up to this many passages per seed are compared with every hit on that seed.
_CROWD = 16


def _generate_seed_batches(
    texts: pa.RecordBatch, masks: Sequence[str], bloom: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    hashes, lengths = flatten_lists(texts["words"])
    word_rows = np.repeat(np.arange(len(lengths)), lengths)
    starts = lengths_to_offsets(lengths)
    for mask in masks:
        n_seeds = max(len(hashes) - len(mask) + 1, 0)
        seeds = np.full(n_seeds, int(mask, 2), np.uint64)
        for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
            seeds = (
                seeds * GOLDEN_RATIO_64
                + hashes.view(np.uint64)[offset : offset + n_seeds]
            )
        seeds = mix_hash64(seeds).view(np.int64)
        indices = probe_bloom_filter(seeds, bloom)
        indices = indices[word_rows[indices] == word_rows[indices + len(mask) - 1]]
        seed_rows = word_rows[indices]
        positions = indices - starts[seed_rows]
        context_positions = positions[:, None] + _CONTEXT
        out_of_bounds = (context_positions < 0) | (
            context_positions >= lengths[seed_rows, None]
        )
        context = hashes.take(indices[:, None] + _CONTEXT, mode="clip")
        yield pa.record_batch(
            {
                "owner": texts["owner"].take(seed_rows),
                "n_words": lengths[seed_rows],
                "span": np.full(len(indices), len(mask)),
                "position": positions,
                "seed": seeds[indices],
                "context": to_list_array(
                    pa.array(context.ravel(), mask=out_of_bounds.ravel()),
                    np.full(len(indices), len(_CONTEXT)),
                ),
            }
        )


def extract_spaced_seeds(
    rows: DataFrame,
    owner: Column,
    short_spans: Sequence[int],
    bloom: Broadcast | None = None,
) -> DataFrame:
    """Extract seeds from each `text`, with the word hashes of all windows that contain them.

    Uses the spaced masks plus one contiguous mask for each length in `short_spans`.
    """
    masks = [*MASKS, *("1" * span for span in short_spans)]
    hashes = transform(
        split_normalized_words(text_or_empty()), lambda word: xxhash64(word)
    )
    texts = rows.select(owner.alias("owner"), hashes.alias("words"))

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                batch, pc.list_value_length(batch["words"]), _CHUNK_WORDS
            ):
                yield from _generate_seed_batches(chunk, masks, bloom and bloom.value)

    bigint_cols = (f"0L AS {name}" for name in ("n_words", "span", "position", "seed"))
    schema = texts.selectExpr(
        "owner", *bigint_cols, "array(bigint(NULL)) AS context"
    ).schema
    return texts.mapInArrow(generate_seeds, schema)


def _build_secondary_keys(passages: DataFrame) -> DataFrame:
    """Build join keys from a seed and one context word, so every overlap matches at least one key.

    A window allows at most two mismatches, so one of its three rarest words must match.
    """
    key_cols = ["seed", "place", "word"]
    words = passages.selectExpr("*", "posexplode(item_context) AS (place, word)")
    words = words.filter("word IS NOT NULL")
    starts = f"sequence(greatest(place - {WINDOW - 1}, 0), least(place, {_MARGIN}))"
    windows = (
        join_lookup(words, words.groupBy(*key_cols).count(), key_cols)
        .selectExpr("*", f"explode({starts}) AS start")
        .selectExpr("*", "count(*) OVER (PARTITION BY passage, start) AS n_present")
        .filter("n_present >= needed")
    )
    n_keys = WINDOW - MIN_EQUAL + 1
    rarest = top_k_per_group(
        windows, ["passage", "start"], "count, place", n_keys, "rarity"
    )
    return rarest.select("passage", xxhash64(*key_cols).alias("key")).distinct()


def candidates(
    hits: DataFrame, passages: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join each hit to candidate passages with the same seed, using secondary keys for hot seeds."""
    hot_seeds = scratch.save(
        passages.groupBy("seed").count().filter(f"count > {_CROWD}")
    )
    unskewed = passages.join(hot_seeds, "seed", "left_anti").withColumn(
        "key", col("seed")
    )
    skewed = passages.join(
        _build_secondary_keys(passages.join(hot_seeds, "seed", "left_semi")), "passage"
    )
    keys = """if(count IS NULL, array(seed),
        transform(context, (word, place) -> xxhash64(seed, place, word)))"""
    keyed = hits.join(hot_seeds, "seed", "left").withColumn(
        "key", explode_outer(expr(keys))
    )
    return keyed.drop("seed", "count").join(
        scratch.save(unskewed.unionByName(skewed)), "key"
    )


def _verified_offsets() -> Column:
    """Return the offsets of matching words from the hit, for all windows with enough matches."""

    def verify_windows(matches: Column) -> Column:
        starts = sequence(lit(1), lit(_MARGIN + 1))
        windows = transform(
            starts, lambda start: array_compact(F.slice(matches, start, WINDOW))
        )
        return flatten(F.filter(windows, lambda window: size(window) >= col("needed")))

    matches = transform(
        "context",
        lambda word, index: when(word == col("item_context")[index], index - _MARGIN),
    )
    return let(matches, verify_windows)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, max_filter_bits: int = 1 << 29
) -> DataFrame:
    """Return one row per alignment of a `doc` with an `item_id`, from `first_word` to `last_word`.

    Word positions are zero-based. A passage shared by several items is compared once and reported
    for each item. An undersized Bloom filter lets more seeds into the join but does not change the
    result.
    """
    spark = docs.sparkSession
    passage_keys = ["seed", "item_context", "needed"]
    # Items too short for the spaced masks use a single contiguous seed.
    item_seeds = (
        extract_spaced_seeds(benchmark, col("item_id"), range(1, _SPAN))
        .filter(f"span IN ({_SPAN}, n_words)")
        .selectExpr(
            "*", "context AS item_context", f"least(n_words, {MIN_EQUAL}) AS needed"
        )
    )
    with ScratchSpace(spark) as scratch:
        item_seeds, stats = checkpoint_and_measure(
            item_seeds,
            "count(1) AS n",
            "coalesce(bit_or(shiftleft(1, int(span))), 0) AS spans",
            save=scratch.save,
        )
        distinct = item_seeds.select(*passage_keys).distinct()
        passages = scratch.save(
            distinct.withColumn("passage", monotonically_increasing_id())
        )
        n_bits = min(_FILTER_BITS_PER_SEED * stats["n"], max_filter_bits)
        bloom = spark.sparkContext.broadcast(
            build_bloom_filter(passages, "seed", n_bits)
        )
        short_spans = [span for span in range(1, _SPAN) if stats["spans"] >> span & 1]
        verified = (
            candidates(
                extract_spaced_seeds(docs, doc_key(), short_spans, bloom),
                passages,
                scratch,
            )
            .withColumn("offsets", explode(array(_verified_offsets())))
            .filter("size(offsets) > 0")
            .selectExpr(
                "owner AS doc",
                "passage",
                "position AS at",
                "position + array_min(offsets) AS first_word",
                "position + array_max(offsets) AS last_word",
            )
        )
        return write_and_reread(
            verified.join(item_seeds.join(passages, passage_keys), "passage")
            .groupBy(
                "doc", col("owner").alias("item_id"), expr("at - position AS alignment")
            )
            .agg(
                F.min("first_word").alias("first_word"),
                F.max("last_word").alias("last_word"),
            )
            .drop("alignment")
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 5, **settings
) -> DataFrame:
    """Add the `overlaps` and `contaminated` columns to each document.

    `overlaps` lists every match from `find_benchmark_overlaps` in text order, regardless of length.
    A document is `contaminated` if an overlap spans at least `min_words`, since very short items
    can match by chance. Empty texts are never flagged, and nothing is flagged if `benchmark`
    (`item_id`, `text`) is empty.
    """
    spans = sort_array(collect_list(struct("first_word", "last_word", "item_id")))
    overlaps = find_benchmark_overlaps(docs, benchmark, **settings)

    def build_flags(found: Column) -> Column:
        matches = coalesce(found, array())
        is_contaminated = exists(
            matches, lambda span: span.last_word - span.first_word + 1 >= min_words
        )
        return struct(is_contaminated.alias("contaminated"), matches.alias("overlaps"))

    return join_doc_results(
        docs, overlaps.groupBy("doc").agg(spans.alias("found")), build_flags
    )
