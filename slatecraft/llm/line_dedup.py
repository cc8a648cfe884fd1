"""Line deduplication by an exact set-similarity join (Xiao et al., 2008), in DataFrame functions.

Each line is treated as a set of lower-cased words. With the words sorted rarest first, two similar
lines must share a prefix word. Lines are joined on prefix words; length, positional and bitmap
filters (Sandes, Teodoro and Melo, 2020) prune nearly all pairs inside the join; and the rest are
verified by exact Jaccard similarity. The filters compare word hashes; verification compares text.

One earlier match is enough to remove a line, so duplicate clusters need no all-pairs comparison:

1. Deduplicate lines by hash before tokenizing, keeping the first occurrence.
2. Find the few lines that have a candidate with a semi-join, which stops at the first one.
3. Where many of those share a prefix word, compare each with pivot lines: first the earliest line,
   then a few random ones for as long as that removes duplicates.
4. Compare only the remaining lines with all their earlier candidates.
"""

import itertools
import operator
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    lower,
    ltrim,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from slatecraft.llm.corpus import doc_key, join_doc_results
from slatecraft.llm.text import (
    has_word,
    indexes,
    let,
    split_lines,
    text_or_empty,
    remove_lines,
)
from slatecraft.operators.groups import first_per_group, filter_by_keys
from slatecraft.session import ScratchSpace, checkpoint_and_measure, write_and_reread

# Words are bucketed by the leading bits of their hashes, so the frequency table has a fixed size.
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# A prefix key with about this many lines is hot: its lines skip the semi-join and become candidates.
_CROWD = 1 << 14
_CROWD_PROBE = 1 << 8
# Keys with up to this many candidates are compared pairwise, skipping the pivot rounds.
_FEW = 16
# Number of random pivots, one per salt, in each later round for a key that stays hot.
_NUM_SALTS = 16
_OTHER_WHITESPACE = "\t\x0b\x0c\r"
_FILTER_COLUMNS = ("size", "both", "high")
# Each word flips one of 128 bits: `high` is the upper half, `both` the XOR of the two halves. `both`
# is enough to distinguish short lines, so `high` is only set for lines with more words than this.
_SHORT_LINE_THRESHOLD = 64
# Hashes, ids and distinct lines have high cardinality, so dictionary encoding would be wasted work.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class _JaccardFilters:
    """Filters on lines `a` and `b` for a Jaccard threshold of `over / under`, using integer math."""

    over: int
    under: int

    def suffices(self, n_common: str, n_words: str = "a.size + b.size") -> str:
        return f"({n_common}) * {self.over + self.under}L >= ({n_words}) * {self.over}L"

    def prefix_length(self, size: str) -> str:
        return f"int({size} * {self.under - self.over}L DIV {self.under} + 1)"

    def candidates(self, order: str) -> Column:
        """Build the join condition for two prefix entries, with the cheapest filter first."""
        folded_filter = f"""bit_count(a.both ^ b.both) * {self.over}L
            <= a.size * {self.under - self.over}L"""
        length_filter = f"least(a.size, b.size) * {self.under}L >= greatest(a.size, b.size) * {self.over}L"
        hamming_distance = (
            "bit_count(a.high ^ b.high) + bit_count(a.high ^ b.high ^ a.both ^ b.both)"
        )
        unfolded_filter = self.suffices(
            f"shiftright(a.size + b.size - ({hamming_distance}), 1)"
        )
        bitmap_filter = (
            f"(least(a.size, b.size) <= {_SHORT_LINE_THRESHOLD} OR {unfolded_filter})"
        )
        positional_filter = self.suffices("least(a.size - a.place, b.size - b.place)")
        return expr(
            " AND ".join(
                [
                    "a.key = b.key",
                    folded_filter,
                    bitmap_filter,
                    length_filter,
                    positional_filter,
                    order,
                ]
            )
        )

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Explode prefixes into rows whose join `key` hashes the word and the line's size class.

        A line is also emitted for each larger size class where the positional filter allows a match.
        """
        max_match_size = (
            f"(size - place) * {self.over + self.under}L DIV {self.over} - size"
        )
        max_size_class = (
            f"if({max_match_size} <= size, own, {_size_class(max_match_size)})"
        )
        # Joins compare rows faster when the columns are non-nullable.
        non_null_cols = (
            coalesce(name, lit(0)).alias(name) for name in ("id", *_FILTER_COLUMNS)
        )
        return (
            signatures.select(
                "prefix", expr(_size_class("size")).alias("own"), *non_null_cols
            )
            .selectExpr("*", "posexplode(prefix) AS (place, word)")
            .selectExpr(
                "*", f"explode(sequence(own, {max_size_class}, 1)) AS size_class"
            )
            .selectExpr(
                "hash(word, size_class) AS key", "id", *_FILTER_COLUMNS, "place"
            )
        )


def _size_class(size: str) -> str:
    """Return SQL for a logarithmic size class, with two classes per doubling."""
    return f"int(ln({size} + 0.5D) * (2 / ln(2)))"


def _normalize_text(text: Column) -> Column:
    """Lower-case the text and normalize whitespace, as splitting on a space is faster than a regex."""
    has_other_whitespace = reduce(operator.or_, map(text.contains, _OTHER_WHITESPACE))
    normalized = when(
        has_other_whitespace, regexp_replace(text, f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(text)
    return lower(normalized)


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank `line` with an `id` and its first `doc` and `line_no`."""
    lines = docs.select(doc_key().alias("doc"), "text").select(
        "doc", posexplode(split_lines(text_or_empty())).alias("line_no", "line")
    )
    hashed = lines.withColumn("digest", xxhash64("line"))
    derived_cols = {
        "id": monotonically_increasing_id(),
        "line": _normalize_text(col("line")),
    }
    deduplicated = (
        first_per_group(hashed, ["digest"], "doc, line_no")
        .drop("digest")
        .withColumns(derived_cols)
    )
    return deduplicated.filter(ltrim("line") != "")


def _bucket(digest: Column) -> Column:
    return shiftrightunsigned(digest, 64 - _BUCKET_BITS)


def _long_array_literal(values: Iterable[int]) -> Column:
    """Build an array of 64-bit patterns, passed as one string to reach Spark in a single call."""
    signed = ((value + 2**63) % 2**64 - 2**63 for value in values)
    return split(lit(" ".join(map(str, signed))), " ").cast("array<long>")


def _build_rarity_sort_key(distinct_lines: DataFrame) -> Callable[[Column], Column]:
    """Return a one-to-one function from a word's hash to a sort key that puts rare words first.

    The key replaces the bucket bits with the bucket's frequency rank. A rare word that shares a
    bucket with a frequent one sorts late, which adds candidates but loses no matches: the filters
    are valid for any ordering that is consistent across lines.
    """
    words = distinct_lines.selectExpr("explode_outer(split(line, ' ')) AS word")
    counts = Counter(dict(words.groupBy(_bucket(xxhash64("word"))).count().collect()))
    sorted_buckets = sorted(range(_BUCKETS), key=counts.__getitem__)
    ranks = {bucket: rank for rank, bucket in enumerate(sorted_buckets, -_BUCKETS // 2)}
    xor_masks = _long_array_literal(
        (ranks[b] ^ b) << (64 - _BUCKET_BITS) for b in range(_BUCKETS)
    )
    # Spark sorts an array much faster when its elements are non-nullable.
    return lambda digest: coalesce(
        xor_masks[_bucket(digest)].bitwiseXOR(digest), lit(0)
    )


def _bitmap(words_col: str, masks: Sequence[int]) -> Column:
    """Build a bitmap by XOR-ing the `masks` indexed by each word's low bits."""
    mask_table = _long_array_literal(masks)
    zero = lit(0).cast("long")
    return aggregate(
        words_col,
        zero,
        lambda acc, word: acc.bitwiseXOR(mask_table[word.bitwiseAND(len(masks) - 1)]),
    )


def _compute_line_signatures(
    distinct_lines: DataFrame, filters: _JaccardFilters
) -> DataFrame:
    """Return each line's `id` with the size, prefix and bitmaps used by the filters."""
    sort_key = _build_rarity_sort_key(distinct_lines)
    word_keys = transform(
        transform(split("line", " "), lambda word: xxhash64(word)), sort_key
    )
    # Deduplicate after the transforms, since Spark interprets anything inside a higher-order function.
    sorted_keys = sort_array(
        array_remove(array_distinct(word_keys), sort_key(xxhash64(lit(""))))
    )
    masks = [1 << bit for bit in range(64)]
    size = F.size("ranked")
    return distinct_lines.withColumn("ranked", sorted_keys).select(
        "id",
        size.alias("size"),
        expr(f"slice(ranked, 1, {filters.prefix_length('size(ranked)')}) AS prefix"),
        _bitmap("ranked", masks).alias("both"),
        when(size > _SHORT_LINE_THRESHOLD, _bitmap("ranked", [0] * 64 + masks)).alias(
            "high"
        ),
    )


def _find_candidate_entries(
    signatures: DataFrame, filters: _JaccardFilters, scratch: ScratchSpace
) -> DataFrame:
    """Return a superset of the prefix entries that have a candidate match.

    Spark cannot split a skewed key in a semi-join, so hot keys bypass it. Hot keys are estimated
    from a sample, which affects performance but not correctness.
    """
    sampled_entries = filters.entries(
        signatures.filter(F.hash("id") % _CROWD_PROBE == 0)
    )
    counts = sampled_entries.groupBy("key").count()
    hot_keys = scratch.save(
        counts.filter(col("count") >= _CROWD // _CROWD_PROBE).select("key")
    )
    entries = filters.entries(signatures)
    unskewed = entries.join(hot_keys, "key", "left_anti")
    candidates = unskewed.alias("a").join(
        unskewed.alias("b"), filters.candidates("a.id != b.id"), "left_semi"
    )
    return candidates.unionByName(entries.join(hot_keys, "key", "left_semi"))


def _get_candidate_lines(
    distinct_lines: DataFrame, entries: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the lines referenced by `entries`, with a `turn` id that increases in corpus order."""
    candidate_ids = scratch.save(entries.select("id").distinct())
    ordered = filter_by_keys(distinct_lines, candidate_ids, "id").orderBy(
        "doc", "line_no"
    )
    return ordered.withColumn("turn", monotonically_increasing_id())


def _matched(pairs: DataFrame, texts: DataFrame, filters: _JaccardFilters) -> DataFrame:
    """Verify candidate pairs and return the `id` of each line `a` that is similar to a line `b`."""
    text_pairs = (
        pairs.selectExpr("a.id", "b.id AS earlier", "a.size + b.size AS n_words")
        .distinct()
        .join(texts.toDF("earlier", "b"), "earlier")
        .join(texts.toDF("id", "a"), "id")
    )
    common_words = "array_remove(array_intersect(split(a, ' '), split(b, ' ')), '')"
    return (
        text_pairs.filter(filters.suffices(f"size({common_words})", "n_words"))
        .select("id")
        .distinct()
    )


def _find_duplicate_lines(
    candidates: DataFrame,
    entries: DataFrame,
    filters: _JaccardFilters,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the `turn` of each candidate line that is similar to an earlier one."""
    texts = candidates.selectExpr("turn AS id", "line")
    sequenced_entries = entries.join(
        candidates.select("id", "turn").hint("shuffle_hash"), "id"
    ).drop("id")
    entries = scratch.save(sequenced_entries.withColumnRenamed("turn", "id"))
    is_candidate = filters.candidates("b.id < a.id")

    def select_pivots(lines: DataFrame, order: Column, n_salts: int) -> DataFrame:
        pivot_cols = (
            min_by(name, order).alias(name)
            for name in ("id", *_FILTER_COLUMNS, "place")
        )
        salted_groups = lines.groupBy("key", pmod(order, lit(n_salts)).alias("lot"))
        return salted_groups.agg(count("*").alias("n"), *pivot_cols).filter(
            f"n > {_FEW}"
        )

    def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
        df, metrics = checkpoint_and_measure(df, "count(1) AS n", save=scratch.save)
        return df, metrics["n"]

    # Most keys have too few lines to get a pivot, so exclude them from the pivot rounds.
    hot_keys = entries.groupBy("key").count().filter(f"count > {_FEW}")
    matches, hot_entries = [], scratch.save(entries.join(hot_keys, "key", "left_semi"))
    # A random pivot removes its later duplicates, so a round leaves about 1 / `_NUM_SALTS` of a cluster.
    remaining = entries
    for round_no in itertools.count():
        pivot_args = (
            (xxhash64("id", lit(round_no)), _NUM_SALTS) if round_no else (col("id"), 1)
        )
        pivots, n_pivots = checkpoint_and_count(select_pivots(hot_entries, *pivot_args))
        if not n_pivots:
            break
        pivot_pairs = hot_entries.alias("a").join(pivots.alias("b"), is_candidate)
        duplicates, n_duplicates = checkpoint_and_count(
            _matched(pivot_pairs, texts, filters)
        )
        matches.append(duplicates)
        hot_entries, remaining = (
            df.join(duplicates, "id", "left_anti") for df in (hot_entries, remaining)
        )
        if round_no and n_duplicates <= n_pivots:
            break
    remaining_matches = _matched(
        remaining.alias("a").join(entries.alias("b"), is_candidate), texts, filters
    )
    return reduce(DataFrame.union, matches, remaining_matches).toDF("turn")


def _get_retained_lines(distinct_lines: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect the line numbers of each `doc`'s distinct, non-duplicate lines into `found`."""
    combined = distinct_lines.select("doc", "line_no").unionByName(
        duplicates.selectExpr("doc", "line_no AS matched"), allowMissingColumns=True
    )
    retained = array_except(collect_list("line_no"), collect_list("matched"))
    # A document's lines are spread across partitions, so map-side aggregation would save nothing.
    repartitioned = combined.withColumn("digest", xxhash64("doc")).repartition("digest")
    # Pre-sorting on one numeric key is faster than the aggregate's comparison sort and makes it trivial.
    ordered = repartitioned.sortWithinPartitions("digest")
    return ordered.groupBy("digest", "doc").agg(retained.alias("found")).drop("digest")


def deduplicate_lines(docs: DataFrame, min_jaccard: float = 0.8) -> DataFrame:
    """Remove every line that is a near-duplicate of an earlier line in the corpus.

    Adds `clean_text`, `removed_lines` (line numbers) and `n_lines` (the original count of non-blank
    lines). The earlier line may be in the same document and may itself be removed. Blank lines are
    kept. An empty text has no lines. Duplicate input rows are not deduplicated against each other.
    """
    threshold = Fraction(min_jaccard).limit_denominator(1_000_000)
    if not 0 < threshold <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1.")
    filters = _JaccardFilters(*threshold.as_integer_ratio())
    with ScratchSpace(docs.sparkSession, _SCRATCH_WRITE_OPTIONS) as scratch:
        distinct_lines = scratch.save(_get_distinct_lines(docs))
        signatures = scratch.save(_compute_line_signatures(distinct_lines, filters))
        entries = scratch.save(_find_candidate_entries(signatures, filters, scratch))
        candidates = scratch.save(
            _get_candidate_lines(distinct_lines, entries, scratch)
        )
        duplicates = candidates.join(
            _find_duplicate_lines(candidates, entries, filters, scratch), "turn"
        )
        retained_by_doc = write_and_reread(
            _get_retained_lines(distinct_lines, duplicates)
        )

    def clean_document(lines: Column, retained: Column) -> Column:
        def build_fields(removed: Column) -> Column:
            clean_text = when(
                F.size(removed) > 0, remove_lines(lines, removed)
            ).otherwise(text_or_empty())
            return struct(
                clean_text.alias("clean_text"),
                removed.alias("removed_lines"),
                (F.size(retained) + F.size(removed)).alias("n_lines"),
            )

        duplicate_or_blank = array_except(indexes(F.size(lines)), retained)
        return let(
            F.filter(duplicate_or_blank, lambda line_no: has_word(lines[line_no])),
            build_fields,
        )

    def build_result(retained: Column) -> Column:
        return let(
            split_lines(text_or_empty()),
            lambda lines: clean_document(lines, coalesce(retained, array())),
        )

    # With one small row per document, a shuffle hash join is safe and avoids sorting the texts.
    return join_doc_results(docs, retained_by_doc.hint("shuffle_hash"), build_result)
