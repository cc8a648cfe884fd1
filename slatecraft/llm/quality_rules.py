"""Rule-based quality filtering: remove per-host boilerplate lines and flag low-content documents.

Uses only built-in DataFrame functions. Lines are shuffled as hashes, and documents are counted in
two partial aggregations, so a hot host or line does not skew a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    expr,
    flatten,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from slatecraft.llm.corpus import doc_key, with_struct_fields, join_doc_results
from slatecraft.llm.text import (
    has_word,
    indexes,
    let,
    split_lines,
    text_or_empty,
    remove_lines,
    split_words,
)
from slatecraft.operators.groups import join_lookup
from slatecraft.session import ScratchSpace, write_and_reread


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering."""

    # A line is removed if it appears in more than `max_docs` of its host's documents, or in at
    # least `min_docs` that make up more than `max_host_percent` of the host's non-blank documents.
    max_docs: int = 20
    min_docs: int = 3
    max_host_percent: int = 5
    # A document is `depleted` if lines were removed and the rest is below either minimum.
    min_words_left: int = 20
    min_percent_left: int = 50
    # Base rules, evaluated before boilerplate removal.
    min_words: int = 50
    max_repeat_percent: int = 50


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Duplicates are found in two sorting passes. The first cheaply sorts all trigrams as a 32-bit
    hash packed with the start index. The second sorts by text only the few that share a hash.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32) + start

    def build_text_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def keep_adjacent_matches(ordered: Column) -> Column:
            positions = indexes(size(ordered) - 1)
            pair_starts = F.filter(
                positions, lambda i: key(ordered[i]) == key(ordered[i + 1])
            )
            pair_indices = flatten(transform(pair_starts, lambda i: array(i, i + 1)))
            return transform(array_distinct(pair_indices), lambda i: ordered[i])

        return let(sort_array(entries), keep_adjacent_matches)

    hash_entries = transform(indexes(size(words) - 2), pack_hash_and_start)
    candidates = find_duplicates(hash_entries, lambda entry: shiftright(entry, 32))
    text_entries = transform(
        candidates, lambda entry: build_text_entry(entry.bitwiseAND(2**32 - 1))
    )
    starts = find_duplicates(text_entries, lambda entry: entry.text).start
    positions = transform(starts, lambda start: array(start, start + 1, start + 2))
    return size(array_distinct(flatten(positions)))


def text_statistics(text: Column) -> Column:
    """Return a struct of the counts used by the base rules and quality reports."""
    non_blank_lines = F.filter(split_lines(text), has_word)

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), compute_statistics)


def hash_lines(docs: DataFrame, host: str) -> DataFrame:
    """Hash each non-blank line after normalizing case, whitespace and numbers."""
    # Compute the key first: in the same select as posexplode, it would rehash the text per line.
    keyed_docs = docs.select(
        doc_key(host).alias("doc"), col(host).alias("host"), "text"
    )
    lines = keyed_docs.select(
        "*", posexplode(split_lines(text_or_empty())).alias("line_no", "line")
    )
    normalized_words = split_words(regexp_replace(lower("line"), "[0-9]+", "0"))
    return (
        lines.filter(has_word(col("line")))
        .withColumn("words", normalized_words)
        .selectExpr(
            "doc",
            "host",
            "line_no",
            "xxhash64(words) AS digest",
            "size(words) AS n_words",
        )
    )


def find_boilerplate_lines(
    hashed_lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the `host`, `digest` and document count of each line that exceeds the thresholds."""
    host_counts = hashed_lines.groupBy("host").agg(
        count_distinct("doc").alias("host_docs")
    )
    line_counts = hashed_lines.groupBy("host", "digest").agg(
        count_distinct("doc").alias("n_docs")
    )
    n_docs = col("n_docs")
    candidates = line_counts.filter(n_docs >= min(limits.min_docs, limits.max_docs + 1))
    is_common = 100 * n_docs > limits.max_host_percent * col("host_docs")
    return join_lookup(candidates, host_counts, ["host"]).filter(
        (n_docs > limits.max_docs) | is_common
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the `text_statistics` fields, the text with boilerplate removed, and quality flags.

    `clean_text` excludes `removed_lines`, whose line and word counts are `n_removed_lines` and
    `n_removed_words`. `kept` is true when neither `base_failed` nor `depleted` is. Null is treated
    as its own host, duplicate rows count as one document, and blank lines are preserved. An empty
    text has counts of 0 and fails the base rules.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        hashed_lines = scratch.save(hash_lines(docs, host))
        removed = join_lookup(
            hashed_lines,
            find_boilerplate_lines(hashed_lines, limits),
            ["host", "digest"],
            "left_semi",
        )
        removals_by_doc = write_and_reread(
            removed.groupBy("doc").agg(
                collect_set(struct("line_no", "n_words")).alias("found")
            )
        )

    def summarize_removals(removals: Column) -> Column:
        removals = coalesce(removals, array())
        n_words = aggregate(
            removals.n_words, lit(0).cast("long"), lambda acc, n: acc + n
        )
        return struct(
            sort_array(removals.line_no).alias("removed_lines"),
            size(removals).cast("long").alias("n_removed_lines"),
            n_words.alias("n_removed_words"),
        )

    clean_text = let(
        split_lines(text_or_empty()),
        lambda lines: remove_lines(lines, col("removed_lines")),
    )
    docs_with_stats = with_struct_fields(docs, text_statistics(text_or_empty()))
    n_words = col("n_words")
    n_remaining = col("n_words") - col("n_removed_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    is_too_short = (n_remaining < limits.min_words_left) | (
        100 * n_remaining < limits.min_percent_left * n_words
    )
    return (
        join_doc_results(
            docs_with_stats, removals_by_doc, summarize_removals, doc_key(host)
        )
        .withColumn("clean_text", clean_text)
        .withColumn("base_failed", (n_words < limits.min_words) | is_repetitive)
        .withColumn("depleted", (n_remaining < n_words) & is_too_short)
        .withColumn("kept", expr("NOT (base_failed OR depleted)"))
    )
