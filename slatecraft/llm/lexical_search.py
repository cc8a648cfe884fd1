"""Ranked lexical search as maximum inner product search (Teflioudi et al., 2015).

Documents are vectors of BM25 impacts and queries are vectors of term weights. Each task sorts its
documents by descending norm and splits them into buckets. By Cauchy-Schwarz, a query can skip a
bucket and all later ones if the product of the norms is below its current `k`-th best score.
Within a bucket, each term's maximum impact bounds its contribution. Postings are read only for
high-contribution terms, and upper bounds are used for the rest. Documents that can still reach the
`k`-th score are then scored exactly, using integer arithmetic.

Queries are broadcast in blocks of bounded size. Document texts and vectors are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
)

from slatecraft.llm.batches import (
    TokenizedBatch,
    to_list_array,
    flatten_lists,
    chunk_by_size,
    concat_ranges,
    lengths_to_offsets,
)
from slatecraft.llm.text import text_or_empty
from slatecraft.operators.groups import top_k_per_group
from slatecraft.session import ScratchSpace, checkpoint_and_measure, write_and_reread
from slatecraft.sources.stored import create_empty_table

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PIECE_BYTES = 1 << 22
_BUCKET_ENTRIES = 1 << 18
# Terms whose postings are skipped may together contribute up to this fraction of the score threshold.
_BOUNDED_SHARE = 0.25
# Bounds are computed as doubles, so pad them by far more than any floating-point error.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-6
_HITS_SCHEMA = "item_no long, doc_id long, score long"


@dataclass(frozen=True)
class Query:
    """A query's term IDs in ascending order, with their non-negative integer weights."""

    item_no: int
    terms: np.ndarray
    weights: np.ndarray


class Bucket:
    """Forward and inverted indexes over impact vectors with similar norms."""

    def __init__(self, rows: pa.RecordBatch):
        (self._terms, self._sizes), self._impacts = (
            flatten_lists(rows["terms"]),
            flatten_lists(rows["impacts"])[0],
        )
        self._starts = lengths_to_offsets(self._sizes)
        self._norms = rows["norm"].to_numpy()
        order = np.argsort(self._terms)
        self._listed, self._counts = np.unique(self._terms, return_counts=True)
        self._firsts = lengths_to_offsets(self._counts)
        self._holders = np.repeat(np.arange(len(rows)), self._sizes)[order]
        self._values = self._impacts[order].astype(float)
        self._tops = np.maximum.reduceat(self._values, self._firsts)

    def survivors(self, query: Query, threshold: int) -> np.ndarray:
        """Return the indices of documents whose score upper bound is at least `threshold`."""
        term_indices = np.searchsorted(self._listed, query.terms)
        is_present = self._listed.take(term_indices, mode="clip") == query.terms
        term_indices = term_indices[is_present]
        weights = query.weights[is_present].astype(float)
        max_scores = weights * self._tops[term_indices]
        order = np.argsort(max_scores)
        is_skipped = max_scores[order].cumsum() < _BOUNDED_SHARE * threshold
        skipped = order[is_skipped]
        scanned = order[~is_skipped]
        counts = self._counts[term_indices[scanned]]
        postings = concat_ranges(self._firsts[term_indices[scanned]], counts)
        doc_indices = self._holders[postings]
        impacts = self._values[postings]
        n_docs = len(self._norms)
        partial_scores = np.bincount(
            doc_indices, impacts * np.repeat(weights[scanned], counts), n_docs
        )
        residual_norms = np.sqrt(
            _BOUND_TOLERANCE_FACTOR * self._norms**2
            - np.bincount(doc_indices, impacts**2, n_docs)
        )
        residual_bounds = np.minimum(
            max_scores[skipped].sum(), np.linalg.norm(weights[skipped]) * residual_norms
        )
        return np.flatnonzero(
            _BOUND_TOLERANCE_FACTOR * (partial_scores + residual_bounds) >= threshold
        )

    def scores(self, query: Query, doc_indices: np.ndarray) -> np.ndarray:
        """Compute the exact inner products of the query with the given documents."""
        entries = concat_ranges(self._starts[doc_indices], self._sizes[doc_indices])
        positions = np.searchsorted(query.terms, self._terms[entries]).clip(
            max=len(query.terms) - 1
        )
        weights = query.weights[positions] * (
            query.terms[positions] == self._terms[entries]
        )
        return np.add.reduceat(
            weights * self._impacts[entries],
            lengths_to_offsets(self._sizes[doc_indices]),
        )


def find_top_k_hits(
    batches: Iterator[pa.RecordBatch], queries: list[Query], k: int, bucket_entries: int
) -> Iterator[pa.RecordBatch]:
    """Find the top `k` hits per query. Impact vectors must be sorted by descending `norm`."""
    query_norms = np.array(
        [np.linalg.norm(query.weights.astype(float)) for query in queries]
    )
    thresholds = np.ones(len(queries), np.int64)
    # One column per hit; the rows are the document ID, its non-null flag and the negated score.
    top_hits = [np.zeros((3, 0), np.int64)] * len(queries)
    for batch in batches:
        for rows in chunk_by_size(
            batch, pc.list_value_length(batch["terms"]), bucket_entries
        ):
            active_queries = np.flatnonzero(
                _BOUND_TOLERANCE_FACTOR * query_norms * rows["norm"][0].as_py()
                >= thresholds
            )
            if not len(active_queries):
                break
            bucket, ids = Bucket(rows), rows["doc_id"]
            id_keys = np.array([ids.fill_null(0), ids.is_valid().cast("int64")])
            for query_index in active_queries:
                candidates = bucket.survivors(
                    queries[query_index], thresholds[query_index]
                )
                if len(candidates):
                    new_hits = np.vstack(
                        [
                            id_keys[:, candidates],
                            -bucket.scores(queries[query_index], candidates),
                        ]
                    )
                    hits = np.hstack(
                        [
                            top_hits[query_index],
                            new_hits[:, -new_hits[2] >= thresholds[query_index]],
                        ]
                    )
                    top_hits[query_index] = hits[:, np.lexsort(hits)[:k]]
                    if hits.shape[1] >= k:
                        thresholds[query_index] = -top_hits[query_index][2, -1]
    doc_ids, has_id, negated_scores = np.hstack(top_hits)
    item_nos = np.repeat(
        [query.item_no for query in queries],
        [query_hits.shape[1] for query_hits in top_hits],
    )
    yield pa.record_batch(
        {
            "item_no": item_nos,
            "doc_id": pa.array(doc_ids, mask=has_id == 0),
            "score": -negated_scores,
        }
    )


def _count_terms(
    tokens: TokenizedBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each text's distinct in-vocabulary term IDs, their counts and the number of such terms."""
    term_ids = pc.index_in(tokens.values, vocabulary).fill_null(-1).to_numpy()
    text_indices = np.repeat(np.arange(len(tokens.per_text)), tokens.per_text)
    pairs, counts = np.unique(
        (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    sizes = np.bincount(pairs >> 32, minlength=len(tokens.per_text))
    return pairs.astype(np.int32), counts.astype(np.int32), sizes


def _compute_term_frequencies(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Compute token count `n`, in-vocabulary `terms` and their `tfs` for each document with tokens."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_by_size(
                batch, pc.binary_length(batch["text"]), _PIECE_BYTES
            ):
                tokens = TokenizedBatch(rows["text"], _SEPARATORS)
                *columns, sizes = _count_terms(tokens, broadcast_vocabulary.value)
                terms, tfs = (to_list_array(column, sizes) for column in columns)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "n": tokens.per_text,
                        "terms": terms,
                        "tfs": tfs,
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = "doc_id long, n long, terms array<int>, tfs array<int>"
    return texts.mapInArrow(count_partition_terms, schema).filter("n > 0")


def _search_block(
    docs: DataFrame, items: pa.Table, k: int, k1_tenths: int, b_percent: int
) -> DataFrame:
    """Return each partition's top `k` hits for every item in a block."""
    spark = docs.sparkSession
    tokens = TokenizedBatch(items["text"].combine_chunks(), _SEPARATORS)
    vocabulary = tokens.values.unique()
    terms, query_tfs, sizes = _count_terms(tokens, vocabulary)
    with ScratchSpace(spark) as scratch:
        term_freqs, corpus_stats = checkpoint_and_measure(
            _compute_term_frequencies(docs, vocabulary),
            "count(1) n_docs",
            "sum(n) n_terms",
            save=scratch.save,
        )
        n_docs = corpus_stats["n_docs"]
        n_terms = corpus_stats["n_terms"] or 1
        doc_freqs = (
            term_freqs.select(explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        idf = np.zeros(len(vocabulary), np.int64)
        idf[doc_freqs["term"].to_numpy()] = [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
            for doc_freq in doc_freqs["count"].to_pylist()
        ]
        vectors = (
            np.split(values, sizes.cumsum())
            for values in (terms, idf[terms] * query_tfs)
        )
        broadcast_queries = spark.sparkContext.broadcast(
            list(zip(items["item_no"].to_pylist(), *vectors))
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return find_top_k_hits(
                batches,
                [Query(*query) for query in broadcast_queries.value],
                k,
                _BUCKET_ENTRIES,
            )

        relative_length = (
            f"{b_percent:d} * cast(n AS decimal(12, 0)) * {n_docs} DIV {n_terms}"
        )
        half_saturation = f"{k1_tenths:d} * ({100 - b_percent} + {relative_length})"
        sorted_vectors = (
            term_freqs.filter("size(terms) > 0")
            # The explode stops Spark from inlining this into the lambda and recomputing it per term.
            .selectExpr("*", f"explode(array({half_saturation})) AS half")
            .selectExpr(
                "doc_id",
                "terms",
                "transform(tfs, tf -> 1000000000L * tf DIV (1000L * tf + half)) AS impacts",
                "sqrt(aggregate(impacts, 0D, (sum, impact) -> sum + impact * impact)) AS norm",
            )
            .sortWithinPartitions(desc("norm"))
        )
        return write_and_reread(
            sorted_vectors.mapInArrow(search_partition, _HITS_SCHEMA)
        )


def _assign_item_blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Deduplicate and number items, then assign blocks exceeding `block_bytes` by at most one item."""
    distinct_items = items.select("item_id", text_or_empty().alias("text")).distinct()
    item_bytes = "octet_length(text) + 64"
    n_groups = 1 + (distinct_items.agg(expr(f"sum({item_bytes})")).first()[0] or 0) // (
        16 * block_bytes
    )
    group_key = f"pmod(xxhash64(item_id, text), {n_groups})"
    cumulative_bytes = (
        f"sum({item_bytes}) OVER (PARTITION BY own_group ORDER BY item_id, text)"
    )
    return write_and_reread(
        distinct_items.selectExpr("*", f"{group_key} AS own_group")
        .selectExpr(
            "*",
            f"own_group + {n_groups} * ({cumulative_bytes} DIV {block_bytes:d}) AS block",
        )
        .withColumn("item_no", monotonically_increasing_id())
    )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Return the `rank`, `doc_id` and `score` of the top `k` documents per item (`item_id`, `text`).

    Terms are runs of ASCII alphanumeric and non-ASCII characters, with ASCII letters lowercased.
    The score is integer BM25: the sum over the item's terms, including repeats, of
    `floor(1000 * ln((2 * N + 2) / (2 * df + 1)))` times `10**9 * tf // (1000 * tf + k1_tenths *
    m)`, where `m` is `100 - b_percent + b_percent * doc_length / mean_doc_length`.

    Only positive scores are returned, so empty tables and null or empty texts on either side
    produce no rows. Ties are broken by `doc_id`, nulls first. Texts are not truncated. Every row of
    `docs` is a document, including duplicates. Items are deduplicated, and different texts with the
    same `item_id` are ranked separately. Other columns are not read.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    items = _assign_item_blocks(items, block_bytes)
    block_hits = [
        _search_block(
            docs, items.filter(col("block") == block).toArrow(), k, k1_tenths, b_percent
        )
        for block in items.agg(collect_set("block")).first()[0]
    ]
    all_hits = reduce(
        DataFrame.union, block_hits, create_empty_table(docs.sparkSession, _HITS_SCHEMA)
    )
    ranked = top_k_per_group(all_hits, ["item_no"], "score DESC, doc_id", k, "rank")
    return ranked.join(items, "item_no").select("item_id", "rank", "doc_id", "score")
