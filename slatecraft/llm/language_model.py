"""Document scoring with an n-gram model using deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the maximum-likelihood estimates of every order with a uniform
distribution over the vocabulary plus one unknown token. The mixture weights depend on a bucket,
defined by the longest observed context and the log2 of its count. Each bucket's weights are fitted
by expectation-maximisation on leave-one-out counts, obtained by subtracting each training document
in turn from the corpus counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatecraft.llm.batches import to_list_array, sum_segments
from slatecraft.llm.ngram_counts import (
    DocumentBlock,
    CountedCorpus,
    Counts,
    TrainingSize,
)
from slatecraft.session import ScratchSpace, write_and_reread

MAX_ORDER = 4
_POWERS = 64
# When fitting weights, estimates are quantized to half a bit. Each bucket's held-out counts then form
# a histogram of at most 128 bins per order, regardless of corpus size. The last bin represents 0.
_STEPS_PER_BIT = 2
_LEVELS = 128


def _estimate_ngram_probs(
    block: DocumentBlock, counts: list[np.ndarray], n_docs: int, n_tokens: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each token's bucket and per-order probabilities from counts of n-grams ending at it.

    Every word is followed by a token, so a context's count equals its count as an n-gram.
    """
    buckets = np.where(n_tokens > 0, _POWERS, 0)
    estimates = [counts[0] / np.maximum(n_tokens, 1)]
    for n in range(2, len(counts) + 1):
        context_counts = block.previous(counts[n - 2], n_docs)
        estimates.append(counts[n - 1] / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0, n * _POWERS + np.frexp(context_counts)[1], buckets
        )
    return buckets, estimates


def _count_within_document(
    doc_indices: np.ndarray, ngram_ids: np.ndarray
) -> np.ndarray:
    """Count how often each token's n-gram occurs within the same document."""
    sorted_keys = np.sort(ngram_ids.astype(np.int64) << 32 | np.arange(len(ngram_ids)))
    positions = sorted_keys & (2**32 - 1)
    _, group_sizes = np.unique(
        sorted_keys - positions + doc_indices[positions], return_counts=True
    )
    in_doc_counts = np.empty(len(ngram_ids), np.int64)
    in_doc_counts[positions] = np.repeat(group_sizes, group_sizes)
    return in_doc_counts


def _build_held_out_histogram(
    size: TrainingSize, block: DocumentBlock, counts: Counts
) -> pa.Table:
    """Build a histogram of training tokens by bucket and estimates, holding out each one's document."""
    doc_indices = block.per_token(np.arange(len(block.lengths)))
    held_out_counts = [
        np.maximum(
            totals[ngram_ids] - _count_within_document(doc_indices, ngram_ids), 0
        )
        for totals, ngram_ids in counts
    ]
    n_tokens = block.per_token(size.n_tokens - block.lengths)
    cells, estimates = _estimate_ngram_probs(
        block, held_out_counts, size.n_docs - 1, n_tokens
    )
    for estimate in estimates:
        levels = np.rint(-_STEPS_PER_BIT * np.log2(np.maximum(estimate, 1e-300)))
        cells = cells * _LEVELS + np.minimum(levels, _LEVELS - 1).astype(np.int64)
    cells, cell_counts = np.unique(
        cells[block.per_token(block.is_training)], return_counts=True
    )
    buckets, cells = np.divmod(cells, _LEVELS ** len(counts))
    return pa.table({"bucket": buckets, "cell": cells, "n": cell_counts})


def fit_mixture_weights(
    estimates: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> np.ndarray:
    """Fit mixture weights for the columns of `estimates` by EM, weighting rows by `counts`.

    Each column gets a pseudocount of one so that no weight becomes 0.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(max_iter):
        expected_counts = 1 + weights * ((counts / (estimates @ weights)) @ estimates)
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < 1e-6:
            break
    return weights


def _fit_bucket_weights(corpus: CountedCorpus, scratch: ScratchSpace) -> np.ndarray:
    """Fit one row of weights per bucket, uniform component first. Empty buckets get equal weights."""
    order = corpus.order
    uniform_prob = 1 / (corpus.size.n_distinct + 1)

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells, bucket = cells.sort_by("cell"), cells["bucket"][0].as_py()
        levels = np.array(
            np.unravel_index(cells["cell"].to_numpy(), (_LEVELS,) * order)
        )
        estimates = np.where(levels == _LEVELS - 1, 0, 2 ** (-levels / _STEPS_PER_BIT))
        components = np.column_stack(
            [np.full(len(cells), uniform_prob), *estimates[: bucket // _POWERS]]
        )
        weights = fit_mixture_weights(components, cells["n"].to_numpy())
        return pa.table(
            {"bucket": [bucket], "weights": to_list_array(weights, [len(weights)])}
        )

    fitted_weights = (
        corpus.map_blocks(
            partial(_build_held_out_histogram, corpus.size),
            "bucket long, cell long, n long",
        )
        .groupBy("bucket", "cell")
        .agg(F.sum("n").alias("n"))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    component_mask = np.repeat(np.tri(order + 1), _POWERS, axis=0)
    weight_table = component_mask / component_mask.sum(axis=1, keepdims=True)
    for bucket, weights in scratch.save(fitted_weights).collect():
        weight_table[bucket, : len(weights)] = weights
    return weight_table


def _score_block(
    size: TrainingSize, weights: np.ndarray, block: DocumentBlock, counts: Counts
) -> pa.Table:
    train_counts = [totals[ngram_ids] for totals, ngram_ids in counts]
    buckets, estimates = _estimate_ngram_probs(
        block, train_counts, size.n_docs, np.array(size.n_tokens)
    )
    interpolated_probs = weights[buckets, 0] / (size.n_distinct + 1)
    for n, estimate in enumerate(estimates, 1):
        interpolated_probs = interpolated_probs + weights[buckets, n] * estimate
    add_one_probs = (train_counts[0] + 1) / (size.n_tokens + size.n_distinct + 1)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "is_training": block.is_training,
            "n_tokens": block.lengths,
            "n_known": sum_segments(train_counts[0] > 0, block.lengths).astype(
                np.int64
            ),
            "train_tokens": np.full(len(block.lengths), size.n_tokens),
            "base_score": sum_segments(np.log10(add_one_probs), block.lengths),
            "score": sum_segments(np.log10(interpolated_probs), block.lengths),
        }
    )


def score_documents(docs: DataFrame, is_training: Column, order: int = 3) -> DataFrame:
    """Train on the rows where `is_training` is true, then score every row.

    Returns `doc_id`, `is_training`, `n_tokens` (tokens in the text), `n_known` (those seen in
    training), `train_tokens` (total training tokens) and two log10 probabilities: `score` from the
    interpolated model and `base_score` from a unigram model with add-one smoothing. An empty text
    is a single end token. Duplicate rows are counted each time. Without training data, every token
    maps to the unknown token, so both scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}.")
    with ScratchSpace(docs.sparkSession) as scratch:
        corpus = CountedCorpus(docs, is_training, order, scratch)
        schema = f"""doc_id {corpus.id_type}, is_training boolean, n_tokens long, n_known long,
            train_tokens long, base_score double, score double"""
        score_fn = partial(
            _score_block, corpus.size, _fit_bucket_weights(corpus, scratch)
        )
        return write_and_reread(corpus.map_blocks(score_fn, schema))
