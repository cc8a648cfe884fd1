"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Spark extracts the line features. A line's unary score is linear in its own features and those of
its two neighbours. A document's score is the expected fraction of its characters in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    element_at,
    explode,
    expr,
    length,
    lit,
    log,
    posexplode,
    regexp_count,
    size,
    sqrt,
    transform,
    xxhash64,
)

from slatecraft.llm import crf
from slatecraft.llm.batches import (
    to_list_array,
    flatten_lists,
    chunk_by_size,
    sum_segments,
    lengths_to_offsets,
)
from slatecraft.llm.corpus import doc_key, get_temp_column_name, with_struct_fields
from slatecraft.llm.text import has_word, let, split_lines, text_or_empty, split_words

# Uppercase letters, digits, punctuation, and symbols that are rare in prose.
_CHARACTER_CLASSES = (r"\p{Lu}", "[0-9]", "[.,]", r"[!#$%&*+<=>@\[\]^_{|}~]")
_N_LINE_FEATURES = len(_CHARACTER_CLASSES) + 4
_DOCS_PER_CHAIN = 2
_CHUNK_LINES = 1 << 16


def extract_line_features(text: Column) -> Column:
    """Return a feature vector for each non-blank line. The first feature is the log line length."""

    def build_features(line: Column, words: Column) -> Column:
        n_chars, n_words = length(line), size(words)
        counts = (regexp_count(line, lit(pattern)) for pattern in _CHARACTER_CLASSES)
        return array(
            log(n_chars),
            log(n_chars / n_words),
            log(size(array_distinct(words)) / n_words),
            element_at(words, -1).rlike(r"[\p{L}\p{N}][.?!]$").cast("double"),
            *(sqrt(count / n_words) for count in counts),
        )

    lines = F.filter(split_lines(text), has_word)
    return transform(
        lines,
        lambda line: let(split_words(line), lambda words: build_features(line, words)),
    )


def _build_context_features(
    line_features: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the features and bias term of the current, previous and next lines.

    Neighbours beyond a document boundary are zero-padded.
    """
    current = np.column_stack([line_features, np.ones(len(line_features))])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    doc_starts = lengths_to_offsets(lengths)[lengths > 0]
    previous[doc_starts], following[doc_starts - 1] = 0, 0
    return np.hstack([current, previous, following])


@dataclass(frozen=True)
class LineModel:
    """A fitted CRF, with the `center` and `scale` used to standardize its features."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    coupling: float

    def score(self, documents: pa.Array) -> pa.Array:
        """Compute each document's `score` and `line_scores` from `extract_line_features` output."""
        features, lengths = flatten_lists(documents)
        features = features.reshape(-1, _N_LINE_FEATURES)
        unary_scores = (
            _build_context_features((features - self.center) / self.scale, lengths)
            @ self.weights
        )
        line_scores = crf.marginals(unary_scores, lengths, self.coupling)
        n_chars = np.exp(features[:, 0])
        doc_scores = sum_segments(line_scores * n_chars, lengths) / np.maximum(
            sum_segments(n_chars, lengths), 1
        )
        columns = [np.clip(doc_scores, 0, 1), to_list_array(line_scores, lengths)]
        return pa.StructArray.from_arrays(columns, ["score", "line_scores"])


def _sample_lines(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_lines: int
) -> pa.Table:
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(expr("double(avg(quality) >= 0.5) AS label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    labelled_lines = labelled_docs.withColumn("doc", xxhash64(doc_key())).select(
        "doc",
        "label",
        posexplode(extract_line_features(text_or_empty())).alias("line_no", "traits"),
    )
    return (
        labelled_lines.distinct().orderBy("doc", "line_no").limit(max_lines).toArrow()
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 10_000,
    max_lines: int = 200_000,
    penalty: float = 1.0,
) -> LineModel:
    """Fit the CRF on a hash-based sample of up to `max_docs` documents and `max_lines` lines.

    `labels` maps `doc_id` to a `quality` of 0 or 1; other values are ignored. Duplicate labels are
    resolved by majority vote, with ties going to 1. Lines inherit their document's label.

    Documents are concatenated in pairs so that the CRF sees label transitions and cannot simply
    force all lines to share a label. Context features still stop at document boundaries, as they
    do in scoring. `penalty` is the L2 regularization strength. With no labels, the model scores
    every line 0.5.
    """
    sample = _sample_lines(docs, labels, max_docs, max_lines)
    n_weights = 3 * (_N_LINE_FEATURES + 1)
    if not len(sample):
        return LineModel(
            np.zeros(_N_LINE_FEATURES),
            np.ones(_N_LINE_FEATURES),
            np.zeros(n_weights),
            0.0,
        )
    line_features = flatten_lists(sample["traits"])[0].reshape(-1, _N_LINE_FEATURES)
    center = line_features.mean(axis=0)
    scale = np.maximum(line_features.std(axis=0), 0.01)
    _, doc_indices = np.unique(sample["doc"].to_numpy(), return_inverse=True)
    chain_lengths = np.bincount(doc_indices // _DOCS_PER_CHAIN)
    features = _build_context_features(
        (line_features - center) / scale, np.bincount(doc_indices)
    )
    line_labels = sample["label"].to_numpy()

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = crf.loss_and_gradient(
            parameters, features, chain_lengths, line_labels
        )
        loss += penalty * parameters @ parameters / 2
        return loss / len(chain_lengths), (gradient + penalty * parameters) / len(
            chain_lengths
        )

    fitted_params = crf.minimize(objective, n_weights + 1)
    return LineModel(center, scale, fitted_params[:-1], fitted_params[-1])


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add `line_scores` and `score` columns without a shuffle.

    `line_scores` holds the probability that each non-blank line is good. `score` is their mean
    weighted by line length, or 0 for a text with no words.
    """

    @arrow_udf("score double, line_scores array<double>")
    def score(documents: pa.Array) -> pa.Array:
        chunks = chunk_by_size(documents, pc.list_value_length(documents), _CHUNK_LINES)
        return pa.concat_arrays([model.score(chunk) for chunk in chunks])

    # Spark can fail on nested lambdas in a Python UDF's input; explode keeps them separate.
    features_col = get_temp_column_name(docs)
    featurized = docs.withColumn(
        features_col, explode(array(extract_line_features(text_or_empty())))
    )
    return with_struct_fields(featurized, score(features_col)).drop(features_col)
