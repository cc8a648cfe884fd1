import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from slatecraft.llm import ngram_counts, queries
from slatecraft.llm.language_model import fit_mixture_weights, score_documents
from slatecraft.session import ScratchSpace
from tests.llm.support import (
    ascii_lower,
    documents,
    make_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import group_rows


def tokenize(text: str | None) -> list:
    return [*split_words(ascii_lower(text)), "<the end>"]


def extract_ngrams(text: str) -> list[list[tuple]]:
    """Return the unigram, bigram and trigram ending at each token."""
    padded = [None, None, *tokenize(text)]
    return [
        [tuple(padded[i - n : i + 1]) for n in range(3)] for i in range(2, len(padded))
    ]


def count_ngrams(texts: list[str]) -> tuple[Counter, Counter]:
    ngrams = [
        ngram
        for text in texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def estimate_token_probabilities(
    text: str, ngrams: Counter, contexts: Counter
) -> list[tuple]:
    """Return each token's bucket and its probability under each n-gram order with a seen context."""
    estimates = []
    for token_ngrams in extract_ngrams(text):
        seen = [ngram for ngram in token_ngrams if contexts[ngram[:-1]]]
        count_bin = contexts[seen[-1][:-1]].bit_length() if len(seen) > 1 else 0
        estimates.append(
            (
                (len(seen), count_bin),
                [ngrams[ngram] / contexts[ngram[:-1]] for ngram in seen],
            )
        )
    return estimates


def brute_force_scores(train_texts: list[str], texts: list[str]) -> list[float]:
    uniform = 1 / (len({token for text in train_texts for token in tokenize(text)}) + 1)
    held_out = defaultdict(list)
    for i, text in enumerate(train_texts):
        for bucket, probs in estimate_token_probabilities(
            text, *count_ngrams(train_texts[:i] + train_texts[i + 1 :])
        ):
            rounded = (p and 2 ** (round(2 * math.log2(p)) / 2) for p in probs)
            held_out[bucket].append([uniform, *rounded])
    weights = {
        b: fit_mixture_weights(np.array(probs), np.ones(len(probs)))
        for b, probs in held_out.items()
    }
    counts = count_ngrams(train_texts)
    return [
        sum(
            math.log10(np.average([uniform, *probs], weights=weights.get(bucket)))
            for bucket, probs in estimate_token_probabilities(text, *counts)
        )
        for text in texts
    ]


def compute_baseline_scores(rows: list[dict], is_training) -> list[dict]:
    train_texts = [row["text"] for row in rows if is_training(row["doc_id"])]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    return [
        dict(
            doc_id=row["doc_id"],
            n_tokens=len(
                token_counts := [counts[token] for token in tokenize(row["text"])]
            ),
            n_known=sum(n > 0 for n in token_counts),
            train_tokens=total,
            base_score=math.fsum(
                math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
            ),
        )
        for row in rows
    ]


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir, given_rows
):
    scored = queries.language_model_scores(spark, data_dir)
    expected = compute_baseline_scores(
        given_rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2
    )
    assert_same_rows(scored.drop("held_out", "score"), expected)
    held_out = collect_rows(scored.filter("held_out"))
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.8 * len(
        held_out
    )


@pytest.mark.parametrize("max_fan", [1024, 3], ids=["one level", "several levels"])
def test_scores_match_brute_force_over_many_blocks_and_shards(
    spark, monkeypatch, max_fan
):
    monkeypatch.setattr(ngram_counts, "_MAX_FAN", max_fan)
    monkeypatch.setattr(ngram_counts, "_BLOCK_BYTES", 300)
    monkeypatch.setattr(ngram_counts, "_SHARD_TOKENS", 100)
    rng = random.Random(0)
    phrases = [
        "a b c",
        "A b d",
        "c",
        "d e",
        "e e f a",
        *(f"rare{i}" for i in range(40)),
    ]
    weights = [30] * 5 + [1] * 40
    texts = [
        " ".join(rng.choices(phrases, weights, k=rng.randrange(12))) for _ in range(90)
    ]
    scored = score_documents(
        documents(spark, make_documents(texts)), col("doc_id") < 70
    )
    actual = [row["score"] for row in collect_rows(scored.orderBy("doc_id"))]
    assert actual == pytest.approx(brute_force_scores(texts[:70], texts), rel=1e-5)


def test_requests_scale_linearly_and_node_load_stays_bounded(spark, monkeypatch):
    monkeypatch.setattr(ngram_counts, "_BLOCK_BYTES", 100)
    monkeypatch.setattr(ngram_counts, "_SHARD_TOKENS", 500)
    monkeypatch.setattr(ngram_counts, "_MAX_FAN", 4)
    for n_docs, depth in [(300, 2), (1200, 3)]:
        # The first word is a hot key: without bounded fan-in, every block would send to one node.
        texts = [f"the {generate_text(i, 23)}" for i in range(n_docs)]
        with ScratchSpace(spark) as scratch:
            docs = documents(spark, make_documents(texts))
            corpus = ngram_counts.CountedCorpus(docs, lit(True), 1, scratch)
            assert corpus.size.n_distinct == len(
                {t for text in texts for t in tokenize(text)}
            )
            levels = ngram_counts.plan_levels(corpus.size.n_tokens)
            assert len(levels) == depth
            for requests in ngram_counts.build_level_requests(
                corpus._blocks, 1, levels
            ):
                nodes = group_rows(collect_rows(requests), "node").values()
                assert (
                    sum(map(len, nodes)) <= 4 * n_docs and max(map(len, nodes)) <= 120
                )
                assert (
                    max(sum(len(row["hashes"]) for row in node) for node in nodes)
                    <= 2 * 500
                )


def test_expectation_maximisation_recovers_mixture_weights():
    estimates = np.array(
        [[0.25, 0.7, 0.0], [0.25, 0.1, 0.2], [0.25, 0.2, 0.0], [0.25, 0.0, 0.8]]
    )
    weights = np.array([0.2, 0.5, 0.3])
    assert fit_mixture_weights(estimates, 1e6 * estimates @ weights) == pytest.approx(
        weights, abs=0.01
    )


@pytest.mark.parametrize("limit", [11, -(2**63)], ids=["some training", "no training"])
def test_edge_case_rows(odd_docs, odd_rows, limit):
    scored = score_documents(odd_docs, col("doc_id") < limit)
    expected = compute_baseline_scores(
        odd_rows, lambda doc_id: doc_id is not None and doc_id < limit
    )
    assert_same_rows(scored.drop("is_training", "score"), expected)
    for row in collect_rows(scored):
        assert (
            -math.inf < row["score"] < 0 if row["train_tokens"] else row["score"] == 0
        )


def test_empty_input(no_docs):
    assert collect_rows(score_documents(no_docs, lit(True))) == []
