"""Test ranked search against brute-force scoring. The texts and vectors are synthetic."""

import math
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa

from slatecraft.llm import lexical_search, queries
from slatecraft.llm.corpus import SCHEMAS
from slatecraft.llm.lexical_search import Bucket, Query, find_top_k_hits, rank_documents
from tests.llm.support import ascii_lower, generate_text
from tests.support.tables import frame, load_rows


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
    )


def brute_force_search(rows: list[dict], items: list[tuple], k: int) -> Counter:
    docs = [
        (row["doc_id"], terms) for row in rows if (terms := count_terms(row["text"]))
    ]
    n_terms = sum(tf.total() for _, tf in docs)
    doc_freq = Counter(t for _, tf in docs for t in tf)
    idf = {
        t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[t] + 1)))
        for t in doc_freq
    }
    hits = Counter()
    for item_id, text in set(items):
        query_terms, scores = list(count_terms(text).elements()), []
        for doc_id, tf in docs:
            length_norm = 25 + 75 * tf.total() * len(docs) // n_terms
            matched_terms = (t for t in query_terms if t in tf)
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * length_norm))
                for t in matched_terms
            )
            scores.append((-score, doc_id is not None, doc_id))
        top_hits = enumerate(sorted(score for score in scores if score[0])[:k], 1)
        hits.update(
            (item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in top_hits
        )
    return hits


def test_query_matches_brute_force(spark, data_dir, given_rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "_BUCKET_ENTRIES", 2000)
    items = [(row["item_id"], row["text"]) for row in load_rows(data_dir, "benchmark")]
    actual = Counter(map(tuple, queries.benchmark_search(spark, data_dir).collect()))
    assert actual == brute_force_search(
        given_rows, items, 10
    ) and actual.total() == 10 * len(items)


def test_edge_case_rows_and_items_across_multiple_blocks(spark, odd_rows, odd_docs):
    texts = [
        None,
        "",
        "?!",
        "unheard",
        "ONE one_12",
        "été\xa0ß ÉTÉ y",
        generate_text(1, 9),
        generate_text(4, 9),
    ]
    items = [
        *enumerate(texts),
        (4, texts[4]),
        (4, "la"),
        (None, "two"),
        (9, generate_text(3, 20_000)),
    ]
    benchmark = frame(spark, SCHEMAS["benchmark"], items)
    actual = rank_documents(odd_docs, benchmark, 3, block_bytes=20_000)
    assert Counter(map(tuple, actual.collect())) == brute_force_search(
        odd_rows, items, 3
    )


def test_empty_corpus_or_benchmark_returns_no_rows(spark, odd_docs, no_docs):
    for docs, items in (
        (no_docs, [(1, "one")]),
        (odd_docs, []),
        (odd_docs, [(1, None)]),
    ):
        assert (
            rank_documents(docs, frame(spark, SCHEMAS["benchmark"], items)).collect()
            == []
        )


def test_bounds_prune_most_buckets_and_documents_without_dropping_ties():
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 4, (3000, 12)) * rng.integers(1, 30, (3000, 1))
    vectors = np.repeat(vectors + np.eye(1, 12, 0, int), 2, axis=0)
    norms = np.linalg.norm(vectors, axis=1)
    weights = rng.integers(0, 9, 12) ** 2
    rows = [
        dict(doc_id=i, terms=np.flatnonzero(v), impacts=v[v > 0], norm=norms[i])
        for i, v in sorted(
            enumerate(vectors), key=lambda pair: (-norms[pair[0]], -pair[0])
        )
    ]
    with (
        patch.object(
            Bucket, "survivors", autospec=True, side_effect=Bucket.survivors
        ) as spy_survivors,
        patch.object(
            Bucket, "scores", autospec=True, side_effect=Bucket.scores
        ) as spy_scores,
    ):
        query = Query(0, np.arange(12), weights)
        (hits,) = find_top_k_hits([pa.RecordBatch.from_pylist(rows)], [query], 5, 500)
    assert (
        hits["doc_id"].to_pylist()
        == np.argsort(-(vectors @ weights), stable=True)[:5].tolist()
    )
    assert spy_survivors.call_count < np.count_nonzero(vectors) / 500 / 2
    assert sum(len(call.args[2]) for call in spy_scores.call_args_list) < len(rows) / 10
