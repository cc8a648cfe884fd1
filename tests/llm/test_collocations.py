"""Test phrase mining against brute-force phrase counts. The texts are synthetic."""

import re
from collections import Counter, defaultdict

import pytest

from slatecraft.llm import frequent_phrases as mining
from slatecraft.llm import queries
from slatecraft.llm.collocations import mine_collocations, rank_collocations
from tests.llm.support import ascii_lower, documents, make_documents
from tests.support.compare import collect_rows
from tests.support.tables import frame


def count_bigrams(rows: list[dict], min_count: int) -> dict[str, dict[tuple, int]]:
    counts = defaultdict(Counter)
    for row in rows:
        lang_counts = counts["und" if row["lang"] is None else row["lang"]]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(row["text"])):
            words = re.findall(r"[^\x20\x09]+", segment)
            lang_counts[()] += len(words)
            lang_counts.update(
                p for n in range(1, 5) for p in zip(*(words[i:] for i in range(n)))
            )
    return {
        lang: {p: n for p, n in lang_counts.items() if n >= min_count}
        for lang, lang_counts in counts.items()
    }


def ranked(counts: dict[str, dict[tuple, int]], top_k: int) -> set[tuple]:
    rows = set()
    for lang, freq in counts.items():
        subphrases = ((p[i:j], p) for p in freq for j in range(5) for i in range(j))
        subsumed = {
            part
            for part, p in subphrases
            if part != p and 100 * freq[p] >= 80 * freq[part]
        }
        scored = []
        for p in (p for p in freq if len(p) > 1 and p not in subsumed):
            splits = (
                (2000000 * freq[p] // (freq[p[:k]] + freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            score, k = min(splits)
            scored.append(
                (" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], freq[()], score)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        rows |= {(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)}
    return rows


def test_query_matches_brute_force(spark, data_dir, given_rows):
    expected = ranked(count_bigrams(given_rows, 30), 2000)
    assert (
        sorted(queries.phrase_collocations(spark, data_dir).collect())
        == sorted(expected)
        != []
    )


@pytest.mark.parametrize(
    ("settings", "n_passes"),
    [(dict(sample_share=0), 4), (dict(sample_share=0.9, max_filter_bits=64), 1)],
    ids=["nothing proposed", "filter full"],
)
def test_edge_case_counts_are_exact_regardless_of_candidates(
    spark, odd_rows, monkeypatch, settings, n_passes
):
    monkeypatch.setattr(mining, "_PIECE_BYTES", 100_000)
    rows = odd_rows + make_documents(["Ice\tCREAM van, van. É é\x0bz 🙂 ｚ!ｚ 🙂"] * 3)
    counts = mining.find_frequent_phrases(
        documents(spark, rows), min_count=3, **settings
    )
    actual = collect_rows(counts)
    expected = count_bigrams(rows, 3)
    assert sorted(
        (row["lang"], row["phrase"], row["count"]) for row in actual
    ) == sorted(
        (lang, " ".join(phrase), n)
        for lang, lang_counts in expected.items()
        for phrase, n in lang_counts.items()
    )
    assert max(row["pass_no"] for row in actual) == n_passes
    assert sorted(rank_collocations(counts, top=7).collect()) == sorted(
        ranked(expected, 7)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    freq = {
        "": 2**63 - 1,
        "a": 2**62 + 1,
        "b": 2**62,
        "c": 2**62,
        "a b": 2**62,
        "b c": 5 * 2**59,
    }
    freq["a b c"] = 4 * 2**59
    rows = [("aa", phrase, len(phrase.split()), n) for phrase, n in freq.items()]
    counts = frame(spark, "lang string, phrase string, n_words int, count long", rows)
    scores = rank_collocations(counts).select("phrase", "score").collect()
    assert dict(scores) == {"a b": 999_999, "a b c": 500_000}


def test_empty_input_returns_no_collocations(no_docs):
    assert mine_collocations(no_docs).collect() == []
