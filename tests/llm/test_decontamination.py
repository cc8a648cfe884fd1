import itertools
import random
import re

import pytest

from slatecraft.llm import decontamination, queries
from slatecraft.llm.decontamination import MIN_EQUAL, WINDOW, flag_contaminated
from tests.llm.support import (
    assert_passed_through,
    documents,
    replace_words,
    make_documents,
    generate_text,
)
from tests.support.compare import collect_rows
from tests.support.tables import frame, load_rows


def make_benchmark(spark, texts):
    return frame(spark, "item_id bigint, text string", list(enumerate(texts)))


def brute_force_overlaps(text: str, item: str) -> bool:
    doc_words = dict(enumerate(text.split()))
    item_words = item.split()
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            doc_words.get(offset + i) == word for i, word in enumerate(item_words)
        ]
        max_matches = max(sum(matches[i : i + WINDOW]) for i in range(len(matches)))
        if max_matches >= min(MIN_EQUAL, len(item_words)):
            return True
    return False


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, data_dir, given_rows
):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"[^\W_]+", text.upper()), ""])

    items = [normalize(item["text"]) for item in load_rows(data_dir, "benchmark")]
    texts = {row["doc_id"]: normalize(row["text"]) for row in given_rows}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    rows = collect_rows(queries.benchmark_contamination(spark, data_dir))
    assert any(expected.values())
    assert {row["doc_id"]: row["contaminated"] for row in rows} == expected


def test_tolerates_two_word_substitutions_but_not_three(spark):
    item = generate_text("item", WINDOW)
    edits = [c for n in (2, 3) for c in itertools.combinations(range(WINDOW), n)]
    texts = (
        f"some, words {replace_words(item, positions).upper()}. More"
        for positions in edits
    )
    flagged = flag_contaminated(
        documents(spark, make_documents(texts)), make_benchmark(spark, [item] * 2)
    )
    for row in collect_rows(flagged):
        match_positions = [
            2 + i for i in range(WINDOW) if i not in edits[row["doc_id"]]
        ]
        spans = [
            dict(
                first_word=match_positions[0], last_word=match_positions[-1], item_id=i
            )
            for i in (0, 1)
        ]
        assert row["overlaps"] == (spans if len(match_positions) == MIN_EQUAL else [])


@pytest.mark.parametrize(
    "filter_bits", [64, 1 << 20], ids=["full filter", "roomy filter"]
)
def test_random_overlaps_match_brute_force(spark, filter_bits):
    rng = random.Random(0)
    items = [" ".join(rng.choices("ab", k=n)) for n in (7, 8, 10, 12, 13, 30)]
    texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)
    ] + items
    docs = documents(spark, make_documents(texts))
    benchmark = make_benchmark(spark, items)
    rows = collect_rows(flag_contaminated(docs, benchmark, max_filter_bits=filter_bits))
    assert 20 < sum(row["contaminated"] for row in rows) < len(rows) - 20
    for row in rows:
        assert row["contaminated"] == any(
            brute_force_overlaps(row["text"], i) for i in items
        )


def test_edge_case_rows(spark, odd_docs, odd_rows):
    suffix = " ".join(odd_rows[11]["text"].split()[-20:])
    items = [
        None,
        "",
        "one two",
        suffix,
        generate_text(1, 40),
        generate_text(4, 60),
        generate_text(6, 70),
    ]
    rows = collect_rows(flag_contaminated(odd_docs, make_benchmark(spark, items)))
    assert len(rows) == len(odd_rows)
    assert_passed_through(rows, "contaminated")
    flagged_ids = sorted(
        (row["doc_id"] for row in rows if row["contaminated"]), key=str
    )
    assert flagged_ids == [-(2**63), 11, 50, 8, 8, 8, 9, None]
    (short_doc_overlaps,) = (row["overlaps"] for row in rows if row["doc_id"] == 5)
    assert short_doc_overlaps == [dict(first_word=0, last_word=1, item_id=2)]


def test_common_prefix_does_not_inflate_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_candidates = decontamination.candidates

    def spy_candidates(*args):
        pairs = original_candidates(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(decontamination, "candidates", spy_candidates)
    prefix = "which of the following statements best describes the"
    items = [f"{prefix} {' '.join(f'w{i}x{j}' for j in range(5))}" for i in range(1000)]
    edits = itertools.cycle(itertools.combinations(range(WINDOW), 2))
    docs = documents(
        spark,
        make_documents([*map(replace_words, items, edits), f"{prefix} weather today"]),
    )
    for row in collect_rows(flag_contaminated(docs, make_benchmark(spark, items))):
        matched_ids = [span["item_id"] for span in row["overlaps"]]
        assert matched_ids == ([row["doc_id"]] if row["doc_id"] < len(items) else [])
    assert pair_counts[0] < 20 * len(items)


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        collect_rows(
            flag_contaminated(no_docs, make_benchmark(spark, [generate_text(0, 20)]))
        )
        == []
    )
    assert (
        flag_contaminated(odd_docs, make_benchmark(spark, []))
        .filter("contaminated")
        .isEmpty()
    )
