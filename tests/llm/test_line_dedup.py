import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from slatecraft.llm import line_dedup, queries
from slatecraft.llm.line_dedup import deduplicate_lines
from slatecraft.session import ScratchSpace
from tests.llm.support import (
    assert_passed_through,
    documents,
    replace_words,
    make_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def brute_force_dedup(rows: list[dict], threshold: str = "0.8") -> list[dict]:
    """Deduplicate lines by Jaccard similarity to every earlier line, without candidate filtering."""
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    sizes = []
    postings = defaultdict(list)
    results = {}
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0)
    ):
        if (row["doc_id"], row["text"]) in results:
            continue
        lines, removed, n_prior_lines = (row["text"] or "").split("\n"), [], len(sizes)
        for line_no, line in enumerate(lines):
            if words := set(split_words(line.lower())):
                overlaps = Counter()
                for word in words:
                    overlaps.update(postings[word])
                    postings[word].append(len(sizes))
                if any(
                    n * denominator >= (len(words) + sizes[i] - n) * numerator
                    for i, n in overlaps.items()
                ):
                    removed.append(line_no)
                sizes.append(len(words))
        results[row["doc_id"], row["text"]] = dict(
            doc_id=row["doc_id"],
            n_lines=len(sizes) - n_prior_lines,
            removed_lines=removed,
            clean_text="\n".join(
                line for i, line in enumerate(lines) if i not in removed
            ),
        )
    return [results[row["doc_id"], row["text"]] for row in rows]


def assert_matches_brute_force(
    docs, rows: list[dict], threshold: str = "0.8"
) -> list[dict]:
    actual = collect_rows(deduplicate_lines(docs, float(threshold)))
    expected = brute_force_dedup(rows, threshold)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    return actual


def make_threshold_boundary_documents() -> list[dict]:
    rng = random.Random(0)
    vocabulary = generate_text("vocabulary", 400).split()
    lines = []
    for _ in range(1200):
        if lines and rng.random() < 0.7:
            words = rng.choice(lines)
            words = rng.sample(words, len(words) - rng.randint(0, len(words) // 4))
            lines.append(
                words + rng.sample(vocabulary, rng.randint(0, len(words) // 4))
            )
        else:
            lines.append(rng.sample(vocabulary, rng.choice([1, 4, 7, 15, 30, 60, 120])))
    return make_documents(
        "\n".join(map(" ".join, lines[i : i + 6])) for i in range(0, len(lines), 6)
    )


def test_query_matches_brute_force(spark, data_dir, given_rows):
    assert_same_rows(
        queries.deduplicated_lines(spark, data_dir), brute_force_dedup(given_rows)
    )


@pytest.mark.parametrize("threshold", ["0.4", "0.8"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rows = make_threshold_boundary_documents()
    assert_matches_brute_force(documents(spark, rows), rows, threshold)


def test_hot_keys_cause_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_CROWD", 16)
    monkeypatch.setattr(line_dedup, "_CROWD_PROBE", 2)
    monkeypatch.setattr(line_dedup, "_FEW", 1)
    rows = make_threshold_boundary_documents()
    assert_matches_brute_force(documents(spark, rows), rows)


def test_edge_case_rows_threshold_ties_and_chained_duplicates(spark, odd_rows):
    base = generate_text("chain", 20)
    chain = [base, replace_words(base, {0, 1}), replace_words(base, {0, 1, 2, 3})]
    at_threshold = ["v w x y", "Z  y\tx w v v", "", "v w x q"]
    rows = odd_rows + [dict(doc_id=99, text="\n".join(chain + at_threshold))]
    actual = assert_matches_brute_force(documents(spark, rows), rows)
    removed = {row["doc_id"]: row["removed_lines"] for row in actual}
    assert (removed[99], removed[8], removed[9], removed[0]) == (
        [1, 2, 4],
        [],
        [0, 2],
        [],
    )
    assert_passed_through(actual, "clean_text")


def test_keeps_first_line_of_large_group_with_identical_word_sets(spark):
    rng = random.Random(1)
    words = generate_text("shuffled", 12).split()
    rows = make_documents(" ".join(rng.sample(words, len(words))) for _ in range(500))
    actual = assert_matches_brute_force(documents(spark, rows), rows)
    assert [row["doc_id"] for row in actual if row["clean_text"]] == [0]


def test_candidate_pairs_stay_bounded_when_templated_lines_follow_dissimilar_lines(
    spark, monkeypatch
):
    pair_counts = []
    original_matched = line_dedup._matched

    def spy_matched(pairs, *args):
        pair_counts.append(pairs.count())
        return original_matched(pairs, *args)

    monkeypatch.setattr(line_dedup, "_matched", spy_matched)
    template = [f"word{i}" for i in range(10)]
    # These lines share words with the template and match each other, but not the templated lines.
    leading = [
        f"{word} a b c d e f g h{suffix}" for word in template for suffix in ("", " ")
    ]
    common = [
        f"a b c d e f g h {' '.join(f'{i}x{j}' for j in range(8))}"
        for i in range(20_100)
    ]
    templated = [f"{' '.join(template)} {i}" for i in range(20_000)]
    docs = documents(
        spark, make_documents(map("\n".join, (leading, common, templated)))
    )
    removed = dict(deduplicate_lines(docs).select("doc_id", "removed_lines").collect())
    assert (removed[1], removed[2]) == ([], list(range(1, 20_000)))
    assert len(pair_counts) > 2 and sum(pair_counts) < 100 * len(templated)


def test_candidate_join_reuses_shuffle_exchange(spark):
    session = spark.newSession()
    filters = line_dedup._JaccardFilters(4, 5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    docs = documents(session, make_threshold_boundary_documents())
    with ScratchSpace(session) as scratch:
        signatures = scratch.save(
            line_dedup._compute_line_signatures(
                line_dedup._get_distinct_lines(docs), filters
            )
        )
        candidates = line_dedup._find_candidate_entries(signatures, filters, scratch)
        candidates.collect()
    plan = candidates._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*hashpartitioning\(key", plan)


def test_scratch_tables_do_not_store_full_word_sets(spark, monkeypatch):
    array_columns = []
    original_save = ScratchSpace.save

    def spy_save(scratch, df):
        array_columns.extend(
            name for name, dtype in df.dtypes if dtype.startswith("array")
        )
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchSpace, "save", spy_save)
    rows = make_documents(["a b c d e", " a  b c d ", "a b c  x "])
    assert_matches_brute_force(documents(spark, rows), rows)
    assert array_columns == ["prefix"]


def test_empty_input(no_docs):
    assert collect_rows(deduplicate_lines(no_docs)) == []
