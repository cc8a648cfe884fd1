import functools
import os
import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
import regex
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from slatecraft.llm import queries
from slatecraft.llm.token_counts import (
    BoundaryRule,
    count_tokens,
    join_fields,
    line_sections,
    read_ranks,
)
from tests.llm.support import assert_passed_through, documents
from tests.support.compare import collect_rows
from tests.support.tables import frame, group_rows

SECTIONED_TEXT_SCHEMA = "text string, parts array<struct<name: string, length: int>>"
# The published pre-tokenization regex for these vocabularies.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def second_opinion(rank_file) -> Tokenizer:
    """Return a reference tokenizer that uses the same vocabulary and computes its own offsets."""
    tokenizer = Tokenizer.from_file(str(rank_file.with_suffix(".json")))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_query_sections_cover_all_characters_and_tokens(spark, data_dir, given_rows):
    sections_by_doc = group_rows(
        collect_rows(queries.section_token_counts(spark, data_dir)), "doc_id"
    )
    for row in given_rows:
        sections = sorted(
            sections_by_doc[row["doc_id"]], key=lambda section: section["section_no"]
        )
        texts = [row["text"][section["start"] : section["end"]] for section in sections]
        assert [text.removesuffix("\n") for text in texts] == row["text"].split("\n")
        assert (
            sum(section["n_tokens"] for section in sections)
            == sections[0]["doc_tokens"]
            > 0
        )


def compute_bpe_token_lengths(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return token byte lengths from naive BPE: repeatedly merge the lowest-rank adjacent pair."""
    tokens = [bytes([byte]) for byte in piece]
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(tokens)) if a + b in ranks
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return list(map(len, tokens))


def test_query_matches_brute_force_with_same_vocabulary(spark, data_dir, given_rows):
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    expected = Counter()
    get_token_lengths = functools.cache(
        lambda piece: compute_bpe_token_lengths(piece.encode(), ranks)
    )
    for row in given_rows:
        text, lines = row["text"], row["text"].split("\n")
        char_to_line = [
            line_no for line_no, line in enumerate(lines) for _ in range(len(line) + 1)
        ]
        byte_to_char = [index for index, char in enumerate(text) for _ in char.encode()]
        lengths = (
            length
            for piece in regex.findall(PRETOKENIZER_PATTERN, text)
            for length in get_token_lengths(piece)
        )
        for start, end in pairwise(accumulate(lengths, initial=0)):
            spanned_lines = char_to_line[
                byte_to_char[start] : byte_to_char[end - 1] + 1
            ]
            expected[row["doc_id"], max(spanned_lines, key=spanned_lines.count)] += 1
    actual = collect_rows(
        queries.section_token_counts(spark, data_dir).filter("n_tokens > 0")
    )
    assert {
        (row["doc_id"], row["section_no"]): row["n_tokens"] for row in actual
    } == expected


@pytest.mark.parametrize("rule", BoundaryRule)
def test_token_allocation_matches_brute_force(spark, rank_file, second_opinion, rule):
    rng = random.Random(0)
    words = [
        "international",
        "the",
        "été",
        "日本語",
        "🙂",
        "it's",
        "\n\n",
        "<|endoftext|>",
        " ",
    ]
    rows = []
    for _ in range(60):
        text = " ".join(rng.choices(words, k=30))
        boundaries = sorted(rng.choices(range(len(text)), k=rng.randrange(60)))
        rows.append(
            (
                text,
                [
                    ("part", b - a)
                    for a, b in zip([0, *boundaries], [*boundaries, len(text)])
                ],
            )
        )
    docs = frame(spark, SECTIONED_TEXT_SCHEMA, rows)
    for row in collect_rows(count_tokens(docs, col("parts"), rank_file, rule)):
        char_to_section = [
            n for n, part in enumerate(row["parts"]) for _ in range(part["length"])
        ]
        token_counts, crossing_counts = Counter(), Counter()
        for start, end in second_opinion.encode(
            row["text"], add_special_tokens=False
        ).offsets:
            spanned = char_to_section[start:end]
            assigned_section = (
                spanned[0]
                if rule is BoundaryRule.FIRST
                else max(spanned, key=spanned.count)
            )
            token_counts[assigned_section] += 1
            crossing_counts[assigned_section] += spanned[0] != spanned[-1]
        assert row["n_tokens"] == token_counts.total()
        assert [(s["n_tokens"], s["n_crossing"]) for s in row["sections"]] == [
            (token_counts[n], crossing_counts[n]) for n in range(len(row["parts"]))
        ]


def test_fields_are_concatenated_before_tokenization(spark, rank_file):
    text, sections = join_fields(["head", "middle", "tail"], separator="")
    docs = frame(
        spark, "head string, middle string, tail string", [("inter", None, "national")]
    )
    (row,) = collect_rows(
        count_tokens(docs.withColumn("text", text), sections, rank_file)
    )
    assert {s["name"]: s["n_tokens"] for s in row["sections"]} == dict(
        head=0, middle=0, tail=1
    )


def test_handles_missing_or_invalid_section_lengths(spark, rank_file):
    layouts = [
        None,
        [],
        [("a", 3), ("b", 99), ("c", 5)],
        [("a", None), None, ("b", -2), ("c", 1)],
    ]
    docs = frame(
        spark, SECTIONED_TEXT_SCHEMA, [("one two", parts) for parts in layouts]
    ).coalesce(1)
    rows = collect_rows(count_tokens(docs, col("parts"), rank_file))
    assert [[(s["end"], s["n_tokens"]) for s in row["sections"]] for row in rows] == [
        [(7, 2)],
        [(7, 2)],
        [(3, 1), (7, 1), (7, 0)],
        [(0, 0), (0, 0), (0, 0), (7, 2)],
    ]


def test_edge_case_rows_match_reference_tokenizer(
    spark, odd_rows, rank_file, second_opinion
):
    rows = [*odd_rows, dict(text=" " * 1_100_000 + "x")]
    actual = collect_rows(
        count_tokens(documents(spark, rows), line_sections(), rank_file)
    )
    assert len(actual) == len(rows)
    assert_passed_through(actual, "n_tokens", "sections")
    for row in actual:
        expected = second_opinion.encode(row["text"] or "", add_special_tokens=False)
        assert row["n_tokens"] == len(expected)


def test_empty_input(no_docs, rank_file):
    assert collect_rows(count_tokens(no_docs, line_sections(), rank_file)) == []
