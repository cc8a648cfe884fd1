"""Token counts per field or section, computed by tokenizing each document once.

Tokenizing sections separately would split tokens that cross a boundary and overcount. Instead,
token character spans are matched to section spans within each task, so no tokens are shuffled and
section counts sum exactly to the document total.

Sections are an array of structs with a `name` and a `length` in code points. They are contiguous
and start at offset 0.
"""

import base64
from collections.abc import Iterator
from enum import Enum
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)

from slatecraft.llm.batches import to_list_array, lengths_to_offsets
from slatecraft.llm.corpus import with_struct_fields
from slatecraft.llm.text import has_word, split_lines, text_or_empty

# Pre-tokenization pattern for the public byte-level BPE vocabularies of about 50,000 tokens.
# Whitespace is matched in bounded atomic groups because a run of a million characters would
# overflow the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,4096}(?!\S))+|\s"
_SECTION_COUNT_FIELDS = ("start", "end", "n_tokens", "n_crossing")


class BoundaryRule(Enum):
    """Strategy for assigning a token that spans multiple sections."""

    MAJORITY = "the one with most of its characters, the earliest on a tie"
    FIRST = "the one in which it starts"


def _section(name: Column, length: Column) -> Column:
    return struct(name.alias("name"), length.alias("length"))


def line_sections() -> Column:
    """Return one section per line of `text`, including its line feed, named `line` or `blank`."""

    def to_section(line: Column) -> Column:
        return _section(
            when(has_word(line), "line").otherwise("blank"), F.length(line) + 1
        )

    return transform(split_lines(text_or_empty()), to_section)


def join_fields(fields: list[str], separator: str = "\n") -> tuple[Column, Column]:
    """Return the concatenated text and one section per field, including its trailing separator."""
    values = {name: coalesce(name, lit("")) for name in fields}
    sections = (
        _section(lit(name), F.length(value) + len(separator))
        for name, value in values.items()
    )
    return concat_ws(separator, *values.values()), array(*sections)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary in tiktoken's format. Executors do not need the file."""
    rows = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in rows}


class SpanEncoder:
    """A byte-level BPE tokenizer that returns token character offsets."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        continuation_bytes = bytes(range(0x80, 0xC0))
        token_ids = list(ranks.values())
        self._n_chars, self._starts_inside = np.zeros((2, max(token_ids) + 1), np.int64)
        self._n_chars[token_ids] = [
            len(token.translate(None, continuation_bytes)) for token in ranks
        ]
        self._starts_inside[token_ids] = [b"\x80" <= token < b"\xc0" for token in ranks]

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in code points.

        A character split across tokens is included in each of their spans.
        """
        tokens = self._encoding.encode_to_numpy(text, disallowed_special=())
        n_chars = self._n_chars[tokens]
        ends = np.cumsum(n_chars)
        return ends - n_chars - self._starts_inside[tokens], ends


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: BoundaryRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return total and boundary-crossing token counts for each section delimited by `bounds`."""
    section_ids = np.searchsorted(bounds, starts, "right") - 1
    crossing = np.flatnonzero(ends > bounds[section_ids + 1])
    if rule is BoundaryRule.MAJORITY and len(crossing):
        n_candidates = np.searchsorted(bounds, ends[crossing]) - section_ids[crossing]
        token_idx = np.repeat(crossing, n_candidates)
        offsets = lengths_to_offsets(n_candidates)
        candidates = (
            section_ids[token_idx]
            + np.arange(len(token_idx))
            - np.repeat(offsets, n_candidates)
        )
        overlap = np.minimum(ends[token_idx], bounds[candidates + 1]) - np.maximum(
            starts[token_idx], bounds[candidates]
        )
        section_ids[crossing] = candidates[
            np.lexsort((candidates, -overlap, token_idx))[offsets]
        ]
    n_sections = len(bounds) - 1
    return tuple(
        np.bincount(ids, minlength=n_sections)
        for ids in (section_ids, section_ids[crossing])
    )


def _count_section_tokens(
    encoder: SpanEncoder, rule: BoundaryRule, texts: pa.Array, sections: pa.Array
) -> pa.Array:
    n_sections = sections.value_lengths().to_numpy()
    flat_sections = sections.flatten()
    lengths = np.maximum(flat_sections.field("length").fill_null(0).to_numpy(), 0)
    doc_results = []
    for text, section_lengths in zip(texts, np.split(lengths, np.cumsum(n_sections))):
        text = text.as_py()
        bounds = np.append(
            np.minimum(lengths_to_offsets(section_lengths), len(text)), len(text)
        )
        doc_results.append(
            (
                bounds[:-1],
                bounds[1:],
                *allocate_tokens(*encoder.spans(text), bounds, rule),
            )
        )
    columns = dict(zip(_SECTION_COUNT_FIELDS, map(np.concatenate, zip(*doc_results))))
    totals = np.add.reduceat(columns["n_tokens"], lengths_to_offsets(n_sections))
    rows = pa.record_batch(
        {"name": flat_sections.field("name"), **columns}
    ).to_struct_array()
    sections_by_doc = to_list_array(rows, n_sections)
    return pa.StructArray.from_arrays(
        [totals, sections_by_doc], ["n_tokens", "sections"]
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    rank_file: str | Path,
    rule: BoundaryRule = BoundaryRule.MAJORITY,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `n_tokens` and a `sections` array of (`name`, `start`, `end`, `n_tokens`, `n_crossing`).

    The last section always ends at the end of the text. Sections that start beyond the text or
    have a null or negative length are empty. A document with no sections gets a single unnamed
    one. An empty text has no tokens, and special-token strings are encoded as ordinary text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    fields = ", ".join(f"{name}: long" for name in _SECTION_COUNT_FIELDS)

    @arrow_udf(f"n_tokens long, sections array<struct<name: string, {fields}>>")
    def count(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = SpanEncoder(ranks.value, pattern)
        for texts, batch_sections in batches:
            yield _count_section_tokens(encoder, rule, texts, batch_sections)

    default_sections = array(_section(lit(None).cast("string"), lit(0)))
    resolved_sections = when(size(sections) > 0, sections).otherwise(default_sections)
    return with_struct_fields(
        docs, count(make_valid_utf8(text_or_empty()), resolved_sections)
    )
