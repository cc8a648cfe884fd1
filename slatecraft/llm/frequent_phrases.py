"""Frequent phrase mining with sampling and the negative border (Toivonen, 1996).

Candidate phrases are mined from a sample of the documents at a lowered support threshold. Their
negative border consists of all non-candidate words, plus all non-candidate n-grams whose (n-1)-gram
prefix and suffix are both candidates. A full corpus pass computes exact counts for the candidates
and the border, keyed by text. A frequent border phrase is a miss, since phrases containing it were
not counted. It is added to the candidates and another pass counts the newly exposed border,
repeating until there are no misses.

The candidate set grows with the corpus, so it is broadcast as a size-capped Bloom filter. A false
positive is just an extra candidate. Neither the filter nor the sample affects the counts.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from slatecraft.llm.batches import (
    GOLDEN_RATIO_64,
    TokenizedBatch,
    to_list_array,
    chunk_by_size,
    mix_hash64,
    lengths_to_offsets,
)
from slatecraft.llm.bloom import build_bloom_filter, probe_bloom_filter
from slatecraft.llm.language_id import UNDETERMINED
from slatecraft.llm.text import text_or_empty
from slatecraft.session import ScratchSpace, checkpoint_and_measure, write_and_reread

# Phrases never span a byte in `_BREAKS`; bytes in `_SPACES` only separate words.
_BREAKS, _SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
# Texts are counted in chunks of this size, with one aggregation shard for each chunk of input.
_PIECE_BYTES = 1 << 22
_MAX_PENDING_COUNTS = 1 << 20
_FILTER_BITS_PER_PHRASE = 24
_MIN_FILTER_BITS = 1 << 20
_SPACE, _LINE_FEED = (
    pa.scalar(separator, pa.large_binary()) for separator in (b" ", b"\n")
)


class _NgramWindows:
    """Tokenized texts in one language, with hashes of all n-grams of up to `max_words` words.

    Entry `k` of `hashes` and of the masks covers the `(k + 1)`-grams, indexed by start position.
    """

    def __init__(self, lang: pa.Scalar, texts: pa.Array, max_words: int):
        tokens = TokenizedBatch(texts, _BREAKS + _SPACES)
        encoded = tokens.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._goes_on = ~tokens.follows_any(_BREAKS)
        self.per_text = tokens.per_text
        vocab_words = self._vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_words), np.uint64
        )[self._words]
        self.hashes = [
            word_hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang.as_buffer()))
        ]
        for k in range(1, max_words):
            self.hashes.append(
                mix_hash64(self.hashes[-1][:-1] * GOLDEN_RATIO_64 + word_hashes[k:])
            )

    def within_border(self, candidates: np.ndarray | None) -> list[np.ndarray]:
        """Return masks selecting candidates and their negative border, or all phrases if no filter."""
        masks = [np.ones(len(self._words), bool)]
        for k, hashes in enumerate(self.hashes[:-1], 1):
            selected = np.flatnonzero(masks[-1])
            is_candidate = np.zeros_like(masks[-1])
            is_candidate[
                selected[
                    probe_bloom_filter(hashes[selected].view(np.int64), candidates)
                ]
            ] = True
            masks.append(is_candidate[:-1] & is_candidate[1:] & self._goes_on[k:])
        return masks

    def tally(
        self, k: int, mask: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the hashes, texts and counts of the n-grams selected by `mask`, sorted by hash."""
        starts = np.flatnonzero(mask)
        starts = starts[np.argsort(self.hashes[k][starts])]
        columns = [self._words[starts + offset] for offset in range(k + 1)]
        run_starts = np.flatnonzero(np.diff(columns, prepend=-1).any(axis=0))
        words = (self._vocabulary.take(column[run_starts]) for column in columns)
        texts = pc.binary_join_element_wise(*words, _SPACE)
        return (
            self.hashes[k][starts[run_starts]],
            texts,
            np.diff(run_starts, append=len(starts)),
        )


def _chunk_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.Array]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_by_size(texts, pc.binary_length(texts), _PIECE_BYTES):
                yield lang, chunk


def _pack_shard_counts(
    lang: pa.Scalar, shards: np.ndarray, texts: pa.Array, counts
) -> pa.RecordBatch:
    """Pack counts into one row per shard, with the phrases joined by newlines."""
    shards, sizes = np.unique(shards, return_counts=True)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(shards)),
            "shard": shards.astype(np.int64),
            "phrases": pc.binary_join(to_list_array(texts, sizes), _LINE_FEED).cast(
                pa.binary()
            ),
            "counts": to_list_array(np.asarray(counts, np.int32), sizes),
        }
    )


def _sum_phrase_counts(counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by("text", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return pa.table({"text": totals["text"], "n": totals["n_sum"]})


def _run_counting_pass(
    texts: DataFrame,
    n_bytes: float,
    max_words: int,
    min_count: int,
    candidates: Broadcast | None = None,
    before: Broadcast | None = None,
) -> DataFrame:
    """Return frequent candidate and border phrases not covered by the previous filter, `before`."""
    n_shards = 1 + int(n_bytes) // _PIECE_BYTES

    def count_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in _chunk_by_language(batches):
            windows = _NgramWindows(lang, chunk, max_words)
            masks = windows.within_border(candidates and candidates.value)
            if before:
                masks = [
                    new & ~old
                    for new, old in zip(masks, windows.within_border(before.value))
                ]
            else:
                empty_phrase = pa.array([b""], pa.large_binary())
                yield _pack_shard_counts(
                    lang, np.zeros(1), empty_phrase, [windows.per_text.sum()]
                )
            for k, mask in enumerate(masks):
                if mask.any():
                    hashes, phrases, counts = windows.tally(k, mask)
                    yield _pack_shard_counts(
                        lang, (hashes >> 32) * n_shards >> 32, phrases, counts
                    )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = []
        for batch in batches:
            phrases = pc.split_pattern(batch["phrases"], "\n").flatten()
            counts.append(
                pa.table(
                    {"text": phrases, "n": batch["counts"].flatten().cast("int64")}
                )
            )
            if sum(map(len, counts[1:])) > _MAX_PENDING_COUNTS:
                counts = [_sum_phrase_counts(counts)]
        totals = _sum_phrase_counts(counts)
        for frequent in totals.filter(
            pc.greater_equal(totals["n"], min_count)
        ).to_batches():
            yield frequent.add_column(0, "lang", pa.repeat(key[0], len(frequent)))

    partial_counts = texts.mapInArrow(
        count_phrases, "lang string, shard long, phrases binary, counts array<int>"
    )
    return partial_counts.groupBy("lang", "shard").applyInArrow(
        merge_counts, "lang string, text binary, n long"
    )


def _build_phrase_filter(phrases: DataFrame, max_words: int, n_bits: int) -> np.ndarray:
    """Build a Bloom filter of the phrases with at most `max_words` words."""

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, chunk in _chunk_by_language(batches):
            windows = _NgramWindows(lang, chunk, max_words)
            for n_words, hashes in enumerate(windows.hashes, 1):
                starts = lengths_to_offsets(windows.per_text)[
                    windows.per_text == n_words
                ]
                yield pa.record_batch({"digest": hashes[starts].view(np.int64)})

    return build_bloom_filter(
        phrases.mapInArrow(hash_phrases, "digest long"), "digest", n_bits
    )


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    sample_share: float = 0.1,
    max_filter_bits: int = 1 << 28,
) -> DataFrame:
    """Find each `phrase` of up to `max_words` words occurring at least `min_count` times per `lang`.

    Also returns `n_words`, `count` (including overlapping occurrences) and `pass_no`, the pass that
    found the phrase. The empty phrase holds a language's total word count. ASCII letters are
    lowercased, and phrases never span a line break or any of `.,;:!?`. A null `lang` becomes `und`,
    and null or empty texts have no words. Long texts are not truncated, duplicate rows are counted
    each time, and other columns are not read.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2, and min_count at least 1.")
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        coalesce("lang", lit(UNDETERMINED)).alias("lang"), text_or_empty().alias("text")
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    sample = texts.filter(pmod(xxhash64("text"), lit(2**32)) < sample_share * 2**32)
    sample_min_count = max(1, round(2 / 3 * sample_share * min_count))
    # Maximum-length phrases need not be candidates: they are counted if their prefix and suffix are.
    max_candidate_words = max_words - 1
    with ScratchSpace(docs.sparkSession) as scratch:
        sample_phrases, metrics = checkpoint_and_measure(
            _run_counting_pass(
                sample, sample_share * n_bytes, max_candidate_words, sample_min_count
            ),
            "count(1) AS n",
            save=scratch.save,
        )
        n_bits = min(
            _MIN_FILTER_BITS + _FILTER_BITS_PER_PHRASE * metrics["n"], max_filter_bits
        )
        bloom, previous, passes = (
            _build_phrase_filter(sample_phrases, max_candidate_words, n_bits),
            None,
            [],
        )
        while not previous or (bloom != previous.value).any():
            candidates = sc.broadcast(bloom)
            frequent = _run_counting_pass(
                texts, n_bytes, max_words, min_count, candidates, previous
            )
            frequent = scratch.save(frequent)
            passes.append(frequent.withColumn("pass_no", lit(len(passes) + 1)))
            bloom, previous = (
                bloom | _build_phrase_filter(frequent, max_candidate_words, n_bits),
                candidates,
            )
        return write_and_reread(
            reduce(DataFrame.union, passes).selectExpr(
                "lang",
                "string(text) AS phrase",
                "if(phrase = '', 0, size(split(phrase, ' '))) AS n_words",
                "n AS count",
                "pass_no",
            )
        )
