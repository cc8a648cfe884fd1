"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent 4-grams. The filters are interleaved, with one bit
per language in every slot, so three lookups return all languages that contain an n-gram.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    shiftright,
    when,
)

from slatecraft.llm.batches import (
    GOLDEN_RATIO_64,
    chunk_by_size,
    sum_segments,
    mix_hash64,
)
from slatecraft.llm.corpus import get_temp_column_name, with_struct_fields
from slatecraft.llm.text import text_or_empty
from slatecraft.session import ScratchSpace, write_and_reread

UNDETERMINED = "und"
# Each language's filter takes 128 KB, so this caps the broadcast at 64 MB per pass over the texts.
LANGUAGES_PER_PASS = 512
_SLOT_BITS = 20
_SLOTS = 1 << _SLOT_BITS
_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)
_PIECE_BYTES = 1 << 20
# Letters at or above this code point are ideographs and syllables, whose 4-grams rarely repeat.
_CJK_START_CODE_POINT = 0x2E80


def hash_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 4-gram hashes of all texts and the number of n-grams per text.

    Each letter yields one n-gram: the letter with the two preceding characters and the next one, or
    just the letter for large scripts such as CJK. Letters are lowercased, and all other characters
    map to the same value.
    """
    joined = "".join(f"  {text}" for text in texts.to_pylist()) + " "
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lowercase_lookup = np.zeros(code_points.max() + 1, np.uint64)
    for character in map(chr, np.flatnonzero(np.bincount(code_points))):
        if character.isalpha():
            lowercase_lookup[ord(character)] = ord(character.lower()[0])
    letters = lowercase_lookup[code_points]
    bigrams = (letters[:-1] << 21) | letters[1:]
    unigrams = letters[2:-1]
    ngrams = np.where(
        unigrams < _CJK_START_CODE_POINT,
        bigrams[:-2] * GOLDEN_RATIO_64 + bigrams[2:],
        unigrams,
    )[unigrams != 0]
    ngram_counts = sum_segments(letters[:-1] != 0, pc.utf8_length(texts).to_numpy() + 2)
    return mix_hash64(ngrams), ngram_counts.astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for a batch of languages.

    Row `b` of `slots` holds the filters of languages `8 * b` to `8 * b + 7`, one per bit.
    `coverages` is the fraction of each language's training n-grams covered by its filter. `further`
    loads the next batch of languages, if there is one.
    """

    languages: tuple[str, ...]
    coverages: np.ndarray
    slots: np.ndarray
    further: Callable[[], "LanguageFilters"] | None

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's filter."""
        fill_ratios = [
            _get_language_bits(self.slots, lang_index).mean()
            for lang_index in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** len(_SHIFTS)


def _get_language_bits(masks: np.ndarray, lang_index: int) -> np.ndarray:
    return (masks[lang_index // 8] >> (lang_index % 8)) & 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_by_size(
                texts, pc.binary_length(texts), 2 * _PIECE_BYTES
            ):
                hashes, counts = np.unique(
                    hash_char_ngrams(chunk)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(hashes)),
                        "gram": hashes.view(np.int64),
                        "n": counts,
                    }
                )


def _load_filters(
    frequent_ngrams: DataFrame, lang_stats: DataFrame, first: int
) -> LanguageFilters:
    """Load the filters for one pass, starting at offset `first` in the language ranking."""
    ranked = (
        lang_stats.orderBy(desc("total"), "lang")
        .offset(first)
        .take(LANGUAGES_PER_PASS + 1)
    )
    current_rows = ranked[:LANGUAGES_PER_PASS]
    next_rows = ranked[LANGUAGES_PER_PASS:]
    languages = tuple(row.lang for row in current_rows)
    lang_index = (
        array_position(lit(list(languages)).cast("array<string>"), col("lang")) - 1
    )
    probes = (shiftright("gram", shift).bitwiseAND(_SLOTS - 1) for shift in _SHIFTS)
    slot_masks = (
        frequent_ngrams.withColumn("number", lang_index.cast("int"))
        .filter("number >= 0")
        .select("number", explode(array(*probes)).alias("slot"))
        .groupBy(expr("int(number DIV 8) AS row"), expr("int(slot) AS slot"))
        .agg(expr("bit_or(shiftleft(1, number % 8)) AS mask"))
        .toArrow()
    )
    slots = np.zeros(((len(languages) + 7) // 8, _SLOTS), np.uint8)
    slots[slot_masks["row"].to_numpy(), slot_masks["slot"].to_numpy()] = slot_masks[
        "mask"
    ].to_numpy()
    coverages = np.array(
        [(row.covered or 0) / max(row.total, 1) for row in current_rows]
    )
    load_next = (
        partial(_load_filters, frequent_ngrams, lang_stats, first + len(current_rows))
        if next_rows
        else None
    )
    return LanguageFilters(languages, coverages, slots, load_next)


def fit_language_filters(
    labelled_docs: DataFrame, min_frequency: float = 1e-5
) -> LanguageFilters:
    """Fit per-language filters on the `text` of all rows with a non-null `lang`.

    Each filter holds the n-grams whose relative frequency in its language is at least
    `min_frequency`. This excludes quoted foreign passages and caps the filter at `1 / min_frequency`
    entries regardless of corpus size. Languages are ordered by descending letter count, then name.
    """
    texts = labelled_docs.filter("lang IS NOT NULL").select(
        "lang", make_valid_utf8(text_or_empty()).alias("text")
    )
    partial_counts = texts.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    with ScratchSpace(labelled_docs.sparkSession) as scratch:
        counts = scratch.save(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        all_lang_counts = counts.select("lang", "n").union(
            texts.selectExpr("lang", "0L")
        )
        totals = scratch.save(
            all_lang_counts.groupBy("lang").agg(F.sum("n").alias("total"))
        )
        is_frequent = col("n") >= min_frequency * col("total")
        frequent_ngrams = write_and_reread(
            counts.join(totals, "lang").filter(is_frequent)
        )
        covered = frequent_ngrams.groupBy("lang").agg(F.sum("n").alias("covered"))
        return _load_filters(
            frequent_ngrams, write_and_reread(totals.join(covered, "lang", "left")), 0
        )


def _predict_languages(
    texts: pa.Array,
    slots: np.ndarray,
    languages: tuple,
    fp_rates: np.ndarray,
    coverages: np.ndarray,
) -> pa.Array:
    hashes, ngram_counts = hash_char_ngrams(texts)
    probes = (((hashes >> shift) & (_SLOTS - 1)).view(np.int64) for shift in _SHIFTS)
    masks = np.bitwise_and.reduce([slots.take(probe, axis=1) for probe in probes])
    best_index = np.full(len(texts), len(languages))
    best_score = np.full(len(texts), -1.0)
    for lang_index, fp_rate in enumerate(fp_rates):
        hit_rate = sum_segments(
            _get_language_bits(masks, lang_index), ngram_counts
        ) / np.maximum(ngram_counts, 1)
        score = np.clip((hit_rate - fp_rate) / max(1 - fp_rate, 1e-9), 0, 1)
        is_better = (score > best_score) & (ngram_counts > 0)
        best_index[is_better], best_score[is_better] = lang_index, score[is_better]
    coverage = np.append(coverages, 1)[best_index]
    stddev = np.sqrt(coverage * (1 - coverage) / np.maximum(ngram_counts, 1))
    is_typical = best_score >= np.maximum(coverage / 2 - 3 * stddev, 0)
    columns = [
        pa.array([*languages, UNDETERMINED]).take(best_index),
        np.maximum(best_score, 0),
        is_typical,
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "is_typical"])


def _build_prediction_column(docs: DataFrame, filters: LanguageFilters) -> Column:
    broadcast_slots = docs.sparkSession.sparkContext.broadcast(filters.slots)
    metadata = filters.languages, filters.false_positive_rates(), filters.coverages

    @arrow_udf("lang_pred string, score double, is_typical boolean")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_size(texts, pc.binary_length(texts), _PIECE_BYTES)
        return pa.concat_arrays(
            [
                _predict_languages(chunk, broadcast_slots.value, *metadata)
                for chunk in chunks
            ]
        )

    return predict(make_valid_utf8(text_or_empty()))


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and its `score`, the fraction of the text's n-grams found in that language.

    Scores are corrected for each filter's false positive rate, and ties go to the earlier language.
    `is_typical` is true unless the score is more than three standard deviations below half the
    language's coverage. Texts with no letters get `und`, a score of 0 and a false `is_typical`, as
    do all texts if no language was fitted. Does not shuffle.
    """
    temp_col = get_temp_column_name(docs)
    predictions = docs.withColumn(temp_col, _build_prediction_column(docs, filters))
    while filters.further:
        filters = filters.further()
        current = col(temp_col)
        candidate = _build_prediction_column(docs, filters)
        best = when(candidate.score > current.score, candidate).otherwise(current)
        predictions = write_and_reread(predictions).withColumn(temp_col, best)
    return with_struct_fields(predictions, col(temp_col)).drop(temp_col)
