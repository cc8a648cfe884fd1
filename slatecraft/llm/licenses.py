"""Licence detection using MinHash LSH over sliding windows, built on DataFrame functions.

Texts are split into three-word shingles, ignoring case and punctuation. A document matches a
template if one span of it contains enough of the template's shingles. Document and template windows
are hashed into LSH bands; a band collision yields a candidate, which is verified on exact shingles.

There are two window scales: a wide window would miss a three-word notice, and a narrow window is
not selective enough for a long text. The number of bands is derived from the minimum similarity of
a true match, so that the false negative probability stays within a given bound.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from slatecraft.functions import exprs
from slatecraft.llm.corpus import doc_key, join_doc_results
from slatecraft.llm.license_templates import TEMPLATES, LicenseTemplate
from slatecraft.llm.text import indexes, let, split_normalized_words, text_or_empty
from slatecraft.operators.groups import PRECEDING_ROWS_FRAME, window_spec_sql
from slatecraft.session import ScratchSpace, write_and_reread

SHINGLE_WORDS = 3
# The template index is broadcast in batches of this many rows (about 100 MB).
MAX_INDEX_ROWS = 2_000_000
# A wide band costs twice as much as a narrow one, so templates that need more use the narrow scale.
_MAX_WIDE_BANDS = 12


@dataclass(frozen=True)
class WindowScale:
    """LSH settings: windows of `width` shingles with 50% overlap, and `rows` MinHashes per band."""

    width: int
    rows: int

    @property
    def stride(self) -> int:
        return self.width // 2

    def least_similarity(self, n_shingles: int, min_containment: float) -> float:
        """Return a Jaccard lower bound for a match's best pair of document and template windows.

        The bound holds regardless of where the match starts and which of its words are changed.
        """
        max_missing = math.floor(round(n_shingles * (1 - min_containment), 9))
        n_covered = min(self.width, n_shingles, (n_shingles + self.stride + 1) // 2)
        n_disjoint = max((n_shingles - self.stride + 1) // self.width, 1)
        min_overlap = max(n_covered - max_missing // n_disjoint, 1)
        return min_overlap / (self.width + min(n_shingles, self.width) - min_overlap)

    def n_bands(self, n_shingles: int, min_containment: float, max_miss: float) -> int:
        """Return the number of bands needed for a false negative rate of at most `max_miss`."""
        p_collision = self.least_similarity(n_shingles, min_containment) ** self.rows
        return (
            1
            if p_collision == 1
            else math.ceil(math.log(max_miss) / math.log1p(-p_collision))
        )


NARROW = WindowScale(width=4, rows=1)
WIDE = WindowScale(width=16, rows=2)


def plan_lsh_bands(
    shingle_counts: Sequence[int], min_containment: float, max_miss: float
) -> tuple[list[WindowScale], dict[WindowScale, int]]:
    """Return the window scale for each template and the number of bands for each scale."""
    scales, n_bands = [], {}
    for count in shingle_counts:
        use_wide = WIDE.n_bands(count, min_containment, max_miss) <= _MAX_WIDE_BANDS
        scales.append(scale := WIDE if use_wide else NARROW)
        n_bands[scale] = max(
            n_bands.get(scale, 0), scale.n_bands(count, min_containment, max_miss)
        )
    return scales, n_bands


def _build_shingles(words: Column, combine: Callable[..., Column]) -> Column:
    def build_shingle(start: Column) -> Column:
        return combine(*(words[start + offset] for offset in range(SHINGLE_WORDS)))

    return transform(indexes(size(words) - SHINGLE_WORDS + 1), build_shingle)


def _build_text_shingles(words: Column) -> Column:
    return let(
        words,
        lambda tokens: _build_shingles(tokens, lambda *parts: concat_ws(" ", *parts)),
    )


def _explode_windows(texts: DataFrame, scales: Column) -> DataFrame:
    """Build `shingles` from `words` and explode to one row per scale and window `start`.

    Windows cover every shingle. A text with fewer than `width` shingles is one short window.
    """
    n, stride = size("shingles"), col("stride")
    starts = indexes(greatest(n - col("width") + stride, least(n, lit(1))), stride)
    return (
        texts.withColumn("shingles", _build_shingles(col("words"), F.hash))
        .select("*", inline(scales).alias("width", "stride"))
        .withColumn("start", explode(starts))
    )


def _min_hash(width: int, row: int) -> Column:
    """Return the MinHash of a window's shingles for one row of the current band."""
    mask = col(f"mask_{row}")
    return least(*(F.hash(mask.bitwiseXOR(col(f"shingle_{i}"))) for i in range(width)))


def _compute_band_keys(
    windows: DataFrame, n_bands: dict[WindowScale, int]
) -> DataFrame:
    """Return one row per window and band, with its LSH `key`.

    Short windows are padded with their first shingle. Non-nullable columns keep the generated
    loop small enough for the JVM to compile.
    """
    bands, keys = [], []
    for scale, n in n_bands.items():
        key = xxhash64(
            "band", *(_min_hash(scale.width, row) for row in range(scale.rows))
        )
        bands.append(when(col("width") == scale.width, sequence(lit(1), lit(n))))
        keys.append(when(col("width") == scale.width, key))
    shingle_exprs = (
        f"coalesce(get(shingles, start + {i}), get(shingles, start), 0) AS shingle_{i}"
        for i in range(max(scale.width for scale in n_bands))
    )
    band_rows = range(max(scale.rows for scale in n_bands))
    return (
        windows.selectExpr("*", *shingle_exprs)
        .withColumn("band", explode(coalesce(*bands)))
        .selectExpr("*", *(f"hash({row}, band) AS mask_{row}" for row in band_rows))
        .withColumn("key", coalesce(*keys))
    )


def _create_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    exploded = posexplode(lit([list(template) for template in templates]))
    fields_df = spark.range(1, numPartitions=1).select(
        exploded.alias("template", "fields")
    )
    templates_df = fields_df.withColumns(
        {name: col("fields")[i] for i, name in enumerate(LicenseTemplate._fields)}
    )
    return templates_df.select(
        "template",
        "license",
        "family",
        split_normalized_words(text_or_empty()).alias("words"),
    )


def find_candidate_spans(
    docs: DataFrame,
    templates: DataFrame,
    scales: Sequence[WindowScale],
    n_bands: dict[WindowScale, int],
) -> DataFrame:
    """Return the text span (`stretch`) and word `offset` around each `doc`/`template` band collision.

    The lookup is a single pass with no shuffle of its own; only candidate spans leave the task.
    """
    margin = WIDE.width
    template_width = lit([scale.width for scale in scales])[col("template")]
    index = _compute_band_keys(
        _explode_windows(templates, array(struct(template_width, lit(1)))), n_bands
    )
    index = index.selectExpr(
        "key",
        "template",
        f"start - start % {margin} AS place",
        "size(words) AS n_words",
    )
    texts = docs.select(
        doc_key().alias("doc"), split_normalized_words(text_or_empty()).alias("words")
    )
    all_scales = array(*(struct(lit(s.width), lit(s.stride)) for s in n_bands))
    return (
        _compute_band_keys(_explode_windows(texts, all_scales), n_bands)
        .join(broadcast(index.distinct()), "key")
        .selectExpr(
            "doc",
            "template",
            f"greatest(start - start % {margin} - place - {2 * margin}, 0) AS offset",
            f"concat_ws(' ', slice(words, offset + 1, n_words + {4 * margin})) AS stretch",
        )
        .distinct()
    )


def _verify_candidate_spans(
    spans: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Keep spans that meet `min_containment` and have every template shingle ending in a number."""
    template_shingles = templates.withColumn(
        "wanted", array_distinct(_build_text_shingles(col("words")))
    )
    template_shingles = template_shingles.selectExpr(
        "*", "filter(wanted, part -> part RLIKE ' [0-9]+$') AS numbers"
    )
    return (
        spans.join(broadcast(template_shingles), "template")
        .withColumn("shingles", _build_text_shingles(split("stretch", " ")))
        .selectExpr(
            "*",
            "array_intersect(shingles, wanted) AS common",
            "if(size(array_except(numbers, common)) = 0, size(common) / size(wanted), 0) AS share",
            "offset + array_position(shingles, get(common, 0)) - 1 AS word",
        )
        .groupBy(
            "doc", "family", "license", "word", expr("word + size(words) AS after")
        )
        .agg(F.max("share").alias("share"))
        .filter(col("share") >= min_containment)
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Return each licence's best match per `doc`, resolving same-family overlaps by containment."""
    window_spec = window_spec_sql(["doc", "family"], "word, after, license")
    return (
        matches.selectExpr(
            "*",
            f"word >= max(after) OVER ({window_spec} {PRECEDING_ROWS_FRAME}) AS is_apart",
        )
        .selectExpr("*", f"count_if(is_apart) OVER ({window_spec}) AS notice")
        .selectExpr("*", "max(share) OVER (PARTITION BY doc, family, notice) AS best")
        .filter("share = best")
        .groupBy("doc", "license")
        .agg(
            *exprs(
                "max(share) AS containment",
                "max_by(word, (share, -word)) AS first_word",
            )
        )
        .groupBy("doc")
        .agg(
            expr(
                "sort_array(collect_list(struct(license, containment, first_word))) AS found"
            )
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    max_miss: float = 1e-3,
) -> DataFrame:
    """Add the names of the `licenses` detected in each document, and their `matches`.

    Each match has a `containment` score and a zero-based `first_word`; ties go to the earliest
    match. Version numbers must match the template exactly. When licences of the same family match
    the same passage, only the best is reported, or all of the best if tied. Texts without a licence
    notice, including empty texts, get empty arrays.
    """
    if not templates:
        raise ValueError("There must be a template.")
    templates_df = _create_templates_df(docs.sparkSession, templates)
    shingle_counts = [
        n - SHINGLE_WORDS + 1 for (n,) in templates_df.select(size("words")).collect()
    ]
    if min(shingle_counts) < 1:
        raise ValueError(f"Every template needs at least {SHINGLE_WORDS} words.")
    scales, n_bands = plan_lsh_bands(shingle_counts, min_containment, max_miss)
    cumulative_rows = list(
        itertools.accumulate(
            n * n_bands[scale] for n, scale in zip(shingle_counts, scales)
        )
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        batch_matches = []
        for _, template_ids in itertools.groupby(
            range(len(shingle_counts)), lambda i: cumulative_rows[i] // MAX_INDEX_ROWS
        ):
            batch = templates_df.filter(col("template").isin(list(template_ids)))
            spans = find_candidate_spans(docs, batch, scales, n_bands)
            batch_matches.append(
                scratch.save(_verify_candidate_spans(spans, batch, min_containment))
            )
        matches = write_and_reread(
            _select_best_matches(reduce(DataFrame.union, batch_matches))
        )

    def build_result(doc_matches: Column) -> Column:
        doc_matches = coalesce(doc_matches, array())
        return struct(
            doc_matches.license.alias("licenses"), doc_matches.alias("matches")
        )

    return join_doc_results(docs, matches, build_result)
