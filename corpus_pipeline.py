"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns. In every stage, null text is treated as empty, text is
never truncated, empty input produces empty output, and extra columns pass through regardless of
their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    greatest,
    length,
    lit,
    size,
    split,
    struct,
)

from slatecraft.llm.corpus import read_corpus
from slatecraft.llm.decontamination import flag_contaminated
from slatecraft.llm.language_id import fit_language_filters, identify_language
from slatecraft.llm.line_dedup import deduplicate_lines
from slatecraft.llm.queries import plan_standard_mix
from slatecraft.llm.simhash import drop_near_duplicates
from slatecraft.session import ScratchSpace, new_work_folder, write_and_reread

# A document that loses most of the characters in its distinct lines is a remnant of a duplicate,
# which fingerprinting would miss. Losses up to this size may be boilerplate and are always allowed.
BOILERPLATE_CHARS = 500


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the input in `row` so results cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are not typical of any language in the corpus.

    Texts with no letters are dropped. If no row has a `lang` label to train on, all rows are
    dropped. Duplicate rows are kept or dropped together.
    """
    identified = identify_language(_wrap_rows(docs), fit_language_filters(docs))
    return identified.filter("is_typical").select("row.*")


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, then drop documents that lose too much text.

    Overwrites `text` and `n_chars`. Duplicate rows are not deduplicated against each other.
    """
    cleaned = deduplicate_lines(_wrap_rows(docs), min_jaccard=0.8)
    text = col("clean_text")
    row = (
        col("row")
        .withField("text", text)
        .withField("n_chars", length(text).cast("long"))
    )
    has_lines = col("n_lines") > size("removed_lines")
    distinct_text = array_join(array_distinct(split("row.text", "\n")), "\n")
    removed_chars = length(distinct_text) - length(text)
    has_enough_text = removed_chars <= greatest(length(text), lit(BOILERPLATE_CHARS))
    return (
        cleaned.filter(has_lines & has_enough_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep a single row for the first document in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    flagged = flag_contaminated(
        _wrap_rows(docs), read_corpus(spark, data_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the ordered training mix: one row per document copy, with `position` and `epoch`.

    Existing columns with those names are overwritten. A null `source` counts as a separate source.
    """
    return plan_standard_mix(docs).documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", remove_duplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def write_mix(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage.

    Writes the mix to the new directory `output_dir`. Reading its files in name order yields rows
    sorted by `position`.
    """
    docs = read_corpus(spark, data_dir)
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, data_dir))
        return write_and_reread(final_stage(spark, docs, data_dir), output_dir)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix from `documents` and write it under `spark.checkpoint.dir`."""
    return write_mix(spark, data_dir, new_work_folder(spark, "mix"))
