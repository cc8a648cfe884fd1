"""Queries that run each corpus operator with its production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slatecraft.llm.collocations import mine_collocations
from slatecraft.llm.corpus import in_fold, read_corpus
from slatecraft.llm.decontamination import flag_contaminated
from slatecraft.llm.language_id import fit_language_filters, identify_language
from slatecraft.llm.language_model import score_documents
from slatecraft.llm.lexical_search import rank_documents
from slatecraft.llm.licenses import scan_licenses
from slatecraft.llm.line_dedup import deduplicate_lines
from slatecraft.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from slatecraft.llm.quality_classifier import fit_line_model, score_quality
from slatecraft.llm.quality_rules import apply_quality_rules
from slatecraft.llm.simhash import find_near_duplicate_groups
from slatecraft.llm.token_counts import count_tokens, line_sections
from slatecraft.llm.warc import read_records, write_archive
from slatecraft.session import ScratchSpace, write_and_reread

MIN_GOOD_SCORE = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with at most two epochs and cyclic weights 5, 2, 1."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget_share=1.5, max_epochs=2
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, per-source boilerplate counts and quality flags."""
    return apply_quality_rules(read_corpus(spark, data_dir), host="source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds `held_out` from training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    filters = fit_language_filters(docs.filter("NOT held_out"))
    return identify_language(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps benchmark items."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "overlaps"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ID in its connected component.

    Documents are linked when their fingerprints are within Hamming distance 2.
    """
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=2
    )
    hex_fingerprint = "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint"
    return groups.selectExpr("doc_id", hex_fingerprint, "component_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with a Jaccard similarity of at least 0.8 to an earlier line in the corpus."""
    cleaned = deduplicate_lines(read_corpus(spark, data_dir), min_jaccard=0.8)
    return cleaned.select("doc_id", "n_lines", "removed_lines", "clean_text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix, along with its source's target."""
    return plan_standard_mix(read_corpus(spark, data_dir)).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one of five folds `held_out` from training."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    model = fit_line_model(docs, labels.filter(~in_fold(0, 5)))
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int")
    return score_quality(docs, model).select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log10 probability, with one of seven folds `held_out`."""
    scored = score_documents(read_corpus(spark, data_dir), ~in_fold(2, 7), order=3)
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.selectExpr("doc_id", "NOT is_training AS held_out", *metric_cols)


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each line of each document, using the vocabulary in `TOKENIZER_DIR`."""
    rank_file = Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    doc_counts = count_tokens(read_corpus(spark, data_dir), line_sections(), rank_file)
    section_counts = doc_counts.selectExpr(
        "doc_id",
        "n_tokens AS doc_tokens",
        "posexplode_outer(sections) AS (section_no, section)",
    )
    return section_counts.select("doc_id", "section_no", "section.*", "doc_tokens")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their match locations."""
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id", "licenses", "matches"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-4 words that occur at least 30 times."""
    docs = read_corpus(spark, data_dir)
    return mine_collocations(
        docs, top=2000, absorbed_percent=80, min_count=30, max_words=4
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read back each page's record."""
    with ScratchSpace(spark) as scratch:
        archive_dir = scratch.new_path()
        write_archive(
            read_corpus(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
        )
        records = write_and_reread(
            read_records(spark, archive_dir, with_payloads=False)
        )
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to"
    )
    revisits = records.join(originals, "refers_to_id")
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return rank_documents(docs, benchmark, k=10, k1_tenths=8, b_percent=75)
