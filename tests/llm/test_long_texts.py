"""Run queries on a synthetic 400,000-line text. Any step quadratic in text length would hang."""

import random

import pytest

from slatecraft.llm import queries
from tests.llm.support import is_held_out, generate_text, write_corpus
from tests.support.compare import collect_rows

N_LINES, LONG, SHORT = 400_000, 1, 2
ITEM = generate_text("item", 20, "mnopqrstuv")
NOTICE = "Released under the MIT License."
N_WORDS = 2 * (N_LINES - 2) + 20 + 5

# For each query, a metric that depends on the end of the long text, and its expected value.
EXPECTED_METRICS = {
    queries.quality_rules: ("max(array(n_words, n_dup_lines))", [N_WORDS, 1]),
    queries.document_languages: ("max(lang_pred)", "aa"),
    queries.benchmark_contamination: ("max(contaminated)", True),
    queries.near_duplicates: ("max(component_id)", LONG),
    queries.deduplicated_lines: ("max(removed_lines)", [N_LINES - 3]),
    queries.source_mix: ("max(size)", N_WORDS),
    queries.quality_scores: ("max(predicted)", 0),
    queries.language_model_scores: ("max(n_tokens)", N_WORDS + 1),
    queries.section_token_counts: ("count(*)", N_LINES),
    queries.document_licenses: ("max(licenses)", ["MIT"]),
    queries.benchmark_search: ("max(rank)", 1),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    words = sorted(set(generate_text("vocabulary", 8000).split()))
    pairs = random.Random(0).sample(range(3000**2), N_LINES - 3)
    lines = [f"{words[pair // 3000]} {words[-1 - pair % 3000]}s" for pair in pairs]
    texts = {
        LONG: "\n".join([*lines, lines[0], ITEM, NOTICE]),
        SHORT: f"{generate_text(0, 80)}.",
    }
    rows = [
        dict(doc_id=doc_id, text=text, lang="aa", source="s")
        for doc_id, text in texts.items()
    ]
    assert not any(map(is_held_out, rows))
    return write_corpus(
        tmp_path_factory.mktemp("long"),
        documents=rows,
        benchmark=[dict(item_id=0, text=ITEM)],
        labels=[dict(doc_id=LONG, quality=0), dict(doc_id=SHORT, quality=1)],
    )


@pytest.mark.parametrize("query", EXPECTED_METRICS)
def test_long_text_is_processed_without_truncation(spark, folder, query):
    metric_expr, expected = EXPECTED_METRICS[query]
    actual = (
        query(spark, folder)
        .filter(f"doc_id = {LONG}")
        .selectExpr(f"{metric_expr} AS figure")
    )
    assert collect_rows(actual) == [dict(figure=expected)]
