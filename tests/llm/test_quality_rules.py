import random
import re
from collections import Counter

import duckdb

from slatecraft.llm import queries, queries_sql
from slatecraft.llm.corpus import read_corpus
from slatecraft.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    hash_lines,
)
from tests.llm.support import (
    assert_passed_through,
    documents,
    make_documents,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows


def run_reference_sql(docs) -> list[dict]:
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text", "source").toArrow())
        return conn.sql(queries_sql.QUALITY_RULES).to_arrow_table().to_pylist()


def normalize_lines(text: str | None) -> list[tuple]:
    lines = re.sub("[0-9]+", "0", (text or "").lower()).split("\n")
    return [tuple(words) for line in lines if (words := split_words(line))]


def brute_force_quality_rules(rows: list[dict]) -> list[dict]:
    distinct_docs = {(row["source"], row["doc_id"], row["text"]) for row in rows}
    docs_per_host = Counter(
        host for host, _, text in distinct_docs if split_words(text)
    )
    docs_per_line = Counter(
        (host, line)
        for host, _, text in distinct_docs
        for line in set(normalize_lines(text))
    )
    frequent_lines = {
        key
        for key, n in docs_per_line.items()
        if n > 20 or (n >= 3 and 20 * n > docs_per_host[key[0]])
    }
    results = []
    for row in rows:
        words = split_words(row["text"])
        counts = Counter(trigrams := list(zip(words, words[1:], words[2:])))
        starts = (i for i, trigram in enumerate(trigrams) if counts[trigram] > 1)
        repeated_indices, host = {i + k for i in starts for k in range(3)}, row[
            "source"
        ]
        removed_lengths = [
            len(line)
            for line in normalize_lines(row["text"])
            if (host, line) in frequent_lines
        ]
        n_remaining = len(words) - sum(removed_lengths)
        is_depleted = bool(removed_lengths) and (
            n_remaining < 20 or 2 * n_remaining < len(words)
        )
        is_kept = (
            len(words) >= 50
            and 2 * len(repeated_indices) <= len(words)
            and not is_depleted
        )
        metrics = dict(
            n_words=len(words),
            n_repeat_words=len(repeated_indices),
            n_removed_words=sum(removed_lengths),
        )
        results.append(
            metrics | dict(doc_id=row["doc_id"], depleted=is_depleted, kept=is_kept)
        )
    return results


def test_quality_rules_match_brute_force(spark):
    rng = random.Random(0)
    boilerplate = [f"{generate_text(f'shared {i}', 5 + i)} {{}}" for i in range(40)]

    def make_text(seed: int) -> str:
        sampled = rng.choices(
            boilerplate, [1 / rank for rank in range(1, 41)], k=rng.randrange(6)
        )
        variants = (
            rng.choice([line, line.upper()]).format(rng.randrange(99))
            for line in sampled
        )
        return "\n".join([generate_text(seed, rng.randrange(80)), *variants])

    hosts = ["large"] * 8 + ["small", None]
    rows = [dict(doc_id=i, source=hosts[i % 10], text=make_text(i)) for i in range(600)]
    expected = brute_force_quality_rules(rows := rows + rows[:20])
    assert any(row["depleted"] and row["n_words"] >= 50 for row in expected)
    assert_same_rows(
        apply_quality_rules(documents(spark, rows)).select(*expected[0]), expected
    )


def test_query_matches_sql(spark, data_dir):
    assert_same_rows(
        queries.quality_rules(spark, data_dir),
        run_reference_sql(read_corpus(spark, data_dir)),
    )


def test_edge_case_rows_match_sql(odd_docs):
    rows = collect_rows(apply_quality_rules(odd_docs))
    expected = run_reference_sql(odd_docs)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert_passed_through(rows, "kept", "n_words", "clean_text")
    (repetitive_doc,) = (row for row in rows if row["doc_id"] == 7)
    assert (
        repetitive_doc["n_words"],
        repetitive_doc["n_repeat_words"],
        repetitive_doc["n_dup_lines"],
    ) == (13, 13, 0)


def test_line_frequency_counts_distinct_documents_per_host(spark):
    menu = "Page {} of  the MENU"
    notice = generate_text("notice", 80)
    bodies = [generate_text(i, 60) for i in range(8)]
    rows = make_documents(
        [
            f"{menu.format(1)}\n\n{bodies[0]}",
            f"{bodies[1]}\n{menu.format(22).lower()}\n{menu.format(3)}",
            f"{menu.format(4)}\n{bodies[2]}\n{notice}",
            f"{notice}\n{bodies[3]} {bodies[4]}",
            notice,
        ]
    )
    # On this host the menu occurs five times across three rows, but in only two distinct documents.
    duplicate_doc = dict(
        doc_id=5, source="b", text=f"{menu.format(1)}\n{bodies[5]}\n{menu.format(1)}"
    )
    rows += [
        duplicate_doc,
        duplicate_doc,
        dict(doc_id=6, source="b", text=f"{menu.format(1)}\n{bodies[6]}"),
    ]
    actual = collect_rows(apply_quality_rules(documents(spark, rows)).orderBy("doc_id"))
    assert [row["clean_text"] for row in actual] == [
        f"\n{bodies[0]}",
        bodies[1],
        bodies[2],
        f"{bodies[3]} {bodies[4]}",
        "",
        *(row["text"] for row in rows[5:]),
    ]
    assert [row["doc_id"] for row in actual if not row["kept"]] == [2, 4]


def test_absolute_threshold_applies_to_large_hosts(spark):
    boilerplate = ["four times"] * 4 + ["five times"] * 5 + [""] * 191
    docs = documents(
        spark,
        make_documents(
            f"{line}\n{generate_text(i, 9)}" for i, line in enumerate(boilerplate)
        ),
    )
    modified_df = apply_quality_rules(
        docs, limits=QualityThresholds(max_docs=4)
    ).filter("n_removed_lines > 0")
    assert sorted(row["doc_id"] for row in collect_rows(modified_df)) == [4, 5, 6, 7, 8]


def test_query_prunes_text_column_from_join(spark, data_dir):
    plan = queries.quality_rules(spark, data_dir)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert "text" not in list(plan.schema().fieldNames())


def test_empty_input(no_docs):
    assert collect_rows(apply_quality_rules(no_docs)) == []


def test_text_is_hashed_before_exploding_lines(odd_docs):
    plan = (
        hash_lines(odd_docs, "source")._jdf.queryExecution().executedPlan().toString()
    )
    assert "text#" not in plan.partition("Generate")[0]
