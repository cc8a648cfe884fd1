import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from slatecraft.llm.corpus import SCHEMAS
from slatecraft.session import write_and_reread
from slatecraft.sources.tables import get_table_path
from tests.llm.support import assert_passed_through, documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import list_data_files, frame

ITEM = generate_text("item", 20)
MENU = generate_text("menu", 10)
ESSAY = generate_text("essay", 300)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = frame(spark, SCHEMAS["benchmark"], [(0, ITEM)])
    benchmark.write.parquet(get_table_path(str(tmp_path), "benchmark"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder, output, odd_rows):
    rewrapped = "\n".join(
        " ".join(ESSAY.split()[i : i + 30]) for i in range(0, 300, 30)
    )
    injected_texts = {
        100: f"{MENU}\n{generate_text('first', 50)}",
        101: f"{MENU} today\n{generate_text('second', 50)}",
        102: ESSAY,
        103: rewrapped,
        104: f"{generate_text('quoting', 50)} {ITEM}",
        106: f"{ESSAY}\n{generate_text('remark', 20)}",
    }
    rows = odd_rows + [
        dict(doc_id=i, text=text, lang="aa") for i, text in injected_texts.items()
    ]
    docs = documents(
        spark, [*rows, dict(doc_id=105, text=generate_text("foreign", 50, "αβγδεζηθ"))]
    )
    docs.write.parquet(get_table_path(folder, "documents"))
    columns = docs.columns
    ids = {row["doc_id"] for row in collect_rows(docs)}
    dropped_ids = {}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = write_and_reread(stage(spark, docs, folder))
        assert docs.columns == columns
        assert_passed_through(retained_rows := collect_rows(docs))
        dropped_ids[name] = ids - (ids := {row["doc_id"] for row in retained_rows})

    assert dropped_ids.pop("language_id") - {4, 5, 6} == {0, 1, 2, 3, 105}
    assert list(dropped_ids.values()) == [{9, 106, -(2**63)}, {103}, {104}]
    assert [row["doc_id"] for row in retained_rows].count(8) == 1
    (cleaned_row,) = (row for row in retained_rows if row["doc_id"] == 101)
    assert (cleaned_row["text"], cleaned_row["n_chars"]) == (
        generate_text("second", 50),
        len(cleaned_row["text"]),
    )

    pipeline_df = corpus_pipeline.write_mix(spark, folder, output)
    assert_same_rows(
        pipeline_df,
        mixed_rows := collect_rows(
            mix_stage(spark, docs, folder).select(*pipeline_df.columns)
        ),
    )
    assert {row["doc_id"] for row in mixed_rows} <= ids and len(mixed_rows) > len(
        retained_rows
    )
    positions_per_file = (
        pq.read_table(file)["position"].to_pylist()
        for file in sorted(list_data_files(output))
    )
    assert [
        position for positions in positions_per_file for position in positions
    ] == list(range(len(mixed_rows)))


def test_empty_input(spark, folder, no_docs):
    no_docs.write.parquet(get_table_path(folder, "documents"))
    assert collect_rows(corpus_pipeline.run(spark, folder)) == []
