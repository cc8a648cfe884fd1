"""Document builders and helpers for the tests. All texts are synthetic."""

import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatecraft.llm.corpus import SCHEMAS
from slatecraft.session import write_and_reread
from slatecraft.sources.tables import get_table_path
from tests.support.tables import frame

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = """doc found key words word line line_no id size host label row count _key kept score
    n_words n_tokens sections licenses clean_text fingerprint contaminated position epoch""".split()
PASSTHROUGH_VALUE = "as it came"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words: int, alphabet: str = "abcdefghijkl") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text: str, places) -> str:
    """Replace the words at the given positions with new words."""
    return " ".join(
        f"new{i}" if i in places else word for i, word in enumerate(text.split(" "))
    )


def make_documents(texts) -> list[dict]:
    return [
        dict(doc_id=i, text=text, lang=None, source=None)
        for i, text in enumerate(texts)
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Materialize the rows as a table, with extra columns to expose name collisions."""
    docs = frame(spark, SCHEMAS["documents"], rows).coalesce(3)
    return write_and_reread(
        docs.withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit(PASSTHROUGH_VALUE)))
    )


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), get_table_path(str(folder), name)
        )
    return str(folder)


def is_held_out(row: dict) -> bool:
    """Return whether the row is in the 20% held out from language and quality model training."""
    return zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0


def assert_passed_through(rows: list[dict], *overwritten: str) -> None:
    assert all(
        row[name] == PASSTHROUGH_VALUE
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in overwritten
    )


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in each column, empty and very long texts, and duplicate IDs and rows."""
    typical_text = f"{generate_text(1, 40)}\n\n{generate_text(2, 30)}"
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 + 3 = 15 | <#>",
        "One",
        "one TWO",
        "ÉTÉ été\xa0ß 日本語 🙂 x\x00y\x1cz",
        "la la la la la\nla la la la la\r\n \nla\tla la",
        typical_text,
        typical_text,
        "\n".join(generate_text(f"long {i}", 15) for i in range(4000)),
        generate_text(3, 30_000),
        "x" * 200_000,
    ]
    rows = [row | dict(lang="aa", source="s") for row in make_documents(texts)]
    rows += [rows[8]] * 2 + [rows[0]]
    null_id_row = dict(doc_id=None, lang="aa", source="t")
    rows += [
        null_id_row | dict(text=text) for text in (generate_text(4, 60), "?", None)
    ]
    rows += [
        dict(doc_id=50, text=generate_text(seed, 70), lang=None, source=None)
        for seed in (5, 6)
    ]
    return rows + [
        dict(doc_id=-(2**63), text=generate_text(4, 60), lang="aa", source="É")
    ]
