"""Corpus table schemas, document keys, and helpers for joining results to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, crc32, row_number, struct, xxhash64

from slatecraft.llm.text import text_or_empty
from slatecraft.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC-32 of `doc_id` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def doc_key(*extra_cols: str) -> Column:
    """Build the key that identifies and orders documents. It is never null, so is a safe join key.

    `extra_cols` names additional columns that must match for two rows to be the same document.
    """
    return struct("doc_id", xxhash64(text_or_empty(), *extra_cols).alias("digest"))


def get_temp_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, docs.columns)))


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct `result` as a column."""
    temp_col = get_temp_column_name(docs)
    nested = docs.withColumn(temp_col, result)
    fields = nested.schema[temp_col].dataType.names
    return nested.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_fields: Callable[[Column], Column],
    key: Column | None = None,
) -> DataFrame:
    """Left join `results` to the documents and add the fields of `build_fields(found)`.

    `results` has the columns `doc` (a unique join key) and `found`, which is null after the join
    for unmatched documents. The key is computed before the join to avoid shuffling text that is not
    needed downstream.
    """
    temp_col = get_temp_column_name(docs)
    keyed = docs.withColumn(f"{temp_col}doc", doc_key() if key is None else key)
    renamed = results.select(
        col("doc").alias(f"{temp_col}doc"), col("found").alias(temp_col)
    )
    joined = keyed.join(renamed, f"{temp_col}doc", "left")
    return with_struct_fields(joined, build_fields(col(temp_col))).drop(
        temp_col, f"{temp_col}doc"
    )


def select_documents(
    docs: DataFrame, selection: DataFrame, key: Column | None = None
) -> DataFrame:
    """Join each row of `selection` to one row of document `doc`, keeping its extra columns.

    Rows are deduplicated before the shuffle, keeping the one whose non-text columns sort first.
    """
    key_col = get_temp_column_name(docs)
    metadata = docs.drop("text")
    order = struct(metadata["*"]).cast("string")
    # Stored keys have nullable fields. Cast now, as a cast in the join would reshuffle the text.
    typed_key = (doc_key() if key is None else key).cast(
        selection.schema["doc"].dataType
    )
    deduplicated = (
        docs.withColumn(key_col, typed_key)
        .withColumn(
            f"{key_col}no",
            row_number().over(Window.partitionBy(key_col).orderBy(order)),
        )
        .filter(col(f"{key_col}no") == 1)
    )
    extra_cols = selection.drop("doc").columns
    joined = deduplicated.drop(*extra_cols).join(
        selection.withColumnRenamed("doc", key_col), key_col
    )
    return joined.drop(key_col, f"{key_col}no")
