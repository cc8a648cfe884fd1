"""Shared streaming utilities: file sources, sink tables and job execution."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from slatecraft.operators.groups import latest_per_key
from slatecraft.sources.committed import CommittedTable
from slatecraft.sources.tables import SCHEMAS

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Compaction fan-in: the number of batches merged into one at each tier.
_MERGE_WIDTH = 8


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    staging_dir: str,
    n_batches: int = 3,
) -> DataFrame:
    """Replay an archived table in about `n_batches` micro-batches to test a streaming job.

    The table is split, in stored order, into files in `staging_dir`, which must not exist yet. To
    backfill directly from a table's files without copying them, use `read_file_stream`.
    """
    reader = spark.read.schema(SCHEMAS[table_name])
    rows = reader.parquet(path)
    rows.write.option("maxRecordsPerFile", math.ceil(rows.count() / n_batches)).parquet(
        staging_dir
    )
    n_files = len(reader.parquet(staging_dir).inputFiles())
    return read_file_stream(
        spark, staging_dir, table_name, max(1, n_files // n_batches)
    )


def make_upsert_resolver(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a `BatchLog` resolver that keeps the row from the latest batch for each key."""
    return lambda rows: latest_per_key(rows, keys, "batch_id")


class BatchLog:
    """A merge-on-read table with one commit per micro-batch. `resolver` selects the current rows.

    Writes are idempotent: a batch retried after a failure overwrites its own rows. Completed
    batches are resolved and compacted in tiers, so both the files opened per read and the rewrites
    per row grow only logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolver: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        schema = f"{schema}, batch_id bigint"
        self._table = CommittedTable(spark, path, schema, ["batch_id"], in_folders=True)
        self._settle = resolver

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, first compacting earlier batches if a tier is full."""
        n_to_compact = 1
        while batch_id and batch_id % (n_to_compact * _MERGE_WIDTH) == 0:
            n_to_compact *= _MERGE_WIDTH
        if n_to_compact > 1:
            compaction_filter = col("batch_id").between(
                batch_id - n_to_compact, batch_id - 1
            )
            self._put(
                self._settle(self._table.read(compaction_filter)),
                batch_id - 1,
                compaction_filter,
            )
        self._put(rows, batch_id, col("batch_id") == batch_id)

    def _put(self, rows: DataFrame, batch_id: int, replace_where: Column) -> None:
        self._table.replace(rows.withColumn("batch_id", lit(batch_id)), replace_where)

    def read(self) -> DataFrame:
        """Return the current rows, as selected by the resolver."""
        return self._settle(self._table.read()).drop("batch_id")


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output table."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the output table.

        `state_partitions` is fixed permanently when a query first starts. Spark reads it from the
        session's shuffle partitions setting, so that setting is overridden during startup.
        """
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions
        )
        try:
            query = self.writer.trigger(availableNow=True).start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
        query.awaitTermination()
        return self.read()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Return a writer that passes the updated rows of each micro-batch to `process_batch`."""
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
