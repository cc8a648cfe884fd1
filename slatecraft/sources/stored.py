"""Plain Parquet tables for ledgers and reports, with support for idempotent writes.

Results that a rerun could not reproduce are stored in a `committed.CommittedTable` instead.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from slatecraft.operators.groups import join_lookup
from slatecraft.session import resolve_hadoop_path

IDS_PER_PARTITION = 256


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches anything."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and with its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def id_range_partition(key: str, ids_per_partition: int) -> Column:
    """Return a range partition column for a high-cardinality id.

    Keep `ids_per_partition` fixed per table. New ids add partitions instead of enlarging them,
    so the cost of rewriting a partition is independent of table size.
    """
    return expr(f"{key} DIV {ids_per_partition:d}")


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet directory with an explicit schema. It reads as empty until the first write."""

    spark: SparkSession
    path: str
    schema: str | StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def has_data(self, partition_values: Collection | None = None) -> bool:
        """Return whether data exists, optionally for given values of the first partition column."""
        return path_exists(self.spark, f"{self._folders(partition_values)}/[!_.]*")

    def read(self, partition_values: Collection | None = None) -> DataFrame:
        """Read the table, optionally pruned to `partition_values` of the first partition column.

        Files in pruned partitions are not listed.
        """
        if not self.has_data(partition_values):
            return create_empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(self._folders(partition_values)).select(*self._columns())

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        if not self.has_data():
            return df
        return df.join(self.read().select(*keys).distinct(), list(keys), "left_anti")

    def append(self, df: DataFrame) -> None:
        """Append rows without repartitioning."""
        self._writer(df).save(self.path, mode="append")

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose key is not in the table."""
        self.append(self.missing(df, keys))

    def replace_partitions(
        self, df: DataFrame, scope: Collection | None = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in `df` and truncate the others within `scope`.

        `scope` lists values of the first partition column, or is `None` for the whole table.
        Rebalancing gives small partitions one file each and spreads large ones over many tasks.
        """
        if rebalance:
            df = df.hint("rebalance", *self.partition_by)
        existing_files = self._files(scope)
        self._writer(df.sortWithinPartitions(*self.partition_by, *self.sort_by)).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )
        # Dynamic overwrite skips partitions that receive no rows, leaving stale files behind.
        stale_files = existing_files and existing_files & self._files(scope)
        for partition in {file.rpartition("/")[0] for file in stale_files}:
            self._writer(create_empty_table(self.spark, self.schema)).save(
                unquote(partition), mode="overwrite", partitionOverwriteMode="static"
            )

    def replace_keys(self, df: DataFrame, keys: DataFrame) -> None:
        """Replace the stored rows matching `keys` with `df`, even if `df` is empty.

        `keys` must include the first partition column; only those partitions are rewritten.
        """
        affected_partitions = []
        if self.has_data():
            affected_partitions = keys.agg(collect_set(self.partition_by[0])).first()[0]
        unmatched = join_lookup(
            self.read(affected_partitions), keys, keys.columns, "left_anti"
        )
        self.replace_partitions(
            unmatched.unionByName(df.select(*self._columns())), affected_partitions
        )

    def _folders(self, partition_values: Collection | None) -> str:
        if partition_values is None:
            return self.path
        return f"{self.path}/{self.partition_by[0]}={{{','.join(map(str, partition_values))}}}"

    def _files(self, partition_values: Collection | None) -> set[str]:
        return set(
            self.read(partition_values).inputFiles()
            if self.has_data(partition_values)
            else ()
        )

    def _columns(self) -> list[str]:
        schema = self.schema
        return (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.select(*self._columns())
            .write.format("parquet")
            .partitionBy(*self.partition_by)
        )
