"""Distributed file listing and reading, without collecting paths on the driver.

Tasks access storage through PyArrow filesystems: local or mounted folders, S3, GCS, Azure, HDFS.
"""

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat_ws, explode, lit

from slatecraft.operators.groups import repartition_evenly
from slatecraft.session import checkpoint_and_measure, write_and_reread
from slatecraft.sources.stored import qualify_path

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BYTES_PER_TASK = 32 << 20
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST = 64 << 10


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and the path within it for a URI from `qualify_path`."""
    scheme, _, location = uri.rstrip("/").partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


def _expand_folders(entries: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each folder entry with its contents, treating missing folders as empty."""

    def list_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_filesystem(root)
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_pylist(
                [r for r in rows if not r["is_folder"]], batch.schema
            )
            for folder in (row["path"] for row in rows if row["is_folder"]):
                selector = fs.FileSelector(
                    base_path + folder, allow_not_found=True, recursive=recursive
                )
                folder_entries = [
                    {
                        "path": info.path.removeprefix(base_path),
                        "is_folder": info.type == fs.FileType.Directory,
                        "modified_at": info.mtime,
                        "n_bytes": info.size,
                    }
                    for info in filesystem.get_file_info(selector)
                ]
                yield pa.RecordBatch.from_pylist(folder_entries, batch.schema)

    expanded_df = repartition_evenly(entries).mapInArrow(list_contents, entries.schema)
    return expanded_df.filter("path NOT RLIKE '/[._]'")


def list_files(
    spark: SparkSession, root: str, levels: Sequence[Sequence[str] | None]
) -> DataFrame:
    """List the files under `root` with their relative `path`, `modified_at` and `n_bytes`.

    Each item in `levels` gives the folder names to list at that depth, or `None` for all. Entries
    are repartitioned across all tasks before the next level is listed. Below the last level, a
    single task lists each folder recursively. Names that start with `.` or `_` are skipped.
    """
    root = qualify_path(spark, root)
    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path",
        "true AS is_folder",
        "timestamp(NULL) AS modified_at",
        "bigint(NULL) n_bytes",
    )
    for folder_names in levels:
        if folder_names is None:
            entries = _expand_folders(entries, root, recursive=False)
        else:
            name_col = explode(lit(sorted(set(folder_names))).cast("array<string>"))
            subfolders = entries.filter("is_folder").withColumn("name", name_col)
            entries = subfolders.withColumn(
                "path", concat_ws("/", "path", "name")
            ).drop("name")
    files = _expand_folders(entries, root, recursive=True).filter("NOT is_folder")
    return files.selectExpr("substring(path, 2) AS path", "modified_at", "n_bytes")


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Materialize a file listing of `root` and add each file's bytes as `content`.

    A file is read only if its row passes the filters on the other columns and `content` is used.
    """
    spark = files.sparkSession
    root = qualify_path(spark, root)

    @arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        filesystem, base_path = resolve_arrow_filesystem(root)

        def read_file(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.readall()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    cost_expr = f"coalesce(sum(n_bytes + {_OPEN_COST}), 0) AS cost"
    files, metrics = checkpoint_and_measure(files, cost_expr, save=write_and_reread)
    n_tasks = max(
        spark.sparkContext.defaultParallelism, metrics["cost"] // _BYTES_PER_TASK
    )
    content_df = files.repartition(n_tasks, "path").withColumn(
        "content", read_content("path")
    )
    # Spark estimates size from the listing, so without this hint a join would broadcast every file.
    return content_df.hint("merge")
