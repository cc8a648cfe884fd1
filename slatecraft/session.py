"""Spark session configuration, checkpointing and shared storage for intermediate results."""

import functools
import itertools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Self

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from slatecraft.functions import exprs

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HTML compresses so well that one megabyte of shuffle data takes many seconds to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Each row of a page table holds a full HTML page, so scans need smaller batches.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Streams that accept arbitrarily late data keep more state than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every sort and aggregate in a task allocates a memory page up front, by default up to 64 MB.
    "spark.buffer.pageSize": "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Session UUID -> (number of active writes, original value of the shuffle cleanup setting).
_writes: dict[str, tuple[int, str]] = {}
_writes_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("slatecraft")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def fork_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same SparkContext and config as `spark`, overridden by `settings`.

    This lets a job use its own planner settings without affecting other threads.
    """
    forked_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - forked_session.conf.getAll.items():
        # The builder also records static configs set too late to take effect; Spark rejects those.
        if forked_session.conf.isModifiable(key) or not key.startswith("spark."):
            forked_session.conf.set(key, value)
    return forked_session


def rebind_to_session(session: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind `rows` so that it is planned by another session in the same application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    rebound_df = session.table(
        f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    session.catalog.dropGlobalTempView(view_name)
    return rebound_df


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary folder, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="slatecraft-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. `spark.checkpoint.dir` is required except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_folder().name)
    return configured_dir or sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs without an explicit output folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def overlapping_checkpoints(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an asynchronous `checkpoint`, so a loop can plan its next iteration during the write.

    Each checkpoint waits for the previous one to finish. Exiting the block waits for the last one.
    """
    get_shared_folder(spark)

    @inheritable_thread_target(spark)
    def write_checkpoint(rdd: RDD) -> None:
        # Any job on the RDD triggers its lazy checkpoint, and a zero-partition job adds no work.
        rdd.context.runJob(rdd, list, partitions=[])

    with ThreadPoolExecutor(1) as pool:
        pending_write = pool.submit(lambda: None)

        def checkpoint_async(rows: DataFrame) -> DataFrame:
            nonlocal pending_write
            checkpointed_df = rows.checkpoint(eager=False)
            rdd = checkpointed_df.rdd
            pending_write.result()
            pending_write = pool.submit(write_checkpoint, rdd)
            return checkpointed_df

        yield checkpoint_async
        pending_write.result()


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it completes.

    The setting is session-wide, so when blocks overlap, the last one to exit restores it.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _writes_lock:
        ref_count, original_value = _writes.get(session_id) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _writes[session_id] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _writes_lock:
            ref_count, original_value = _writes.pop(session_id)
            if ref_count > 1:
                _writes[session_id] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _round_trip_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` to Parquet and read it back, deleting the shuffle files it no longer needs."""
    with shuffle_cleanup(rows.sparkSession):
        rows.write.options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_and_reread(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet so that downstream plans get accurate size statistics.

    A `checkpoint` inherits its plan's size estimate, which compounds across iterative joins. `path`
    defaults to a new location in the shared folder and must not already exist.
    """
    return _round_trip_parquet(rows, path or new_work_folder(rows.sparkSession, "step"))


class ScratchSpace:
    """A temporary folder for one job's intermediate tables, deleted when the `with` block exits.

    Data needed after the block must be saved elsewhere, for example with `write_and_reread`.
    `options` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str] | None = None):
        self._spark, self._options = spark, options or {}
        self._folder = new_work_folder(spark, "scratch")
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        filesystem, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        filesystem.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return an unused path inside the scratch folder."""
        return f"{self._folder}/{next(self._numbers)}"

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a Parquet table that survives executor loss."""
        return _round_trip_parquet(rows, self.new_path(), **self._options)


class SnapshotStore:
    """Named intermediate tables under `folder` that a job can reuse after a restart.

    If the `with` block exits without an exception, the tables written by this instance are deleted.
    """

    _MARK = "_COMPLETE"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._written: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *exc_details) -> None:
        for path in () if exc_type else self._written:
            filesystem, hadoop_path = resolve_hadoop_path(self._spark, path)
            filesystem.delete(hadoop_path, True)

    def find(self, name: str) -> DataFrame | None:
        """Return the named table, or None if no fully written copy exists."""
        filesystem, pattern = resolve_hadoop_path(
            self._spark, f"{self._folder}/{name}.*/{self._MARK}"
        )
        markers = filesystem.globStatus(pattern)
        return (
            self._spark.read.parquet(str(markers[0].getPath().getParent()))
            if markers
            else None
        )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` and read it back. `name` is the cache key and must identify all inputs."""
        path = f"{self._folder}/{name}.{uuid.uuid4().hex}"
        self._written.append(path)
        rows.write.parquet(path)
        filesystem, marker_path = resolve_hadoop_path(
            self._spark, f"{path}/{self._MARK}"
        )
        filesystem.createNewFile(marker_path)
        return self._spark.read.schema(rows.schema).parquet(path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`, on any storage that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def checkpoint_and_measure(
    rows: DataFrame,
    *aggregates: str,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
) -> tuple[DataFrame, dict]:
    """Save `rows` and compute named global aggregates in the same pass."""
    observation = Observation()
    saved_df = save(rows.observe(observation, *exprs(*aggregates)))
    return saved_df, observation.get
