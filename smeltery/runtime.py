"""Shared scratch storage, lineage truncation and concurrent submission of independent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.sources.files import TemporaryFolder, escape_glob

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_application_folders_lock = threading.Lock()
_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    parent_dir = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent_dir)
    with _application_folders_lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(spark, parent_dir)
        return _application_folders[cache_key]


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for a ``with`` block and delete it on exit.

    This prevents long-running applications, such as streaming jobs, from filling shared storage.
    """
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path in shared storage.

    The path is scoped to the enclosing :func:`scratch_space` block, or else to the application.
    """
    folder = _block_folder.get() or _application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex[:12]}"


def snapshot(
    df: DataFrame, prefix: str = "snapshot", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back.

    Unlike a cache, the data survives executor loss. Unlike an RDD checkpoint, it supports
    column pruning and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    return stored_at(df, scratch_path(df.sparkSession, prefix), partition_by)


def snapshot_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Return a :func:`snapshot` of the result of ``build_df``, deleting intermediate snapshots."""
    path = scratch_path(spark, prefix)
    with scratch_space(spark):
        return stored_at(build_df(), path)


def stored_at(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to the new directory ``path`` and read it back."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a load report, using Arrow to avoid a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all jobs, then returns their results in submission order or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
