"""Co-locate a large table's rows by key using bucketed Parquet instead of a shuffle.

A shuffle compresses whole rows, while Parquet compresses by column and needs well under half the
space. Spark joins a bucketed table in place and shuffles only the other side.
"""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery.runtime import scratch_path
from smeltery.sources.files import FileSystem

# Up to this many rows, shuffling a table is faster than bucketing it.
SMALL_TABLE_ROWS = 250_000
ROWS_PER_BUCKET = 2_000_000
PARENT_ROWS_PER_BUCKET = 500_000
# Each task writes one file per bucket, so a shuffle is cheaper above this limit.
MAX_BUCKETS = 256

# Minimum size of a broadcast row: a key and one value.
_BROADCAST_ROW_BYTES = 16

# Keep write buffers small, because a task has all its files open at once.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": 2 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.dictionary.page.size": 16 << 10,
}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_open_files_lock = threading.Lock()


@dataclass(frozen=True)
class Bulk:
    """Lookup join hints for a large table: its size in ``rows`` and required output ``columns``.

    Rows are sorted by ``order`` within each bucket to benefit the downstream write.
    """

    rows: int
    columns: Sequence[str]
    order: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], order: Sequence[str] = ()
    ) -> "Bulk | None":
        """Return hints, or None for a small table. Counts ``df``, so cheap only if materialized."""
        row_count = df.count()
        return cls(row_count, columns, order) if row_count > SMALL_TABLE_ROWS else None

    def before(self, keys: Sequence[str]) -> "Bulk":
        """Return the hints for a lookup that is followed by further lookups on ``keys``."""
        return Bulk(self.rows, [*self.columns, *keys]) if keys else self

    def buckets(self, parent: DataFrame) -> int:
        """Return the bucket count for a join with ``parent``, or 0 to skip bucketing."""
        spark = parent.sparkSession
        parent_rows = parent.count()
        if (
            parent_rows * _BROADCAST_ROW_BYTES
            <= spark._jconf.autoBroadcastJoinThreshold()
        ):
            return 0
        num_buckets = (
            max(self.rows // ROWS_PER_BUCKET, parent_rows // PARENT_ROWS_PER_BUCKET) + 1
        )
        if num_buckets > MAX_BUCKETS:
            return 0
        return max(num_buckets, min(spark.sparkContext.defaultParallelism, MAX_BUCKETS))


@contextmanager
def _concurrent_file_writers(spark: SparkSession, files: int) -> Iterator[None]:
    """Temporarily let each task write up to ``files`` files without sorting its rows by file."""
    with _open_files_lock:
        previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
        # Add one because Spark falls back to sorting when the limit is reached, not exceeded.
        spark.conf.set(_OPEN_FILES_SETTING, files + 1)
        try:
            yield
        finally:
            spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def materialize_bucketed(df: DataFrame, buckets: int, *keys: str) -> DataFrame:
    """Materialize ``df`` as buckets in scratch space so joins on ``keys`` don't shuffle it."""
    spark = df.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    path = scratch_path(spark, "buckets")
    writer = df.write.options(**_FILE_OPTIONS).bucketBy(buckets, *keys)
    try:
        with _concurrent_file_writers(spark, buckets):
            writer.saveAsTable(
                table_name, "parquet", path=FileSystem(spark, path).absolute(path)
            )
        return spark.table(table_name)
    finally:
        # Drops only the catalog entry. The files remain and the DataFrame keeps its bucket spec.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
