"""Helpers for applying Arrow functions to a DataFrame's texts in size-bounded batches."""

import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import smeltery
from smeltery.llm.words import sizes_to_offsets
from smeltery.runtime import shared_folder
from smeltery.sources.files import FileSystem, TemporaryFolder

# Intermediate arrays are tens of times larger than their text, so texts are processed in slices.
SLICE_BYTES = 1 << 20
# Fixed per-row overhead, so that empty texts also count toward the slice size.
_BYTES_PER_ROW = 256
# This much data is too little to justify a core for reading, but enough to justify one for scoring.
_BYTES_PER_CORE = 4 << 20

# Spark's default is 64 MB, and the executor and its Python worker hold several copies of a batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = SLICE_BYTES

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by the Python workers, once per application."""
    package_dir = Path(smeltery.__file__).parent
    with _ship_lock:
        if (
            spark.sparkContext.applicationId in _shipped_app_ids
            or not package_dir.is_dir()
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        folder = TemporaryFolder(spark, shared_folder(spark))
        path = folder.absolute(f"{folder.path}/{folder.path.rpartition('/')[2]}.zip")
        folder.create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(spark.sparkContext.applicationId)


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(text: Column | str = "text") -> Column:
    """Convert null to an empty string and invalid UTF-8 to the replacement character."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files, which Spark would read with too few tasks."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) <= cores // 2:
        return df
    total_bytes = sum(
        FileSystem(df.sparkSession, path).size(path) for path in map(unquote, files)
    )
    return (
        df.repartition(cores)
        if SLICE_BYTES < total_bytes <= cores * _BYTES_PER_CORE
        else df
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches, ending each at the row where ``text`` reaches ``target_bytes``."""
    slices, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW
        )
        start = 0
        while start < len(batch):
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            slices.append(batch.slice(start, end - start))
            start, remaining_bytes = end, remaining_bytes - (
                offsets[end] - offsets[start]
            )
            if remaining_bytes <= 0:
                yield pa.concat_batches(slices)
                slices, remaining_bytes = [], target_bytes
    if slices:
        yield pa.concat_batches(slices)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield tuples of columns in ``schema`` order.

    Sets a small Arrow batch size on the session if none is configured.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Workers are reused and would otherwise retain the peak memory of every operator they ran.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the rows of each partition, buffering only about one slice at a time."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            step = len(batch) * SLICE_BYTES // (batch.nbytes + 1) + 1
            for start in range(0, len(batch), step):
                yield from zip(
                    *(column.to_pylist() for column in batch.slice(start, step).columns)
                )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows, buffered_bytes = [], 0
        for row in func(iter_rows(batches)):
            rows.append(row)
            buffered_bytes += sum(map(sys.getsizeof, row))
            if buffered_bytes > 4 * SLICE_BYTES:
                yield tuple(zip(*rows))
                rows, buffered_bytes = [], 0
        if rows:
            yield tuple(zip(*rows))

    return map_batches(df, process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
    text: Column | None = None,
) -> DataFrame:
    """Return each row's ``keep`` columns, followed by those ``func`` computes from its text.

    The ``text`` expression must be non-null and defaults to :func:`text_or_empty`. A computed
    column replaces a ``keep`` column of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_names = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    inputs = [
        quoted(name).alias(f"kept_{i}") for i, name in enumerate(passthrough_names)
    ]
    text = text_or_empty() if text is None else text
    df = repartition_small_input(docs.select(*inputs, text.alias("text")))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rebatch_by_size(batches, slice_bytes):
            yield *batch.columns[:-1], *func(batch["text"])

    schema = StructType(df.schema.fields[:-1] + result_schema.fields)
    return map_batches(df, process_partition, schema).toDF(
        *passthrough_names, *result_schema.names
    )


def filter_by_operator(
    docs: DataFrame, operator: Callable[..., DataFrame], condition: Column
) -> DataFrame:
    """Return the original rows whose ``operator(docs, keep=...)`` result satisfies ``condition``.

    Columns pass through the operator under collision-free aliases, so no join is needed.
    """
    aliases = [
        "text" if name == "text" else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    results = operator(docs.toDF(*aliases), keep=aliases)
    return results.filter(condition).select(*aliases).toDF(*docs.columns)
