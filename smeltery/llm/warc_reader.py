"""Read WARC archives in parallel splits, verifying every record boundary.

A task that starts mid-file can't distinguish a real record from one embedded in a payload, so
tasks only emit candidates, each with the offset where its successor would start. The real
records are those reachable from the start of the file. Pointer jumping finds them in a
logarithmic number of steps, using arrays within each split and joins across splits.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, explode, inline, least, lit, sequence

from smeltery.llm.tasks import map_rows
from smeltery.llm.warc_records import Archive
from smeltery.runtime import snapshot
from smeltery.sources.files import escape_glob

SPLIT_BYTES = 16 << 20

_SPLITS_SCHEMA = """
    file string, start bigint, end bigint,
    offsets array<bigint>, successors array<bigint>, exits array<bigint>
"""
_RECORDS_SCHEMA = """
    file string, offset bigint, record_type string, record_id string, target_uri string,
    refers_to string, fields map<string, string>, http_head string, payload binary
"""
_NAMED_FIELDS = ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to")


class CorruptArchiveError(ValueError):
    """Raised when the record chain points to an offset where no valid record starts."""


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a split's jump tables for 1, 2, 4... steps. The end of a chain maps to itself."""
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    jump_table = np.where(
        offsets[indices] == successors, indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _find_candidate_records(splits: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each split's candidate offsets, their successors and their chains' exit offsets."""
    for file, start, end in splits:
        with Archive(file) as archive:
            offsets, successors = np.fromiter(
                archive.candidates(start, end), (np.int64, 2)
            ).T
        *_, chain_ends = _iter_jump_tables(offsets, successors)
        yield file, start, end, offsets.copy(), successors.copy(), successors[
            chain_ends
        ]


def _entries(splits: DataFrame, max_splits: int, split_bytes: int) -> DataFrame:
    """Find where the record chain enters each split, for files of up to ``max_splits`` splits."""
    reached = splits.filter("start = 0").select("file", col("start").alias("offset"))
    pairs = inline(arrays_zip("offsets", "exits")).alias("offset", "target")
    jumps = splits.select("file", pairs)
    candidates = (
        jumps.select("file", col("target").alias("offset")).distinct().union(reached)
    )
    jumps = jumps.join(candidates, ["file", "offset"], "left_semi")
    # After k iterations, every entry fewer than 2**k splits along the chain has been reached.
    for _ in range((max_splits - 1).bit_length()):
        jumps = snapshot(jumps, "jumps")
        targets = jumps.join(reached, ["file", "offset"], "left_semi").select(
            "file", "target"
        )
        reached = snapshot(reached.union(targets), "reached")
        first = jumps.toDF("file", "offset", "via")
        second = jumps.toDF("file", "via", "target")
        jumps = first.join(second, ["file", "via"]).drop("via")
    start = col("offset") - col("offset") % split_bytes
    return reached.groupBy("file", start.alias("start")).agg(
        F.min("offset").alias("entry")
    )


def _read_verified_records(splits: Iterator[tuple], strict: bool) -> Iterator[tuple]:
    """Yield the records reachable from each split's entry offset."""
    for file, _, end, offsets, successors, entry in splits:
        offsets = np.array(offsets, np.int64)
        successors = np.array(successors, np.int64)
        reached = offsets == entry
        for jump_table in _iter_jump_tables(offsets, successors):
            reached[jump_table[reached]] = True
        if strict and (exit_offset := successors[reached].max(initial=entry)) < end:
            raise CorruptArchiveError(
                f"No record starts at byte {exit_offset} of {file}"
            )
        with Archive(file) as archive:
            for offset, successor in zip(
                offsets[reached].tolist(), successors[reached].tolist()
            ):
                record = archive.record(offset, successor)
                field_values = map(record.fields.get, _NAMED_FIELDS)
                yield file, offset, *field_values, record.fields, *record.http_head_and_payload()


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the archive or directory of archives at ``path``, returning one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``target_uri``,
    ``refers_to``, ``fields`` (all headers by lowercase name), ``http_head`` and ``payload``.
    Archives may be uncompressed or gzipped per record, and of any size. Only offsets are shuffled.

    Missing fields are null, and an empty file or directory yields no rows. A truncated or corrupt
    archive fails the job. If ``strict`` is false, it is read up to the corruption instead, since
    later records can't be verified.
    """
    listing = spark.read.load(escape_glob(path), "binaryFile", recursiveFileLookup=True)
    files = listing.selectExpr("path AS file", "length").filter("length > 0")
    starts = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    end = least(col("start") + split_bytes, "length").alias("end")
    ranges = files.select("*", starts).select("file", "start", end)
    stats = ranges.selectExpr(
        "count(*)", "ifnull(sum(end - start), 0)", "ifnull(max(start), 0)"
    )
    num_splits, total_bytes, max_start = stats.first()
    num_partitions = max(
        math.ceil(total_bytes / SPLIT_BYTES),
        min(num_splits, spark.sparkContext.defaultParallelism),
        1,
    )

    splits = snapshot(
        map_rows(
            ranges.repartition(num_partitions), _find_candidate_records, _SPLITS_SCHEMA
        ),
        "candidates",
    )
    entries = _entries(splits, max_start // split_bytes + 1, split_bytes)
    reachable_splits = (
        splits.drop("exits")
        .join(entries, ["file", "start"])
        .repartition(num_partitions)
    )
    return map_rows(
        reachable_splits,
        partial(_read_verified_records, strict=strict),
        _RECORDS_SCHEMA,
    )
