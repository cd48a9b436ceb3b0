"""Read comma-separated extract files and validate them against a declared schema.

The format is strict and simple. Line 1 of each file is a header and is ignored. A line may end
in one carriage return, and empty lines are skipped. Fields are split on every comma (quotes have
no special meaning) and mapped to columns by position. Empty fields are null. Each data line is
either accepted or rejected with the first matching reason:

``field_count``  the number of fields doesn't match the number of columns
``bad_value``    a number, date or timestamp is padded, malformed, invalid or out of range
``too_long``     a string has more code points than the declared width

Spark's CSV source drops whitespace-only lines, accepts ``+5`` or ``2024-1-2`` and doesn't report
where a bad line is, so files are read as splittable text and validated with Column expressions.
"""

import logging
import os.path
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from smeltery.functions.logic import any_of, default_if_null, total
from smeltery.operators.skew import broadcast_if_small
from smeltery.runtime import scratch_path, create_small_df, snapshot, stored_at
from smeltery.schemas import (
    BIGINT,
    DATE,
    INT,
    TEXT,
    TEXT_LIMIT,
    TIMESTAMP,
    table,
    text_columns,
)
from smeltery.sources.files import FileSystem, escape_glob

log = logging.getLogger(__name__)

# Supported extract file extensions, matched case-insensitively.
SUFFIXES = (".csv", ".txt", ".csv.gz", ".txt.gz", ".csv.bz2", ".txt.bz2")

# Row limit for broadcasting the split summary, allowing for a full file path in every row.
_MAX_BROADCAST_SPLITS = 100_000

# Accepted format for each data type. The cast then validates numeric ranges and calendar dates.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_TYPE_PATTERNS = {
    TEXT: "[^,]*",
    INT: "-?[0-9]*",
    BIGINT: "-?[0-9]*",
    DATE: f"(?:{_DATE_PATTERN})?",
    TIMESTAMP: f"(?:{_DATE_PATTERN}(?: {_TIME_PATTERN})?)?",
}

_SCANNED_LINES_SCHEMA = table(file_path=TEXT, split_start=BIGINT, line_text=TEXT)


def parse_lines(
    lines_df: DataFrame, schema: StructType, text_limit: int = TEXT_LIMIT
) -> DataFrame:
    """Parse ``line_text`` into typed columns and add a rejection ``reason`` (null if valid).

    Strips a trailing carriage return from ``line_text``. Callers must skip headers and empty lines.
    """
    text = col("line_text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    # The generator blocks predicate pushdown, so downstream filters don't each re-split the line.
    fields = explode(array(split(text, ",")))
    tokenized_df = lines_df.withColumn("line_text", stripped_text).withColumn(
        "_fields", fields
    )
    typed_df = tokenized_df.selectExpr(
        "*",
        *(
            f"try_cast(nullif(get(_fields, {index}), '') AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for index, field in enumerate(schema)
        ),
    )

    line_pattern = ",".join(_TYPE_PATTERNS[field.dataType] for field in schema)
    cast_failed = any_of(
        expr(f"`{field.name}` IS NULL AND get(_fields, {index}) != ''")
        for index, field in enumerate(schema)
        if field.dataType != TEXT
    )
    is_too_long = any_of(length(name) > text_limit for name in text_columns(schema))
    reason = (
        when(size("_fields") != len(schema), "field_count")
        .when(~text.rlike(rf"\A{line_pattern}\z") | cast_failed, "bad_value")
        .when(is_too_long, "too_long")
    )
    return typed_df.withColumn("reason", reason).drop("_fields")


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Read the files under ``paths`` as lines, each with its file path and split offset.

    If ``suffixes`` is given, files with other extensions are skipped.
    """
    suffix_globs = re.sub(
        "[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", ",".join(suffixes)
    )
    pattern = f"*{{{suffix_globs}}}" if suffixes else None
    lines_df = reader.text(
        paths, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return lines_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def scan_files(
    spark: SparkSession, paths: Sequence[str], suffixes: Sequence[str] = ()
) -> DataFrame:
    """Read files or folders with :func:`scan_lines`. The result is empty if ``paths`` is empty."""
    if not paths:
        return create_small_df(spark, [], _SCANNED_LINES_SCHEMA)
    return scan_lines(spark.read, [escape_glob(path) for path in paths], suffixes)


def common_folder(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the fully qualified path of the deepest folder that equals or contains every path."""

    def get_folder_parts(path: str) -> list[str]:
        fs = FileSystem(spark, path)
        return fs.absolute(path if fs.is_folder(path) else f"{path}/..").split("/")

    return "/".join(os.path.commonprefix([get_folder_parts(path) for path in paths]))


def _file_name(source_folder: str) -> Column:
    """Derive the extract's file name from ``file_path``.

    Uses the path relative to ``source_folder``, or ``<name>`` for a restored archive volume
    under ``file_name=(<name>)``.
    """

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    archive_pattern = r"/file_name=\(([^/]*)\)/"
    depth = len(re.findall("[^/]+", source_folder))
    relative_path = regexp_replace("file_path", f"^(?:[^/]+/+){{{depth}}}", "")
    archived_name = percent_decode(regexp_extract("file_path", archive_pattern, 1))
    name = when(col("file_path").rlike(archive_pattern), archived_name).otherwise(
        relative_path
    )
    return percent_decode(name).alias("file_name")


class Extract:
    """The result of parsing one table's files: :attr:`rows`, :attr:`rejects` and :attr:`files`.

    A file with more than ``max_rejects`` rejected lines fails and contributes no rows. Other
    files are not affected. ``None`` disables the limit.

    Lines are parsed once and staged with ids that are consecutive within each file split. A
    summary with one row per split is then used to locate headers, compute line numbers and
    identify failed files, so files of any size are read in parallel without shuffling their lines.

    File names are relative to ``source_folder``, which must be fully qualified. Lines are staged
    in the new folder ``staging``, which defaults to scratch space.
    """

    def __init__(
        self,
        lines_df: DataFrame,
        schema: StructType,
        source_folder: str,
        max_rejects: int | None = None,
        staging: str | None = None,
    ):
        self._schema = schema
        self._max_rejects = max_rejects
        self._staging = staging or scratch_path(lines_df.sparkSession, "extract")
        indexed_df = lines_df.withColumn("_id", monotonically_increasing_id())
        looks_like_header = (
            f"endswith(lower(right(line_text, 50)), ',{schema.names[-1].lower()}')"
        )
        parsed_df = parse_lines(indexed_df, schema).selectExpr(
            "file_path",
            "split_start",
            "_id",
            "line_text != '' AND reason IS NULL AS _accepted",
            "line_text != '' AND reason IS NOT NULL AS _rejected",
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
            *(f"`{name}`" for name in schema.names),
            f"line_text = '' OR reason IS NOT NULL OR {looks_like_header} AS set_aside",
        )
        self._staged = stored_at(parsed_df, self._staging, ["set_aside"])

        def count_excluding_header(condition: str) -> Column:
            header_matches = (
                f"split_start = 0 AND min(_id) FILTER (WHERE {condition}) <=> min(_id)"
            )
            return expr(f"count_if({condition}) - int({header_matches})")

        self._splits = snapshot(
            self._staged.groupBy("file_path", "split_start").agg(
                _file_name(source_folder),
                F.min("_id").alias("first_id"),
                count("*").alias("lines"),
                expr("count_if(NOT set_aside) AS in_place"),
                count_excluding_header("_accepted").alias("accepted"),
                count_excluding_header("_rejected").alias("rejected"),
                count_excluding_header("_accepted AND set_aside").alias("misplaced"),
            ),
            "splits",
        )
        sum_exprs = (
            f"ifnull(sum({name}), 0) AS {name}"
            for name in ("in_place", "misplaced", "accepted")
        )
        self._totals = self._splits.selectExpr("count(*) AS splits", *sum_exprs).first()

    def _per_split(self, summary_df: DataFrame) -> DataFrame:
        return broadcast_if_small(
            summary_df, self._totals.splits, _MAX_BROADCAST_SPLITS
        )

    @cached_property
    def files(self) -> DataFrame:
        """Per ``file_name``: ``data_lines``, ``rejected_lines``, ``status`` and ``rows_loaded``."""
        accepted_count = F.sum("accepted")
        rejected_count = F.sum("rejected")
        failed = (
            lit(False)
            if self._max_rejects is None
            else rejected_count > self._max_rejects
        )
        return self._splits.groupBy("file_name").agg(
            (accepted_count + rejected_count).alias("data_lines"),
            rejected_count.alias("rejected_lines"),
            when(failed, "failed").otherwise("loaded").alias("status"),
            when(failed, 0).otherwise(accepted_count).alias("rows_loaded"),
        )

    @cached_property
    def row_count(self) -> int:
        if self._max_rejects is None:
            return self._totals.accepted
        return self.files.agg(total("rows_loaded")).first()[0]

    def _loaded(self, staged_df: DataFrame) -> DataFrame:
        header_id_expr = "IF(split_start = 0, first_id, -1) AS header_id"
        splits_df = self._splits.selectExpr(
            "file_path", "split_start", "file_name", header_id_expr
        )
        if self._max_rejects is not None:
            splits_df = splits_df.join(
                self.files.filter("status = 'loaded'"), "file_name", "left_semi"
            )
        lines_df = staged_df.join(
            self._per_split(splits_df), ["file_path", "split_start"]
        )
        accepted_df = lines_df.filter("_accepted AND _id != header_id")
        return accepted_df.select("file_name", *self._schema.names)

    @cached_property
    def rows(self) -> DataFrame:
        """Accepted rows from files within the reject limit: ``file_name`` and the typed columns."""
        return self._loaded(self._staged)

    def gather_rows(self) -> str:
        """Materialize exactly :attr:`rows` in a staging subfolder and return the subfolder name.

        Invalid, empty and header-like lines are staged in a separate partition, so the
        ``set_aside=false`` partition can usually be reused. A full rewrite is needed only if a
        file failed or a header looks like data.
        """
        staged_df, subfolder = self._staged, "rows"
        if self._totals.in_place + self._totals.misplaced == self.row_count:
            staged_df = staged_df.filter("set_aside")
            subfolder = "set_aside=false"
        if subfolder == "rows" or self._totals.misplaced or not self.row_count:
            accepted_df = self._loaded(staged_df).drop("file_name")
            accepted_df.write.mode("append").parquet(f"{self._staging}/{subfolder}")
        return subfolder

    @cached_property
    def rejects(self) -> DataFrame:
        """Rejected lines, with their rejection reason and line number within ``file_name``."""
        file_window = Window.partitionBy("file_path").orderBy("split_start")
        lines_before = F.sum("lines").over(
            file_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        volume_start = regexp_extract(
            "file_path", r"\)/first_line=([0-9]+)/", 1
        ).try_cast("bigint")
        first_line = default_if_null(volume_start, 1) + default_if_null(lines_before, 0)
        offset = (first_line - col("first_id")).alias("shift")
        offsets_df = self._splits.select(
            "file_path", "split_start", "file_name", "first_id", offset
        )
        return (
            self._staged.filter("set_aside AND _rejected")
            .join(self._per_split(offsets_df), ["file_path", "split_start"])
            .filter("split_start > 0 OR _id > first_id")
            .selectExpr(
                "file_name",
                "file_path",
                "_id + shift AS line_no",
                "reason",
                "line_text",
            )
        )


def read_extract(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    max_rejects: int | None = None,
) -> Extract:
    """Read extract files or folders. Return an empty extract if there are no paths."""
    paths = [paths] if isinstance(paths, str) else paths
    return Extract(
        scan_files(spark, paths), schema, common_folder(spark, paths), max_rejects
    )


def find_extracts(
    spark: SparkSession, folder: str, tables: Sequence[str]
) -> dict[str, list[str]]:
    """Find each table's extract paths in a source folder or its per-system subfolders.

    A table such as ``crm_cust_info`` matches files and folders prefixed with ``crm_cust_info`` or
    ``cust_info`` (case-insensitive), and the folder ``source_table=crm_cust_info``. Matching files
    whose extension is not in :data:`SUFFIXES`, such as backups, are logged and skipped.
    """
    fs = FileSystem(spark, folder)
    if not fs.is_folder(folder):
        raise FileNotFoundError(f"No source folder at {folder}")
    paths_by_table: dict[str, list[str]] = {table_name: [] for table_name in tables}

    def match_table(entry: str) -> str | None:
        for table_name in tables:
            prefixes = (table_name, table_name.partition("_")[2] or table_name)
            if entry == f"source_table={table_name}" or entry.lower().startswith(
                prefixes
            ):
                return table_name
        return None

    def search_folder(parent: str, include_subfolders: bool) -> None:
        for entry in fs.names(parent):
            path = f"{parent}/{entry}"
            table_name = match_table(entry)
            if table_name and (entry.lower().endswith(SUFFIXES) or fs.is_folder(path)):
                paths_by_table[table_name].append(path)
            elif table_name:
                log.warning(
                    "%s is named like an extract of %s but doesn't end like one",
                    path,
                    table_name,
                )
            elif include_subfolders:
                search_folder(path, include_subfolders=False)

    search_folder(folder.rstrip("/"), include_subfolders=True)
    return paths_by_table
