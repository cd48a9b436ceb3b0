"""Validate archived extracts (stored as one row per line) or restore them to files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat, expr, greatest, lit
from pyspark.sql.types import StructType

from smeltery.operators.rows import union_all
from smeltery.sources.extracts import parse_lines

LINES_PER_VOLUME = 500_000


def find_rejected_lines(
    archive_df: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Return archived lines a load would reject, with reasons. Skip tables not in ``schemas``."""
    data_lines_df = archive_df.filter("line_no != 1")
    return union_all(
        parse_lines(data_lines_df.filter(col("source_table") == table_name), schema)
        .filter("line_text != '' AND reason IS NOT NULL")
        .select("source_table", "file_name", "line_no", "reason", "line_text")
        for table_name, schema in schemas.items()
    )


def restore_files(
    archive_df: DataFrame, folder: str, lines_per_volume: int = LINES_PER_VOLUME
) -> None:
    """Append each archived file to ``folder``, under ``source_table=<table>/file_name=(<name>)``.

    The parentheses stop Spark from hiding or replacing unusual names. Large files are split into
    volumes (chunks of lines) so they can be written in parallel. Each volume starts with a header
    line, left empty if the archive has none for it. The ``first_line`` partition value records
    that header's line number.
    """
    partition_cols = ["source_table", "file_name", "first_line"]
    volume_offset = expr(f"(line_no - 1) DIV {lines_per_volume} * {lines_per_volume}")
    lines_df = archive_df.withColumns(
        {
            "file_name": concat(lit("("), "file_name", lit(")")),
            "first_line": greatest(volume_offset, lit(1)),
        }
    )
    volumes_df = lines_df.groupBy(*partition_cols).agg(
        bool_or(col("line_no") == 1).alias("has_header")
    )
    headers_df = volumes_df.filter("NOT has_header").select(
        *partition_cols, lit("").alias("line_text")
    )
    (
        union_all([lines_df, headers_df])
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(folder)
    )
