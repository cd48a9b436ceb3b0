"""Data profiling: human-readable table summaries. Values are compared exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    length,
    lit,
    substring_index,
    when,
)

from smeltery.functions.logic import total
from smeltery.functions.measures import repair_amount, repair_price
from smeltery.functions.text import is_blank, coalesce_known, text_pattern
from smeltery.operators.checks import check_measures, count_by
from smeltery.operators.joins import join_groups
from smeltery.operators.numbering import add_running_totals
from smeltery.operators.rows import union_labelled
from smeltery.schemas import TEXT


def profile_domain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct values of each column, including null, in a single scan."""
    return df.unpivot([], list(columns), "column_name", "found_value").distinct()


def profile_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each ``key_format`` in the given string columns."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    return count_by(
        unpivoted_df, ["column_name", text_pattern("value").alias("key_format")]
    )


def profile_mapping(df: DataFrame, name: str, rule: Column) -> DataFrame:
    """Return each distinct value as ``old_<name>``, with the result of applying ``rule``."""
    return (
        df.select(name)
        .distinct()
        .select(col(name).alias(f"old_{name}"), rule.alias(name))
    )


def profile_precedence(
    df: DataFrame, sources: Sequence[str], output_col: str
) -> DataFrame:
    """Return the sorted combinations of source values, with the value that takes precedence."""
    combinations_df = df.select(*sources).distinct()
    return combinations_df.withColumn(output_col, coalesce_known(sources)).orderBy(
        *sources
    )


def profile_repairs(
    df: DataFrame, amount_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Return inconsistent measures before and after repair, sorted by the repaired values."""
    measures = (amount_col, quantity_col, price_col)
    repairs_df = check_measures(df, *measures).select(
        col(amount_col).alias(f"old_{amount_col}"),
        quantity_col,
        col(price_col).alias(f"old_{price_col}"),
        repair_amount(*measures).alias(amount_col),
        repair_price(*measures).alias(price_col),
    )
    return repairs_df.orderBy(*measures)


def _profile_column(df: DataFrame, name: str) -> DataFrame:
    """Compute one row of statistics from a column's value counts."""
    data_type = df.schema[name].dataType
    value = col("value")
    row_count = col("row_count")
    text = value if data_type == TEXT else lit(None).cast(TEXT)

    def format_bound(bound: Column) -> Column:
        bound_text = bound.cast(TEXT)
        is_timestamp = data_type.simpleString().startswith("timestamp")
        return substring_index(bound_text, ".", 1) if is_timestamp else bound_text

    return count_by(df, [col(f"`{name}`").alias("value")]).agg(
        total(row_count).alias("row_count"),
        total(when(value.isNull(), row_count)).alias("null_count"),
        count(value).alias("distinct_count"),
        total(when(is_blank(text), row_count)).alias("blank_count"),
        F.max(length(text)).alias("max_length"),
        format_bound(F.min(value)).alias("min_value"),
        format_bound(F.max(value)).alias("max_value"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute completeness, exact distinct count, length and range for each table's columns.

    Each column is scanned once, independently, which suits columnar storage. A task holds only
    one partition of one column's values, and no sort is needed.
    """

    def profile_table(df: DataFrame) -> DataFrame:
        column_profiles = {name: _profile_column(df, name) for name in df.columns}
        return union_labelled("column_name", column_profiles)

    return union_labelled(
        "table_name", {name: profile_table(df) for name, df in tables.items()}
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute an integer column's median per group, averaging the middle two for even counts.

    Spark's ``median`` holds a group's values in one task's memory. This uses cumulative counts
    over a distributed histogram instead.
    """
    histogram_df = count_by(df.filter(isnotnull(value_col)), [*keys, value_col])
    sizes_df = histogram_df.groupBy(*keys).agg(F.sum("row_count").alias("_size"))
    cumulative_df = join_groups(
        add_running_totals(histogram_df, keys, value_col, _upto="row_count"),
        sizes_df,
        keys,
    )
    middle_df = cumulative_df.filter(
        "2 * _upto >= _size AND 2 * (_upto - row_count) <= _size"
    )
    return middle_df.groupBy(*keys).agg(avg(value_col).alias(output_col))
