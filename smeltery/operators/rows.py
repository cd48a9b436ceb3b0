"""Projections, filters and other row-level operators."""

import functools
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    trim,
    when,
)
from pyspark.sql.types import StructType

from smeltery.functions.dates import timestamp_literal
from smeltery.functions.logic import ColumnOrName, any_of, column, concat_matching_names
from smeltery.functions.text import contains_text, normalize_key
from smeltery.schemas import LOAD_TIME, TEXT_LIMIT, text_columns


def project(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Select columns under new names, in the order given: ``project(df, new="old")``."""
    return df.select(
        *(
            (
                name
                if isinstance(value, str) and value == name
                else column(value).alias(name)
            )
            for name, value in columns.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's label in a new first column ``label_col``."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows with a null in any key column."""
    return df.filter(~any_of(isnull(key) for key in keys))


def filter_current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep the current versions, where ``end_col`` is null."""
    return df.filter(isnull(end_col))


def filter_in(df: DataFrame, key: ColumnOrName, values: Iterable[str]) -> DataFrame:
    """Keep the rows whose string key is in ``values``, ignoring case and trailing spaces."""
    return df.filter(
        normalize_key(key).isin([normalize_key(lit(value)) for value in values])
    )


def search_key(df: DataFrame, key: ColumnOrName, substring: str) -> DataFrame:
    """Keep the rows whose key contains the literal ``substring``, ignoring case."""
    return df.filter(contains_text(key, substring))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given string columns."""
    return df.withColumns({name: trim(name) for name in columns})


def add_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the same load timestamp to every row."""
    return df.withColumn(LOAD_TIME, timestamp_literal(load_time))


def explode_violations(
    df: DataFrame, label_col: str, violations: Mapping[str, Column]
) -> DataFrame:
    """Return each row once per violation, labelled in a new first column ``label_col``."""
    labels = array(*(when(condition, label) for label, condition in violations.items()))
    invalid_df = df.filter(any_of(violations.values()))
    return invalid_df.select(explode(labels).alias(label_col), "*").filter(
        isnotnull(label_col)
    )


def overlong_columns(schema: StructType, limit: int = TEXT_LIMIT) -> Column:
    """Return the names of string columns longer than ``limit`` code points, or null if none are."""
    return concat_matching_names(
        {name: length(name) > limit for name in text_columns(schema)}
    )


def conform(
    df: DataFrame, schema: StructType, text_limit: int | None = None
) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``.

    Strings are never truncated. If ``text_limit`` is set, a longer value fails the job.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    conformed_df = df.select(
        *(
            (
                field.name
                if source_types.get(field.name) == field.dataType
                else col(field.name).cast(field.dataType)
            )
            for field in schema
        )
    )
    if text_limit is None:
        return conformed_df
    overlong_names = overlong_columns(schema, text_limit)
    message = concat(
        lit(f"Text longer than {text_limit} characters in "), overlong_names
    )
    return conformed_df.filter(assert_true(overlong_names.isNull(), message).isNull())
