"""Data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, lit, nullif, when

from smeltery.functions.dates import (
    EARLIEST_DATE_NUMBER,
    LATEST_DATE_NUMBER,
    implausible_date_number,
    is_out_of_order,
)
from smeltery.functions.logic import ColumnOrName, any_of, total
from smeltery.functions.measures import inconsistent_measures, is_null_or_negative
from smeltery.functions.text import is_padded, padded_side
from smeltery.operators.joins import Link, business_key, not_in, find_unmatched_rows
from smeltery.operators.rows import drop_null_keys, project, union_all
from smeltery.operators.skew import NO_HOT_KEYS, HotKeys


def count_by(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return the ``row_count`` per key. Null keys form one group."""
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their ``row_count``."""
    return count_by(df, keys).filter((col("row_count") > 1) | any_of(map(isnull, keys)))


def check_join_fanout(joined: DataFrame, key: str) -> DataFrame:
    """Return business keys that have more than one row after a join, with their ``row_count``."""
    return count_by(joined, [business_key(joined, key).alias(key)]).filter(
        "row_count > 1"
    )


def check_whitespace(
    df: DataFrame, columns: Sequence[str], side: str | None = None
) -> DataFrame:
    """Return each whitespace-padded value as ``column_name``, ``raw_value`` and ``side``.

    ``side="leading"`` ignores trailing spaces, like databases that pad strings for comparison.
    """
    values = df.filter(any_of(map(is_padded, columns))).unpivot(
        [], list(columns), "column_name", "raw_value"
    )
    sides = [side, "both"] if side else ["leading", "trailing", "both"]
    return values.withColumn("side", padded_side("raw_value")).filter(
        col("side").isin(sides)
    )


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null or negative."""
    return df.filter(is_null_or_negative(column))


def check_date_order(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Return rows whose ``date_columns`` are out of chronological order. Nulls and ties pass."""
    return df.filter(is_out_of_order(date_columns))


def check_int_dates(
    df: DataFrame,
    id_columns: Sequence[str],
    date_columns: Sequence[str],
    earliest: int = EARLIEST_DATE_NUMBER,
    latest: int = LATEST_DATE_NUMBER,
) -> DataFrame:
    """Return out-of-range yyyyMMdd values as ``id_columns``, ``column_name`` and ``date_number``.

    Zero represents a missing date, so it is reported as null.
    """
    invalid = df.filter(
        any_of(
            implausible_date_number(column, earliest, latest) for column in date_columns
        )
    )
    return (
        invalid.unpivot(
            list(id_columns), list(date_columns), "column_name", "date_number"
        )
        .filter(implausible_date_number("date_number", earliest, latest))
        .withColumn("date_number", nullif("date_number", lit(0)))
    )


def check_measures(df: DataFrame, amount: str, quantity: str, price: str) -> DataFrame:
    """Return distinct combinations with null or non-positive values or an inconsistent amount.

    ``amount`` is expected to equal ``quantity * price``.
    """
    invalid = df.filter(inconsistent_measures(amount, quantity, price))
    return invalid.select(amount, quantity, price).distinct()


def check_date_range(
    df: DataFrame, column: str, earliest: date, latest: date
) -> DataFrame:
    """Return the distinct dates outside an inclusive range. Nulls pass."""
    return df.filter(~col(column).between(earliest, latest)).select(column).distinct()


def check_references(
    link: Link, null_aware: bool = False, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return child rows whose foreign key is missing from the parent.

    Null keys are ignored on both sides. With ``null_aware`` they follow SQL ``NOT IN`` semantics,
    where a single null parent key hides every orphan. ``hot_keys`` are the child's skewed keys.
    """
    if null_aware:
        return not_in(*link, hot_keys)
    return find_unmatched_rows(
        *link._replace(child=drop_null_keys(link.child, [link.child_key])), hot_keys
    )


def count_orphans(link: Link) -> DataFrame:
    """Return one row of null key and orphan counts for a foreign key relationship.

    ``certain_orphans`` is the count under ``NOT IN`` semantics. Both sides are counted per key in
    one aggregation, so there is no join and hot keys add no cost.
    """

    def tag_keys(df: DataFrame, key: str, is_child: bool) -> DataFrame:
        return project(df, key=business_key(df, key), is_child=lit(is_child))

    keys = union_all(
        [
            tag_keys(link.child, link.child_key, True),
            tag_keys(link.parent, link.parent_key, False),
        ]
    )
    per_key = keys.groupBy("key").agg(
        expr("count_if(is_child) AS children"),
        expr("count_if(NOT is_child) AS parents"),
    )
    counts = per_key.selectExpr(
        "sum(children) AS child_rows",
        "sum(parents) AS parent_rows",
        "sum(children) FILTER (WHERE key IS NULL) AS null_child_rows",
        "sum(parents) FILTER (WHERE key IS NULL) AS null_parent_rows",
        "sum(children) FILTER (WHERE key IS NOT NULL AND parents = 0) AS unmatched_rows",
    ).fillna(0)
    not_in_count = (
        when(col("parent_rows") == 0, col("child_rows"))
        .when(col("null_parent_rows") > 0, 0)
        .otherwise(col("unmatched_rows"))
    )
    return counts.withColumn("certain_orphans", not_in_count).drop("parent_rows")


def count_violations(
    df: DataFrame, conditions: Mapping[str, Column], weight: str | None = None
) -> DataFrame:
    """Count violations in one scan, as ``check_name``, ``rows_checked`` and ``violations``.

    For pre-aggregated input, ``weight`` names the column that holds each group's row count.
    """
    row_weight = col(weight) if weight else lit(1)
    counts = df.agg(
        total(row_weight).alias("rows_checked"),
        *(
            total(when(is_violation, row_weight)).alias(name)
            for name, is_violation in conditions.items()
        ),
    )
    return counts.unpivot(
        "rows_checked", list(conditions), "check_name", "violations"
    ).select("check_name", "rows_checked", "violations")
