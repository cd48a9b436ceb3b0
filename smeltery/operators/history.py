"""Operators for versioned records: deduplication, validity periods and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc_nulls_last,
    floor,
    isnull,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from smeltery.functions.logic import ColumnOrName, default_if_null
from smeltery.operators.joins import business_key
from smeltery.operators.rows import drop_null_keys
from smeltery.operators.skew import broadcast_if_small, salt
from smeltery.runtime import snapshot

VERSIONS_PER_PAGE = 64


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key sends only a few rows
    from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[str],
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``. Nulls rank lowest.

    Ties are resolved by ``tie_breakers`` in ascending order, nulls first.
    """
    latest_first = [*(desc_nulls_last(column) for column in order_by), *tie_breakers]
    return top_per_key(df, keys, latest_first, 1, "_rank").drop("_rank")


def close_validity(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    start_col: str,
    tie_breakers: Sequence[str],
    end_col: str,
) -> DataFrame:
    """Set ``end_col`` to the day before the next version of the same key starts.

    Versions are ordered by ``start_col`` and then ``tie_breakers``, nulls first. The end date is
    null for the last version, and when the next version has no start date.

    Salting avoids sorting a hot key in a single task. Each salted partition is sorted separately,
    which resolves every row followed by another on the same day. Only the remaining rows, at most
    one per day and salt, are sorted together in a second window.
    """
    day = col(start_col).cast("date")
    order_by = [start_col, *tie_breakers]
    salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order_by)
    next_is_same_day = lead(struct(day.alias("day"))).over(salted_window) == struct(
        day.alias("day")
    )
    flagged = df.withColumn("_salt", salt()).withColumn(
        "_settled_share", when(next_is_same_day, col("_salt"))
    )

    merge_window = Window.partitionBy(*keys, "_settled_share").orderBy(*order_by)
    next_start = when(isnull("_settled_share"), lead(day).over(merge_window)).otherwise(
        day
    )
    return flagged.withColumn(end_col, date_sub(next_start, 1)).drop(
        "_salt", "_settled_share"
    )


def build_versions_from_changes(
    df: DataFrame, keys: Sequence[str], date_col: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build numbered SCD Type 2 versions, without gaps or overlaps, from one row per key and day.

    A row starts a version if it is the first for its key or changes any of ``tracked_columns``.
    A key has at most one row per day, so unsalted windows are safe from skew.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    state = struct(*tracked_columns)
    changes = df.withColumn(
        "_opens", ~state.eqNullSafe(lag(state).over(window))
    ).filter("_opens")
    return changes.select(
        *keys,
        F.row_number().over(window).alias("version_no"),
        *tracked_columns,
        col(date_col).alias("valid_from"),
        date_sub(lead(date_col).over(window), 1).alias("valid_to"),
    )


def as_of_join(
    df: DataFrame,
    key: str,
    date_col: str,
    versions: DataFrame,
    version_key: str,
    start_col: str,
    columns: Sequence[str],
    page_size: int = VERSIONS_PER_PAGE,
) -> DataFrame:
    """Add ``start_col`` and ``columns`` from the key's latest version as of ``date_col``.

    Every row is kept exactly once, with nulls if no version starts on or before its date. Among
    versions with the same start date, the one with the greatest ``columns`` is used.

    Versions are converted to disjoint periods, so one equi-join with a range predicate finds the
    match without sorting or grouping the large table. Long histories are split into pages, and
    rows look up their page first, so no row is compared with more than ``page_size`` periods.
    """
    valid_versions = drop_null_keys(versions, [version_key, start_col]).select(
        business_key(versions, version_key).alias("_key"), start_col, *columns
    )
    window = Window.partitionBy("_key").orderBy(start_col)
    periods = snapshot(
        latest_per_key(valid_versions, ["_key", start_col], columns).withColumns(
            {
                "_until": lead(start_col).over(window),
                "_page": floor((F.row_number().over(window) - 1) / page_size),
            }
        )
    )
    join_condition = (
        (business_key(df, key) == col("_key"))
        & (col(date_col) >= col(start_col))
        & default_if_null(col(date_col) < col("_until"), True)
    )

    overflow_pages = (
        periods.filter("_page > 0")
        .groupBy("_key", col("_page").alias("_row_page"))
        .agg(
            F.min(start_col).alias(start_col),
            max_by("_until", start_col).alias("_until"),
        )
    )
    left = df
    if page_count := overflow_pages.count():
        paged = df.join(
            broadcast_if_small(overflow_pages, page_count), join_condition, "left"
        )
        left = paged.select(*df.columns, "_row_page")
        join_condition &= default_if_null("_row_page", 0) == col("_page")
    return left.join(periods, join_condition, "left").select(
        *df.columns, start_col, *columns
    )
