"""Approximate aggregates from fixed-size mergeable sketches: one scan, no shuffle of input rows."""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    when,
    xxhash64,
)

from smeltery.functions.logic import default_if_null, integer_divide
from smeltery.operators.joins import Link, business_key
from smeltery.operators.rows import drop_null_keys, project, union_all

# Distinct-count sketches hold 2 ** 14 entries, for a standard error under one percent.
SKETCH_BITS = 14

# A quantile sketch of this size has a rank error of about 0.15 percent.
QUANTILE_SKETCH_SIZE = 2000

MERGE_FAN_IN = 1024


def _build_sketches(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    build: Callable[[str], Column],
    merge: Callable[[str], Column],
) -> DataFrame:
    """Build a sketch of each column, grouped by ``keys``.

    Sketches are merged in two stages, so no task receives one from every input partition.
    """
    merge_group = integer_divide(spark_partition_id(), MERGE_FAN_IN)
    grouped = df.withColumn("_branch", merge_group).groupBy(*keys, "_branch")
    partial_df = grouped.agg(*(build(name).alias(name) for name in columns))
    return partial_df.groupBy(*keys).agg(*(merge(name).alias(name) for name in columns))


def estimate_key_overlap(link: Link) -> DataFrame:
    """Estimate the distinct key counts of the child, parent and their intersection, as one row."""

    def hash_keys(df: DataFrame, key: str, side: str) -> DataFrame:
        # Sketches ignore empty strings, which are valid keys here, so hash the keys first.
        return drop_null_keys(df, [key]).select(
            xxhash64(business_key(df, key)).alias(side)
        )

    child_df = hash_keys(link.child, link.child_key, "child")
    parent_df = hash_keys(link.parent, link.parent_key, "parent")
    sketches_df = _build_sketches(
        union_all([child_df, parent_df]),
        [],
        ["child", "parent"],
        lambda name: theta_sketch_agg(name, SKETCH_BITS),
        lambda name: theta_union_agg(name, SKETCH_BITS),
    )
    return project(
        sketches_df,
        child_keys=theta_sketch_estimate("child"),
        parent_keys=theta_sketch_estimate("parent"),
        shared_keys=theta_sketch_estimate(theta_intersection("child", "parent")),
    )


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, Column], share: float = 0.01
) -> DataFrame:
    """Find the most frequent non-null values of each named key, with their ``estimated_rows``.

    Every value in at least ``share`` of the rows is reported, and none in less than half that.
    A frequent-items sketch with ``k`` counters has an error of at most ``3.5 / k`` of the rows. It
    is sized to keep the error under a quarter of ``share``, with the threshold at three quarters.
    """
    num_counters = math.ceil(16 / share)
    top_k = math.ceil(2 / share) + 1
    # The sketch of a constant is exact, so it gives the total row count in the same scan.
    # Grouping by another constant keeps empty partitions out of the merge, which fails on no input.
    sketches_df = _build_sketches(
        project(df, **keys, _all=lit(0), _table=lit(0)),
        ["_table"],
        [*keys, "_all"],
        lambda name: expr(f"approx_top_k_accumulate(`{name}`, {num_counters})"),
        lambda name: expr(f"approx_top_k_combine(`{name}`, {num_counters})"),
    )

    def get_top_entries(name: str) -> Column:
        return transform(
            expr(f"approx_top_k_estimate(`{name}`, {top_k})"),
            lambda entry: struct(
                lit(name).alias("column_name"),
                entry["item"].cast("string").alias("key_value"),
                entry["count"].alias("estimated_rows"),
            ),
        )

    total_rows = expr("get(approx_top_k_estimate(_all, 1), 0).count AS all_rows")
    candidates_df = sketches_df.select(
        total_rows, inline(concat(*map(get_top_entries, keys)))
    )
    is_heavy_hitter = col("estimated_rows") >= col("all_rows") * (0.75 * share)
    return candidates_df.filter(is_heavy_hitter & isnotnull("key_value")).drop(
        "all_rows"
    )


def estimate_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each ``percentile_no`` of an integer column per group, without interpolation."""
    sketches_df = _build_sketches(
        drop_null_keys(df, [value_col]),
        keys,
        [value_col],
        lambda name: kll_sketch_agg_bigint(name, QUANTILE_SKETCH_SIZE),
        lambda name: kll_merge_agg_bigint(name, QUANTILE_SKETCH_SIZE),
    )
    estimates = kll_sketch_get_quantile_bigint(
        value_col, lit([p / 100 for p in percentiles])
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return sketches_df.select(
        *keys, explode(by_percentile).alias("percentile_no", value_col)
    )


def build_daily_sketches(df: DataFrame, day: str, key: str) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of the keys per ``day``, mergeable over any date range."""
    return _build_sketches(
        project(drop_null_keys(df, [day, key]), day=day, sketch=key),
        ["day"],
        ["sketch"],
        lambda name: hll_sketch_agg(name, SKETCH_BITS),
        hll_union_agg,
    )


def estimate_distinct_between(
    sketches_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate ``distinct_keys`` from ``start_date`` to ``end_date`` inclusive, as one row."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    in_range_df = sketches_df.filter(col("day").between(start_date, end_date))
    return in_range_df.agg(default_if_null(estimate, 0).alias("distinct_keys"))


def estimate_trailing_distinct(sketches_df: DataFrame, days: int) -> DataFrame:
    """Estimate ``day_keys``, and ``trailing_keys`` over ``days`` days, per sketched ``day``."""
    exploded_df = sketches_df.select(
        "*", explode(sequence(lit(0), lit(days - 1))).alias("age")
    )
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    trailing_df = exploded_df.groupBy(date_add("day", "age").alias("day")).agg(
        F.max(daily_estimate).alias("day_keys"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing_keys"),
    )
    return drop_null_keys(trailing_df, ["day_keys"])
