"""Totals and exact distinct counts per group, with bounded task size."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from smeltery.functions.logic import ColumnOrName
from smeltery.operators.rows import project, union_all
from smeltery.operators.skew import repartition_by_row_count, find_hot_keys
from smeltery.runtime import snapshot

# An aggregate function that can merge its own partial results, such as sum, and its input column.
Measure = tuple[Callable[[str], Column], ColumnOrName]


def summarize(
    df: DataFrame, key: str, distinct_columns: Mapping[str, str], **measures: Measure
) -> DataFrame:
    """Compute ``measures`` and a non-null distinct count of each ``distinct_columns`` per ``key``.

    Spark's built-in distinct counts hold nearly every row in a hash table once per column, on
    both sides of a shuffle. Here the (key, value) pairs are repartitioned according to their
    count. A normal group stays in one partition, a hot group is salted by value, and a hot pair
    is reduced by map-side aggregation.
    """
    measure_inputs = {name: value for name, (_, value) in measures.items()}
    input_df = snapshot(project(df, **{key: key}, **distinct_columns, **measure_inputs))
    _, *other_columns = distinct_columns
    pairs_df = union_all(
        [
            input_df.drop(*other_columns),
            *(input_df.select(key, name) for name in other_columns),
        ]
    )
    pair_columns = [key, *distinct_columns]
    agg_exprs = [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]

    hot_groups, hot_pairs = find_hot_keys(pairs_df, [key], pair_columns)
    value_salt = when(hot_groups.hold(key), F.hash(*distinct_columns))
    cold_pairs_df = pairs_df.filter(~hot_pairs.hold(*pair_columns)).withColumn(
        "_share", value_salt
    )
    partial_dfs = [
        repartition_by_row_count(cold_pairs_df, pairs_df.count(), key, "_share")
        .groupBy(*pair_columns, "_share")
        .agg(*agg_exprs),
        pairs_df.filter(hot_pairs.hold(*pair_columns))
        .groupBy(*pair_columns)
        .agg(*agg_exprs),
    ]
    distinct_counts = (count(name).alias(name) for name in distinct_columns)
    return union_all(partial_dfs).groupBy(key).agg(*distinct_counts, *agg_exprs)
