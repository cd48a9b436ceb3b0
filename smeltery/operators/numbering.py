"""Gap-free keys and running totals, without sorting a table or a skewed group in one task."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from smeltery.functions.logic import ColumnOrName, default_if_null
from smeltery.operators.skew import salt
from smeltery.runtime import snapshot

# monotonically_increasing_id() puts the partition ID above a 33-bit row counter.
_COUNTER_BITS = 33

BLOCK_BITS = 18


def add_unique_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add an arbitrary unique key without sorting, and materialize the rows to keep it stable."""
    return snapshot(df.select(monotonically_increasing_id().alias(key_col), "*"))


def add_surrogate_key(
    df: DataFrame, order_by: Sequence[str], key_col: str, start: int = 1
) -> DataFrame:
    """Number all rows from ``start`` without gaps, in a new first column ``key_col``.

    Rows are sorted by ``order_by`` and then by the remaining columns, ascending with nulls first,
    so the keys don't depend on the input's layout. Identical rows get consecutive keys.

    The sort range-partitions the rows, and the salt lets identical rows span partitions. The
    sorted rows are materialized with their index in the partition, so recomputation cannot
    reorder them. Each key is that index offset by the row count of all preceding partitions;
    only one count per partition is collected to the driver.
    """
    tiebreakers = [name for name in df.columns if name not in order_by]
    sorted_df = df.withColumn("_salt", salt()).orderBy(*order_by, *tiebreakers, "_salt")
    indexed_df = add_unique_key(sorted_df.drop("_salt"), key_col)

    partition_id = shiftright(key_col, _COUNTER_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets, next_key = [], start
    for partition_index in range(max(partition_sizes, default=0) + 1):
        offsets.append(next_key - (partition_index << _COUNTER_BITS))
        next_key += partition_sizes.get(partition_index, 0)
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id)
    return indexed_df.withColumn(key_col, col(key_col) + offset)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    position: ColumnOrName,
    block_bits: int = BLOCK_BITS,
    **values: ColumnOrName,
) -> DataFrame:
    """Add a cumulative sum of each named value within its group, including the current row.

    ``position`` orders the rows and must be a non-null integer, unique within the group. With no
    ``keys``, the whole table is one group. Each group is split into blocks of ``2 ** block_bits``
    positions. One window sums the rows within each block, and a second window, over one row per
    block, computes the total of the preceding blocks.
    """
    block_number = shiftright(position, block_bits).alias("_number")
    blocks_df = df.withColumn("_block", struct(*keys, block_number))

    preceding_window = (
        Window.partitionBy(*(f"_block.{key}" for key in keys))
        .orderBy("_block._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocks_df.groupBy("_block")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_block",
            *(
                F.sum(name).over(preceding_window).alias(f"_carry_{name}")
                for name in values
            ),
        )
        .dropna(how="all", subset=[f"_carry_{name}" for name in values])
    )

    # Put the hash first so the sort compares integers and rarely the block structs.
    running_window = (
        Window.partitionBy(xxhash64("_block"), "_block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: default_if_null(F.sum(value).over(running_window), 0)
        + default_if_null(f"_carry_{name}", 0)
        for name, value in values.items()
    }
    joined_df = blocks_df.join(offsets_df, "_block", "left")
    return joined_df.select(
        *df.columns, *(value.alias(name) for name, value in totals.items())
    )
