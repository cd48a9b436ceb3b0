"""Data skew utilities that distribute hot keys and heavily duplicated rows across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from smeltery.functions.logic import ColumnOrName, column
from smeltery.runtime import shuffle_partitions

NUM_SALTS = 1024
ROWS_PER_CHUNK = 1 << 16
MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_TASK = 500_000

# A key is hot above this many rows.
HOT_KEY_ROWS = 250_000
MAX_HOT_KEYS = 1000


def salt() -> Column:
    """Return a salt that splits any group, even one of identical rows, by input partition.

    It uses the partition ID rather than a random value or row order, so a retried task sends
    every row to the same output partition.
    """
    return spark_partition_id() % NUM_SALTS


def force_shuffle(key: ColumnOrName) -> Column:
    """Wrap ``key`` in a no-op expression that forces a shuffle on its side of a join.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides read directly
    from a shuffle. A side just grouped by the key would reuse its partitioning and prevent that.
    """
    return greatest(key, key)


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return every hot value of ``key``, with the number of salts it needs as ``shares``."""
    counts_df = df.groupBy(key).count().filter(col("count") > HOT_KEY_ROWS)
    return counts_df.select(key, ceil(col("count") / HOT_KEY_ROWS).alias("shares"))


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a key's hot values, and the number of salts (``shares``) the hottest needs.

    These only affect how rows are distributed, never the result.
    """

    hashes: tuple[int, ...] = ()
    shares: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def hold(self, *key: ColumnOrName) -> Column:
        """Return whether ``key`` is hot (never null). Types must match those used in detection."""
        return xxhash64(*key).isin(*self.hashes) if self else lit(False)


NO_HOT_KEYS = HotKeys()


def find_hot_keys(df: DataFrame, *keys: Sequence[ColumnOrName]) -> list[HotKeys]:
    """Find the hot values of each of ``keys`` in one pass, shuffling only bounded-size sketches."""
    if df.isStreaming or not keys:
        return [NO_HOT_KEYS] * len(keys)
    top_k_exprs = (
        call_function("approx_top_k", xxhash64(*key), lit(MAX_HOT_KEYS)) for key in keys
    )
    results = []
    for top_items in df.agg(*top_k_exprs).first():
        hot_counts = {
            key_hash: count
            for key_hash, count in top_items or ()
            if count > HOT_KEY_ROWS
        }
        required_salts = max(hot_counts.values(), default=0) // HOT_KEY_ROWS + 1
        results.append(HotKeys(tuple(hot_counts), min(required_salts, NUM_SALTS)))
    return results


def repartition_by_row_count(
    df: DataFrame, rows: int, *keys: ColumnOrName
) -> DataFrame:
    """Repartition ``df``, scaling the partition count with ``rows`` to keep task size bounded."""
    return df.repartition(
        max(shuffle_partitions(df.sparkSession), rows // ROWS_PER_TASK), *keys
    )


def repartition_for_fanout(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Distribute a small DataFrame across all shuffle partitions before a fan-out.

    The partition count is explicit because AQE would coalesce based on the size before fan-out.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def broadcast_if_small(
    df: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow table if ``rows`` is at most ``max_rows``; else let the join shuffle it."""
    return broadcast(df) if rows <= max_rows else df


def repeat_rows(
    df: DataFrame, times: ColumnOrName, index: str, chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``times`` times, numbering its copies from 0 in column ``index``.

    Large counts are split into chunks that are exploded in separate tasks.
    """
    last_index = column(times).cast("bigint") - 1
    chunk_starts = sequence(lit(0).cast("bigint"), last_index, lit(chunk))
    chunks_df = df.filter(last_index >= 0).select(
        "*", explode(chunk_starts).alias("_start")
    )
    indices = sequence("_start", least(col("_start") + (chunk - 1), last_index))
    return repartition_for_fanout(chunks_df, *chunks_df.columns).select(
        *df.columns, explode(indices).alias(index)
    )
