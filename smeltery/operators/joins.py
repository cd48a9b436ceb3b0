"""Joins on business keys, and joins of per-group aggregates back to their source rows.

String business keys match ignoring case and trailing spaces, and null keys never match.
Spark broadcasts the right side if its measured size allows. Otherwise both sides are shuffled
in a way that lets adaptive query execution (AQE) split skewed partitions. AQE only does so above
a compressed size that takes gigabytes to sort, so a join also accepts the child table's hot keys
as ``crowds`` (see :func:`find_hot_business_keys`) and salts them explicitly.

When ``bulk`` is given, a lookup writes the child table as bucketed Parquet where it would
otherwise shuffle it. The result has the same rows, but may have only the columns in ``bulk``.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from smeltery.functions.logic import all_of
from smeltery.functions.text import normalize_key
from smeltery.operators.buckets import Bulk, materialize_bucketed
from smeltery.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    hot_keys,
    force_shuffle,
    salt,
    repartition_for_fanout,
)
from smeltery.runtime import run_in_parallel, snapshot
from smeltery.schemas import TEXT

_PARENT_KEY = "_parent_key"


class Link(NamedTuple):
    """A foreign key relationship from a child table to a parent table."""

    child: DataFrame
    child_key: str
    parent: DataFrame
    parent_key: str


def business_key(df: DataFrame, key: str) -> Column:
    """Return column ``key`` as a join key, normalized if it is a string."""
    return normalize_key(key) if df.schema[key].dataType == TEXT else col(key)


def find_hot_business_keys(df: DataFrame, *keys: str) -> list[HotKeys]:
    """Find the hot values of each business key. This scans ``df``, so call it before joining."""
    return find_hot_keys(df, *([business_key(df, key)] for key in keys))


def _select_parent_columns(
    parent_df: DataFrame, key: str, columns: Sequence[str] = ()
) -> DataFrame:
    non_null_df = parent_df.filter(isnotnull(key))
    return non_null_df.select(business_key(parent_df, key).alias(_PARENT_KEY), *columns)


def _drop_output_partitioning(joined_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stop downstream steps from reusing a join's partitioning, which blocks AQE skew handling."""
    return joined_df.withColumns({key: force_shuffle(key) for key in keys})


def _key_types_match(df: DataFrame, key: str, lookup_df: DataFrame) -> bool:
    """Check that the join keys share a type; equal values of different types hash differently."""
    return df.schema[key].dataType == lookup_df.schema[_PARENT_KEY].dataType


def _salt_hot_keys(
    df: DataFrame, key: str, lookup_df: DataFrame, crowds: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Salt child rows with hot keys, and replicate their parent rows for every salt value."""
    child_salt = when(
        crowds.hold(business_key(df, key)), salt() % crowds.shares
    ).otherwise(0)
    max_salt = when(crowds.hold(_PARENT_KEY), crowds.shares - 1).otherwise(0)
    all_salts = explode(sequence(lit(0), max_salt))
    return df.withColumn("_lane", child_salt), lookup_df.withColumn(
        "_parent_lane", all_salts
    )


def _join(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    how: str,
    crowds: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    condition = business_key(df, key) == force_shuffle(_PARENT_KEY)
    if crowds and _key_types_match(df, key, lookup_df):
        df, lookup_df = _salt_hot_keys(df, key, lookup_df, crowds)
        condition &= col("_lane") == col("_parent_lane")
    return _drop_output_partitioning(df.join(lookup_df, condition, how), [key]).drop(
        "_lane", "_parent_lane"
    )


def _bucketed_left_join(
    df: DataFrame, key: str, lookup_df: DataFrame, crowds: HotKeys, bulk: Bulk
) -> DataFrame:
    """Left join by streaming each bucket of ``df`` against the matching parent partition."""
    if not (
        _key_types_match(df, key, lookup_df)
        and (num_buckets := bulk.buckets(lookup_df))
    ):
        return _join(df, key, lookup_df, "left", crowds)
    df, lookup_df = _salt_hot_keys(df, key, lookup_df, crowds)
    # Bucketing requires stored columns, so materialize the normalized form of a string key.
    join_key = "_child_key" if df.schema[key].dataType == TEXT else key
    df = df.withColumn(join_key, business_key(df, key))
    required_columns = [
        name for name in df.columns if name in (*bulk.columns, join_key, "_lane")
    ]
    bucketed_df = materialize_bucketed(
        df.select(required_columns), num_buckets, join_key, "_lane"
    )
    condition = (col(join_key) == col(_PARENT_KEY)) & (
        col("_lane") == col("_parent_lane")
    )
    joined_df = bucketed_df.join(lookup_df.hint("shuffle_hash"), condition, "left")
    result_df = joined_df.select(
        [name for name in joined_df.columns if name in bulk.columns]
    )
    return result_df.sortWithinPartitions(*bulk.order) if bulk.order else result_df


class _LookupTable:
    """The parent side of a lookup join, with its hot keys computed once."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        columns: Sequence[str],
        few_matches: bool = False,
    ):
        self._columns = columns
        self._rows = _select_parent_columns(rows, key, columns)
        hot_keys_df = hot_keys(self._rows, _PARENT_KEY).withColumnRenamed(
            "shares", "_shares"
        )
        self._hot = (
            None
            if few_matches or hot_keys_df.isEmpty()
            else snapshot(hot_keys_df, "hot-keys")
        )

    def added_to(
        self,
        df: DataFrame,
        key: str,
        crowds: HotKeys = NO_HOT_KEYS,
        bulk: Bulk | None = None,
    ) -> DataFrame:
        if self._hot is None and bulk:
            return _bucketed_left_join(df, key, self._rows, crowds, bulk).drop(
                _PARENT_KEY
            )
        if self._hot is None:
            return _join(df, key, self._rows, "left", crowds).drop(_PARENT_KEY)
        child_df = _join(df, key, self._hot, "left", crowds)
        parent_df = self._rows.join(self._hot, _PARENT_KEY, "left")
        is_hot = isnotnull("_shares")
        salted_keys = [_PARENT_KEY, "_share"]
        cold_child_df = child_df.filter(~is_hot).select(*df.columns)
        cold_df = _join(cold_child_df, key, parent_df.filter(~is_hot), "left", crowds)

        # Identical rows can only be split round-robin. Materialize them to keep the salts stable.
        round_robin_salt = monotonically_increasing_id() % col("_shares")
        salted_df = snapshot(
            parent_df.filter(is_hot).withColumn("_share", round_robin_salt), "shares"
        )
        all_salts = expr("explode(sequence(0, _shares - 1))")
        replicated_df = child_df.filter(is_hot).withColumn("_share", all_salts)
        # Force a sort-merge join: duplicate rows compress so well that Spark would broadcast them.
        hot_df = repartition_for_fanout(replicated_df, *salted_keys).join(
            repartition_for_fanout(salted_df, *salted_keys).hint("merge"), salted_keys
        )
        columns = [*df.columns, *self._columns]
        return cold_df.select(columns).union(hot_df.select(columns))


def _look_up_all(
    df: DataFrame,
    lookups: Sequence[tuple[str, DataFrame, str, Sequence[str]]],
    crowds: Sequence[HotKeys],
    bulk: Bulk | None,
) -> DataFrame:
    lookup_tables = run_in_parallel(
        df.sparkSession, *(partial(_LookupTable, *args) for _, *args in lookups)
    )
    keys = [key for key, *_ in lookups]
    for step, (key, table, child_hot_keys) in enumerate(
        zip(keys, lookup_tables, crowds, strict=True), 1
    ):
        df = table.added_to(df, key, child_hot_keys, bulk and bulk.before(keys[step:]))
    return df


def lookup(
    df: DataFrame,
    key: str,
    parent_df: DataFrame,
    parent_key: str,
    columns: Sequence[str],
    few_matches: bool = False,
    crowds: HotKeys = NO_HOT_KEYS,
    bulk: Bulk | None = None,
) -> DataFrame:
    """Add ``columns`` from the matching parent rows with a left join.

    Unmatched rows are kept with nulls. Multiple matches produce one output row each.

    AQE can split only the left side of a left join, so parent rows with a hot key are salted
    here and the matching child rows are replicated for each salt value. Set ``few_matches`` to
    skip hot key detection when the parent is known to have none.
    """
    return _LookupTable(parent_df, parent_key, columns, few_matches).added_to(
        df, key, crowds, bulk
    )


def enrich(
    master_df: DataFrame,
    key: str,
    sources: Sequence[tuple[DataFrame, str, Sequence[str]]],
    bulk: Bulk | None = None,
) -> DataFrame:
    """Left join several ``(table, join key, columns)`` sources on the same ``key``."""
    # AQE can split a skewed shuffle partition, but not a skewed bucket.
    crowds = find_hot_business_keys(master_df, key) if bulk else [NO_HOT_KEYS]
    return _look_up_all(
        master_df, [(key, *source) for source in sources], crowds * len(sources), bulk
    )


def resolve_keys(
    fact_df: DataFrame,
    dimensions: Sequence[tuple[str, DataFrame, str]],
    bulk: Bulk | None = None,
) -> DataFrame:
    """Left join the fact table to each ``(fact column, dimension, natural key)``.

    All dimension columns are available; only those selected downstream are read and joined.
    """
    lookups = [
        (key, dim_df, natural_key, dim_df.columns)
        for key, dim_df, natural_key in dimensions
    ]
    return _look_up_all(
        fact_df,
        lookups,
        find_hot_business_keys(fact_df, *(key for key, *_ in dimensions)),
        bulk,
    )


def find_unmatched_rows(
    df: DataFrame,
    key: str,
    parent_df: DataFrame,
    parent_key: str,
    crowds: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return the rows whose key is null or missing from the parent."""
    return _join(
        df,
        key,
        _select_parent_columns(parent_df, parent_key).distinct(),
        "left_anti",
        crowds,
    )


def flag_unmatched(
    df: DataFrame,
    key: str,
    parent_df: DataFrame,
    parent_key: str,
    output_col: str,
    crowds: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add a boolean ``output_col`` that flags the rows :func:`find_unmatched_rows` returns."""
    joined_df = _join(
        df,
        key,
        _select_parent_columns(parent_df, parent_key).distinct(),
        "left",
        crowds,
    )
    return joined_df.select(*df.columns, isnull(_PARENT_KEY).alias(output_col))


def not_in(
    df: DataFrame,
    key: str,
    parent_df: DataFrame,
    parent_key: str,
    crowds: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return the rows that satisfy SQL's ``key NOT IN (SELECT parent_key FROM parent_df)``.

    An empty parent keeps every row, and any null parent key keeps none. Spark's built-in
    ``NOT IN`` broadcasts the parent regardless of size; this only needs a boolean scalar subquery.
    """
    has_null = parent_df.agg(bool_or(isnull(parent_key))).scalar()
    passes_null_check = when(~has_null, isnotnull(key)).otherwise(has_null.isNull())
    return find_unmatched_rows(df, key, parent_df, parent_key, crowds).filter(
        passes_null_check
    )


def join_groups(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table with one row per group.

    Unlike business keys, ``keys`` use exact, null-safe equality, as in ``GROUP BY``.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(force_shuffle(alias)) for key, alias in aliases.items()
    )
    joined_df = df.join(groups_df.withColumnsRenamed(aliases), condition, how)
    return _drop_output_partitioning(joined_df, keys).drop(*aliases.values())


def semi_join_groups(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose group also occurs in ``other_df``."""
    return join_groups(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join_groups(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose group does not occur in ``other_df``."""
    return join_groups(df, other_df.select(*keys).distinct(), keys, "left_anti")
