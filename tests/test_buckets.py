"""Test that bucketed lookups return the same rows as shuffle joins, using synthetic data."""

import pytest
from pyspark.sql.functions import spark_partition_id

from smeltery.operators import buckets, joins, skew
from smeltery.operators.buckets import Bulk
from smeltery.queries import incremental
from tests.support import to_multiset, run_reference_sql, final_plan, create_df

ROWS = 6000


@pytest.fixture(autouse=True)
def every_table_is_large(configure, monkeypatch):
    monkeypatch.setattr(buckets, "SMALL_TABLE_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def look_up(child_df, parent_df):
    (hot_keys,) = joins.find_hot_business_keys(child_df, "k")
    bulk = Bulk.of(child_df, ["k", "v"])
    return joins.lookup(
        child_df, "k", parent_df, "k", ["v"], crowds=hot_keys, bulk=bulk
    )


def test_bucketed_warehouse_update_matches_reference(spark, awkward_folder):
    actual_df = incremental.update_warehouse(spark, awkward_folder)
    assert to_multiset(actual_df) == to_multiset(
        run_reference_sql(awkward_folder, "update_warehouse")
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "max_buckets", "bucketed"),
    [("-1", 4, True), ("10m", 4, False), ("-1", 0, False)],
)
def test_string_keys_match_consistently_across_join_strategies(
    spark, configure, monkeypatch, broadcast_limit, max_buckets, bucketed
):
    monkeypatch.setattr(buckets, "MAX_BUCKETS", max_buckets)
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    child_df = create_df(spark, "k string", [["a "], ["B"], ["B"], ["c"], [None]])
    parent_df = create_df(
        spark, "k string, v int", [["A", 1], ["a", 2], ["b ", 3], [None, 4]]
    )
    actual_df = look_up(child_df, parent_df)
    assert ("Bucketed: true" in final_plan(actual_df)) == bucketed
    assert to_multiset(actual_df) == to_multiset(
        [("a ", 1), ("a ", 2), ("B", 3), ("B", 3), ("c", None), (None, None)]
    )


def test_join_keys_of_different_types_match(spark):
    child_df = create_df(spark, "k int", [[1], [2]])
    parent_df = create_df(spark, "k bigint, v int", [[1, 7]])
    assert to_multiset(look_up(child_df, parent_df)) == to_multiset([(1, 7), (2, None)])


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_is_spread_across_buckets(spark, monkeypatch, hot_key):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 250)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 400)
    child_df = spark.range(ROWS, numPartitions=8).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS k"
    )
    actual_df = look_up(child_df, spark.range(ROWS).selectExpr("id AS k", "-id AS v"))
    assert to_multiset(actual_df) == to_multiset(child_df.selectExpr("k", "-k"))
    assert max(to_multiset(actual_df.select(spark_partition_id())).values()) < ROWS / 3


def test_bucketing_leaves_catalog_and_config_unchanged(spark):
    def get_session_state() -> tuple:
        tables = to_multiset(spark.sql("SHOW TABLES"))
        return tables, spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")

    initial_state = get_session_state()
    bucketed_df = buckets.materialize_bucketed(spark.range(10), 5, "id")
    assert get_session_state() == initial_state and to_multiset(
        bucketed_df
    ) == to_multiset(spark.range(10))
