"""Test the physical plan properties that queries need in order to scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, input_file_name, spark_partition_id

from smeltery.operators import history, joins, numbering
from smeltery.queries import layers, quality
from tests.support import final_plan, create_df


@pytest.mark.parametrize(
    "query",
    [
        layers.silver_sales,
        layers.silver_demographics,
        layers.silver_locations,
        quality.check_whitespace,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, small_folder, query):
    plan = final_plan(query(spark, small_folder))
    assert "Exchange" not in plan and "Python" not in plan


def test_checks_use_predicate_pushdown_and_column_pruning(
    spark, configure, small_folder
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(quality.check_product_cost(spark, small_folder))
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in plan
    assert "ReadSchema: struct<prd_id:bigint,prd_key:string,prd_cost:int>" in plan


def test_superseded_customer_rows_are_dropped_before_shuffle(spark, small_folder):
    _, before_shuffle = final_plan(layers.silver_customers(spark, small_folder)).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "query",
    [
        layers.fact_sales,
        layers.sales_with_product_version,
        quality.check_certain_orphan_sales,
    ],
)
def test_unbounded_tables_do_not_require_broadcast(
    spark, configure, small_folder, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = final_plan(query(spark, small_folder))
    assert "Broadcast" not in plan and "Cartesian" not in plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr("IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS payload")


@pytest.mark.parametrize(
    "join",
    [
        lambda df, parent: joins.lookup(
            df, "k", parent.groupBy("k").count(), "k", ["count"]
        ),
        lambda df, parent: joins.find_unmatched_rows(df, "k", parent, "k"),
        lambda df, parent: joins.flag_unmatched(df, "k", parent, "k", "flag"),
        lambda df, parent: joins.join_groups(df, parent.groupBy("k").count(), ["k"]),
    ],
)
def test_skew_join_optimization_applies_even_before_group_by(
    spark, configure, skewed, join
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "30k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "30k",
        }
    )
    joined = join(skewed, spark.range(500).toDF("k"))
    assert "skew=true" in final_plan(joined)
    assert "skew=true" in final_plan(
        joined.groupBy("k").agg(F.max(F.hash(*joined.columns)))
    )


def largest_partition_share(df) -> float:
    sizes = [row_count for _, row_count in df.groupBy("part").count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def sixteen_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_add_surrogate_key_distributes_duplicates_across_partitions(
    skewed, sixteen_partitions
):
    keyed_df = numbering.add_surrogate_key(skewed.select("k"), ["k"], "key")
    assert largest_partition_share(keyed_df.withColumn("part", input_file_name())) < 0.2


def test_close_validity_distributes_hot_key_across_partitions(
    skewed, sixteen_partitions
):
    versions = skewed.withColumn(
        "start", expr("date_add(DATE'2020-01-01', int(payload % 50))")
    )
    with_end_date = history.close_validity(versions, ["k"], "start", [], "end")
    with_partition_id = with_end_date.withColumn("part", spark_partition_id()).filter(
        "end IS NOT NULL"
    )
    assert largest_partition_share(with_partition_id) < 0.5


def test_lookup_distributes_duplicate_parent_rows_with_default_config(spark, tmp_path):
    duplicates = spark.range(3_000_000, numPartitions=1).selectExpr(
        "'KN1' AS k", "7 AS v"
    )
    duplicates.write.parquet(str(tmp_path / "parent"))
    parent = spark.read.parquet(str(tmp_path / "parent"))
    joined = joins.lookup(
        create_df(spark, "k string", [["kn1"]]), "k", parent, "k", ["v"]
    )
    assert (
        largest_partition_share(joined.withColumn("part", spark_partition_id())) <= 0.5
    )


def test_source_quality_suite_scans_sales_three_times(spark, configure, small_folder):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = final_plan(quality.source_quality_suite(spark, small_folder))
    assert plan.count("FileScan parquet [sls_") == 3


@pytest.mark.parametrize("query", [quality.gold_quality_suite, quality.check_fact_keys])
def test_gold_checks_add_no_joins_beyond_fact_build(
    spark, configure, small_folder, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert final_plan(query(spark, small_folder)).count("Join") == 2


def test_fact_sales_joins_products_first_to_shuffle_product_numbers_once(
    spark, configure, awkward_folder
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = final_plan(layers.fact_sales(spark, awkward_folder))
    last_join, first_join = (line for line in plan.splitlines() if "Join" in line)
    assert "sls_prd_key" in first_join and "sls_cust_id" in last_join
