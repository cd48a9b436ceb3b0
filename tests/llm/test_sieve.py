import pytest
from pyspark.sql.functions import col, lit, nullif

from smeltery.llm.sieve import bloom_might_contain, sparse_join
from smeltery.runtime import snapshot
from tests.support import to_multiset, final_plan


@pytest.mark.parametrize(
    "max_words, most", [(1 << 20, 1400), (40, 20_000), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_words, most):
    df = spark.range(20_000)
    filtered_df = df.filter(
        bloom_might_contain(df.filter("id % 20 = 0"), "id", max_words=max_words)
    )
    assert filtered_df.filter("id % 20 = 0").count() == 1000
    assert filtered_df.count() <= most


def test_bloom_filter_plan_has_no_python_udf_or_shuffle(spark):
    df = snapshot(spark.range(1000))
    plan = final_plan(df.filter(bloom_might_contain(df.filter("id < 10"), "id")))
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize("verdict_count", [0, 30])
def test_sparse_join_matches_regular_join(spark, how, verdict_count):
    left_df = spark.range(300).select(
        nullif(col("id") % 100, lit(7)).alias("id"), lit("text")
    )
    right_df = spark.range(verdict_count).withColumn("verdict", col("id") * 2)
    assert to_multiset(sparse_join(left_df, right_df, ["id"], how)) == to_multiset(
        left_df.join(right_df, "id", how)
    )
