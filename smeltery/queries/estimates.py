"""Approximate aggregations for datasets too large to count exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.functions.dates import month_start
from smeltery.functions.text import normalize_key
from smeltery.operators import sketches
from smeltery.operators.rows import project, union_labelled
from smeltery.quality.checks import silver_links
from smeltery.queries.inputs import scratch_store, build_silver
from smeltery.sources.tables import read_sources

PERCENTILES = (1, 25, 50, 75, 99)


def approx_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct join keys per side, and their overlap, for each silver relationship."""
    links = silver_links(build_silver(spark, folder))
    return union_labelled(
        "link", {name: sketches.estimate_key_overlap(links[name]) for name in links}
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which customers and products account for at least 1% of the raw order lines."""
    keys = {
        "sls_cust_id": col("sls_cust_id"),
        "sls_prd_key": normalize_key("sls_prd_key"),
    }
    return sketches.find_heavy_hitters(
        read_sources(spark, folder).sales, keys, share=0.01
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing 30-day active customers from persisted daily sketches."""
    daily_df = sketches.build_daily_sketches(
        build_silver(spark, folder).sales, "sls_order_dt", "sls_cust_id"
    )
    stored_df = scratch_store(spark).full_refresh("daily_buyers", daily_df)
    return project(
        sketches.estimate_trailing_distinct(stored_df, days=30),
        order_date="day",
        day_customers="day_keys",
        trailing_customers="trailing_keys",
    )


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate five percentiles of order line amounts per month to detect drift between loads."""
    sales = build_silver(spark, folder).sales
    amounts = project(
        sales, order_month=month_start("sls_order_dt"), amount="sls_sales"
    )
    return sketches.estimate_percentiles(
        amounts, ["order_month"], "amount", PERCENTILES
    )
