"""Streaming jobs that backfill their entire backlog in batches, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.queries.inputs import build_star
from smeltery.runtime import scratch_path
from smeltery.schemas import CUSTOMERS, SALES
from smeltery.sources.tables import read_archive, read_deliveries
from smeltery.streaming.backfill import backfill_deliveries, backfill_files
from smeltery.streaming.customers import CurrentCustomers, CustomerFileIngest
from smeltery.streaming.job import StreamingJob
from smeltery.streaming.sales import (
    DailySales,
    DistinctLines,
    FactFeed,
    SalesQualityMonitor,
)


def _scratch_job(
    kind: type[StreamingJob], spark: SparkSession, *inputs: DataFrame
) -> StreamingJob:
    return kind(
        spark, scratch_path(spark, "inbox"), scratch_path(spark, "stream"), *inputs
    )


def stream_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each customer extract file exactly once on arrival and return the bronze rows."""
    archive = read_archive(spark, folder).filter(col("source_table") == CUSTOMERS)
    return backfill_files(_scratch_job(CustomerFileIngest, spark), archive)


def stream_current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest cleaned record per customer from the delivery stream."""
    job = _scratch_job(CurrentCustomers, spark)
    return backfill_deliveries(job, read_deliveries(spark, folder, CUSTOMERS))


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows appended from the order line stream."""
    star = build_star(spark, folder)
    job = _scratch_job(FactFeed, spark, star.customers, star.products)
    return backfill_deliveries(job, read_deliveries(spark, folder, SALES))


def stream_distinct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed order lines, keeping each line's earliest delivery timestamp."""
    job = _scratch_job(DistinctLines, spark)
    # The state store is not reused after this query, so it needs no extra partitions for growth.
    num_partitions = spark.sparkContext.defaultParallelism
    job.settings = {**job.settings, "spark.sql.shuffle.partitions": str(num_partitions)}
    return backfill_deliveries(job, read_deliveries(spark, folder, SALES))


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streamed sales by order date, handling late-arriving and corrected orders."""
    job = _scratch_job(DailySales, spark)
    return backfill_deliveries(job, read_deliveries(spark, folder, SALES))


def stream_sales_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality violations in streamed order lines per 24-hour sliding window."""
    job = _scratch_job(SalesQualityMonitor, spark)
    return backfill_deliveries(job, read_deliveries(spark, folder, SALES))
