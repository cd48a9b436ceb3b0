"""Incremental loads that initialize tables from the sources and merge deliveries in batches."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from smeltery.incremental.customers import CustomerKeyMap, CustomerTable
from smeltery.incremental.deliveries import (
    compute_batch_cutoffs,
    filter_delivered_between,
    split_into_batches,
)
from smeltery.incremental.late_customers import LateCustomerBuffer
from smeltery.incremental.products import ProductHistory, rebuild_products
from smeltery.incremental.sales import SalesTable, define_monthly_product_totals
from smeltery.operators.rows import union_all
from smeltery.plans import refresh, update
from smeltery.plans.gold import Star, build_dim_products
from smeltery.quality import audits
from smeltery.queries.inputs import (
    AS_OF,
    build_layers,
    scratch_store,
    scratch_warehouse,
)
from smeltery.runtime import run_in_parallel
from smeltery.schemas import CUSTOMERS, DELIVERED_AT, PRODUCTS, SALES
from smeltery.sources.tables import read_deliveries, read_sources

RUNS = 2


def _merged(
    kind: type, table: str, spark: SparkSession, folder: str, runs: int
) -> DataFrame:
    target = kind(scratch_store(spark))
    target.start(read_sources(spark, folder)[table])
    for batch_df in split_into_batches(read_deliveries(spark, folder, table), runs):
        target.merge(batch_df)
    return target.rows()


def merge_customers(spark: SparkSession, folder: str, runs: int = RUNS) -> DataFrame:
    """Upsert all customer deliveries and return the table with each ID's merge outcome."""
    return _merged(CustomerTable, CUSTOMERS, spark, folder, runs)


def merge_product_versions(
    spark: SparkSession, folder: str, runs: int = RUNS
) -> DataFrame:
    """Merge new, backdated and corrected versions and return the product history."""
    return _merged(ProductHistory, PRODUCTS, spark, folder, runs)


def merge_sales_orders(spark: SparkSession, folder: str, runs: int = RUNS) -> DataFrame:
    """Upsert delivered orders, replacing existing ones, and return the sales table."""
    return _merged(SalesTable, SALES, spark, folder, runs)


def stable_customer_keys(
    spark: SparkSession, folder: str, runs: int = RUNS
) -> DataFrame:
    """Assign surrogate keys to all customers, numbering new customers after existing ones."""
    return _merged(CustomerKeyMap, CUSTOMERS, spark, folder, runs)


def update_sales_totals(
    spark: SparkSession, folder: str, runs: int = RUNS
) -> DataFrame:
    """Apply all deliveries to the monthly product totals and flag new or changed totals."""
    totals = define_monthly_product_totals()
    sales_table = SalesTable(scratch_store(spark), [totals])
    sales_table.start(read_sources(spark, folder).sales)
    for batch_df in split_into_batches(read_deliveries(spark, folder, SALES), runs):
        sales_table.merge(batch_df)
    return totals.with_outcome(sales_table.totals(totals))


def update_warehouse(spark: SparkSession, folder: str, runs: int = RUNS) -> DataFrame:
    """Apply all deliveries and return the published fact table with dimension attributes."""
    warehouse = scratch_warehouse(spark)
    bronze = read_sources(spark, folder)
    refresh.load_silver(warehouse, AS_OF, bronze)
    refresh.publish_gold(warehouse)
    backlog = {
        table: read_deliveries(spark, folder, table) for table in update.MERGED_TABLES
    }
    for bounds in pairwise(
        [None, *compute_batch_cutoffs(union_all(backlog.values()), runs)]
    ):
        batch = {
            table: filter_delivered_between(df, *bounds)
            for table, df in backlog.items()
        }
        update.update_warehouse(warehouse, batch, AS_OF, bronze)
    return Star.read(warehouse.gold).sales_with(
        "customer_id",
        "country",
        "marital_status",
        "gender",
        "product_number",
        "category",
        "cost",
    )


def resolve_late_customers(
    spark: SparkSession, folder: str, runs: int = RUNS
) -> DataFrame:
    """Label delivered lines as on time, released once their customer arrived, or still pending."""
    customers, order_lines = (
        read_deliveries(spark, folder, table) for table in (CUSTOMERS, SALES)
    )
    buffer = LateCustomerBuffer(scratch_store(spark))
    buffer.start(read_sources(spark, folder).customers)
    for cutoff in compute_batch_cutoffs(union_all([customers, order_lines]), runs):
        buffer.advance(customers, order_lines, cutoff)
    return buffer.rows().select(
        DELIVERED_AT,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "status",
        "released_at",
    )


def diff_product_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Compare full loads of the product dimension before and after the deliveries."""
    bronze, silver = build_layers(spark, folder)
    rebuilt_products = rebuild_products(
        bronze.products, read_deliveries(spark, folder, PRODUCTS)
    )
    old_dim, new_dim = run_in_parallel(
        spark,
        lambda: build_dim_products(silver.products, silver.categories),
        lambda: build_dim_products(rebuilt_products, silver.categories),
    )
    return audits.diff_product_loads(old_dim, new_dim)
