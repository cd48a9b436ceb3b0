"""Queries for the silver and gold layers and their derived tables."""

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.plans import customers, gold, sales
from smeltery.queries.inputs import (
    scratch_store,
    scratch_warehouse,
    build_silver,
    build_star,
)
from smeltery.sources.tables import read_deliveries, read_sources

MART_COUNTRIES = ("Germany", "Norway", "United States")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per customer ID, with names trimmed and codes mapped to labels."""
    return build_silver(spark, folder).customers


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions with split keys, decoded product lines and recomputed end dates."""
    return build_silver(spark, folder).products


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order lines with parsed dates and corrected amounts and prices."""
    return build_silver(spark, folder).sales


def silver_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Return ERP demographics with decoded genders and no ID prefixes or future birth dates."""
    return build_silver(spark, folder).demographics


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return ERP locations with dashes removed from IDs and country names standardized."""
    return build_silver(spark, folder).locations


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the category table with the source rows plus a load timestamp and return it."""
    categories = build_silver(spark, folder).categories
    return scratch_warehouse(spark).silver.full_refresh(schemas.CATEGORIES, categories)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension from the CRM and both ERP tables."""
    return gold.dim_customers(build_silver(spark, folder))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension from current product versions and their categories."""
    silver = build_silver(spark, folder)
    return gold.build_dim_products(silver.products, silver.categories)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned order lines with product and customer surrogate keys."""
    return build_star(spark, folder).sales


def number_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each cleaned order line a gap-free key and a line number within its order."""
    return sales.number_lines(build_silver(spark, folder).sales)


def sales_with_product_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order line to the product version and cost as of the order date."""
    silver = build_silver(spark, folder)
    sales_cols = [
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_sales",
        "sls_quantity",
    ]
    version_cols = ["prd_id", "cat_id", "prd_cost", "prd_start_dt"]
    return sales.with_product_version(silver.sales, silver.products).select(
        *sales_cols, *version_cols
    )


def publish_country_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a denormalized sales table for three countries, partitioned by country and year."""
    star = build_star(spark, folder, number_customers=False)
    return sales.publish_country_mart(scratch_store(spark), star, MART_COUNTRIES)


def best_known_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record per customer, filling missing values from older records."""
    return customers.consolidate_customers(read_sources(spark, folder).customers)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 customer history, including incremental deliveries."""
    deliveries = read_deliveries(spark, folder, schemas.CUSTOMERS)
    return customers.build_customer_history(
        read_sources(spark, folder).customers, deliveries
    )


def sales_with_customer_version(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order line to the customer's marital status and gender as of the order date."""
    order_lines = build_silver(spark, folder).sales
    sales_cols = ["sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_sales"]
    version_cols = ["version_no", "valid_from", "cst_marital_status", "cst_gndr"]
    history = customer_history(spark, folder)
    return sales.with_customer_version(order_lines, history).select(
        *sales_cols, *version_cols
    )
