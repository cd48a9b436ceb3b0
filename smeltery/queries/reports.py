"""Reports for analysts."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.analytics import baskets, reports
from smeltery.queries.inputs import AS_OF, build_silver, build_star
from smeltery.sources.tables import read_sources


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Report age, orders, spend and recency per customer."""
    return reports.build_customer_report(build_star(spark, folder), AS_OF.date())


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders, customers, revenue, rank and cumulative share per current product."""
    return reports.build_product_report(
        build_star(spark, folder, number_customers=False)
    )


def report_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly sales with year-to-date, prior-month and prior-year figures."""
    return reports.summarize_monthly_sales(
        build_star(spark, folder, number_customers=False)
    )


def report_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and customers by year, country and category, with all subtotals."""
    return reports.build_sales_cube(build_star(spark, folder, number_customers=False))


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-selling products per country and category."""
    return reports.rank_top_products(build_star(spark, folder, number_customers=False))


def report_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Report spend per product line by gender, marital status and age group."""
    return reports.summarize_spend_by_demographics(
        build_star(spark, folder, number_customers=False)
    )


def report_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly gross margin per subcategory ID, using the cost as of each order date."""
    silver = build_silver(spark, folder)
    return reports.compute_monthly_margin(silver.sales, silver.products)


def report_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Report days from order to shipment and late shipments by country and year."""
    return reports.summarize_shipping_delays(
        build_star(spark, folder, number_customers=False)
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention rates for customer cohorts grouped by first purchase month."""
    return reports.cohort_retention(build_silver(spark, folder).sales)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders and compute their lift."""
    return baskets.find_frequent_product_pairs(read_sources(spark, folder).sales)
