"""Data quality suites, individual checks, profiles and audits."""

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.operators import profiles as table_profiles
from smeltery.operators.rows import search_key, union_all, union_labelled
from smeltery.plans.gold import build_customer_members, build_product_members
from smeltery.plans.silver import country_name
from smeltery.quality import audits, checks, profiles, suites
from smeltery.queries.inputs import (
    AS_OF,
    build_layers,
    scratch_store,
    build_silver,
    build_star,
)
from smeltery.sources.tables import read_sources


def source_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all ten checks on the raw tables and count violations per check."""
    return suites.run_source_suite(*build_layers(spark, folder), AS_OF)


def silver_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations that remain after cleaning, per check."""
    return suites.run_silver_suite(build_silver(spark, folder), AS_OF)


def silver_check_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned rows that fail each silver check."""
    return suites.find_silver_violations(build_silver(spark, folder), AS_OF)


def gold_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate dimension members and orphaned fact rows, per check."""
    return suites.run_gold_suite(build_star(spark, folder, number_customers=False))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate or null IDs in the raw customer and product tables."""
    return checks.primary_keys(read_sources(spark, folder))


def check_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw names, order numbers and category values with leading or trailing spaces."""
    return checks.whitespace(read_sources(spark, folder))


def check_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw product versions with a missing or negative cost."""
    return checks.product_cost(read_sources(spark, folder))


def check_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw product versions whose end date precedes their start date."""
    return checks.product_date_order(read_sources(spark, folder))


def check_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw order lines whose integer order, ship and due dates are out of sequence."""
    return checks.sales_date_order(read_sources(spark, folder))


def check_integer_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw integer-encoded dates that are malformed or out of range."""
    return checks.integer_dates(read_sources(spark, folder))


def check_sales_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return inconsistent amount, quantity and price combinations in bronze and silver, sorted."""
    bronze, silver = map(checks.sales_measures, build_layers(spark, folder))
    violations = union_labelled("layer", {"bronze": bronze, "silver": silver})
    return violations.orderBy(*violations.columns)


def check_birthdate_range(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw birth dates that are implausibly old or in the future."""
    return checks.birthdate_range(read_sources(spark, folder), AS_OF)


def check_sales_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw order lines that reference a product or customer missing from silver."""
    return checks.sales_references(*build_layers(spark, folder))


def check_certain_orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw order lines with no matching product or customer under SQL ``NOT IN`` semantics."""
    return checks.sales_references(*build_layers(spark, folder), null_aware=True)


def check_key_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Find join keys that don't match between the CRM and the ERP even after cleaning."""
    return checks.key_alignment(*build_layers(spark, folder))


def check_erp_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers missing a demographics row (birth date) or a location row (country)."""
    return checks.erp_coverage(build_silver(spark, folder))


def null_aware_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphans per silver relationship and report whether a null key would mask them."""
    return checks.count_orphans(build_silver(spark, folder))


def check_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers and current products with more than one dimension row."""
    silver = build_silver(spark, folder)
    products = build_product_members(silver.products, silver.categories)
    return checks.join_fanout(build_customer_members(silver), products)


def check_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact rows missing a matching customer or product dimension row."""
    return checks.fact_keys(build_star(spark, folder))


def check_order_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with duplicate lines, or with conflicting customers or dates."""
    return checks.order_consistency(build_silver(spark, folder).sales)


def check_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines priced above five times or below one fifth of the product's median."""
    return checks.price_outliers(build_silver(spark, folder).sales)


def profile_domains(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct values of the categorical columns in each layer."""
    return profiles.domains(*build_layers(spark, folder))


def profile_key_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw string keys by format pattern, such as ``AA-9999``."""
    return profiles.key_formats(read_sources(spark, folder))


def profile_product_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the source and recomputed end dates of each product version."""
    return profiles.product_validity(read_sources(spark, folder).products)


def profile_measure_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each inconsistent combination of amount, quantity and price is corrected."""
    sales = read_sources(spark, folder).sales
    return table_profiles.profile_repairs(sales, *schemas.SALES_MEASURES)


def profile_country_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw country value with its standardized name."""
    locations = read_sources(spark, folder).locations
    return table_profiles.profile_mapping(locations, "cntry", country_name())


def profile_gender_precedence(spark: SparkSession, folder: str) -> DataFrame:
    """List each combination of CRM and ERP gender with the value used in the dimension."""
    return profiles.gender_precedence(build_silver(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the completeness, cardinality, length and range of every raw column."""
    bronze = read_sources(spark, folder)
    return table_profiles.profile_columns(
        {name: bronze[name] for name in schemas.BRONZE}
    )


def search_customer_ids(
    spark: SparkSession, folder: str, fragment: str = "n00000101"
) -> DataFrame:
    """Find raw ERP customer rows whose ID contains ``fragment``, ignoring case and prefix."""
    return search_key(read_sources(spark, folder).demographics, "cid", fragment)


def conform_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Conform raw customers to the silver schema; flag and quarantine rows with overlong text."""
    raw_df = read_sources(spark, folder).customers
    schema = schemas.SILVER[schemas.CUSTOMERS]
    store = scratch_store(spark)
    return union_all(
        audits.store_conformed(store, schemas.CUSTOMERS, raw_df, schema, AS_OF)
    )


def audit_dropped_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw customer row dropped during cleaning, with the reason."""
    return audits.find_dropped_customers(read_sources(spark, folder).customers)


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly sales row counts and amounts across bronze, silver and gold."""
    star = build_star(spark, folder, number_customers=False)
    return audits.reconcile_sales(read_sources(spark, folder).sales, star)


def quarantine_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return order lines that are still invalid after cleaning."""
    return audits.quarantine_sales(scratch_store(spark), build_silver(spark, folder))
