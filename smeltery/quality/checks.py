"""Warehouse data quality checks. Each returns its violations, so an empty result is a pass."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull

from smeltery import schemas
from smeltery.functions.logic import total
from smeltery.functions.text import normalize_key, split_key
from smeltery.operators import checks
from smeltery.operators.joins import (
    Link,
    flag_unmatched,
    join_groups,
    find_hot_business_keys,
)
from smeltery.operators.profiles import compute_exact_medians
from smeltery.operators.rows import (
    drop_null_keys,
    explode_violations,
    project,
    union_all,
    union_labelled,
)
from smeltery.plans.gold import Star
from smeltery.plans.silver import demographics_id, location_id
from smeltery.runtime import snapshot
from smeltery.schemas import LOAD_TIME, SALES_DATES, SALES_MEASURES
from smeltery.sources.tables import Tables

EARLIEST_BIRTHDATE = date(1926, 1, 1)

PRIMARY_KEYS = {schemas.CUSTOMERS: "cst_id", schemas.PRODUCTS: "prd_id"}
PRODUCT_DATES = ("prd_start_dt", "prd_end_dt")
TRIMMED_COLUMNS = {
    schemas.CUSTOMERS: ("cst_firstname",),
    schemas.PRODUCTS: ("prd_nm",),
    schemas.SALES: ("sls_ord_num",),
    schemas.CATEGORIES: ("cat", "subcat", "maintenance"),
}

# Header columns that should match across an order's lines, keyed by their distinct count alias.
HEADER_COUNTS = {
    "customers": "sls_cust_id",
    "order_dates": "sls_order_dt",
    "ship_dates": "sls_ship_dt",
    "due_dates": "sls_due_dt",
}


def silver_links(silver: Tables) -> dict[str, Link]:
    """Return all foreign key relationships between silver tables."""
    return {
        "sales_product": Link(silver.sales, "sls_prd_key", silver.products, "prd_key"),
        "sales_customer": Link(silver.sales, "sls_cust_id", silver.customers, "cst_id"),
        "demographics_customer": Link(
            silver.demographics, "cid", silver.customers, "cst_key"
        ),
        "location_customer": Link(silver.locations, "cid", silver.customers, "cst_key"),
        "product_category": Link(silver.products, "cat_id", silver.categories, "id"),
    }


def primary_keys(tables: Tables) -> DataFrame:
    """Return duplicate or null customer and product ids."""
    return union_labelled(
        "table_name",
        {
            name: checks.check_primary_key(
                project(tables[name], key_value=key), ["key_value"]
            )
            for name, key in PRIMARY_KEYS.items()
        },
    )


def whitespace(tables: Tables, side: str | None = None) -> DataFrame:
    """Return names, order numbers and category values with leading or trailing spaces."""
    return union_labelled(
        "table_name",
        {
            name: checks.check_whitespace(tables[name], columns, side)
            for name, columns in TRIMMED_COLUMNS.items()
        },
    )


def product_cost(tables: Tables) -> DataFrame:
    """Return product versions with a null or negative cost."""
    costs = tables.products.select("prd_id", "prd_key", "prd_cost")
    return checks.check_non_negative(costs, "prd_cost")


def product_date_order(tables: Tables) -> DataFrame:
    """Return product versions that end before they start."""
    return checks.check_date_order(tables.products, PRODUCT_DATES)


def sales_date_order(tables: Tables) -> DataFrame:
    """Return order lines whose order, shipping and due dates are out of sequence."""
    return checks.check_date_order(tables.sales, SALES_DATES)


def integer_dates(bronze: Tables) -> DataFrame:
    """Return raw integer dates that are malformed or implausible."""
    return checks.check_int_dates(bronze.sales, ["sls_ord_num"], SALES_DATES)


def sales_measures(tables: Tables) -> DataFrame:
    """Return distinct inconsistent combinations of amount, quantity and price."""
    return checks.check_measures(tables.sales, *SALES_MEASURES)


def birthdate_range(tables: Tables, as_of: datetime) -> DataFrame:
    """Return distinct birth dates before ``EARLIEST_BIRTHDATE`` or after ``as_of``."""
    return checks.check_date_range(
        tables.demographics, "bdate", EARLIEST_BIRTHDATE, as_of.date()
    )


def sales_links(bronze: Tables, silver: Tables) -> dict[str, Link]:
    """Return the foreign key relationships from raw sales to products and customers."""
    # Cleaning preserves every customer id, so the raw ids can be used without deduplication.
    customers = drop_null_keys(bronze.customers, ["cst_id"])
    return {
        "product": Link(bronze.sales, "sls_prd_key", silver.products, "prd_key"),
        "customer": Link(bronze.sales, "sls_cust_id", customers, "cst_id"),
    }


def sales_references(
    bronze: Tables, silver: Tables, null_aware: bool = False
) -> DataFrame:
    """Return orphaned raw order lines, once per product or customer reference missing from silver."""
    links = sales_links(bronze, silver)
    hot_keys_per_link = find_hot_business_keys(
        bronze.sales, *(link.child_key for link in links.values())
    )
    orphans = {
        name: checks.check_references(link, null_aware, hot_keys)
        for (name, link), hot_keys in zip(links.items(), hot_keys_per_link, strict=True)
    }
    return union_labelled("missing", orphans)


def key_alignment(
    bronze: Tables, silver: Tables, null_aware: bool = False
) -> DataFrame:
    """Return raw keys that have no match in the other source system even after cleaning."""

    def find_unmatched_keys(
        name: str, raw_key: str, cleaned_key: Column, parent: DataFrame, parent_key: str
    ) -> DataFrame:
        keys = project(bronze[name], raw_key=raw_key, cleaned_key=cleaned_key)
        return checks.check_references(
            Link(keys, "cleaned_key", parent, parent_key), null_aware
        )

    key_specs = {
        schemas.DEMOGRAPHICS: ("cid", demographics_id(), silver.customers, "cst_key"),
        schemas.LOCATIONS: ("cid", location_id(), silver.customers, "cst_key"),
        schemas.PRODUCTS: ("prd_key", split_key("prd_key")[0], silver.categories, "id"),
    }
    return union_labelled(
        "table_name",
        {name: find_unmatched_keys(name, *spec) for name, spec in key_specs.items()},
    )


def erp_coverage(silver: Tables) -> DataFrame:
    """Return customers missing from the ERP, with one row per customer and ERP table."""
    customers = silver.customers.select("cst_id", "cst_key")
    tables = (schemas.DEMOGRAPHICS, schemas.LOCATIONS)
    for table in tables:
        customers = flag_unmatched(customers, "cst_key", silver[table], "cid", table)
    unmatched = explode_violations(
        customers, "table_name", {table: col(table) for table in tables}
    )
    return unmatched.drop(*tables)


def count_orphans(silver: Tables) -> DataFrame:
    """Count orphans, null keys and the orphans ``NOT IN`` would return, per foreign key."""
    links = silver_links(silver)
    return union_labelled(
        "link", {name: checks.count_orphans(links[name]) for name in links}
    )


def order_consistency(sales: DataFrame) -> DataFrame:
    """Return orders whose cleaned lines are duplicated or have conflicting customers or dates.

    Distinct counts on four columns are expensive, so the invalid orders are identified first.
    """
    order_key = ["sls_ord_num"]
    order_lines = drop_null_keys(sales, order_key).drop(LOAD_TIME)
    duplicate_counts = (
        checks.count_by(order_lines, order_lines.columns)
        .filter("row_count > 1")
        .groupBy(*order_key)
        .agg(expr("sum(row_count - 1) AS repeated_lines"))
    )
    headers = checks.count_by(order_lines, [*order_key, *HEADER_COUNTS.values()])
    invalid_orders = (
        union_all([headers.select(*order_key, "row_count"), duplicate_counts])
        .groupBy(*order_key)
        .agg(
            total("repeated_lines").alias("repeated_lines"),
            count("row_count").alias("headers"),
        )
        .filter("repeated_lines > 0 OR headers > 1")
    )
    distinct_counts = (
        expr(f"count(DISTINCT {column}) + max(int({column} IS NULL)) AS {name}")
        for name, column in HEADER_COUNTS.items()
    )
    return (
        join_groups(headers, invalid_orders, order_key)
        .groupBy(*order_key)
        .agg(
            F.sum("row_count").alias("line_count"),
            F.max("repeated_lines").alias("repeated_lines"),
            *distinct_counts,
        )
    )


def price_outliers(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Return cleaned lines priced more than ``factor`` times above or below the product median."""
    priced_lines = sales.filter("sls_prd_key IS NOT NULL AND sls_price > 0").select(
        "sls_ord_num",
        normalize_key("sls_prd_key").alias("product_number"),
        "sls_order_dt",
        "sls_price",
    )
    medians = compute_exact_medians(
        priced_lines, ["product_number"], "sls_price", "median_price"
    )
    price = col("sls_price")
    median = col("median_price")
    joined = join_groups(priced_lines, snapshot(medians), ["product_number"])
    return joined.filter((price > median * factor) | (price * factor < median))


def join_fanout(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Return customer ids and product numbers with multiple dimension rows, which fan out facts."""
    duplicate_keys = {
        schemas.DIM_CUSTOMERS: checks.check_join_fanout(customers, "customer_id"),
        schemas.DIM_PRODUCTS: checks.check_join_fanout(products, "product_number"),
    }
    return union_labelled("dimension", duplicate_keys).select(
        "dimension", "customer_id", "product_number", "row_count"
    )


def flag_orphan_facts(star: Star) -> DataFrame:
    """Add ``no_customer`` and ``no_product`` flags to the fact to mark unmatched foreign keys."""
    if star.just_built:
        orphan_flags = {
            "no_customer": isnull("customer_key"),
            "no_product": isnull("product_key"),
        }
        return star.sales.withColumns(orphan_flags)
    sales, customers = star.sales, star.customers
    hot_customer_keys, hot_product_keys = find_hot_business_keys(
        sales, "customer_key", "product_key"
    )
    flagged = flag_unmatched(
        sales,
        "customer_key",
        customers,
        "customer_key",
        "no_customer",
        hot_customer_keys,
    )
    return flag_unmatched(
        flagged,
        "product_key",
        star.products,
        "product_key",
        "no_product",
        hot_product_keys,
    )


def fact_keys(star: Star) -> DataFrame:
    """Return orphaned fact rows, once per unmatched dimension. Null keys count as unmatched."""
    conditions = {"customer": col("no_customer"), "product": col("no_product")}
    orphans = explode_violations(flag_orphan_facts(star), "missing", conditions)
    return orphans.drop("no_customer", "no_product")
