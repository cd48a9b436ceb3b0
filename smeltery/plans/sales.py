"""Derived sales tables: order line keys, point-in-time lookups and a country data mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when, year

from smeltery.functions.text import decode
from smeltery.operators.history import as_of_join
from smeltery.operators.numbering import add_running_totals, add_surrogate_key
from smeltery.operators.rows import filter_in
from smeltery.plans.gold import Star
from smeltery.plans.silver import CUSTOMER_FIELDS
from smeltery.schemas import LOAD_TIME
from smeltery.sources.store import TableStore

COUNTRY_MART = "country_sales"


def number_lines(sales: DataFrame) -> DataFrame:
    """Add a consecutive, date-ordered ``line_key`` and a per-order ``line_number`` to cleaned sales."""
    order_lines = sales.drop(LOAD_TIME)
    keyed = add_surrogate_key(order_lines, ["sls_order_dt", "sls_ord_num"], "line_key")
    numbered = add_running_totals(
        keyed, ["sls_ord_num"], "line_key", line_number=lit(1)
    )
    line_number = when(isnotnull("sls_ord_num"), col("line_number"))
    return numbered.select(
        "line_key", line_number.alias("line_number"), *order_lines.columns
    )


def with_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join each cleaned order line to the product version valid on its order date.

    Silver product history is contiguous and open-ended. After excluding versions superseded on
    their start date, the valid version is the latest one to start on or before the order date.
    """
    valid_versions = products.filter("prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt")
    columns = ["prd_id", "prd_cost", "cat_id"]
    return as_of_join(
        sales,
        "sls_prd_key",
        "sls_order_dt",
        valid_versions,
        "prd_key",
        "prd_start_dt",
        columns,
    )


def with_customer_version(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Join each cleaned order line to the customer version valid on its order date."""
    columns = ["version_no", *CUSTOMER_FIELDS]
    return as_of_join(
        sales, "sls_cust_id", "sls_order_dt", history, "cst_id", "valid_from", columns
    )


def publish_country_mart(
    store: TableStore, star: Star, countries: Sequence[str]
) -> DataFrame:
    """Overwrite the mart with denormalized sales for ``countries``, partitioned by country and year."""
    order_lines = star.sales_with(
        "country", "customer_id", "product_number", "category"
    )
    mart = filter_in(order_lines, "country", countries).select(
        decode("country", {name.strip().upper(): name for name in countries}).alias(
            "country"
        ),
        year("order_date").alias("order_year"),
        "order_number",
        "order_date",
        "customer_id",
        "product_number",
        "category",
        "sales_amount",
        "quantity",
    )
    # Rebalancing writes each small partition to one file and splits large ones across tasks.
    partition_columns = ["country", "order_year"]
    return store.full_refresh(
        COUNTRY_MART, mart.hint("rebalance", *partition_columns), partition_columns
    )
