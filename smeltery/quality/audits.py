"""Audit the rows and sales amounts that a load drops, modifies or quarantines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.types import StructType

from smeltery.functions.dates import month_start, is_out_of_order
from smeltery.functions.logic import any_of, concat_matching_names, total
from smeltery.functions.measures import inconsistent_measures
from smeltery.functions.text import normalize_key
from smeltery.operators.checks import count_by
from smeltery.operators.history import latest_per_key
from smeltery.operators.joins import flag_unmatched, find_hot_business_keys, lookup
from smeltery.operators.rows import (
    conform,
    drop_null_keys,
    overlong_columns,
    add_load_time,
    union_all,
)
from smeltery.operators.skew import repeat_rows
from smeltery.plans.gold import Star
from smeltery.plans.silver import clean_sales, get_latest_customer_rows
from smeltery.schemas import LOAD_TIME, SALES_DATES, SALES_MEASURES, TEXT_LIMIT
from smeltery.sources.store import TableStore
from smeltery.sources.tables import Tables

TRUSTED_SALES = "trusted_sales"
QUARANTINED_SALES = "quarantined_sales"


def find_dropped_customers(raw: DataFrame) -> DataFrame:
    """Return raw customer rows dropped by cleaning, with the reason and the kept row's creation time.

    Exact duplicates are counted first, so one copy of the kept row can be excluded without
    ranking all rows for an id in a single task.
    """
    row_struct = struct(*raw.columns)
    latest = get_latest_customer_rows(raw).select("cst_id", row_struct.alias("kept"))
    row_counts = count_by(raw, raw.columns)
    joined = lookup(row_counts, "cst_id", latest, "cst_id", ["kept"], few_matches=True)
    reason = (
        when(isnull("cst_id"), "null_id")
        .when(row_struct == col("kept"), "repeat")
        .when(expr("cst_create_date <=> kept.cst_create_date"), "tie")
        .otherwise("older")
    )
    classified = joined.select(
        *raw.columns,
        reason.alias("reason"),
        col("kept.cst_create_date").alias("kept_create_date"),
        "row_count",
    )
    dropped = repeat_rows(
        classified, expr("row_count - IF(reason = 'repeat', 1, 0)"), "copy"
    )
    return dropped.drop("row_count", "copy")


def reconcile_sales(raw: DataFrame, star: Star) -> DataFrame:
    """Compare monthly row counts and amounts across layers to show the effect of repairs and fan-out."""
    amount_and_price = struct("sls_sales", "sls_price")
    cleaned = clean_sales(raw.withColumn("raw", amount_and_price))
    source_totals = cleaned.groupBy(
        month_start("sls_order_dt").alias("order_month")
    ).agg(
        count("*").alias("bronze_rows"),
        F.sum("raw.sls_sales").alias("bronze_amount"),
        F.sum("sls_sales").alias("silver_amount"),
        count_if(amount_and_price != col("raw")).alias("repaired_rows"),
    )
    has_null_key = isnull("customer_key") | isnull("product_key")
    gold_totals = star.sales.groupBy(
        month_start("order_date").alias("order_month")
    ).agg(
        count("*").alias("gold_rows"),
        F.sum("sales_amount").alias("gold_amount"),
        F.sum(when(has_null_key, col("sales_amount"))).alias("unkeyed_amount"),
    )
    combined = union_all([source_totals, gold_totals])
    return combined.groupBy("order_month").agg(
        *(total(name).alias(name) for name in combined.columns[1:])
    )


def _write_valid_and_invalid(
    store: TableStore,
    df: DataFrame,
    error_column: str,
    valid_table: str,
    invalid_table: str,
) -> None:
    """Overwrite both tables in one pass, treating rows with a null ``error_column`` as valid."""
    target_table = when(isnull(error_column), valid_table).otherwise(invalid_table)
    columns = {
        valid_table: [name for name in df.columns if name != error_column],
        invalid_table: df.columns,
    }
    store.commit(store.write_apart(df, target_table, columns))


def quarantine_sales(store: TableStore, silver: Tables) -> DataFrame:
    """Write trusted and quarantined sales, and return the quarantined rows with all their ``reasons``."""
    order_lines = silver.sales.drop(LOAD_TIME)
    hot_product_keys, hot_customer_keys = find_hot_business_keys(
        order_lines, "sls_prd_key", "sls_cust_id"
    )
    products = silver.products
    customers = silver.customers
    flagged = flag_unmatched(
        order_lines, "sls_prd_key", products, "prd_key", "no_product", hot_product_keys
    )
    flagged = flag_unmatched(
        flagged, "sls_cust_id", customers, "cst_id", "no_customer", hot_customer_keys
    )
    conditions = {
        "date_missing": any_of(map(isnull, SALES_DATES)),
        "date_order": is_out_of_order(SALES_DATES),
        "measures": inconsistent_measures(*SALES_MEASURES),
        "product": col("no_product"),
        "customer": col("no_customer"),
    }
    checked = flagged.select(
        *order_lines.columns, concat_matching_names(conditions).alias("reasons")
    )
    _write_valid_and_invalid(
        store, checked, "reasons", TRUSTED_SALES, QUARANTINED_SALES
    )
    return store.read(QUARANTINED_SALES)


def store_conformed(
    store: TableStore,
    table: str,
    raw: DataFrame,
    schema: StructType,
    load_time: datetime,
    text_limit: int = TEXT_LIMIT,
) -> tuple[DataFrame, DataFrame]:
    """Write rows that fit ``schema`` to ``table`` and the rest, untruncated, to ``<table>_misfits``.

    Return both tables. The second lists the columns over the length limit in ``too_long_columns``.
    """
    conformed = conform(add_load_time(raw, load_time), schema)
    checked = conformed.withColumn(
        "too_long_columns", overlong_columns(schema, text_limit)
    )
    _write_valid_and_invalid(
        store, checked, "too_long_columns", table, f"{table}_misfits"
    )
    return store.read(table), store.read(f"{table}_misfits")


def diff_product_loads(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return products added, removed, changed or given a new surrogate key between two loads.

    Duplicate product numbers are resolved by keeping the row with the highest surrogate key.
    """

    def deduplicate_products(dimension: DataFrame, alias: str) -> DataFrame:
        normalized = drop_null_keys(dimension, ["product_number"]).withColumn(
            "product_number", normalize_key("product_number")
        )
        latest = latest_per_key(normalized, ["product_number"], ["product_key"])
        return latest.select("product_number", struct(*dimension.columns).alias(alias))

    attributes = [
        name for name in old.columns if name not in ("product_key", "product_number")
    ]
    changed_columns = concat_matching_names(
        {name: expr(f"NOT old.{name} <=> new.{name}") for name in attributes}
    )
    joined = deduplicate_products(old, "old").join(
        deduplicate_products(new, "new"), "product_number", "full"
    )
    joined = joined.withColumn(
        "changed_columns", when(isnotnull("old") & isnotnull("new"), changed_columns)
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(isnotnull("changed_columns"), "changed")
        .when(col("old.product_key") != col("new.product_key"), "renumbered")
    )
    return joined.select(
        "product_number",
        change_type.alias("change_type"),
        "changed_columns",
        col("old.product_key").alias("old_product_key"),
        col("new.product_key").alias("new_product_key"),
    ).filter(isnotnull("change_type"))
