"""Customer consolidation and change history, using the older rows that the silver table drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, to_date, when

from smeltery.functions.dates import descending_time_key
from smeltery.functions.logic import default_if_null
from smeltery.functions.text import UNKNOWN, is_blank
from smeltery.operators.history import build_versions_from_changes
from smeltery.operators.rows import drop_null_keys, union_all
from smeltery.plans.silver import (
    CUSTOMER_FIELDS,
    clean_customer_values,
    get_latest_customer_rows,
)

_CODED_COLUMNS = ("cst_marital_status", "cst_gndr")


def consolidate_customers(raw_df: DataFrame) -> DataFrame:
    """Return one row per customer, with the latest known value of each field.

    ``filled_fields`` counts the values taken from an older row. This is a single aggregation,
    so a customer ID with many rows is reduced map-side before the shuffle.
    """
    ranked_df = drop_null_keys(raw_df, ["cst_id"]).withColumn(
        "rank", struct(descending_time_key("cst_create_date"), *CUSTOMER_FIELDS)
    )

    def get_latest_known(name: str) -> Column:
        is_known = col(name) != UNKNOWN if name in _CODED_COLUMNS else ~is_blank(name)
        return F.min(when(is_known, struct("rank", col(name).alias("value")))).alias(
            name
        )

    def extract_value(name: str) -> Column:
        return default_if_null(
            f"{name}.value", UNKNOWN if name in _CODED_COLUMNS else None
        ).alias(name)

    merged_df = (
        clean_customer_values(ranked_df)
        .groupBy("cst_id")
        .agg(
            *map(get_latest_known, CUSTOMER_FIELDS),
            F.min("rank").alias("top_rank"),
            F.max("cst_create_date").alias("cst_create_date"),
            count("*").alias("source_rows"),
        )
    )
    filled_count_expr = " + ".join(
        f"IF({name}.rank > top_rank, 1, 0)" for name in CUSTOMER_FIELDS
    )
    return merged_df.select(
        "cst_id",
        *map(extract_value, CUSTOMER_FIELDS),
        "cst_create_date",
        "source_rows",
        expr(filled_count_expr).alias("filled_fields"),
    )


def build_customer_history(raw_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer history, using the latest row per customer per day."""
    dated_df = drop_null_keys(union_all([raw_df, deliveries_df]), ["cst_create_date"])
    daily_df = get_latest_customer_rows(
        dated_df.withColumn("day", to_date("cst_create_date")), "day"
    )
    return build_versions_from_changes(
        clean_customer_values(daily_df), ["cst_id"], "day", CUSTOMER_FIELDS
    )
