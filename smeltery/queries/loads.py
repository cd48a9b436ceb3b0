"""File ingestion and layer-to-layer loads, with metrics computed by reading back the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from smeltery import schemas
from smeltery.functions.dates import timestamp_literal
from smeltery.functions.logic import total
from smeltery.functions.text import UNKNOWN
from smeltery.operators.rows import union_all, union_labelled
from smeltery.plans import refresh
from smeltery.plans.gold import Star
from smeltery.plans.loading import LOAD_LOG
from smeltery.queries.inputs import (
    AS_OF,
    scratch_store,
    scratch_warehouse,
    restore_source_folder,
)
from smeltery.runtime import create_small_df
from smeltery.sources.archive import find_rejected_lines
from smeltery.sources.extracts import read_extract
from smeltery.sources.tables import read_archive, read_sources


def _count_values_where(columns: list[str], predicate: str) -> Column:
    """Count, per row, the columns that satisfy a SQL ``predicate`` such as ``IS NULL``."""
    return F.expr(" + ".join(f"IF({name} {predicate}, 1, 0)" for name in columns))


def _add_totals(report: DataFrame, counts: list[DataFrame]) -> DataFrame:
    """Sum ``counts`` per table and join the totals to the six source tables' report rows."""
    counts_df = union_all(counts)
    count_cols = counts_df.drop("table_name").columns
    totals = counts_df.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    source_report = report.filter(col("table_name").isin(*schemas.BRONZE))
    return source_report.join(totals, "table_name", "left").fillna(0, count_cols)


def read_sales_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted rows from the sales extract files, typed but not cleaned."""
    archive = read_archive(spark, folder).filter(col("source_table") == schemas.SALES)
    extract = read_extract(
        spark, restore_source_folder(archive), schemas.BRONZE[schemas.SALES]
    )
    return extract.rows.drop("file_name")


def bronze_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return extract lines that violate their schema, with rejection reasons."""
    rejected_df = find_rejected_lines(read_archive(spark, folder), schemas.BRONZE)
    return scratch_store(spark).full_refresh(refresh.REJECTED_LINES, rejected_df)


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load extract files into bronze and report file, row, null and reject counts per table."""
    warehouse = scratch_warehouse(spark)
    report = refresh.load_bronze(
        warehouse, restore_source_folder(read_archive(spark, folder)), required=()
    )
    output_counts = {
        name: warehouse.bronze.read(name).select(
            lit(1).alias("rows_loaded"),
            _count_values_where(schema.names, "IS NULL").alias("null_values"),
        )
        for name, schema in schemas.BRONZE.items()
    }
    file_counts = warehouse.bronze.read(refresh.EXTRACT_FILES).selectExpr(
        "source_table AS table_name",
        "1 AS file_count",
        "rejected_lines AS rows_rejected",
    )
    load_log = create_small_df(spark, report.records(), LOAD_LOG)
    return _add_totals(
        load_log, [union_labelled("table_name", output_counts), file_counts]
    ).select(
        "table_name",
        "file_count",
        "rows_loaded",
        "null_values",
        "rows_rejected",
        "status",
        "load_seconds",
    )


def load_with_reject_limit(
    spark: SparkSession, folder: str, max_rejects: int = 10
) -> DataFrame:
    """Load bronze, skipping files that exceed the reject limit, and return a per-file report."""
    warehouse = scratch_warehouse(spark)
    extract_dir = restore_source_folder(read_archive(spark, folder))
    refresh.load_bronze(warehouse, extract_dir, max_rejects, required=())
    return warehouse.bronze.read(refresh.EXTRACT_FILES)


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver from the sources and report row, null and unknown value counts per table."""
    warehouse = scratch_warehouse(spark)
    bronze = read_sources(spark, folder)
    report = refresh.load_silver(warehouse, AS_OF, bronze)
    input_counts = {
        name: bronze[name].selectExpr("1 AS rows_read") for name in schemas.BRONZE
    }
    output_counts = {
        name: warehouse.silver.read(name).select(
            _count_values_where(schema.names, "IS NULL").alias("null_values"),
            _count_values_where(schemas.text_columns(schema), f"= '{UNKNOWN}'").alias(
                "na_values"
            ),
        )
        for name, schema in schemas.SILVER.items()
    }
    counts = [
        union_labelled("table_name", input_counts),
        union_labelled("table_name", output_counts),
    ]
    return _add_totals(
        create_small_df(spark, report.records(), LOAD_LOG), counts
    ).select(
        "table_name",
        "rows_read",
        "rows_written",
        "null_values",
        "na_values",
        timestamp_literal(AS_OF).alias("load_time"),
        "status",
        "load_seconds",
    )


def publish_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Load silver, publish gold and report metrics for its three tables, read by catalog name."""
    warehouse = scratch_warehouse(spark)
    refresh.load_silver(warehouse, AS_OF, read_sources(spark, folder))
    refresh.publish_gold(warehouse)
    agg_exprs = {
        "customer_key": count_distinct("customer_key").alias("customer_keys"),
        "product_key": count_distinct("product_key").alias("product_keys"),
        "sales_amount": total("sales_amount").alias("total_amount"),
    }
    metrics_by_table = {
        name: spark.table(warehouse.gold.sql_name(name)).agg(
            count("*").alias("row_count"),
            total(_count_values_where(schema.names, "IS NULL")).alias("null_values"),
            *(expr for column, expr in agg_exprs.items() if column in schema.names),
        )
        for name, schema in schemas.GOLD.items()
    }
    return union_labelled("object_name", metrics_by_table)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all layers from extract files and return the fact table with dimension attributes."""
    warehouse = scratch_warehouse(spark)
    extract_dir = restore_source_folder(read_archive(spark, folder))
    refresh.refresh_warehouse(warehouse, extract_dir, AS_OF, required=())
    return Star.read(warehouse.gold).sales_with(
        "customer_id",
        "country",
        "gender",
        "birthdate",
        "product_number",
        "category",
        "cost",
    )
