"""Shared inputs and scratch storage for the built-in queries."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.gold import Star
from smeltery.plans.silver import build_silver_tables
from smeltery.runtime import scratch_path
from smeltery.sources.archive import restore_files
from smeltery.sources.store import TableStore
from smeltery.sources.tables import Tables, read_sources
from smeltery.sources.warehouse import Warehouse

# Extraction time of the source tables, used as the load timestamp in every query.
AS_OF = datetime(2025, 1, 1)


def build_silver(spark: SparkSession, folder: str) -> Tables:
    return build_silver_tables(read_sources(spark, folder), AS_OF)


def build_layers(spark: SparkSession, folder: str) -> tuple[Tables, Tables]:
    """Return the bronze tables and the silver tables built from them."""
    bronze = read_sources(spark, folder)
    return bronze, build_silver_tables(bronze, AS_OF)


def build_star(spark: SparkSession, folder: str, number_customers: bool = True) -> Star:
    return Star.build(build_silver(spark, folder), number_customers)


def restore_source_folder(archive: DataFrame) -> str:
    """Restore the archived lines as extract files in a new directory and return its path."""
    folder = scratch_path(archive.sparkSession, "extracts")
    restore_files(archive, folder)
    return folder


def scratch_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_path(spark, "store"))


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse with unique namespaces to avoid overwriting existing tables."""
    return Warehouse(
        spark, scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:8]}_"
    )
