"""A container for the six CRM and ERP tables, and readers for Parquet source data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery import schemas

_DELIVERY_TABLES = {
    schemas.CUSTOMERS: "crm_cust_delta",
    schemas.PRODUCTS: "crm_prd_delta",
    schemas.SALES: "crm_sales_delta",
}


class Tables:
    """The bronze or silver tables, stored or computed. Each is loaded lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    @property
    def customers(self) -> DataFrame:
        return self[schemas.CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[schemas.PRODUCTS]

    @property
    def sales(self) -> DataFrame:
        return self[schemas.SALES]

    @property
    def demographics(self) -> DataFrame:
        return self[schemas.DEMOGRAPHICS]

    @property
    def locations(self) -> DataFrame:
        return self[schemas.LOCATIONS]

    @property
    def categories(self) -> DataFrame:
        return self[schemas.CATEGORIES]


def _read(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")


def read_sources(spark: SparkSession, folder: str) -> Tables:
    """Read the six raw tables from ``<folder>/<table>.parquet`` using their bronze schemas."""
    return Tables(lambda name: _read(spark, folder, name, schemas.BRONZE[name]))


def read_deliveries(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the incremental deliveries for one of the three CRM tables."""
    return _read(
        spark,
        folder,
        _DELIVERY_TABLES[table],
        schemas.delivery_schema(schemas.BRONZE[table]),
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived extract files, one row per line."""
    return _read(spark, folder, "extract_lines", schemas.EXTRACT_ARCHIVE)
