"""Helpers for building inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery import schemas
from smeltery.queries.catalog import sql_for
from smeltery.sources.tables import Tables

FOLDER_SCHEMAS = {
    **schemas.BRONZE,
    "crm_cust_delta": schemas.delivery_schema(schemas.BRONZE[schemas.CUSTOMERS]),
    "crm_prd_delta": schemas.delivery_schema(schemas.BRONZE[schemas.PRODUCTS]),
    "crm_sales_delta": schemas.delivery_schema(schemas.BRONZE[schemas.SALES]),
    "extract_lines": schemas.EXTRACT_ARCHIVE,
}


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame. ``schema`` is a StructType, a DDL string or a source table name."""
    if isinstance(schema, str):
        schema = FOLDER_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def bronze_tables(spark: SparkSession, **rows_by_table: Iterable[Sequence]) -> Tables:
    """Build source tables from the given rows. Unspecified tables are empty."""
    return Tables(lambda name: create_df(spark, name, rows_by_table.get(name, [])))


def write_tables(folder: Path, rows_by_table: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every source table to ``folder`` as Parquet. Unspecified tables are empty."""
    for name, schema in FOLDER_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in FOLDER_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(
    folder: str, query_name: str, select: str = "SELECT * FROM result"
) -> pa.Table:
    """Run ``select`` in DuckDB with the named reference query available as the ``result`` CTE."""
    return (
        connect(folder)
        .sql(f"WITH result AS ({sql_for(query_name)}) {select}")
        .to_arrow_table()
    )


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to tuples, preserving order and rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return [
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(to_tuples(rows))


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
