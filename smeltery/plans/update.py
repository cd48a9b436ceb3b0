"""Merge incremental CRM deliveries into silver and republish gold without a full reload."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from smeltery import schemas
from smeltery.incremental.customers import CustomerTable
from smeltery.incremental.products import ProductHistory
from smeltery.incremental.sales import SalesTable
from smeltery.operators.rows import conform, add_load_time
from smeltery.plans.loading import LayerLoad, LoadReport
from smeltery.plans.refresh import FULL_LOAD, publish_gold
from smeltery.runtime import scratch_space
from smeltery.sources.store import TableStore
from smeltery.sources.tables import Tables
from smeltery.sources.warehouse import COMPRESSION, Warehouse

MERGED_TABLES = {
    schemas.CUSTOMERS: CustomerTable,
    schemas.PRODUCTS: ProductHistory,
    schemas.SALES: SalesTable,
}


def update_warehouse(
    warehouse: Warehouse,
    deliveries: Mapping[str, DataFrame],
    load_time: datetime | None = None,
    bronze: Tables | None = None,
) -> list[LoadReport]:
    """Merge complete CRM deliveries, replace the affected silver tables and publish gold.

    Merging needs raw values that silver lacks, so it maintains a separate state table. The first
    update after a full load initializes that table from ``bronze``, which must match the full
    load's input and defaults to the warehouse's bronze layer. Surrogate keys are regenerated, so
    the entire star schema is rewritten.

    Updates are idempotent, and the result does not depend on how deliveries are batched into
    runs. To recover from an interruption at any point, rerun the update.
    """
    if FULL_LOAD not in warehouse.silver.marks:
        raise LookupError(
            f"Silver must be loaded under {warehouse.root} before it is updated."
        )
    if unknown_tables := set(deliveries) - set(MERGED_TABLES):
        raise ValueError(f"Not delivered tables: {', '.join(sorted(unknown_tables))}")
    bronze, load_time = (
        bronze or Tables(warehouse.bronze.read),
        load_time or datetime.now(),
    )

    def merge_table(table: str) -> DataFrame:
        root = f"{warehouse.root}/merged/{warehouse.silver.marks[FULL_LOAD]}/{table}"
        store = TableStore(warehouse.spark, root, COMPRESSION)
        target = MERGED_TABLES[table](store)
        if not store.tables:
            target.start(bronze[table])
        target.merge(deliveries[table])
        return conform(add_load_time(target.rows(), load_time), schemas.SILVER[table])

    with scratch_space(warehouse.spark), LayerLoad(warehouse, warehouse.silver) as load:
        load.write({table: partial(merge_table, table) for table in deliveries})
    return [load.report, publish_gold(warehouse)]
