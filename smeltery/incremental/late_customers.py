"""Buffer order lines for late-arriving customers and release them once the customer arrives."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, when

from smeltery.incremental.customers import find_new_customers
from smeltery.incremental.deliveries import as_initial_load, filter_delivered_between
from smeltery.operators.joins import lookup, semi_join_groups
from smeltery.operators.rows import project, union_all
from smeltery.schemas import (
    BRONZE,
    DELIVERED_AT,
    SALES,
    TEXT,
    TIMESTAMP,
    alter_schema,
    delivery_schema,
)
from smeltery.sources.store import Contents, TableStore

KNOWN_CUSTOMERS = "known_customers"
PENDING_LINES = "waiting_lines"
RELEASED_LINES = "released_lines"

_DELIVERED_LINE_SCHEMA = delivery_schema(BRONZE[SALES])
_LINE_STATUS_SCHEMA = alter_schema(
    _DELIVERED_LINE_SCHEMA, status=TEXT, released_at=TIMESTAMP
)


def _assign_release_status(lines: DataFrame, known_customers: DataFrame) -> DataFrame:
    """Add ``status`` and ``released_at`` (null while pending) to each order line."""
    matched_customers = semi_join_groups(
        known_customers, project(lines, cst_id="sls_cust_id"), ["cst_id"]
    )
    joined = lookup(
        lines,
        "sls_cust_id",
        matched_customers,
        "cst_id",
        matched_customers.columns,
        few_matches=True,
    )
    is_pending = isnull("cst_id")
    status = (
        when(is_pending, "waiting")
        .when(col("first_delivered_at") > col(DELIVERED_AT), "released")
        .otherwise("on_time")
    )
    released_at = when(~is_pending, greatest(DELIVERED_AT, "first_delivered_at"))
    return joined.select(
        *lines.columns, status.alias("status"), released_at.alias("released_at")
    )


class LateCustomerBuffer:
    """Persistent state for known customers, pending order lines and released order lines."""

    def __init__(self, store: TableStore):
        self._store = store

    def start(self, customers: DataFrame) -> None:
        """Initialize the known customers from the initial load."""
        known_customers = self._store.write(
            KNOWN_CUSTOMERS, find_new_customers(as_initial_load(customers))
        )
        empty = Contents(_LINE_STATUS_SCHEMA)
        tables = {
            KNOWN_CUSTOMERS: known_customers,
            PENDING_LINES: empty,
            RELEASED_LINES: empty,
        }
        self._store.commit(tables, through="")

    def advance(self, customers: DataFrame, lines: DataFrame, cutoff: datetime) -> None:
        """Process deliveries after the stored watermark up to ``cutoff`` and retry pending lines.

        Both inputs must be complete up to ``cutoff``. Runs are idempotent.
        """
        store = self._store
        watermark = (
            datetime.fromisoformat(store.marks["through"])
            if store.marks["through"]
            else None
        )
        if watermark is not None and cutoff <= watermark:
            return
        incoming_customers = filter_delivered_between(customers, watermark, cutoff)
        new_customers = find_new_customers(
            incoming_customers, store.read(KNOWN_CUSTOMERS)
        )
        known_customers = store.write_more(KNOWN_CUSTOMERS, new_customers)

        pending = union_all(
            [
                store.read(PENDING_LINES),
                filter_delivered_between(lines, watermark, cutoff),
            ]
        )
        lines_with_status = _assign_release_status(
            pending.select(*_DELIVERED_LINE_SCHEMA.names), store.scan(known_customers)
        )
        target_table = when(isnull("released_at"), PENDING_LINES).otherwise(
            RELEASED_LINES
        )
        columns_by_table = dict.fromkeys(
            (RELEASED_LINES, PENDING_LINES), lines_with_status.columns
        )
        changes = store.write_apart(lines_with_status, target_table, columns_by_table)
        changes[RELEASED_LINES] = store.extended(
            RELEASED_LINES, changes[RELEASED_LINES]
        )
        store.commit(
            changes | {KNOWN_CUSTOMERS: known_customers}, through=cutoff.isoformat()
        )

    def rows(self) -> DataFrame:
        """Return all released and pending lines with their ``status`` and ``released_at``."""
        return union_all(map(self._store.read, (RELEASED_LINES, PENDING_LINES)))
