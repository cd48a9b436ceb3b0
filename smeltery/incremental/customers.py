"""Customer table upserts and surrogate keys that are stable across loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, struct, when

from smeltery.functions.dates import descending_time_key
from smeltery.incremental.deliveries import as_initial_load
from smeltery.incremental.overlay import OverlayTable
from smeltery.operators.joins import semi_join_groups, find_unmatched_rows
from smeltery.operators.numbering import add_surrogate_key
from smeltery.operators.rows import drop_null_keys
from smeltery.plans.silver import CUSTOMER_FIELDS, clean_customer_values
from smeltery.schemas import DELIVERED_AT
from smeltery.sources.store import Contents, TableStore

CUSTOMERS = "customers"
CUSTOMER_KEYS = "customer_keys"


def _table(store: TableStore) -> OverlayTable:
    return OverlayTable(store, CUSTOMERS, ["cst_id"])


def upsert_customers(
    store: TableStore, updates: DataFrame, **aggregates: Column
) -> dict[str, Contents]:
    """Write the latest record, incoming or stored, for each customer in ``updates``.

    Records are ranked by creation time and then delivery time, so a late-arriving stale record
    never overwrites a newer one. Stored rows retain their raw values to break ties in later
    merges. ``aggregates`` combine additional columns of ``updates`` with their stored values.
    """
    table = _table(store)
    source_row = struct(*CUSTOMER_FIELDS, "cst_create_date").alias("source_row")
    incoming = drop_null_keys(updates, ["cst_id"]).select(
        "cst_id", DELIVERED_AT, source_row, *aggregates
    )
    candidates = incoming
    if table.exists:
        candidates = incoming.unionByName(
            table.rows_of(incoming).select(*incoming.columns)
        )

    sort_key = struct(
        descending_time_key("source_row.cst_create_date"),
        descending_time_key(DELIVERED_AT),
        "source_row",
        DELIVERED_AT,
    )
    latest = candidates.groupBy("cst_id").agg(
        F.min(sort_key).alias("best"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    raw = latest.select(
        "cst_id",
        "best.source_row.*",
        f"best.{DELIVERED_AT}",
        *aggregates,
        "best.source_row",
    )
    return table.replace_groups(incoming, clean_customer_values(raw))


def find_new_customers(
    deliveries: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each delivered customer id not in ``existing``, with its ``first_delivered_at``."""
    valid_rows = drop_null_keys(deliveries, ["cst_id"])
    first_deliveries = valid_rows.groupBy("cst_id").agg(
        F.min(DELIVERED_AT).alias("first_delivered_at")
    )
    if existing is None:
        return first_deliveries
    # Semi-join on the delivered ids first to avoid shuffling all existing customers.
    return find_unmatched_rows(
        first_deliveries,
        "cst_id",
        semi_join_groups(existing, valid_rows, ["cst_id"]),
        "cst_id",
    )


def read_stored_customers(store: TableStore) -> DataFrame:
    """Read the cleaned customers, with each retained row's ``delivered_at`` and aggregates."""
    return _table(store).rows().drop("source_row")


class CustomerTable:
    """The silver customer table, kept current by upserts."""

    def __init__(self, store: TableStore):
        self._store = store

    def start(self, raw: DataFrame) -> None:
        """Store the initial full load."""
        self.merge(as_initial_load(raw))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert deliveries. The merge is idempotent and order-independent."""
        updates = deliveries.withColumn("in_first_load", isnull(DELIVERED_AT))
        changes = upsert_customers(
            self._store, updates, in_first_load=bool_or("in_first_load")
        )
        self._store.commit(changes)

    def rows(self) -> DataFrame:
        """Return all customers and their ``outcome`` since initial load: inserted, updated or kept."""
        outcome = (
            when(~col("in_first_load"), "inserted")
            .when(isnotnull(DELIVERED_AT), "updated")
            .otherwise("kept")
        )
        return (
            read_stored_customers(self._store)
            .withColumn("outcome", outcome)
            .drop("in_first_load")
        )


class CustomerKeyMap:
    """Gap-free customer surrogate keys. The map is append-only, so stored facts stay valid."""

    def __init__(self, store: TableStore):
        self._store = store

    def start(self, raw: DataFrame) -> None:
        """Assign surrogate keys to the customers in the initial load, ordered by id."""
        self.merge(as_initial_load(raw))

    def merge(self, deliveries: DataFrame) -> None:
        """Assign the next surrogate keys to new ids, ordered by first delivery time and then id."""
        existing = self.rows() if CUSTOMER_KEYS in self._store.tables else None
        key_count = 0 if existing is None else existing.count()
        new_customers = find_new_customers(deliveries, existing)
        with_keys = add_surrogate_key(
            new_customers, ["first_delivered_at"], "customer_key", start=key_count + 1
        )
        new_keys = with_keys.select("cst_id", "customer_key", "first_delivered_at")
        self._store.commit(
            {CUSTOMER_KEYS: self._store.write_more(CUSTOMER_KEYS, new_keys)}
        )

    def rows(self) -> DataFrame:
        return self._store.read(CUSTOMER_KEYS)
