"""Incrementally maintained product history, with end dates recomputed as versions are upserted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from smeltery.functions.text import normalize_key
from smeltery.incremental.deliveries import (
    KEYLESS_DELIVERY,
    as_initial_load,
    mark_keyless,
    flag_latest_deliveries,
    get_surviving_rows,
)
from smeltery.incremental.overlay import OverlayTable
from smeltery.operators.joins import semi_join_groups
from smeltery.operators.rows import union_all
from smeltery.plans.silver import (
    PRODUCT_FIELDS,
    clean_product_values,
    clean_products,
    rebuild_product_end_dates,
)
from smeltery.runtime import snapshot
from smeltery.schemas import DELIVERED_AT
from smeltery.sources.store import TableStore

PRODUCT_HISTORY = "product_history"

_VERSION_KEYS = ["prd_id", KEYLESS_DELIVERY]
_SOURCE_COLUMNS = [*PRODUCT_FIELDS, "prd_start_dt", DELIVERED_AT]


def _add_version_keys(raw_df: DataFrame) -> DataFrame:
    """Add the keys that identify each raw row's product version and product history."""
    keyed_df = raw_df.select(
        *_SOURCE_COLUMNS, normalize_key("prd_key").alias("history_key")
    )
    return mark_keyless(keyed_df, "prd_id")


def _clean_histories(versions_df: DataFrame) -> DataFrame:
    """Clean complete histories, retaining each row's raw values for ordering in later merges."""
    source_row = struct(*_SOURCE_COLUMNS).alias("source_row")
    history_df = versions_df.select(*_SOURCE_COLUMNS, "history_key", source_row)
    return clean_product_values(rebuild_product_end_dates(history_df, DELIVERED_AT))


def rebuild_products(raw_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Recompute all cleaned product versions from the initial load and the deliveries."""
    flagged_df = flag_latest_deliveries(
        _add_version_keys(as_initial_load(raw_df)),
        _add_version_keys(deliveries_df),
        _VERSION_KEYS,
    )
    return clean_products(
        get_surviving_rows(flagged_df).select(*PRODUCT_FIELDS, "prd_start_dt")
    )


class ProductHistory:
    """The silver product table. Delivered rows are upserted by ``prd_id``."""

    def __init__(self, store: TableStore):
        self._store = store
        self._table = OverlayTable(store, PRODUCT_HISTORY, ["history_key"])

    def start(self, raw_df: DataFrame) -> None:
        """Write and commit the initial full load."""
        self._store.commit(
            self._table.replace_all(
                _clean_histories(_add_version_keys(as_initial_load(raw_df)))
            )
        )

    def merge(self, deliveries_df: DataFrame) -> None:
        """Merge complete deliveries, rebuilding only the histories that gain or lose a version."""
        incoming_df = _add_version_keys(deliveries_df)
        stored_df = _add_version_keys(self._table.rows().select("source_row.*"))
        changed_versions_df = union_all(
            [incoming_df, semi_join_groups(stored_df, incoming_df, _VERSION_KEYS)]
        )
        affected_df = snapshot(
            semi_join_groups(stored_df, changed_versions_df, ["history_key"])
        )
        rebuilt_df = _clean_histories(
            get_surviving_rows(
                flag_latest_deliveries(affected_df, incoming_df, _VERSION_KEYS)
            )
        )
        keys_df = union_all([affected_df, incoming_df])
        self._store.commit(
            self._table.replace_groups(keys_df, rebuilt_df, may_vanish=True)
        )

    def rows(self) -> DataFrame:
        """Return all cleaned product versions with their delivery timestamps."""
        versions_df = self._table.rows().drop("history_key", "source_row")
        return versions_df.select(*versions_df.drop(DELIVERED_AT).columns, DELIVERED_AT)
