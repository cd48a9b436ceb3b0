"""Stored order lines and aggregates that are updated incrementally as orders are upserted."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from smeltery.functions.dates import month_start
from smeltery.functions.logic import any_of, total
from smeltery.functions.text import normalize_key
from smeltery.incremental.deliveries import (
    KEYLESS_DELIVERY,
    as_initial_load,
    mark_keyless,
    flag_latest_deliveries,
    get_surviving_rows,
)
from smeltery.incremental.overlay import OverlayTable
from smeltery.operators.rows import union_all
from smeltery.plans.silver import clean_sales
from smeltery.runtime import run_in_parallel, snapshot
from smeltery.schemas import BRONZE, DELIVERED_AT, SALES
from smeltery.sources.store import Contents, TableStore

ORDER_LINES = "order_lines"

_ORDER_KEYS = ["sls_ord_num", KEYLESS_DELIVERY]


@dataclass(frozen=True, eq=False)
class AggregateTable:
    """Definition of a stored aggregate: ``line_count`` and ``sums`` per group of order lines."""

    name: str
    groups: Mapping[str, Column]
    sums: Mapping[str, Column]

    @property
    def measures(self) -> list[str]:
        return ["line_count", *self.sums]

    def of(self, lines_df: DataFrame, sign: Column) -> DataFrame:
        """Aggregate order lines weighted by ``sign``: 1 adds a line and -1 retracts it."""
        return lines_df.groupBy(
            *(group.alias(name) for name, group in self.groups.items())
        ).agg(
            total(sign).alias("line_count"),
            *(
                total(value.cast("bigint") * sign).alias(name)
                for name, value in self.sums.items()
            ),
        )

    def with_outcome(self, totals_df: DataFrame) -> DataFrame:
        """Label each group as ``new``, ``changed`` or ``same`` relative to the initial load."""
        has_changed = any_of(
            col(name) != col(f"opening_{name}") for name in self.measures
        )
        outcome = when(isnull("opening_line_count"), "new").when(has_changed, "changed")
        columns = [
            *self.groups,
            *self.measures,
            outcome.otherwise("same").alias("outcome"),
        ]
        return totals_df.select(*columns)


def define_monthly_product_totals() -> AggregateTable:
    """Define line count, quantity and sales amount totals by order month and product number."""
    return AggregateTable(
        "monthly_product_totals",
        {
            "order_month": month_start("sls_order_dt"),
            "product_number": normalize_key("sls_prd_key"),
        },
        {"quantity": col("sls_quantity"), "sales_amount": col("sls_sales")},
    )


def define_daily_totals(late_after_days: int = 3) -> AggregateTable:
    """Define line count, quantity, sales amount and late-arriving line totals by order date."""
    is_late = datediff(to_date(DELIVERED_AT), "sls_order_dt") > late_after_days
    return AggregateTable(
        "daily_totals",
        {"order_date": col("sls_order_dt")},
        {
            "quantity": col("sls_quantity"),
            "sales_amount": col("sls_sales"),
            "late_lines": is_late,
        },
    )


def _clean_order_lines(raw_df: DataFrame) -> DataFrame:
    lines_df = clean_sales(raw_df.select(*BRONZE[SALES].names, DELIVERED_AT))
    # Spark can prune Parquet row groups on a boolean, but not on a timestamp without time zone.
    return mark_keyless(lines_df, "sls_ord_num").withColumn(
        "was_delivered", isnotnull(DELIVERED_AT)
    )


class SalesTable:
    """The silver sales table, with optional aggregate tables (``totals``) kept in sync.

    Lines have no id, so a delivery replaces entire orders. Lines without an order number are
    append-only. Aggregates are updated from added and retracted lines, never fully recomputed.
    """

    def __init__(self, store: TableStore, totals: Sequence[AggregateTable] = ()):
        self._store = store
        self._lines = OverlayTable(store, ORDER_LINES, _ORDER_KEYS)
        self._totals = {
            spec: OverlayTable(store, spec.name, list(spec.groups)) for spec in totals
        }

    def start(self, raw_df: DataFrame) -> None:
        """Write and commit the initial full load."""
        self._store.commit(
            self._write_first(_clean_order_lines(as_initial_load(raw_df)))
        )

    def merge(self, deliveries_df: DataFrame) -> None:
        """Merge complete deliveries. The merge is idempotent and independent of delivery order."""
        self._store.commit(self.write_merge(deliveries_df))

    def write_merge(
        self, deliveries_df: DataFrame, whole_deliveries: bool = True
    ) -> dict[str, Contents]:
        """Stage the changes from merging delivered rows and return them for the caller to commit."""
        incoming_df = _clean_order_lines(deliveries_df)
        if not self._lines.exists:
            return self._write_first(
                get_surviving_rows(
                    flag_latest_deliveries(
                        incoming_df.limit(0), incoming_df, _ORDER_KEYS
                    )
                )
            )

        stored_df = self._lines.rows_of(incoming_df)
        # Any delivery supersedes initial-load lines. Unless aggregates need to retract them, the
        # filter lets the scan skip them, so the merge reads only previously delivered lines.
        stored_df = (
            snapshot(stored_df) if self._totals else stored_df.filter("was_delivered")
        )
        flagged_df = flag_latest_deliveries(
            stored_df, incoming_df, _ORDER_KEYS, whole_deliveries
        )
        return self._write_together(
            partial(
                self._lines.replace_groups, incoming_df, get_surviving_rows(flagged_df)
            ),
            *(partial(self._write_steps, spec, flagged_df) for spec in self._totals),
        )

    def _write_together(
        self, *writes: Callable[[], dict[str, Contents]]
    ) -> dict[str, Contents]:
        return dict(ChainMap(*run_in_parallel(self._store.spark, *writes)))

    def _write_first(self, lines_df: DataFrame) -> dict[str, Contents]:
        return self._write_together(
            partial(self._lines.replace_all, lines_df),
            *(partial(self._write_opening, spec, lines_df) for spec in self._totals),
        )

    def _write_opening(
        self, spec: AggregateTable, lines_df: DataFrame
    ) -> dict[str, Contents]:
        opening_columns = {f"opening_{name}": col(name) for name in spec.measures}
        return self._totals[spec].replace_all(
            spec.of(lines_df, lit(1)).withColumns(opening_columns)
        )

    def _write_steps(
        self, spec: AggregateTable, flagged_df: DataFrame
    ) -> dict[str, Contents]:
        """Apply aggregate deltas: add surviving incoming lines and retract superseded stored ones."""
        changes_df = flagged_df.filter("survives = is_incoming")
        deltas_df = snapshot(spec.of(changes_df, expr("IF(is_incoming, 1, -1)")))
        stored_df = self._totals[spec].rows_of(deltas_df)
        sums = (
            F.sum(name).alias(name)
            for name in stored_df.columns
            if name not in spec.groups
        )
        updated_df = union_all([stored_df, deltas_df]).groupBy(*spec.groups).agg(*sums)
        return self._totals[spec].replace_groups(deltas_df, updated_df)

    def rows(self) -> DataFrame:
        """Return the current cleaned order lines with their delivery timestamps."""
        return self._lines.rows().drop(KEYLESS_DELIVERY, "was_delivered")

    def totals(self, spec: AggregateTable) -> DataFrame:
        """Return the non-empty groups with their current and initial-load (``opening_``) totals."""
        return self._totals[spec].rows().filter("line_count > 0")
