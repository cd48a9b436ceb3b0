"""Test that merge results do not depend on how deliveries are batched, ordered or replayed."""

from datetime import datetime

import pytest

from smeltery.incremental.customers import CustomerKeyMap, CustomerTable
from smeltery.incremental.deliveries import compute_batch_cutoffs, split_into_batches
from smeltery.incremental.late_customers import PENDING_LINES, LateCustomerBuffer
from smeltery.incremental.products import ProductHistory
from smeltery.incremental.sales import (
    ORDER_LINES,
    SalesTable,
    define_monthly_product_totals,
)
from smeltery.schemas import CUSTOMERS, PRODUCTS, SALES
from smeltery.sources.store import TableStore
from smeltery.sources.tables import read_deliveries, read_sources
from tests.support import to_multiset, run_reference_sql, create_df, to_tuples


@pytest.mark.parametrize(
    ("kind", "table", "result", "order"),
    [
        (CustomerTable, CUSTOMERS, "merge_customers", (2, 0, 1, 0)),
        (ProductHistory, PRODUCTS, "merge_product_versions", (2, 0, 1, 0)),
        (SalesTable, SALES, "merge_sales_orders", (2, 0, 1, 0)),
        (CustomerKeyMap, CUSTOMERS, "stable_customer_keys", (0, 1, 0, 2)),
    ],
)
def test_merge_tolerates_rebatching_and_replay(
    spark, store, awkward_folder, kind, table, result, order
):
    kind(store).start(read_sources(spark, awkward_folder)[table])
    batches = split_into_batches(read_deliveries(spark, awkward_folder, table), 3)
    assert not any(batch.isEmpty() for batch in batches)
    for batch_index in order:
        kind(TableStore(spark, store.root)).merge(batches[batch_index])
    assert to_multiset(kind(TableStore(spark, store.root)).rows()) == to_multiset(
        run_reference_sql(awkward_folder, result)
    )


def test_totals_are_correct_after_interrupted_and_replayed_merges(
    spark, store, awkward_folder
):
    totals = define_monthly_product_totals()
    sales_table = SalesTable(store, [totals])
    sales_table.start(read_sources(spark, awkward_folder).sales)
    first_batch, second_batch = split_into_batches(
        read_deliveries(spark, awkward_folder, SALES), 2
    )
    sales_table.write_merge(first_batch)
    for batch in (first_batch, second_batch, first_batch):
        sales_table.merge(batch)
    actual_df = totals.with_outcome(sales_table.totals(totals))
    assert to_multiset(actual_df) == to_multiset(
        run_reference_sql(awkward_folder, "update_sales_totals")
    )


def test_merge_does_not_rewrite_initial_load(spark, store, medium_folder):
    sales_table = SalesTable(store)
    sales_table.start(read_sources(spark, medium_folder).sales)
    base = store.tables[ORDER_LINES]
    for batch in split_into_batches(read_deliveries(spark, medium_folder, SALES), 2):
        sales_table.merge(batch)
    assert store.tables[ORDER_LINES] == base


def test_product_key_correction_updates_old_and_new_histories(spark, store):
    def make_version(product_id: int, product_number: str, year: int) -> tuple:
        return (
            product_id,
            f"AA-BB-{product_number}",
            "",
            1,
            "M",
            datetime(year, 1, 2),
            None,
        )

    history = ProductHistory(store)
    initial_rows = [
        make_version(1, "X", 2020),
        make_version(2, "X", 2022),
        make_version(3, "Y", 2021),
    ]
    history.start(
        create_df(spark, PRODUCTS, [*initial_rows, make_version(4, "Z", 2019)])
    )
    corrections = [
        (datetime(2025, 1, 2), *row)
        for row in (make_version(2, "Y", 2022), make_version(4, "Y", 2019))
    ]
    history.merge(create_df(spark, "crm_prd_delta", corrections))
    actual_df = history.rows().selectExpr("prd_id", "prd_key", "year(prd_end_dt)")
    assert sorted(to_tuples(actual_df)) == [
        (1, "X", None),
        (2, "Y", None),
        (3, "Y", 2022),
        (4, "Y", 2021),
    ]


def test_line_with_late_arriving_customer_is_buffered_and_released_once(spark, store):
    monday = datetime(2025, 1, 6)
    friday = datetime(2025, 1, 10)
    customers_df = create_df(spark, "crm_cust_delta", [(friday, 5, *[None] * 6)])
    lines_df = create_df(
        spark, "crm_sales_delta", [(monday, "ON1", "P", 5, *[None] * 6)]
    )
    LateCustomerBuffer(store).start(create_df(spark, CUSTOMERS, []))

    def advance(cutoff: datetime) -> list[tuple]:
        buffer = LateCustomerBuffer(TableStore(spark, store.root))
        buffer.advance(customers_df, lines_df, cutoff)
        return to_tuples(buffer.rows().select("status", "released_at"))

    assert advance(monday) == advance(monday) == [("waiting", None)]
    assert (
        advance(friday) == advance(monday) == advance(friday) == [("released", friday)]
    )
    assert TableStore(spark, store.root).read(PENDING_LINES).isEmpty()


def test_last_cutoff_equals_latest_delivery_time(spark):
    timestamps = [datetime(2025, 1, 1), datetime(2025, 1, 1, 0, 0, 0, 7)]
    df = create_df(spark, "delivered_at timestamp_ntz", zip(timestamps))
    assert compute_batch_cutoffs(df, 3)[-1] == timestamps[-1]
    assert [batch.count() for batch in split_into_batches(df, 3)] == [1, 0, 1]
