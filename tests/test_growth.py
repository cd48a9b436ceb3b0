"""Test that shuffle volume and per-task row counts stay bounded, using synthetic data."""

import random
import uuid
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from smeltery.incremental import overlay
from smeltery.operators import skew
from smeltery.queries import incremental, models, quality, reports
from tests.support import to_multiset, run_reference_sql, final_plan, write_tables

START = datetime(2022, 1, 1)


class Stage(NamedTuple):
    tasks: int
    rows_shuffled: int
    most_rows_in_a_task: int


def run_with_stage_metrics(spark, action: Callable) -> tuple[object, list[Stage]]:
    """Run ``action`` and return its result with the shuffle metrics of each executed stage."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 1000)
        metric_options = (tasks.apply(n).taskMetrics() for n in range(tasks.size()))
        if metrics := [option.get() for option in metric_options if option.isDefined()]:
            records_written = sum(
                task.shuffleWriteMetrics().recordsWritten() for task in metrics
            )
            max_records_read = max(
                task.shuffleReadMetrics().recordsRead() for task in metrics
            )
            stages.append(Stage(len(metrics), records_written, max_records_read))
    return result, stages


def write_sales_tables(folder, lines, customers: int, products: int) -> str:
    """Write source tables for ``(order, product, customer)`` lines. Product 1 is in two categories."""
    product_keys = ["CC-DD-p1 ", *(f"AA-BB-P{n}" for n in range(products))]
    rows_by_table = {
        "crm_cust_info": [
            (n, f"KN{n}", "Ada", "Quill", "S", "F", START) for n in range(customers)
        ],
        "crm_prd_info": [
            (n, key, "Tent", 1, "M", START, None) for n, key in enumerate(product_keys)
        ],
        "crm_sales_details": [
            (order, f"P{product}", customer, *[20220101 + n % 3 * 100] * 3, 5, 1, 5)
            for n, (order, product, customer) in enumerate(lines)
        ],
    }
    return write_tables(folder, rows_by_table)


def test_recommendation_shuffle_is_bounded_for_large_purchase_histories(
    spark, tmp_path
):
    """There are 30 bundles of 30 products, and each customer owns one product from each bundle."""
    bundle_lines = [
        (f"SET{n}-{p // 30}", p, None) for n in range(3) for p in range(900)
    ]
    single_item_lines = [
        (f"ON{c}-{r}", 30 * r + c % 30, c) for c in range(150) for r in range(30)
    ]
    folder = write_sales_tables(
        tmp_path, bundle_lines + single_item_lines, customers=150, products=900
    )
    actual, stages = run_with_stage_metrics(
        spark, lambda: to_multiset(models.recommend_products(spark, folder))
    )
    assert actual == to_multiset(
        run_reference_sql(folder, "exhaustive_recommendations")
    )
    assert max(stage.rows_shuffled for stage in stages) < 10 * len(single_item_lines)


@pytest.mark.parametrize("hot_key_rows", [100, skew.HOT_KEY_ROWS])
def test_recommendations_include_candidates_ranked_below_owned_products(
    spark, tmp_path, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", hot_key_rows)
    rng = random.Random(1)
    lines = [
        (f"ON{order}", int(rng.expovariate(0.08)), order % 45 if order % 8 else 0)
        for order in range(400)
        for _ in range(5)
    ]
    folder = write_sales_tables(tmp_path, lines, customers=50, products=40)
    expected = to_multiset(run_reference_sql(folder, "exhaustive_recommendations"))
    assert (
        expected and to_multiset(models.recommend_products(spark, folder)) == expected
    )


LINES = 12_000


@pytest.fixture
def walk_in_shop(tmp_path, configure, monkeypatch) -> str:
    """Simulate a large skewed dataset: one customer has half the lines and auto-broadcast is off."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 250)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "16k",
        }
    )
    lines = [
        (
            f"ON{n // 3}" if n % 11 else None,
            n % 211,
            [0, n % 1009, 0, n % 997 or None][n % 4],
        )
        for n in range(LINES)
    ]
    folder = write_sales_tables(tmp_path, lines, customers=1000, products=205)
    path = f"{folder}/crm_sales_details.parquet"
    pq.write_table(pq.read_table(path), path, row_group_size=250)
    return folder


def measure_query_stages(spark, folder: str, query: Callable) -> list[Stage]:
    """Run a query, check its rows against the reference SQL and return its stage metrics."""
    actual, stages = run_with_stage_metrics(
        spark, lambda: to_multiset(query(spark, folder))
    )
    assert actual and actual == to_multiset(run_reference_sql(folder, query.__name__))
    return stages


def test_quarantine_splits_hot_key_across_tasks(spark, walk_in_shop):
    stages = measure_query_stages(spark, walk_in_shop, quality.quarantine_sales)
    assert max(stage.most_rows_in_a_task for stage in stages) < LINES / 3


def assert_small_tasks(stages: list[Stage]) -> None:
    """Assert that the hot key is split and tasks outnumber the configured shuffle partitions."""
    assert max(stage.most_rows_in_a_task for stage in stages) < LINES / 3
    assert max(stage.tasks for stage in stages if stage.most_rows_in_a_task) >= 40


def test_product_report_bounds_rows_per_task(spark, walk_in_shop):
    assert_small_tasks(
        measure_query_stages(spark, walk_in_shop, reports.report_products)
    )


def test_profiling_does_not_sort_distinct_values(spark, awkward_folder):
    profile_df = quality.profile_columns(spark, awkward_folder)
    assert "Sort [" not in final_plan(profile_df)
    assert to_multiset(profile_df) == to_multiset(
        run_reference_sql(awkward_folder, "profile_columns")
    )


def test_null_aware_check_splits_hot_key_across_tasks(spark, walk_in_shop):
    stages = measure_query_stages(
        spark, walk_in_shop, quality.check_certain_orphan_sales
    )
    assert max(stage.most_rows_in_a_task for stage in stages) < LINES / 3


def test_referential_integrity_check_splits_hot_key_across_tasks(spark, walk_in_shop):
    stages = measure_query_stages(spark, walk_in_shop, quality.check_sales_references)
    assert max(stage.most_rows_in_a_task for stage in stages) < LINES / 3


def test_customer_report_bounds_rows_per_task(spark, walk_in_shop):
    assert_small_tasks(
        measure_query_stages(spark, walk_in_shop, reports.report_customers)
    )


def test_sales_cube_bounds_rows_per_task(spark, walk_in_shop):
    assert_small_tasks(
        measure_query_stages(spark, walk_in_shop, reports.report_sales_cube)
    )


def test_small_update_avoids_shuffling_most_base_rows(
    spark, store, configure, monkeypatch
):
    monkeypatch.setattr(overlay, "SMALL_BASE_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = overlay.OverlayTable(store, "rows", ["k"])
    store.commit(
        table.replace_all(spark.range(LINES).selectExpr("nullif(id, 0) AS k", "0 AS v"))
    )
    updates_df = spark.range(20).selectExpr("nullif(id, 0) AS k", "1 AS v")
    store.commit(table.replace_groups(updates_df, updates_df))
    actual, stages = run_with_stage_metrics(
        spark,
        lambda: [to_multiset(table.rows_of(updates_df)), to_multiset(table.rows())],
    )
    assert actual == [
        to_multiset(updates_df),
        to_multiset((k or None, int(k < 20)) for k in range(LINES)),
    ]
    assert sum(stage.rows_shuffled for stage in stages) < LINES / 10


@pytest.mark.parametrize(
    "query", [incremental.update_sales_totals, incremental.update_warehouse]
)
def test_bloom_filter_merge_matches_reference(
    spark, awkward_folder, monkeypatch, query
):
    monkeypatch.setattr(overlay, "SMALL_BASE_BYTES", 0)
    assert to_multiset(query(spark, awkward_folder)) == to_multiset(
        run_reference_sql(awkward_folder, query.__name__)
    )


def test_warehouse_update_does_not_shuffle_order_lines(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(overlay, "SMALL_BASE_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = [(f"ON{n // 3}", n % 211, n // 3 % 1009) for n in range(260_000)]
    folder = write_sales_tables(tmp_path, lines, customers=1000, products=205)
    stages = measure_query_stages(spark, folder, incremental.update_warehouse)
    assert sum(stage.rows_shuffled for stage in stages) < len(lines) / 2


def test_monthly_report_bounds_rows_per_task(spark, walk_in_shop):
    assert_small_tasks(
        measure_query_stages(spark, walk_in_shop, reports.report_sales_monthly)
    )
