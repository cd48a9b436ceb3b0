"""Test that streaming output is unaffected by micro-batch boundaries and crashes."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from smeltery.incremental.deliveries import split_into_batches
from smeltery.queries.inputs import build_star
from smeltery.schemas import CUSTOMERS, SALES
from smeltery.sources.store import TableStore
from smeltery.sources.tables import read_deliveries
from smeltery.streaming.customers import CurrentCustomers, CustomerFileIngest
from smeltery.streaming.sales import (
    DailySales,
    DistinctLines,
    FactFeed,
    SalesQualityMonitor,
)
from tests.support import to_multiset, run_reference_sql, to_tuples


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox"), str(tmp_path / "job")


@pytest.mark.parametrize(
    ("kind", "table", "result"),
    [
        (CurrentCustomers, CUSTOMERS, "stream_current_customers"),
        (DailySales, SALES, "stream_daily_sales"),
        (SalesQualityMonitor, SALES, "stream_sales_quality"),
    ],
)
def test_output_is_independent_of_micro_batch_boundaries(
    spark, awkward_folder, folders, kind, table, result
):
    job = kind(spark, *folders, files_per_batch=1)
    deliveries = read_deliveries(spark, awkward_folder, table)
    deliveries.repartition(3).write.mode("append").parquet(job.inbox)
    job.catch_up()
    assert job.open_store().marks["batch_id"] == 2
    assert to_multiset(job.result()) == to_multiset(
        run_reference_sql(awkward_folder, result)
    )


@pytest.mark.parametrize("after_commit", [False, True])
@pytest.mark.parametrize(
    ("kind", "result"),
    [
        (DistinctLines, "stream_distinct_sales"),
        (DailySales, "stream_daily_sales"),
        (FactFeed, "stream_fact_sales"),
    ],
)
def test_crash_recovery_preserves_exactly_once_semantics(
    spark, awkward_folder, folders, monkeypatch, kind, result, after_commit
):
    original_commit = TableStore.commit
    if kind is FactFeed:
        star = build_star(spark, awkward_folder)
        kind = partial(FactFeed, customers=star.customers, products=star.products)

    def simulate_crash(store, changes, **marks):
        if after_commit:
            original_commit(store, changes, **marks)
        raise OSError("A crash made up for the test")

    first_batch, second_batch = split_into_batches(
        read_deliveries(spark, awkward_folder, SALES), 2
    )
    first_batch.write.mode("append").parquet(folders[0])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", simulate_crash)
        kind(spark, *folders).catch_up()

    second_batch.write.mode("append").parquet(folders[0])
    resumed_job = kind(spark, *folders)
    resumed_job.catch_up()
    assert to_multiset(resumed_job.result()) == to_multiset(
        run_reference_sql(awkward_folder, result)
    )


def test_fact_feed_distributes_hot_key_across_tasks(
    spark, configure, awkward_folder, folders
):
    star = build_star(spark, awkward_folder)
    order_lines = spark.range(80_000, numPartitions=8).selectExpr(
        "string(xxhash64(id)) AS sls_ord_num",
        "IF(id % 2 = 0, 'P1', string(id)) AS sls_prd_key",
        "IF(id % 2 = 0, 1, id) AS sls_cust_id",
    )
    order_lines.write.mode("append").parquet(folders[0])
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    job = FactFeed(spark, *folders, star.customers, star.products)
    job.catch_up()
    rows_per_task = [
        row_count
        for _, row_count in job.result()
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert sum(rows_per_task) >= 80_000 and max(rows_per_task) < 0.3 * sum(
        rows_per_task
    )


def test_rejects_tables_from_another_checkpoint(spark, awkward_folder, folders):
    job = DailySales(spark, *folders)
    job.open_store().commit({}, batch_id=0, stream_id="a checkpoint that was lost")
    read_deliveries(spark, awkward_folder, SALES).write.mode("append").parquet(
        job.inbox
    )
    with pytest.raises(StreamingQueryException, match="belong to its tables"):
        job.catch_up()


def test_each_landed_file_is_ingested_once(spark, folders, tmp_path):
    job = CustomerFileIngest(spark, *folders)
    job.catch_up()
    assert job.result().isEmpty()

    # The customer records and the malformed line are synthetic.
    (tmp_path / "inbox" / "a.csv").write_text(
        "0,,,,,,\n1,KN1,Ada,Quill,S,F,2020-01-01\nbroken\n"
    )
    job.catch_up()
    (tmp_path / "inbox" / "b.csv").write_text("header\n2,KN2,Bo,Reed,M,M,\n")
    for _ in range(2):
        CustomerFileIngest(spark, *folders).catch_up()

    actual = job.result().select("file_name", "cst_id", "cst_create_date")
    assert sorted(to_tuples(actual)) == [
        ("a.csv", 1, datetime(2020, 1, 1)),
        ("b.csv", 2, None),
    ]
    assert to_tuples(job.rejects().select("file_name", "line_no")) == [("a.csv", 3)]


def test_unbounded_state_uses_rocksdb_without_changing_session_config(
    spark, awkward_folder, folders
):
    job = DistinctLines(spark, *folders)
    read_deliveries(spark, awkward_folder, SALES).write.mode("append").parquet(
        job.inbox
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
