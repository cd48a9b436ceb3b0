"""Test the table store, overlay tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from smeltery import runtime
from smeltery.incremental.overlay import OverlayTable
from smeltery.sources.store import TableStore
from tests.support import to_multiset, create_df


def test_writes_are_visible_only_after_commit(spark, store):
    original_df = store.full_refresh("a", spark.range(3))
    changes = {
        "a": store.write("a", spark.range(5)),
        "b": store.write("b", spark.range(1)),
    }
    assert set(TableStore(spark, store.root).tables) == {"a"}
    assert TableStore(spark, store.root).read("a").count() == 3

    store.commit(changes, step=2)
    reopened = TableStore(spark, store.root)
    assert (reopened.read("a").count(), reopened.read("b").count()) == (5, 1)
    assert reopened.marks == {"step": 2}
    assert original_df.count() == 3


def test_failed_write_leaves_table_unchanged(spark, store):
    store.full_refresh("a", spark.range(3))
    with pytest.raises(PySparkException):
        store.full_refresh(
            "a", spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    assert TableStore(spark, store.root).read("a").count() == 3


def test_stale_writer_cannot_commit(spark, store):
    stale_store = TableStore(spark, store.root)
    store.full_refresh("a", spark.range(3))
    with pytest.raises(FileExistsError):
        stale_store.full_refresh("a", spark.range(4))
    assert TableStore(spark, store.root).read("a").count() == 3


def test_unused_folders_lists_only_replaced_folders(spark, store):
    store.full_refresh("a", spark.range(1))
    (replaced_folder,) = store.tables["a"].folders
    store.full_refresh("a", spark.range(2))
    store.commit({"a": store.write_more("a", spark.range(2))})
    store.write("a", spark.range(7))
    assert store.read("a").count() == 4
    assert store.unused_folders() == [f"{store.root}/{replaced_folder}"]


def test_multi_table_write_handles_empty_table(spark, store):
    df = spark.range(4).withColumn("note", lit("x"))
    store.commit(
        store.write_apart(df, lit("full"), {"full": ["id"], "empty": ["id", "note"]})
    )
    assert to_multiset(store.read("full")) == to_multiset(zip(range(4)))
    assert store.read("empty").columns == ["id", "note"]
    assert store.read("empty").count() == 0


@pytest.mark.parametrize(
    ("compaction_share", "base_is_kept"), [(1000, True), (0, False)]
)
def test_overlay_upserts_and_deletes_groups(
    spark, store, compaction_share, base_is_kept
):
    def make_df(*values):
        return create_df(spark, "k string, v int", values)

    table = OverlayTable(store, "t", ["k"], compaction_share)
    store.commit(
        table.replace_all(make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    )
    base = store.tables["t"]

    updates = make_df(("a", 6), (None, 7), ("d", 8))
    store.commit(table.replace_groups(updates, updates))
    store.commit(
        table.replace_groups(
            make_df(("b", 0), ("d", 0)), make_df(("d", 9)), may_vanish=True
        )
    )
    store.commit(table.replace_groups(make_df(), make_df()))
    assert to_multiset(table.rows()) == to_multiset(
        [("a", 6), ("c", 4), ("d", 9), (None, 7)]
    )
    assert (store.tables["t"] == base) == base_is_kept


def test_repeated_upserts_write_only_changed_rows(spark, store):
    table = OverlayTable(store, "t", ["id"], compaction_share=1000)
    store.commit(table.replace_all(spark.range(200).withColumn("run", lit(-1))))
    stored_row_counts = []
    for run in range(20):
        updates = spark.range(5 * run, 5 * run + 10).withColumn("run", lit(run))
        store.commit(table.replace_groups(updates, updates))
        files = Path(store.root.removeprefix("file:")).rglob("*.parquet")
        stored_row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert stored_row_counts == list(range(210, 410, 10))
    assert to_multiset(table.rows()) == to_multiset(
        (n, min(n // 5, 19) if n < 105 else -1) for n in range(200)
    )


def test_appended_table_limits_folder_count_and_can_be_compacted(
    spark, store, monkeypatch
):
    monkeypatch.setattr("smeltery.sources.store.MAX_FOLDERS", 4)
    for run in range(7):
        store.commit({"a": store.write_more("a", spark.range(3 * run, 3 * run + 3))})
    assert len(store.tables["a"].folders) == 4

    store.merge_small_files()
    assert store.remove_own_unused() == []
    version = store.version
    store.merge_small_files()
    assert (
        store.version == version and len(store.files.file_sizes(f"{store.root}/a")) == 1
    )
    assert to_multiset(store.read("a")) == to_multiset(zip(range(21)))


def test_snapshots_are_written_to_shared_folder(spark):
    shared_dir = Path(runtime.shared_folder(spark).removeprefix("file:"))
    files = runtime.snapshot(spark.range(3)).inputFiles()
    assert files and all(str(shared_dir) in name for name in files)


def test_scratch_space_removes_only_its_own_snapshots(spark):
    outer_snapshot = runtime.snapshot(spark.range(3))
    with runtime.scratch_space(spark):
        (inner_snapshot,) = runtime.run_in_parallel(
            spark, lambda: runtime.snapshot(spark.range(3))
        )
        scratch_file = Path(inner_snapshot.inputFiles()[0].removeprefix("file:"))
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_snapshot.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
