"""Tests for store commits, upserts, compaction and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from revloom.sources import store as store_module
from revloom.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    create_scratch_folder,
    scratch_scope,
    snapshot,
    snapshot_result,
)
from revloom.sources.store import Store, Table
from tests.support import (
    measured_work,
    get_physical_plan,
    rows,
    setting,
    stop_at_commit,
)

ITEMS = Table(
    "items", "id int, shelf string, note string", key=("id",), partition_by=("shelf",)
)
LOG = Table("log", ITEMS.ddl)


def items(spark, *records):
    return spark.createDataFrame(records, ITEMS.ddl)


def read_sorted_rows(store, table=ITEMS):
    return sorted(rows(Store(store.spark, store.path).read(table)))


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert read_sorted_rows(store) == []
    assert store.read(ITEMS).schema == ITEMS.schema


def test_commit_is_atomic(spark, store):
    def write():
        with store.commit() as commit:
            commit.replace(ITEMS, items(spark, (1, "a", "x")))
            commit.append(LOG, items(spark, (2, "b", "y")))
            assert read_sorted_rows(store) == [] and rows(commit.read(ITEMS)) == [
                (1, "a", "x")
            ]

    with stop_at_commit():
        write()
    assert read_sorted_rows(store) == read_sorted_rows(store, LOG) == []
    write()
    assert (read_sorted_rows(store), read_sorted_rows(store, LOG)) == (
        [(1, "a", "x")],
        [(2, "b", "y")],
    )
    assert len(store.unused_folders(ITEMS)) == 1


def test_upsert_inserts_replaces_and_deletes_by_key(spark, store):
    store.create(
        ITEMS, items(spark, *[(1, "a", "old"), (2, "a", "old"), (3, "a", "old")] * 2)
    )
    store.create(ITEMS, items(spark))
    with store.commit() as commit:
        commit.upsert(
            ITEMS, items(spark, (1, "b", "new"), (4, "b", "new"), (5, "b", "new"))
        )
    with store.commit() as commit:
        changes = items(spark, (2, "a", None), (4, "c", "newer"), (5, "b", None))
        commit.upsert(ITEMS, changes, deleted=col("note").isNull())
    expected = [(1, "b", "new"), (3, "a", "old"), (3, "a", "old"), (4, "c", "newer")]
    assert read_sorted_rows(store) == expected
    with store.commit() as commit:
        commit.compact(ITEMS)
    assert read_sorted_rows(store) == expected


def test_compaction_does_not_rewrite_unaffected_partitions(spark, store):
    store.create(
        ITEMS,
        items(spark, (1, "a b/%", "old"), (2, "a b/%", "old"), (3, "calm", "old")),
    )
    original_files = set(store.read(ITEMS).inputFiles())
    with store.commit() as commit:
        commit.upsert(ITEMS, items(spark, (1, "moved", "new")))
        commit.compact(ITEMS)
    retained_files = original_files & set(store.read(ITEMS).inputFiles())
    assert retained_files == {path for path in original_files if "shelf=calm" in path}
    assert read_sorted_rows(store) == [
        (1, "moved", "new"),
        (2, "a b/%", "old"),
        (3, "calm", "old"),
    ]


def test_upserts_are_auto_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    for i in range(7):
        with store.commit() as commit:
            commit.upsert(ITEMS, items(spark, (i % 3, "a", str(i))))
        assert len(store.manifest().tables["items"].upserts) <= 2
    assert read_sorted_rows(store) == [(0, "a", "6"), (1, "a", "4"), (2, "a", "5")]


def test_small_upserts_are_merged_without_rewriting_a_large_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    store.create(
        ITEMS, spark.range(9_000).selectExpr("id", "'a' AS shelf", "hash(id) AS note")
    )
    base_entries = store.manifest().tables["items"].rows
    for key, note in [(1, None), (2, "new"), (3, "new"), (2, "newer"), (3, None)]:
        with store.commit() as commit:
            commit.upsert(
                ITEMS, items(spark, (key, "a", note)), deleted=col("note").isNull()
            )
    assert store.manifest().tables["items"].rows == base_entries
    assert rows(store.read(ITEMS).filter("id BETWEEN 1 AND 3")) == [(2, "a", "newer")]


def test_appends_are_auto_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDS", 3)
    for i in range(8):
        with store.commit() as commit:
            commit.append(LOG, items(spark, (i, "a", "x")))
        assert len(store.manifest().tables["log"].rows) <= 3
    assert read_sorted_rows(store, LOG) == [(i, "a", "x") for i in range(8)]


@pytest.mark.parametrize("key", ["id", "format_string('%06d', id)"])
def test_read_near_returns_requested_keys_with_data_skipping(spark, store, key):
    source_df = spark.range(100_000).selectExpr(f"{key} AS key", "id")
    table = Table("sorted", source_df.schema.toNullable().toDDL(), sort_by="key")
    store.create(table, source_df)
    n_recent = 500 if key == "id" else 50
    requested_df = source_df.filter(f"id % 30000 = 7 OR id >= 100000 - {n_recent}")
    with measured_work(spark) as metrics:
        assert set(rows(store.read_near(table, requested_df))) >= set(
            rows(requested_df)
        )
    n_generated_rows = 2 * 100_000
    assert metrics.rows_read - n_generated_rows <= 6 * store_module.ROWS_PER_SORTED_PAGE


def test_merge_on_read_uses_skew_join_for_hot_key(spark, store):
    table = Table("copies", "id bigint, n bigint", key=("id",))
    store.create(
        table, spark.range(60_000).selectExpr("if(id % 10 > 0, 0, id) AS id", "id AS n")
    )
    with store.commit() as commit:
        commit.upsert(table, spark.range(0, 100, 10).selectExpr("id", "0 AS n"))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        merged = store.read(table)
        assert len(merged.collect()) == 6_000
        assert "skew=true" in get_physical_plan(merged)


def test_full_compaction_merges_appends(spark, store):
    with store.commit() as commit:
        for i in range(3):
            commit.append(LOG, items(spark, (i, "a", "x")))
        commit.compact(LOG, everything=True)
    assert read_sorted_rows(store, LOG) == [(i, "a", "x") for i in range(3)]
    assert len(store.unused_folders(LOG)) == 3


def test_concurrent_write_to_same_table_is_rejected(spark, store):
    with pytest.raises(
        RuntimeError, match="another writer"
    ), store.commit() as stale_commit:
        stale_commit.append(LOG, items(spark, (1, "a", "slow")))
        Store(spark, store.path).create(LOG, items(spark, (2, "a", "fast")))
    assert read_sorted_rows(store, LOG) == [(2, "a", "fast")]


def test_append_rejects_keyed_table_and_upsert_requires_key(spark, store):
    with store.commit() as commit:
        with pytest.raises(ValueError, match="has a key"):
            commit.append(ITEMS, items(spark))
        with pytest.raises(ValueError, match="has no key"):
            commit.upsert(LOG, items(spark))


def test_scratch_scope_deletes_only_its_own_snapshots(spark):
    unscoped = snapshot(spark.range(3), "kept")
    with scratch_scope():
        scoped = snapshot(spark.range(5), "passing", total=F.sum("id"))
        assert (scoped.n_rows, scoped.metrics, scoped.rows.count()) == (
            5,
            {"total": 10},
            5,
        )
    assert scoped.folder.path.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert not Path(scoped.folder.path).exists() and unscoped.rows.count() == 3


def test_result_snapshot_outlives_intermediates_but_not_enclosing_scope(spark):
    intermediates = []

    def double_ids():
        intermediates.append(snapshot(spark.range(3), "step"))
        return intermediates[0].rows.selectExpr("2 * id AS id")

    with scratch_scope():
        result = snapshot_result(spark, double_ids, "result")
        assert not Path(intermediates[0].folder.path).exists()
        assert sorted(rows(result.rows)) == [(0,), (2,), (4,)]
    assert not Path(result.folder.path).exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "any")
