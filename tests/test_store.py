"""Tests for store commits, upserts and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from probewatch import Store
from probewatch.storage.filesystem import list_names
from probewatch.storage.keyed import KeyedTable
from probewatch.storage.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.support.faults import stopped_after_writing
from tests.support.rows import create_df, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_multi_table_commit_is_atomic(spark, store, tmp_path):
    def commit_tables(row_count):
        with store.commit() as commit:
            commit.state["rows"] = row_count
            commit.replace("first", spark.range(row_count))
            commit.replace("second", spark.range(row_count))

    def get_committed_counts():
        snapshot = store.snapshot()
        return (
            snapshot.state["rows"],
            snapshot.read("first").count(),
            snapshot.read("second").count(),
        )

    commit_tables(1)
    first_version_df = store.read("first")
    with stopped_after_writing("first"):
        commit_tables(2)
    assert get_committed_counts() == (1, 1, 1)
    commit_tables(3)
    assert get_committed_counts() == (3, 3, 3)
    assert first_version_df.count() == 1
    assert [
        str(Path(folder).relative_to(tmp_path)) for folder in store.expired_folders()
    ] == [
        "first/table_version=1",
        "first/table_version=2",
        "second/table_version=1",
    ]


def test_conflicting_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.commit() as slow_commit:
        with store.commit() as fast_commit:
            fast_commit.append("rows", spark.range(1))
        slow_commit.append("rows", spark.range(5))
    assert store.read("rows").count() == 1


def test_reading_unknown_table_fails(store):
    with pytest.raises(LookupError, match="absent"):
        store.read("absent")


def test_keyed_table_keeps_latest_row_per_key(spark, store):
    table = KeyedTable("rows", ["key"], compact_after=3)

    def create_keyed_df(values_by_key):
        return create_df(spark, "key int, value string", values_by_key.items())

    def read_current_values():
        rows = collect_tuples(store.read("rows"))
        assert len(rows) == len(dict(rows))
        return dict(rows)

    with store.commit() as commit:
        table.upsert(commit, create_keyed_df({1: "a", 2: "a", 3: "a", None: "a"}))
        table.upsert(commit, create_keyed_df({2: None, None: "b"}))
        table.revise(
            commit,
            create_keyed_df({1: "a", 2: None, 3: "a"}),
            create_keyed_df({2: None, 3: "c", 4: "c"}),
        )
    assert read_current_values() == {2: None, 3: "c", 4: "c", None: "b"}
    assert spark.read.parquet(store.snapshot().folders("rows")[-1]).count() == 3

    with store.commit() as commit:
        table.upsert(commit, create_keyed_df({1: "d"}))
    assert read_current_values() == {1: "d", 2: None, 3: "c", 4: "c", None: "b"}
    assert len(store.snapshot().versions("rows")) == 1


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    assert all(checkpoint_dir in file for file in materialized_df.inputFiles())


def test_concurrent_writes_restore_session_config(spark):
    original_timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    timestamps_df = spark.range(1000).selectExpr("timestamp_seconds(id) AS time")
    with ThreadPoolExecutor(4) as pool:
        materialized_dfs = list(pool.map(materialize, [timestamps_df] * 12))
    files = [
        pq.ParquetFile(urlparse(file).path)
        for df in materialized_dfs
        for file in df.inputFiles()
    ]
    assert {file.schema.column(0).physical_type for file in files} == {"INT64"}
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == original_timestamp_type
    )


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_folder = create_scratch_folder(spark)
    with scratch_scope():
        inner_folder = create_scratch_folder(spark)
    remaining_names = list_names(spark, outer_folder.rpartition("/")[0])
    assert [
        Path(folder).name in remaining_names for folder in (outer_folder, inner_folder)
    ] == [True, False]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
