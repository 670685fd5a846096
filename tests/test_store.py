"""Test atomic commits in the table store and the location of scratch data."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error

from moodtape.schemas import Table
from moodtape.sources import scratch
from moodtape.sources.folders import Folder
from moodtape.sources.scratch import create_small_dataframe
from moodtape.sources.store import ConflictError, MissingTableError, JobProgress, Store
from tests.builders import day, collect_sorted_rows

NUMBERS = Table("numbers", "id bigint")
OTHERS = Table("others", "id bigint")
DAYS = Table("days", "date date, value int", key=("date",), by_month=True)


def test_reading_missing_table_raises_or_returns_empty(store):
    with pytest.raises(MissingTableError):
        store.read(DAYS)
    assert store.read_or_empty(DAYS).dtypes == [("date", "date"), ("value", "int")]
    assert store.read_or_empty(DAYS).isEmpty()


def test_table_can_be_overwritten_by_query_on_itself(spark, store):
    original_df = store.replace(NUMBERS, spark.range(3))
    store.replace(NUMBERS, store.read(NUMBERS).select((col("id") + 10).alias("id")))
    assert collect_sorted_rows(store.read(NUMBERS)) == [(10,), (11,), (12,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,), (2,)]


def test_writes_conform_to_table_schema(spark, store):
    store.replace(
        NUMBERS, create_small_dataframe(spark, "extra string, id int", [("x", 1)])
    )
    assert spark.read.parquet(*store.paths(NUMBERS)).dtypes == [("id", "bigint")]


def test_failed_write_aborts_transaction(spark, store):
    store.replace(NUMBERS, spark.range(1))
    with pytest.raises(Exception, match="bad row"), store.change(
        JobProgress("job", 1)
    ) as transaction:
        transaction.append(NUMBERS, spark.range(5))
        transaction.replace(
            OTHERS,
            spark.range(1).select(raise_error("bad row").cast("long").alias("id")),
        )
    assert store.read(NUMBERS).count() == 1
    assert store.read_or_empty(OTHERS).isEmpty()
    assert not store.has_reached(JobProgress("job", 1))


def test_upsert_rewrites_only_affected_partitions(spark, store):
    store.replace(
        DAYS,
        create_small_dataframe(
            spark, DAYS.schema, [(day(0), 1), (day(1), 2), (day(1), 3), (day(2), 4)]
        ),
    )
    unaffected_path, affected_path = store.paths(DAYS)
    with store.change() as transaction:
        transaction.upsert(
            DAYS,
            create_small_dataframe(spark, DAYS.schema, [(day(1), 9), (day(400), 8)]),
        )
    assert collect_sorted_rows(store.read(DAYS)) == [
        (day(0), 1),
        (day(1), 9),
        (day(2), 4),
        (day(400), 8),
    ]
    assert unaffected_path in store.paths(DAYS)
    assert store.unused_paths() == [affected_path]


def test_insert_only_upsert_does_not_rewrite_partition(spark, store):
    store.replace(DAYS, create_small_dataframe(spark, DAYS.schema, [(day(1), 1)]))
    with store.change() as transaction:
        transaction.upsert(
            DAYS,
            create_small_dataframe(spark, DAYS.schema, [(day(2), 2)]),
            replaced=create_small_dataframe(spark, DAYS.schema),
        )
    assert collect_sorted_rows(store.read(DAYS)) == [(day(1), 1), (day(2), 2)]
    assert store.unused_paths() == []


def test_compaction_preserves_rows_and_leaves_one_folder_per_partition(spark, store):
    rows = [(day(0), 1), (day(1), 2), (day(1), 2)]
    for row in rows:
        with store.change() as transaction:
            transaction.append(DAYS, create_small_dataframe(spark, DAYS.schema, [row]))
    store.compact(store.describe(DAYS.name))
    assert collect_sorted_rows(store.read(DAYS)) == rows
    assert [Path(path).name for path in store.paths(DAYS)] == [
        "part=m202312",
        "part=m202401",
    ]


def test_concurrent_transactions_conflict_only_on_same_table(spark, store):
    with store.change() as transaction:
        transaction.append(NUMBERS, spark.range(1))
        store.replace(OTHERS, spark.range(2))
    with pytest.raises(ConflictError), store.change() as transaction:
        transaction.append(NUMBERS, spark.range(1))
        store.replace(NUMBERS, spark.range(3))
    assert (store.read(NUMBERS).count(), store.read(OTHERS).count()) == (3, 2)


def test_released_snapshot_is_pinned_and_excluded_from_unused_paths(spark, store):
    store.replace(NUMBERS, spark.range(1))
    superseded_paths = store.paths(NUMBERS)
    store.replace(NUMBERS, spark.range(2))
    store.release()
    store.replace(NUMBERS, spark.range(3))
    assert store.read(NUMBERS, released=True).count() == 2
    assert store.unused_paths() == superseded_paths


def test_finds_latest_manifest_without_directory_listing(spark, store, monkeypatch):
    monkeypatch.delattr(Folder, "names")
    for batch_id in range(1, 20):
        store.release(JobProgress("job", batch_id))
        reader = Store(spark, store.root.path)
        assert reader.has_reached(
            JobProgress("job", batch_id)
        ) and not reader.has_reached(JobProgress("job", batch_id + 1))


def test_scratch_folders_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_path = Path(
        scratch.create_scratch_folder(spark, "test").path.removeprefix("file:")
    )
    with scratch.scratch_scope():
        scoped_path = Path(
            scratch.create_scratch_folder(spark, "test").path.removeprefix("file:")
        )
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert unscoped_path.parent == Path(
        scratch.get_scratch_root(spark).removeprefix("file:")
    )


def test_scratch_root_has_no_local_fallback_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_CONF_KEY):
        scratch.get_scratch_root(cluster_session)
