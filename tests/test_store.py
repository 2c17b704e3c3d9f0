from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, floor, lit

from eventimpact.errors import ConcurrentUpdateError, MissingSharedDirectoryError
from eventimpact.scratch import (
    run_concurrently,
    materialize,
    get_scratch_root,
    temporary_scratch,
)
from eventimpact.store import Store, Table
from tests.support import measured, to_sorted_rows, session_settings

NUMBERS_TABLE = Table("numbers", "n int, word string", lambda: floor(col("n") / 10))
NOTES_TABLE = Table("notes", "n int, word string")


@pytest.fixture
def store(spark, store_dir):
    store = Store(spark, store_dir)
    with store.update() as txn:
        txn.replace(NUMBERS_TABLE, numbers(spark, 1, 2, 11, None))
    return store


def numbers(spark, *values, word="old"):
    value_col = explode(lit(list(values)).cast("array<int>"))
    return spark.range(1).select(lit(word).alias("word"), value_col.alias("n"))


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_missing_store_reads_as_empty(spark, store_dir):
    df = Store(spark, store_dir).read(NUMBERS_TABLE)
    assert (df.dtypes, df.collect()) == ([("n", "int"), ("word", "string")], [])


def test_append_matches_columns_by_name_and_keeps_existing_files(
    spark, store, store_dir
):
    files_before = list_parquet_files(store_dir)
    with store.update() as txn:
        txn.append(NUMBERS_TABLE, numbers(spark, 2, word="new"))
        assert to_sorted_rows(txn.last_written(NUMBERS_TABLE)) == [(2, "new")]
    assert store.read(NUMBERS_TABLE).count() == 5
    assert files_before < list_parquet_files(store_dir)


def test_write_with_few_partitions_skips_sort(spark, store):
    df = spark.range(900, numPartitions=1).selectExpr(
        "int(id % 30) AS n", "'new' AS word"
    )
    with measured(spark) as metrics, store.update() as txn:
        txn.replace(NUMBERS_TABLE, df)
    assert (metrics["shuffled"], metrics["memory"]) == (900, 0)
    assert store.snapshot().read(NUMBERS_TABLE, ["1"]).count() == 300


def test_update_uses_small_input_splits_and_restores_session_config(spark, store):
    key = "spark.sql.files.maxPartitionBytes"
    with store.update():
        assert spark.conf.get(key) == "32m"
    assert spark.conf.get(key, None) is None
    with session_settings(spark, {key: "1m"}):
        with store.update():
            assert spark.conf.get(key) == "1m"
        assert spark.conf.get(key) == "1m"


def test_prices_are_compressed_without_dictionary_encoding(spark, store):
    table = Table("closes", "ticker string, close double")
    with store.update() as txn:
        txn.replace(
            table, spark.range(900).selectExpr("'T' AS ticker", "id % 9 / 4 AS close")
        )
    (file,) = list_parquet_files(*store.snapshot().folders(table))
    ticker_meta, close_meta = map(pq.read_metadata(file).row_group(0).column, range(2))
    assert ticker_meta.has_dictionary_page and not close_meta.has_dictionary_page
    assert close_meta.compression == "ZSTD"
    assert to_sorted_rows(store.read(table).groupBy("ticker").sum()) == [("T", 900)]


def test_repeated_appends_trigger_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("eventimpact.store.MAX_PARTITION_FOLDERS", 3)
    for n in range(3, 8):
        with store.update() as txn:
            txn.append(NUMBERS_TABLE, numbers(spark, n))
    assert len(store.snapshot().folders(NUMBERS_TABLE, ["0"])) <= 3
    assert [n for n, _ in to_sorted_rows(store.read(NUMBERS_TABLE))] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        11,
        None,
    ]


def test_upsert_rewrites_only_affected_partitions(spark, store):
    unchanged_folders = store.snapshot().folders(NUMBERS_TABLE, ["1"])
    updates_df = numbers(spark, 2, 25, None, word="new")
    with store.update() as txn:
        txn.upsert(NUMBERS_TABLE, updates_df, updates_df.select("n"))
    expected = [(1, "old"), (2, "new"), (11, "old"), (25, "new"), (None, "new")]
    assert to_sorted_rows(store.read(NUMBERS_TABLE)) == expected
    assert store.snapshot().folders(NUMBERS_TABLE, ["1"]) == unchanged_folders
    replaced_folders = set(store.snapshot(1).folders(NUMBERS_TABLE)) - set(
        unchanged_folders
    )
    assert set(store.snapshot().unused_folders()) == replaced_folders


def test_failed_update_rolls_back(spark, store, store_dir):
    files_before = list_parquet_files(store_dir)
    with pytest.raises(RuntimeError), store.update() as txn:
        txn.replace(NUMBERS_TABLE, numbers(spark, 5))
        txn.replace(NOTES_TABLE, numbers(spark, 6))
        raise RuntimeError("stopped")
    assert (store.version, list_parquet_files(store_dir)) == (1, files_before)
    assert store.read(NUMBERS_TABLE).count() == 4


def test_readers_have_snapshot_isolation(spark, store):
    snapshot_df = store.read(NUMBERS_TABLE)
    with store.update() as txn:
        txn.replace(NUMBERS_TABLE, numbers(spark, 5))
        assert store.read(NUMBERS_TABLE).count() == 4
    assert (snapshot_df.count(), store.read(NUMBERS_TABLE).count()) == (4, 1)


def test_noop_update_does_not_commit_new_version(spark, store):
    with store.update() as txn:
        txn.append(NUMBERS_TABLE, numbers(spark, 1).filter("n > 1"))
    assert store.version == 1


def test_concurrent_update_fails_on_second_commit(spark, store):
    with pytest.raises(ConcurrentUpdateError), store.update() as outer_txn:
        outer_txn.replace(NOTES_TABLE, numbers(spark, 1))
        with store.update() as inner_txn:
            inner_txn.replace(NOTES_TABLE, numbers(spark, 2))
    assert to_sorted_rows(store.read(NOTES_TABLE)) == [(2, "old")]


def test_temporary_scratch_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    retained_df = materialize(spark.range(3))
    files_before = list_parquet_files(checkpoint_dir)
    with temporary_scratch():
        run_concurrently(spark, lambda: materialize(spark.range(5)))
        assert files_before < list_parquet_files(checkpoint_dir)
    assert (list_parquet_files(checkpoint_dir), retained_df.count()) == (
        files_before,
        3,
    )


def test_scratch_root_requires_shared_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSharedDirectoryError):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
