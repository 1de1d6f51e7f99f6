from pathlib import Path

import pytest

from tests.support import list_data_files, joined_rows, rows_of, table
from tillroll.operators.joins import split_by_bloom_filter
from tillroll.sources import store as store_module
from tillroll.sources.scratch import Scratch, materialise, new_scratch_path
from tillroll.sources.store import Store, Table

WEEKS_TABLE = Table("weeks", "week")
NOTES_TABLE = Table("notes")


def weeks(spark, *rows):
    return table(spark, rows, "week string, key string, value int")


def test_transaction_commits_tables_and_properties_atomically(spark, store):
    with store.transaction() as txn:
        txn.append(WEEKS_TABLE, weeks(spark, ("01", "a", 1)))
    with pytest.raises(RuntimeError), store.transaction() as txn:
        txn.replace(WEEKS_TABLE, weeks(spark, ("01", "a", 2)))
        txn.append(NOTES_TABLE, spark.range(3))
        txn.properties["done"] = True
        assert rows_of(txn.read(WEEKS_TABLE)) == [("01", "a", 2)]
        raise RuntimeError("stopped halfway")

    snapshot = Store(spark, store.path).snapshot()
    assert (snapshot.tables(), snapshot.properties) == ([WEEKS_TABLE], {})
    assert rows_of(snapshot.read(WEEKS_TABLE)) == [("01", "a", 1)]
    with pytest.raises(LookupError):
        snapshot.read(NOTES_TABLE)


def test_upsert_rewrites_only_specified_partitions(spark, store):
    initial_df = weeks(
        spark, ("01", "a", 1), ("01", "b", 2), ("0:2", "a", 3), (None, "a", 4)
    )
    with store.transaction() as txn:
        txn.append(WEEKS_TABLE, initial_df)
    before_df = store.read(WEEKS_TABLE)
    old_files = list_data_files(store, "weeks")
    with store.transaction() as txn:
        keys_df = table(spark, [("a",)], "key string")
        txn.upsert(WEEKS_TABLE, weeks(spark, ("03", "a", 5)), keys_df, {"01", None})

    assert rows_of(store.read(WEEKS_TABLE)) == [
        ("01", "b", 2),
        ("03", "a", 5),
        ("0:2", "a", 3),
    ]
    assert store.snapshot().partitions(WEEKS_TABLE) == {"01", "0:2", "03"}
    assert rows_of(store.read(WEEKS_TABLE, {"0:2", "09"})) == [("0:2", "a", 3)]
    assert len(old_files & list_data_files(store, "weeks")) == 1
    assert before_df.count() == 4
    assert {Path(folder).name for folder in store.unused_folders()} == {
        "week=01",
        "week=__HIVE_DEFAULT_PARTITION__",
    }


def test_upserts_join_only_changed_rows_and_limit_file_count(spark, store):
    with store.transaction() as txn:
        txn.append(WEEKS_TABLE, weeks(spark, *(("01", str(n), 0) for n in range(500))))
    with joined_rows(store_module) as join_row_counts, store.transaction() as txn:
        for n in range(6):
            update_df = weeks(spark, ("01", str(n), 1))
            txn.upsert(WEEKS_TABLE, update_df, update_df.select("key"), {"01"})

    assert join_row_counts == [1] * 6
    assert rows_of(store.read(WEEKS_TABLE)) == sorted(
        ("01", str(n), int(n < 6)) for n in range(500)
    )
    assert len(list_data_files(store, "weeks")) <= 5


@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, key_type):
    df = table(spark, [(n,) for n in (None, 1, *range(100))], "key int")
    keys_df = table(spark, [(None,), (1,), (1,), (500,)], f"key {key_type}")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, ["key"])
    assert rows_of(candidates_df.union(unmatched_df)) == rows_of(df)
    assert not {(None,), (1,)} & set(rows_of(unmatched_df))


def test_empty_table_preserves_schema_and_rejects_schema_mismatch(spark, store):
    with store.transaction() as txn:
        txn.append(WEEKS_TABLE, weeks(spark))
        with pytest.raises(ValueError, match="other columns"):
            txn.append(WEEKS_TABLE, weeks(spark).drop("value"))
    assert store.read(WEEKS_TABLE).dtypes == weeks(spark).dtypes
    assert store.read(WEEKS_TABLE).collect() == []


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slower_txn:
        slower_txn.properties["writer"] = "slower"
        with store.transaction() as faster_txn:
            faster_txn.properties["writer"] = "faster"
    assert store.snapshot().properties == {"writer": "faster"}


def test_commits_are_visible_across_store_instances(spark, store):
    other_store = Store(spark, store.path)
    for i, writer in enumerate([store, other_store, other_store, store, other_store]):
        with writer.transaction() as txn:
            assert txn.properties.get("count", 0) == i
            txn.properties["count"] = i + 1
    assert store.snapshot().properties == {"count": 5}


def test_compaction_preserves_rows_and_reduces_file_count(spark, store):
    with store.transaction() as txn:
        for i in range(3):
            txn.append(WEEKS_TABLE, weeks(spark, ("01", "a", i)))
            txn.append(NOTES_TABLE, spark.range(1))
        txn.compact(WEEKS_TABLE, max_writes=2)
        txn.compact(NOTES_TABLE, max_writes=2)
    assert (store.read(WEEKS_TABLE).count(), store.read(NOTES_TABLE).count()) == (3, 3)
    assert (
        len(list_data_files(store, "weeks"))
        == len(list_data_files(store, "notes"))
        == 1
    )


def test_intermediate_tables_use_checkpoint_dir_and_scratch_is_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_path(spark, "test")).is_relative_to(checkpoint_dir)

    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    with Scratch(spark) as scratch:
        scratch_dir = get_data_dir(scratch.keep(spark.range(2)))
        materialised_dir = get_data_dir(materialise(spark.range(2)))
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    assert materialised_dir.exists() and materialised_dir.is_relative_to(checkpoint_dir)
