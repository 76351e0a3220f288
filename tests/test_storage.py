"""Tests for versioned outputs, batch-committed tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.comparison import collect_sorted_rows
from walletscore.sources import workspace
from walletscore.sources.store import BUCKETS_SETTING, Table, TableStore
from walletscore.sources.tables import create_small_dataframe
from walletscore.sources.versions import NothingPublishedError, VersionedFolder

LATEST_TABLE = Table("latest", keys=("key",), bucketed_by=("key",))
LOG_TABLE = Table("log")


def pairs(spark, **values):
    return create_small_dataframe(spark, values.items(), "key string, value int")


@pytest.mark.parametrize("stop", [RuntimeError, SystemExit])
def test_interrupted_write_keeps_previous_version(spark, tmp_path, stop):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(NothingPublishedError):
        versions.latest()
    with versions.publish() as first_path:
        pairs(spark, a=1).write.parquet(f"{first_path}/data")
    with pytest.raises(stop), versions.publish() as second_path:
        pairs(spark, a=2).write.parquet(f"{second_path}/data")
        raise stop
    assert versions.latest() == first_path


def test_batch_commit_is_atomic_across_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.batch(1) as batch:
        batch.write(LATEST_TABLE, pairs(spark, a=1))
    with pytest.raises(SystemExit), store.batch(12) as batch:
        batch.write(LATEST_TABLE, pairs(spark, a=2))
        batch.write(LOG_TABLE, pairs(spark, a=2))
        raise SystemExit
    assert store.has(1) and not store.has(12)
    assert collect_sorted_rows(store.read(LATEST_TABLE)) == [("a", 1)]
    assert store.read(LOG_TABLE, like=pairs(spark)).isEmpty()


def test_reads_prune_partitions_after_many_small_batches(spark, tmp_path):
    daily_table = Table("by_day", day="value")
    spark.conf.set(BUCKETS_SETTING, "8")
    store = TableStore(spark, str(tmp_path), max_recent=3)
    expected = {f"key{i}": -1 for i in range(400)}
    with store.batch(-1) as batch:
        batch.write(LATEST_TABLE, pairs(spark, **expected))
    spark.conf.unset(BUCKETS_SETTING)
    for batch_id in range(23):
        updates = {"always": batch_id, f"key{batch_id % 5}": batch_id}
        expected |= updates
        with store.batch(batch_id) as batch:
            batch.write(LATEST_TABLE, pairs(spark, **updates))
            batch.write(daily_table, pairs(spark, seen=batch_id // 4))
        assert (
            len(store.parts(LATEST_TABLE)) <= 2 * 8 + 3
            and len(store.parts(daily_table)) <= 2 * (batch_id // 4 + 1) + 3
        )

    reopened = TableStore(spark, str(tmp_path))
    assert (
        dict(collect_sorted_rows(reopened.read(LATEST_TABLE))) == expected
        and reopened.read(daily_table).count() == 23
    )
    assert reopened.has(22) and not reopened.has(23)
    single_key_df = reopened.read(
        LATEST_TABLE, matching=pairs(spark, key1=0).select("key")
    )
    assert (
        collect_sorted_rows(single_key_df) == [("key1", 21)]
        and len(single_key_df.inputFiles()) <= 2
    )
    assert len({Path(file).parent.name for file in single_key_df.inputFiles()}) == 1
    assert {
        Path(part).name for part in reopened.parts(daily_table, pairs(spark, seen=2))
    } == {"partition=2", "by_day"}
    # The bulk of the table was compacted into partitions once and never rewritten.
    assert sum("/000000003_" in part for part in reopened.parts(LATEST_TABLE)) == 8


def test_large_batch_is_partitioned_immediately_and_empty_batch_preserves_schema(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path), max_bytes=0)
    with store.batch() as batch:
        batch.write(LATEST_TABLE, pairs(spark, a=1, b=2))
        batch.write(LOG_TABLE, pairs(spark))
    assert all("partition=" in part for part in store.parts(LATEST_TABLE))
    assert collect_sorted_rows(store.read(LATEST_TABLE)) == [
        ("a", 1),
        ("b", 2),
    ] and store.read(LOG_TABLE).columns == ["key", "value"]
    assert store.read(LATEST_TABLE, matching=pairs(spark, c=0).select("key")).isEmpty()


def test_add_unseen_deduplicates_within_and_across_batches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.batch() as batch:
        batch.add_unseen(LOG_TABLE, pairs(spark, a=1).union(pairs(spark, a=1)))
    with store.batch() as batch:
        assert collect_sorted_rows(
            batch.add_unseen(LOG_TABLE, pairs(spark, a=1, b=2))
        ) == [("b", 2)]
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [("a", 1), ("b", 2)]


def test_drop_materialized_deletes_only_intermediate_tables_in_checkpoint_dir(
    spark, tmp_path
):
    materialized_df = workspace.materialize(pairs(spark, a=1), "example")
    external_df = workspace.write_table(pairs(spark, a=1), f"{tmp_path}/given")
    materialized_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    assert materialized_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    workspace.drop_materialized(materialized_df, external_df)
    assert not materialized_file.exists() and external_df.count() == 1


def test_checkpoint_dir_uses_session_config(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    workspace.enable_checkpoints(spark)
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)
