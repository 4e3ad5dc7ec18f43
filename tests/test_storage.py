"""Tests for BatchTable and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, create_map, explode, lit

from cinetally.operators.counts import sum_by
from cinetally.sources.batches import BatchTable
from cinetally.sources.folders import exists
from cinetally.sources.scratch import (
    CHECKPOINT_SETTING,
    checkpoint,
    scratch_files,
    new_scratch_path,
    get_scratch_dir,
)
from tests.helpers import rows_of

SCHEMA = "key string, n bigint"


def make_totals_table(spark, table_dir, snapshot_every):
    return BatchTable(
        spark, str(table_dir), SCHEMA, lambda df: sum_by(df, "key"), snapshot_every
    )


def batch(spark, **counts):
    map_args = [lit(item) for pair in counts.items() for item in pair]
    df = spark.range(1, numPartitions=1).select(explode(create_map(*map_args)))
    return df.select("key", col("value").cast("bigint").alias("n"))


def list_folder_names(table_dir):
    return sorted(path.name.lstrip("0") for path in table_dir.iterdir())


@pytest.mark.parametrize("snapshot_every", [1, 3])
def test_add_is_idempotent_per_batch_id(spark, tmp_path, snapshot_every):
    table = make_totals_table(spark, tmp_path, snapshot_every)
    assert rows_of(table.read()) == []
    for batch_id in [0, 0, 1, 2, 1, 3, 4, 4]:
        table.add(batch_id, batch(spark, a=1, b=batch_id))
    assert rows_of(table.read()) == [("a", 5), ("b", 10)]
    assert rows_of(table.read(as_of=3)) == [("a", 4), ("b", 6)]
    assert rows_of(table.read(keys=batch(spark, b=0).select("key"))) == [("b", 10)]


def test_failed_batch_leaves_table_unchanged(spark, tmp_path):
    table = make_totals_table(spark, tmp_path, 3)
    table.add(0, batch(spark, a=1))
    failing_df = batch(spark, a=1).filter(assert_true(col("n") > 1).isNull())
    with pytest.raises(PySparkException):
        table.add(1, failing_df)
    assert rows_of(table.read()) == [("a", 1)]
    make_totals_table(spark, tmp_path, 3).add(1, batch(spark, a=2))
    assert rows_of(table.read()) == [("a", 3)]


def test_cleanup_removes_only_stale_folders_from_current_run(spark, tmp_path):
    make_totals_table(spark, tmp_path, 2).add(1, batch(spark, a=1))
    table = make_totals_table(spark, tmp_path, 2)
    for batch_id in range(2, 8):
        table.add(batch_id, batch(spark, a=1))
    assert list_folder_names(tmp_path) == [
        "1-snapshot",
        "5-snapshot",
        "6-delta",
        "7-snapshot",
    ]
    assert rows_of(table.read()) == [("a", 7)]


def test_large_table_defers_full_compaction_until_deltas_are_large(spark, tmp_path):
    large_df = spark.range(20_000).selectExpr("md5(string(id)) AS key", "1L AS n")
    table = make_totals_table(spark, tmp_path, 3)
    table.add(1, large_df)
    for batch_id in range(2, 8):
        table.add(batch_id, batch(spark, a=1))
    assert list_folder_names(tmp_path) == [
        "1-snapshot",
        "4-rollup",
        "5-delta",
        "6-rollup",
        "7-delta",
    ]
    keys_df = batch(spark, a=0).select("key")
    assert rows_of(table.read(as_of=5, keys=keys_df)) == [("a", 4)]
    assert rows_of(make_totals_table(spark, tmp_path, 3).read(keys=keys_df)) == [
        ("a", 6)
    ]

    table.add(8, large_df)
    for batch_id in (9, 10):
        table.add(batch_id, batch(spark, a=1))
    assert set(list_folder_names(tmp_path)) == {
        "1-snapshot",
        "8-rollup",
        "9-delta",
        "10-snapshot",
    }
    assert rows_of(table.read().groupBy("n").count()) == [(2, 20_000), (8, 1)]


def make_fake_session(master, conf):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(cluster_session, "a").startswith(
        "hdfs:///shared/cinetally-a-"
    )
    assert new_scratch_path(cluster_session, "a") != new_scratch_path(
        cluster_session, "a"
    )


def test_scratch_dir_falls_back_to_local_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_scratch_dir(make_fake_session("yarn", {}))
    local_session = make_fake_session("local[2]", {})
    assert get_scratch_dir(local_session) == get_scratch_dir(local_session)


def test_checkpoint_is_readable_after_source_is_deleted(spark, tmp_path):
    source_path = tmp_path / "lines.txt"
    source_path.write_text("kept\n")
    checkpointed_df = checkpoint(spark.read.text(str(source_path)))
    source_path.unlink()
    assert rows_of(checkpointed_df) == [("kept",)]


def test_scratch_files_are_removed_on_failure(spark):
    df = batch(spark, a=1)
    with pytest.raises(ValueError), scratch_files(
        spark, "rows", df.write.parquet
    ) as path:
        assert rows_of(spark.read.parquet(path)) == [("a", 1)]
        raise ValueError
    assert not exists(spark, path)
    assert exists(spark, get_scratch_dir(spark))
