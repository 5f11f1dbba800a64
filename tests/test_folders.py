from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airtally.folders import (
    BatchFolders,
    Folder,
    drop_materialized,
    local_scratch_space,
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from airtally.records import LONG, build_schema
from airtally.session import use_default_settings
from tests.builders import collect_sorted_rows

ID_SCHEMA = build_schema(id=LONG)


def test_write_once_ignores_subsequent_writes(spark, out):
    assert out.write_once(spark.range(2))
    assert not out.write_once(spark.range(5))
    assert collect_sorted_rows(out.read(ID_SCHEMA)) == [(0,), (1,)]


def test_failed_write_is_not_committed_and_can_be_retried(spark, out):
    def write_then_fail(staging_dir):
        spark.range(9).write.parquet(staging_dir.path)
        raise OSError("lost the disk")

    with pytest.raises(OSError):
        (out / "part").create_once(write_then_fail)
    assert out.children() == [] and out.read(ID_SCHEMA).isEmpty()
    assert (out / "part").write_once(spark.range(1))
    assert collect_sorted_rows(out.read(ID_SCHEMA)) == [(0,)]


def test_remember_reuses_first_stored_token(out):
    assert [out.remember(lambda: "first"), out.remember(lambda: "second")] == [
        "first",
        "first",
    ]


def test_retention_only_removes_batches_written_by_same_instance(spark, out):
    BatchFolders(out, ID_SCHEMA, keep=1).write(spark.range(0, 1), 0)
    second_run = BatchFolders(out, ID_SCHEMA, keep=1)
    for batch_id in (0, 1, 2):
        second_run.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_rows(second_run.read_all()) == [(0,), (2,)]
    assert collect_sorted_rows(second_run.read_latest()) == [(2,)]


def test_scratch_tables_are_written_to_shared_directory(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(4), total=F.sum("id")
    )
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or local_scratch_space()
    assert metrics == {"total": 6}
    assert all(
        shared_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_drop_materialized_only_deletes_scratch_tables(spark, out):
    out.write_once(spark.range(1))
    for df, should_exist in (
        (materialize(spark.range(1)), False),
        (out.read(ID_SCHEMA), True),
    ):
        file = Folder(spark, df.inputFiles()[0])
        drop_materialized(df)
        assert file.exists() == should_exist


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_default_settings_are_temporary_and_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with use_default_settings(spark, {configured_key: "77", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert spark.conf.get(unset_key, None) is None
