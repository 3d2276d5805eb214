"""Tests for run-partitioned tables and scratch storage."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from phreatic.session import run_concurrently
from phreatic.storage.layouts import among
from phreatic.storage.scratch import scratch_scope, stage
from phreatic.storage.tables import AppendOnlyTable, ChangelogTable, SnapshotTable
from tests.support.tables import assert_rows_equal


def test_append_is_idempotent_per_run_number(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("phreatic.storage.layouts.SMALL_TABLE_BYTES", 0)
    table = AppendOnlyTable(spark, str(tmp_path / "a [b]"), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), run=9)
    table.append(spark.range(5), run=9)
    table.append(spark.range(1), run=10)
    assert_rows_equal(table.read(), [(0, 9), (1, 9), (0, 10)])
    assert_rows_equal(table.read(before=10), [(0, 9), (1, 9)])
    assert_rows_equal(table.around(spark.range(1, 2), "id"), [(1, 9)])


def test_append_without_run_number_inserts_only_new_keys(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint", keys=["id"])
    table.append(spark.range(2))
    table.append(spark.range(3))
    assert_rows_equal(table.read(), [(0, 1), (1, 1), (2, 2)])


def test_changelog_writes_only_changed_rows(spark, tmp_path):
    table = ChangelogTable(spark, str(tmp_path), "id bigint")
    table.revise(table.read(), spark.range(5))
    run = table.replace(
        among(spark.range(3)), spark.range(1, 3).union(spark.range(9, 10))
    )
    assert_rows_equal(table.read_run(run), [(0, -1), (9, 1)])
    assert_rows_equal(table.read(), [(1,), (2,), (3,), (4,), (9,)])
    assert_rows_equal(table.read(among(spark.range(2)), before=run), [(0,), (1,)])


def test_compaction_reduces_number_of_directories_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("phreatic.storage.tables.PARTS_PER_MERGE", 3)
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    for i in range(13):
        table.append(spark.range(i, i + 1, numPartitions=1), run=2 * i + 1)
    assert_rows_equal(table.read(), [(i, 2 * i + 1) for i in range(13)])
    assert_rows_equal(table.read(before=4), [(0, 1), (1, 3)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_reads_ignore_failed_and_uncommitted_writes(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
        )
    writer_without_success_marker = spark.range(7).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_success_marker.parquet(str(tmp_path / "run=2" / "attempt=crashed"))
    assert_rows_equal(table.read(), [(0,)])

    assert table.replace(table.read().selectExpr("id + 5 AS id")) == 2
    assert_rows_equal(table.read(), [(5,)])
    assert_rows_equal(table.read(before=2), [(0,)])


def test_stage_writes_to_checkpoint_dir(spark):
    files = stage(spark.range(3), "test").inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)
        for file in files
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = stage(spark.range(3), "test")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(3), "test"))
        files = [Path(file.removeprefix("file://")) for file in scoped_df.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3
