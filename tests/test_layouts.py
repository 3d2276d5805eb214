"""Tests that partition pruning and data skipping limit how much of a large state table a key lookup scans."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phreatic.functions.clock import timestamp_literal
from phreatic.reconciler import Reconciler
from phreatic.sources.tables import read_table
from phreatic.storage.layouts import HashBucketLayout, RangeLayout, everything
from phreatic.storage.scratch import stage
from phreatic.storage.tables import AppendOnlyTable, ChangelogTable
from phreatic.streaming.clocks import global_clock
from phreatic.streaming.job import DeadlineMonitor
from tests.support.metrics import count_scanned_rows
from tests.support.tables import assert_rows_equal, at, frame


@pytest.fixture
def always_pruned(monkeypatch):
    monkeypatch.setattr("phreatic.storage.layouts.SMALL_TABLE_BYTES", 0)


def test_key_lookup_prunes_partitions_for_any_write_size(
    spark, tmp_path, always_pruned, capsys
):
    table = AppendOnlyTable(
        spark, str(tmp_path), "id bigint", layout=HashBucketLayout("id")
    )
    for start, end in ((0, 0), (0, 10), (10, 150_000), (150_000, 1_300_000)):
        table.append(spark.range(start, end), n_rows=end - start)
    keys = [(3,), (70_000,), (900_000,)]
    result = table.history(
        only=table.layout.among(frame(spark, "id bigint", [*keys, (-1,), (None,)]))
    ).drop("run")
    assert count_scanned_rows(spark, lambda: assert_rows_equal(result, keys)) < 15_000
    result.explain("formatted")
    assert any(
        "bucket" in line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    )
    assert table.history(only=table.layout.among(spark.range(0))).isEmpty()
    for n_keys in (1_000, 9_000):
        assert (
            table.history(only=table.layout.among(spark.range(n_keys))).count()
            == n_keys
        )


def test_range_lookup_skips_rows_between_distant_keys(spark, tmp_path, always_pruned):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint", layout=RangeLayout("id"))
    table.append(spark.range(1_000_000).repartition(2))
    keys = [(5,), (999_000,), (999_900,)]
    result = table.history(
        only=table.layout.among(frame(spark, "id bigint", keys))
    ).drop("run")
    assert count_scanned_rows(spark, lambda: assert_rows_equal(result, keys)) < 10_000
    assert (
        table.history(only=table.layout.among(spark.range(0, 10**6, 1000))).count()
        == 1000
    )


def test_large_batch_with_scattered_late_keys_skips_most_history(
    spark, tmp_path, always_pruned
):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint", layout=RangeLayout("id"))
    table.append(spark.range(0, 10**9, 1000, numPartitions=2))
    recent_df = spark.range(99 * 10**7, 10**9, 1000)
    late_df = spark.range(0, 9 * 10**8, 15 * 10**6)
    result = table.history(
        only=table.layout.among(stage(recent_df.union(late_df), "keys"))
    )
    assert result.count() == 10_060
    assert count_scanned_rows(spark, result.collect) < 100_000


@pytest.mark.parametrize("n_keys", [0, 1, 40, 3000])
def test_range_filter_covers_all_keys_for_any_distribution(spark, monkeypatch, n_keys):
    monkeypatch.setattr("phreatic.storage.layouts._MOST_CELLS", 100)
    monkeypatch.setattr("phreatic.storage.layouts._MOST_RANGES", 10)
    rng = Random(n_keys)
    ids = [
        rng.choice((-1, 1)) * rng.getrandbits(rng.randint(1, 63)) for _ in range(n_keys)
    ]
    ids += [-(2**63), 2**63 - 1] if n_keys > 1 else []
    keys_df = frame(spark, "id bigint", zip([*ids, None]))
    assert_rows_equal(
        keys_df.filter(RangeLayout("id").may_hold(keys_df)), list(zip(ids))
    )


def test_recent_batch_with_few_late_keys_skips_older_files(
    spark, tmp_path, always_pruned
):
    table = AppendOnlyTable(
        spark,
        str(tmp_path),
        "id bigint, written_on int",
        layout=HashBucketLayout("id", day="written_on"),
    )
    table.append(
        spark.range(10**6).selectExpr(
            "id % 20000 AS id", "int(id div 20000) AS written_on"
        ),
        n_rows=10**6,
    )
    table.append(spark.range(20_000).selectExpr("id", "50 AS written_on"))
    keys_df = stage(
        spark.range(20_000).selectExpr("id", "IF(id < 5, 10, 50) AS day"), "keys"
    )
    result = table.history(only=table.layout.near(keys_df))
    assert (
        result.join(keys_df, "id").filter("written_on >= day").count()
        == 20_000 + 5 * 40
    )
    assert count_scanned_rows(spark, result.collect) < 40_000


@pytest.mark.parametrize(("keeps_history", "n_stored"), [(False, 3), (True, 7)])
def test_compaction_drops_retracted_rows_unless_history_is_kept(
    spark, tmp_path, monkeypatch, keeps_history, n_stored
):
    monkeypatch.setattr("phreatic.storage.tables.PARTS_PER_MERGE", 3)
    table = ChangelogTable(
        spark, str(tmp_path), "id bigint", HashBucketLayout("id"), keeps_history
    )
    for i in range(4):
        table.replace(everything, spark.range(i, i + 1))
    assert_rows_equal(table.read(), [(3,)])
    assert_rows_equal(table.read(before=4), [(2,)])
    assert table.history().count() == n_stored


@pytest.mark.parametrize("layout", [HashBucketLayout("id"), RangeLayout("id")])
def test_due_case_lookup_skips_raised_alerts(spark, tmp_path, always_pruned, layout):
    monitor = DeadlineMonitor(spark, str(tmp_path), "id bigint", layout)
    cases_df = spark.range(300_000).withColumns(
        {"deadline": timestamp_literal(at(0)), "is_raised": F.expr("id % 500 != 0")}
    )
    monitor.replace(everything, cases_df, n_rows=300_000)
    due_df = monitor.to_review(spark.range(7, 8), global_clock(at(1)), run=2).select(
        "id"
    )
    assert (
        count_scanned_rows(
            spark,
            lambda: assert_rows_equal(due_df, [(7,), *zip(range(0, 300_000, 500))]),
        )
        < 5_000
    )


def test_envelope_summary_prunes_payload_column(spark, settings, capsys):
    reconciler = Reconciler(spark, settings.output_dir)
    for seq in (1, 2):
        reconciler.outbox.replace(
            everything, frame(spark, "outbox", [(seq, "a", at(0), "{}")])
        )
    assert_rows_equal(reconciler.envelope_summary().select("envelope_seq"), [(2,)])
    reconciler.envelope_summary().explain("formatted")
    assert "payload#" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "layout", [HashBucketLayout("id", day="written_on"), RangeLayout("id")]
)
def test_large_key_batch_produces_short_predicate(
    spark, tmp_path, always_pruned, layout
):
    table = AppendOnlyTable(
        spark, str(tmp_path), "id bigint, written_on int", layout=layout
    )
    df = spark.range(20_000).selectExpr(
        "id * 1000000 AS id", "int(id div 200) AS written_on"
    )
    table.append(df)
    keys_df = df.filter("written_on >= 50").withColumnRenamed("written_on", "day")
    assert len(str(layout.may_hold(keys_df))) < 100
    assert_rows_equal(
        table.history(only=layout.near(keys_df)).selectExpr(
            "count(*)", "min(written_on)"
        ),
        [(10_000, 50)],
    )


@pytest.mark.parametrize("layout", [HashBucketLayout("id"), RangeLayout("id")])
def test_medium_table_lookup_avoids_one_predicate_per_key(
    spark, tmp_path, monkeypatch, capsys, layout
):
    monkeypatch.setattr("phreatic.storage.layouts.SMALL_TABLE_BYTES", 50_000)
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint", layout=layout)
    table.append(spark.range(0, 2 * 10**10, 10**6))
    keys_df = spark.range(0, 2 * 10**10, 10**8)
    table.history(only=layout.near(keys_df)).explain("formatted")
    conditions = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Condition")
    ]
    assert "".join(conditions).count(" OR ") < 50
    assert table.history(only=layout.among(keys_df)).count() == 200
