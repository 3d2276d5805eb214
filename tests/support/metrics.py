"""Task input metrics from Spark's in-memory status store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of input records that scans read while ``action`` runs."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().jobsList(None).head().stageIds().last()

    start_stage_id = run_marker_stage()
    action()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id + 1, run_marker_stage()),
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
