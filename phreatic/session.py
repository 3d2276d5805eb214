"""SparkSession configuration and helpers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Required for correct results. Devices send duplicate JSON keys, and the last value takes precedence.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Performance tuning only, so user-set values take precedence. The first option limits Python worker memory,
# and the others mitigate data skew.
_PREFERRED_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Reduce micro-batch overhead by speeding up query planning and reusing generated code across batches.
# Only applied to sessions that this library creates.
_STARTUP_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's configuration to an existing session. Idempotent, and called by the source readers."""
    preferred_conf = dict(_PREFERRED_CONF)
    if is_local_mode(spark):
        # Spark's defaults are tuned for clusters. In local mode, aim for one task per core, even on small inputs.
        preferred_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        preferred_conf["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = (
            "128k"
        )
    missing_conf = {
        key: value
        for key, value in preferred_conf.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (missing_conf | _REQUIRED_CONF).items():
        spark.conf.set(key, value)
    # Pickle Python helpers by value so the package does not need to be installed on executors.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Leave ``master`` unset when running under spark-submit."""
    builder = SparkSession.builder.appName("phreatic").config(map=_STARTUP_CONF)
    if master:
        builder = builder.master(master).config("spark.ui.enabled", "false")
    return configure(builder.config(map=dict(options or {})).getOrCreate())


def with_options(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, so concurrent jobs on the original session are unaffected."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in options.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def parallelism(spark: SparkSession) -> int:
    """Return the target number of partitions for a wide transformation."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a file scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions as concurrent Spark jobs. The first failure is raised after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
