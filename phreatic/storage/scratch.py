"""Intermediate results, stored in the cluster's checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession

from phreatic.session import is_local_mode
from phreatic.storage.files import TemporaryFolder, qualify_path

if TYPE_CHECKING:
    from phreatic.settings import Settings

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def _checkpoint_dir(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="phreatic-"))
    return spark.sparkContext.getCheckpointDir()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = _checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, checkpoint_dir)
    return _application_folders[cache_key]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path whose contents last until the application or the enclosing :func:`scratch_scope` ends."""
    parent = _scoped_folder.get() or _application_folder(spark)
    return f"{parent.path}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, so that it does not accumulate in a streaming job."""
    folder = TemporaryFolder(spark, _checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the block finishes, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def output_folder(spark: SparkSession, settings: Settings) -> str:
    """Return the configured output directory for a job's tables, falling back to a new scratch directory.

    Scratch space is shared by all executors, so its path is qualified with a scheme, which lets tasks store
    standalone files there.
    """
    return settings.output_dir or qualify_path(spark, scratch_folder(spark, "output"))


def stage(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table with the given Parquet ``options`` and read it back.

    This truncates the lineage like a checkpoint. Using Parquet also enables column pruning for each
    reader and gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
