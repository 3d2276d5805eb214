"""File system operations that the DataFrame API lacks, for any storage that Spark can access."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from functools import cache
from types import SimpleNamespace

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _get_hadoop_gateway(context: SparkContext) -> SimpleNamespace:
    """Return the Hadoop APIs that PySpark does not wrap. Cached because each lookup takes several Py4J round trips."""
    jvm = context._jvm
    return SimpleNamespace(
        configuration=context._jsc.hadoopConfiguration(),
        path=jvm.org.apache.hadoop.fs.Path,
        paths_of=jvm.org.apache.hadoop.fs.FileUtil.stat2Paths,
        wrap=jvm.scala.Predef.genericWrapArray,
    )


def _resolve_path(spark: SparkSession, path: str):
    hadoop = _get_hadoop_gateway(spark.sparkContext)
    hadoop_path = hadoop.path(path)
    return hadoop_path.getFileSystem(hadoop.configuration), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(str(folder))}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths on the JVM to avoid one Py4J call per path.
    hadoop = _get_hadoop_gateway(spark.sparkContext)
    return sorted(hadoop.wrap(hadoop.paths_of(statuses)).mkString("\0").split("\0"))


def read_or_create_text(spark: SparkSession, path: str, default_text: str) -> str:
    """Read a small text file, first creating it atomically with ``default_text`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        _, temp_path = _resolve_path(spark, f"{path}.{uuid.uuid4().hex}")
        with closing(fs.create(temp_path)) as file:
            file.write(bytearray(default_text.encode()))
        fs.rename(temp_path, hadoop_path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


class TemporaryFolder:
    """A new, randomly named folder that is deleted by :meth:`remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/phreatic-{uuid.uuid4().hex}"
        self.uri = qualify_path(spark, self.path)
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Remove the folder now."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
