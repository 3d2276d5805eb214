"""Locate tokenizer files and cache the objects that Python workers build from them."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

Built = TypeVar("Built")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


class WorkerSingleton(Generic[Built]):
    """A lazily initialized object that is built once per Python worker and reused across tasks.

    The arguments are broadcast, so they must be plain data that does not grow with the corpus. Executors do not
    need a copy of the source file.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: object
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
