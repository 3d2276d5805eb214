"""Parquet tables written in numbered runs.

Each write goes to a new directory ``run=<n>/attempt=<random>`` and is committed once Spark writes its
``_SUCCESS`` marker. Nothing is renamed, overwritten or deleted, so after a crash readers still see the
earlier runs, even on object stores. Writing an already committed run is a no-op, which makes
micro-batch retries idempotent. A table supports one writer at a time.

Rows are conformed to the table's schema by column name: extra columns are dropped and missing ones are null. Writers
can pass an estimated row count as ``n_rows``, which the table's layout uses to choose its partitioning.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phreatic.storage.files import escape_glob, glob
from phreatic.storage.layouts import Layout, RangeLayout, RowFilter, everything

PARTS_PER_MERGE = 16

_RUN_PATH_PATTERN = re.compile(r".*/run=(\d+)")
_MERGED_PATH_PATTERN = re.compile(
    r"(?P<folder>.*/level=(?P<level>\d+)/up_to=(?P<last>\d+)/attempt=[^/]+)/_SUCCESS"
)

# Small pages let a filter on a sorted column skip most of a file.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "parquet.page.row.count.limit": "1000",
}

# Dictionary filtering would decode a column's whole dictionary again for each predicate. Page statistics are enough.
_READ_OPTIONS = {"parquet.filter.dictionary.enabled": "false"}


class _RunTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: str, layout: Layout = Layout()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.layout = layout
        self._complete: dict[int, str] = {}
        # Committed directories are immutable, so the file listings of recent reads can be cached.
        self._scan = lru_cache(maxsize=4)(self._open)

    def has_run(self, run: int) -> bool:
        """Return whether ``run`` is committed."""
        return bool(self._folders([run]))

    def last_run(self, before: int | None = None) -> int | None:
        """Return the latest committed run number, considering only runs earlier than ``before`` if given."""
        started_runs = [run for run in self._begun() if before is None or run < before]
        return next(filter(self.has_run, reversed(started_runs)), None)

    def next_run(self) -> int:
        """Return the run number that follows the latest committed run."""
        return (self.last_run() or 0) + 1

    def read_run(self, run: int) -> DataFrame:
        """Read the rows written by a single run."""
        return self._scan(*self._folders([run]).values()).drop(
            "run", *self.layout.columns
        )

    def _begun(self) -> list[int]:
        return sorted(
            int(match[1])
            for match in map(
                _RUN_PATH_PATTERN.fullmatch, glob(self.spark, self.path, "run=*")
            )
            if match
        )

    def _folders(self, runs: Iterable[int]) -> dict[int, str]:
        """Map each committed run in ``runs`` to its directory. Committed runs are immutable, so they are cached."""
        runs = list(runs)
        for run in set(runs) - self._complete.keys():
            for marker in glob(self.spark, self.path, f"run={run}/attempt=*/_SUCCESS")[
                :1
            ]:
                self._complete[run] = marker.removesuffix("/_SUCCESS")
        return {run: self._complete[run] for run in runs if run in self._complete}

    def _write(self, df: DataFrame, run: int | None, n_rows: int = 0) -> int:
        run = self.next_run() if run is None else run
        if not self.has_run(run):
            self._write_attempt(df.to(_parse_schema(self.schema)), f"run={run}", n_rows)
        return run

    def _write_attempt(self, df: DataFrame, subdir: str, n_rows: int) -> str:
        folder = f"{self.path}/{subdir}/attempt={uuid.uuid4()}"
        writer = self.layout.arrange(df, n_rows).write.options(**_WRITE_OPTIONS)
        writer.partitionBy(*self.layout.partitions).parquet(folder)
        return folder

    def _open(self, *folders: str, base_suffix: str = "") -> DataFrame:
        schema = ", ".join(
            [
                self.schema,
                "run bigint",
                *(f"{name} int" for name in self.layout.columns),
            ]
        )
        paths = [escape_glob(folder) for folder in folders]
        if not paths:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, attempt string").option(
            "basePath", self.path + base_suffix
        )
        return (
            reader.options(**_READ_OPTIONS)
            .parquet(*paths)
            .drop("attempt", "level", "up_to")
        )


class SnapshotTable(_RunTable):
    """A table where each run is a full snapshot and the latest is current. Older runs can safely be expired."""

    def replace(self, df: DataFrame, run: int | None = None) -> int:
        """Write ``df``, which may be derived from this table, as the new snapshot and return the run number."""
        return self._write(df, run)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one written before run ``before``."""
        run = self.last_run(before)
        return (
            empty_table(self.spark, self.schema) if run is None else self.read_run(run)
        )


class _Segment(NamedTuple):
    """A directory holding the runs up to ``last`` that no earlier segment covers. Level 0 is a single run."""

    level: int
    last: int
    folder: str


class _CompactingTable(_RunTable):
    """A table made up of all its committed runs, with tiered compaction.

    Whenever ``PARTS_PER_MERGE`` segments accumulate at one level, they are compacted into one segment at the next
    level, under ``_merged``. Readers therefore open only a few dozen directories, however long a stream has run.
    Directories covered by a compacted segment can be expired.
    """

    def history(
        self, before: int | None = None, only: RowFilter = everything
    ) -> DataFrame:
        """Read the rows matching ``only`` from all runs, or those before ``before``, including the ``run`` column."""
        return self._select(self._parts(before), before, only)

    def _select(
        self, segments: Sequence[_Segment], before: int | None, only: RowFilter
    ) -> DataFrame:
        df = only(self._scan_parts(segments)).drop(*self.layout.columns)
        return (
            df.filter(f"run < {before}")
            if before is not None and segments and segments[-1].last >= before
            else df
        )

    def _add(self, df: DataFrame, run: int | None, n_rows: int) -> int:
        segments = [] if run is not None and self.has_run(run) else self._parts()
        while (
            len(tier := [seg for seg in segments if seg.level == segments[-1].level])
            >= PARTS_PER_MERGE
        ):
            level = tier[-1].level + 1
            last = tier[-1].last
            tier_df = self._scan_parts(tier).drop(*self.layout.columns)
            folder = self._write_attempt(
                self._compacted(tier_df),
                f"_merged/level={level}/up_to={last}",
                tier_df.count(),
            )
            segments[-len(tier) :] = [_Segment(level, last, folder)]
        return self._write(df, run, n_rows)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _parts(self, before: int | None = None) -> list[_Segment]:
        markers = glob(
            self.spark, self.path, "_merged/level=*/up_to=*/attempt=*/_SUCCESS"
        )
        compacted = [
            _Segment(int(match["level"]), int(match["last"]), match["folder"])
            for match in map(_MERGED_PATH_PATTERN.match, markers)
        ]
        segments: list[_Segment] = []
        for seg in sorted(compacted, key=lambda seg: (-seg.level, seg.last)):
            if not segments or seg.last > segments[-1].last:
                segments.append(seg)
        uncompacted = self._folders(
            run for run in self._begun() if not segments or run > segments[-1].last
        )
        return segments + [
            _Segment(0, run, folder)
            for run, folder in uncompacted.items()
            if before is None or run < before
        ]

    def _scan_parts(self, segments: Sequence[_Segment]) -> DataFrame:
        df = self._scan(*(seg.folder for seg in segments if not seg.level))
        compacted_dirs = [seg.folder for seg in segments if seg.level]
        return (
            df.unionByName(self._scan(*compacted_dirs, base_suffix="/_merged"))
            if compacted_dirs
            else df
        )


class AppendOnlyTable(_CompactingTable):
    """An insert-only table containing the rows of all runs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        layout: Layout = Layout(),
    ) -> None:
        super().__init__(spark, path, schema, layout)
        self.keys = list(keys)

    def append(self, df: DataFrame, run: int | None = None, n_rows: int = 0) -> int:
        """Append ``df``, skipping rows whose ``keys`` already exist in the table, and return the run number."""
        return self._add(
            self.unseen(df, self.keys, run) if self.keys else df, run, n_rows
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or those written before run ``before``, including the ``run`` column."""
        return self.history(before)

    def around(
        self, df: DataFrame, column: str, before: int | None = None
    ) -> DataFrame:
        """Read the table pruned to the ranges that may match ``df`` on ``column``, which increases over time."""
        return self.history(before, RangeLayout(column).near(df))

    def unseen(
        self, df: DataFrame, keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Anti-join ``df`` with the table on ``keys``, pruning on the last key column with :meth:`around`."""
        return df.join(
            self.around(df, keys[-1], before).select(*keys), list(keys), "left_anti"
        )


class ChangelogTable(_CompactingTable):
    """A set of rows stored as inserts and retractions, so that an update writes only the rows that changed.

    Inserts are stored with ``change`` = 1 and retractions with -1. Compaction drops rows that cancel out, unless
    ``keeps_history`` is set for a reader that consumes the change feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        layout: Layout = Layout(),
        keeps_history: bool = False,
    ) -> None:
        super().__init__(spark, path, f"{schema}, change bigint", layout)
        self._row_schema = schema
        self._keeps_history = keeps_history

    def read(
        self, only: RowFilter = everything, before: int | None = None
    ) -> DataFrame:
        """Read the live rows matching ``only``, either now or as of the start of the latest run, ``before``.

        The filter may drop columns that are not needed to distinguish live rows. These are returned as null and are
        not shuffled.
        """
        segments = self._parts(before)
        df = self._select(segments, before, only)
        if len(segments) > 1 or any(seg.level for seg in segments):
            df = _net_changes(df)
        return df.filter("change > 0").to(_parse_schema(self._row_schema))

    def revise(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        run: int | None = None,
        n_rows: int = 0,
    ) -> int:
        """Retract the live rows ``old_df``, insert the distinct rows ``new_df``, and return the run number.

        Rows present in both are not written.
        """
        row_type = _parse_schema(self._row_schema)
        changes_df = new_df.to(row_type).withColumn("change", F.lit(1))
        if self.last_run(run) is not None:
            changes_df = _net_changes(
                changes_df.union(old_df.to(row_type).withColumn("change", F.lit(-1)))
            )
        return self._add(changes_df, run, n_rows)

    def replace(
        self,
        only: RowFilter,
        new_df: DataFrame,
        run: int | None = None,
        n_rows: int = 0,
    ) -> int:
        """Replace the rows matching ``only`` with ``new_df``. See :meth:`revise`."""
        return self.revise(self.read(only, run), new_df, run, n_rows)

    def _compacted(self, df: DataFrame) -> DataFrame:
        return (
            df if self._keeps_history else _net_changes(df, F.max("run").alias("run"))
        )


def _net_changes(changes_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    data_cols = (name for name in changes_df.columns if name not in ("change", "run"))
    return (
        changes_df.groupBy(*data_cols)
        .agg(F.sum("change").alias("change"), *extra_aggs)
        .filter("change != 0")
    )


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) WHERE false"
    )


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")
