"""A compact shuffle of large numbers of small (hash, ``doc_id``) entries into numbered buckets.

The overhead of one row per entry would be several times the entry size, so each task sends one row of arrays per
destination, at about ten bytes per entry. This is only efficient when a batch has many entries per destination. With
more than ``FAN_OUT`` buckets, the shuffle therefore has two stages: first to a bucket group, then to the final bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from phreatic.llm.words import to_list_array, find_run_starts
from phreatic.session import parallelism

FAN_OUT = 4096

ENTRY_SCHEMA = "destination int, flag boolean, doc_ids array<long>, run_lengths array<int>, hashes array<long>, onward array<int>"

_MAX_TASKS_PER_CORE = 16


@dataclass(frozen=True)
class HashEntries:
    """Parallel arrays of hashes and their document ids."""

    hashes: np.ndarray
    doc_ids: np.ndarray

    def __getitem__(self, indexes: np.ndarray) -> HashEntries:
        return HashEntries(self.hashes[indexes], self.doc_ids[indexes])

    def __add__(self, other: HashEntries) -> HashEntries:
        return HashEntries(
            np.append(self.hashes, other.hashes), np.append(self.doc_ids, other.doc_ids)
        )

    @classmethod
    def unpack(cls, rows: pa.Table | pa.RecordBatch, flag: bool) -> HashEntries:
        """Unpack the entries that were packed with ``flag``."""
        selected = rows.filter(pc.equal(rows["flag"], flag))
        return cls(
            _flatten_column(selected, "hashes"),
            np.repeat(
                _flatten_column(selected, "doc_ids"),
                _flatten_column(selected, "run_lengths"),
            ),
        )


@dataclass(frozen=True)
class HashExchange:
    """A shuffle into ``n_buckets`` buckets: tasks :meth:`pack` entries into rows, and :meth:`by_bucket` groups them."""

    n_buckets: int
    buckets_per_group: int

    @classmethod
    def to(cls, n_buckets: int) -> HashExchange:
        """Create an exchange with the fewest shuffle stages needed for ``n_buckets``."""
        return cls(n_buckets, math.ceil(n_buckets / FAN_OUT))

    def pack(
        self, entries: HashEntries, routing_hashes: np.ndarray, flag: bool
    ) -> pa.RecordBatch:
        """Pack entries into ``ENTRY_SCHEMA`` rows, assigning each to a bucket by its unsigned routing hash."""
        buckets = ((routing_hashes >> 24) % self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )
        return _to_record_batch(entries, buckets, self.buckets_per_group, flag)

    def by_bucket(self, df: DataFrame) -> GroupedData:
        """Shuffle packed rows and group them by bucket."""
        n_tasks = min(
            self.n_buckets, _MAX_TASKS_PER_CORE * parallelism(df.sparkSession)
        )
        if self.buckets_per_group > 1:
            salt = F.pmod(
                F.xxhash64(F.get("hashes", 0), F.get("doc_ids", 0)),
                F.lit(math.ceil(n_tasks / FAN_OUT)),
            )
            partitioned = df.repartition(
                n_tasks, "destination", salt
            ).sortWithinPartitions("destination")
            df = partitioned.mapInArrow(self._send_onward, ENTRY_SCHEMA)
        return df.repartitionById(n_tasks, "destination").groupBy("destination")

    def _send_onward(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flag in (False, True):
                rows = batch.filter(pc.equal(batch["flag"], flag))
                groups = (
                    rows["destination"]
                    .take(pc.list_parent_indices(rows["hashes"]))
                    .to_numpy()
                )
                buckets = groups * self.buckets_per_group + _flatten_column(
                    rows, "onward"
                )
                yield _to_record_batch(HashEntries.unpack(rows, flag), buckets, 1, flag)


def _flatten_column(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy()


def _to_record_batch(
    entries: HashEntries, buckets: np.ndarray, buckets_per_row: int, flag: bool
) -> pa.RecordBatch:
    """Build a record batch with one row per destination and run-length encoded document ids."""
    order = np.argsort(buckets // buckets_per_row, kind="stable")
    entries, (destinations, bucket_offsets) = entries[order], np.divmod(
        buckets[order].astype(np.int32), buckets_per_row
    )
    row_starts = find_run_starts(destinations)
    run_starts = find_run_starts(destinations, entries.doc_ids)
    run_offsets = np.searchsorted(run_starts, row_starts)
    return pa.record_batch(
        {
            "destination": destinations[row_starts],
            "flag": np.full(len(row_starts), flag),
            "doc_ids": to_list_array(entries.doc_ids[run_starts], run_offsets),
            "run_lengths": to_list_array(
                np.diff(run_starts, append=len(order)).astype(np.int32), run_offsets
            ),
            "hashes": to_list_array(entries.hashes, row_starts),
            "onward": (
                to_list_array(bucket_offsets, row_starts)
                if buckets_per_row > 1
                else to_list_array(bucket_offsets[:0], 0 * row_starts)
            ),
        }
    )
