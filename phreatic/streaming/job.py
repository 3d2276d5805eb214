"""Shared building blocks for the streaming jobs.

Rows may arrive days late, with no known upper bound. A watermark would drop such rows, so these jobs do not use one.
Each job keeps its state in tables, recomputes the keys affected by a micro-batch, and writes only the changes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from phreatic.functions.clock import format_duration
from phreatic.storage.layouts import Layout, ConditionalLayout
from phreatic.storage.scratch import scratch_scope
from phreatic.storage.tables import ChangelogTable
from phreatic.streaming.clocks import Clock


@dataclass(frozen=True)
class StreamJob:
    """A stream with its sink and checkpoint. Every start resumes from the checkpoint.

    Attributes:
        result: Reads the output that the job has written so far.
        prepare: Setup hook that runs on every start, even if there is no new input.
    """

    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    prepare: Callable[[], object]

    def start(self, trigger_interval: timedelta = timedelta(0)) -> StreamingQuery:
        """Run in the background until stopped, polling for input at the given trigger interval."""
        self.prepare()
        return self.writer.trigger(
            processingTime=format_duration(trigger_interval)
        ).start()

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        self.prepare()
        self.writer.trigger(availableNow=True).start().awaitTermination()


class DeadlineMonitor(ChangelogTable):
    """Tracks cases that expect an event by their ``deadline``. Overdue cases become alerts, flagged by ``is_raised``.

    An alert is written once, and retracted only if a late row shows that the event occurred in time. Pending cases
    are stored separately, so the per-batch scan for overdue cases does not grow with the number of alerts.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, layout: Layout
    ) -> None:
        schema = f"{schema}, deadline timestamp_ntz, is_raised boolean"
        super().__init__(
            spark, path, schema, ConditionalLayout(layout, "NOT is_raised")
        )

    def alerts(self) -> DataFrame:
        """Return the cases that have been raised as alerts."""
        return self.read(lambda df: df.filter("is_raised")).drop("is_raised")

    def has_due(self, clock: Clock, run: int) -> bool:
        """Return whether any pending case is overdue in this run."""
        return not self._due(clock, run).isEmpty()

    def to_review(self, keys: DataFrame, clock: Clock, run: int) -> DataFrame:
        """Return the cases that match ``keys``, plus the pending cases that are overdue in this run."""
        return (
            self.read(self.layout.among(keys), run)
            .unionByName(self._due(clock, run))
            .distinct()
        )

    def update(
        self, reviewed_df: DataFrame, unresolved_df: DataFrame, clock: Clock, run: int
    ) -> None:
        """Replace the cases in ``reviewed_df`` with ``unresolved_df``, and raise alerts for the overdue ones."""
        flagged_df = clock(unresolved_df, "deadline").withColumn(
            "is_raised", F.expr("is_raised OR is_over IS TRUE")
        )
        self.revise(reviewed_df, flagged_df, run)

    def _due(self, clock: Clock, run: int) -> DataFrame:
        return (
            clock(self.read(ConditionalLayout.apart, run), "deadline")
            .filter("is_over")
            .drop("is_over")
        )


def foreach_batch_job(
    stream_df: DataFrame,
    folder: str,
    name: str,
    process: Callable[[DataFrame, int], object],
    result: Callable[[], DataFrame],
    prepare: Callable[[], object] = lambda: None,
) -> StreamJob:
    """Build a job that calls ``process`` with each micro-batch and a 1-based run number that is stable on replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process(batch_df, batch_id + 1)

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/progress/{name}"
    )
    return StreamJob(writer.foreachBatch(process_batch), result, prepare)
