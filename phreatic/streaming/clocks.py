"""Per-feed clocks that determine when a feed's sessions and alerts are due.

A feed's clock is never affected by another feed's messages. It advances in three ways:

- The feed's own field messages. The watermark is the batch's latest event time minus the allowed lateness. It is not
  carried over between batches, so a message with a bad timestamp cannot affect later ones.
- Heartbeats, which the ingestion bridge sends to report its progress. A heartbeat with a feed applies to that feed,
  and one without applies to all feeds.
- An idle timeout, driven by processing-time ticks. Once a feed has been idle for long enough, everything it has
  pending is due, regardless of event time. Ticks are therefore safe while a stream catches up on a backlog.

Clocks only determine when a result is first emitted. Late data still corrects it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.clock import to_utc_ntz, interval, timestamp_literal
from phreatic.functions.topics import classify_topic
from phreatic.operators.skew import skew_safe_join
from phreatic.settings import Settings
from phreatic.storage.tables import SnapshotTable, single_row_df

HEARTBEAT_TOPIC = "$heartbeat"
TICK_TOPIC = "$tick"

# Takes a DataFrame and its deadline column name, and adds ``is_over``, which is true where the deadline has passed.
Clock = Callable[[DataFrame, str], DataFrame]


def global_clock(watermark: datetime | None) -> Clock:
    """Return a clock that applies one watermark to all rows. If it is None, no deadline has passed."""
    return lambda df, deadline_col: df.withColumn(
        "is_over", F.col(deadline_col) < timestamp_literal(watermark)
    )


class FeedClocks:
    """Per-feed clocks for a job whose deadlines are at most ``patience`` after a message.

    Attributes:
        timers: The feeds with a running idle timer, each with the tick at which it was last seen (``heard_at``).
            Holds only recently active feeds and is not written before the first tick. That tick starts a one-off
            timer with a null feed, which covers all feeds that were active earlier.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings, patience: timedelta
    ) -> None:
        self.timers = SnapshotTable(spark, path, "feed string, heard_at timestamp_ntz")
        self._settings = settings
        self._idle_after = patience + settings.lateness

    def advance(self, batch_df: DataFrame, run: int) -> Clock:
        """Process a micro-batch and return a clock for rows with a ``feed`` column. Idempotent on retry."""
        topic = F.col("topic")
        lateness = interval(self._settings.lateness)
        is_data = classify_topic(topic, self._settings.topic_base).isin(
            "readings", "photo"
        )
        is_heartbeat = topic == HEARTBEAT_TOPIC
        is_global = F.isnull("feed")
        global_watermark, tick, n_feed_events = batch_df.agg(
            F.max(F.when(is_heartbeat & is_global, F.col("ts"))) - lateness,
            F.max(F.when((topic == TICK_TOPIC) & is_global, F.col("ts"))),
            F.count_if((is_data | is_heartbeat) & ~is_global),
        ).first()
        watermarks_df = (
            batch_df.filter(is_data | is_heartbeat)
            .groupBy("feed")
            .agg((F.max("ts") - lateness).alias("feed_time"))
        )
        active_feeds_df = self._active_feeds(
            batch_df.filter(is_data) if n_feed_events else None, tick, run
        )

        def mark_expired(df: DataFrame, deadline_col: str) -> DataFrame:
            is_expired = F.col(deadline_col) < timestamp_literal(global_watermark)
            if n_feed_events:
                df = skew_safe_join(df, watermarks_df, ["feed"])
                is_expired = is_expired | (F.col(deadline_col) < F.col("feed_time"))
            if active_feeds_df is not None:
                df = df.join(active_feeds_df, "feed", "left")
                is_expired = is_expired | F.isnull("heard_at")
            return df.withColumn("is_over", is_expired).drop("feed_time", "heard_at")

        return mark_expired

    def _active_feeds(
        self, messages_df: DataFrame | None, tick: datetime | None, run: int
    ) -> DataFrame | None:
        """Reset the idle timers of the feeds in ``messages_df`` and return the running timers.

        Returns None unless all other feeds are known to be idle.
        """
        is_first_run = self.timers.last_run(before=run) is None
        if tick is None and (is_first_run or messages_df is None):
            return None
        timers_df = self.timers.read(before=run)
        is_timed_out = F.col("heard_at") + interval(
            self._idle_after
        ) < timestamp_literal(tick)
        if is_first_run:
            timers_df = single_row_df(self.timers.spark).to(timers_df.schema)
        if (
            messages_df is not None
            or not timers_df.filter(is_timed_out | F.isnull("heard_at")).isEmpty()
        ):
            if messages_df is not None:
                seen_feeds_df = messages_df.select("feed").distinct()
                timers_df = timers_df.join(
                    seen_feeds_df, "feed", "left_anti"
                ).unionByName(seen_feeds_df, allowMissingColumns=True)
            # If a feed is seen in a batch without a tick, its timer starts at the next tick.
            timers_df = timers_df.withColumn(
                "heard_at", F.coalesce("heard_at", timestamp_literal(tick))
            )
            timers_df = self.timers.read_run(
                self.timers.replace(
                    timers_df.filter(~is_timed_out.eqNullSafe(True)), run
                )
            )
        return (
            timers_df
            if tick is not None and timers_df.filter("feed IS NULL").isEmpty()
            else None
        )


def with_heartbeats(stream_df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add one global heartbeat per second, containing only the current time and the heartbeat topic.

    Heartbeats signal that every feed is up to date. Omit them while catching up on a backlog, or sessions that span two
    batches will be flushed early and then corrected.
    """
    return _with_periodic_events(stream_df, ts_col, HEARTBEAT_TOPIC)


def with_ticks(messages_df: DataFrame) -> DataFrame:
    """Add one processing-time tick per second to drive the idle timeouts of feeds."""
    return _with_periodic_events(messages_df, "ts", TICK_TOPIC)


def _with_periodic_events(stream_df: DataFrame, ts_col: str, topic: str) -> DataFrame:
    rate_df = (
        stream_df.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
    )
    events_df = rate_df.select(
        to_utc_ntz(F.col("timestamp")).alias(ts_col), F.lit(topic).alias("topic")
    )
    return stream_df.unionByName(events_df, allowMissingColumns=True)
