"""Streaming jobs that monitor the message stream: sessions, hourly traffic and inactive feeds."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.clock import interval, time_bucket
from phreatic.functions.text import utf8_length
from phreatic.operators.messages import parse_payloads, route_messages
from phreatic.operators.sessions import merge_spans
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.sessions import SessionTable
from phreatic.storage.layouts import among
from phreatic.storage.tables import AppendOnlyTable, ChangelogTable, SnapshotTable
from phreatic.streaming.clocks import FeedClocks
from phreatic.streaming.job import StreamJob, foreach_batch_job

_HEADER_SCHEMA = (
    "seq bigint, feed string, ts timestamp_ntz, kind string, verdict string"
)


def session_log(
    messages: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> StreamJob:
    """Write each session once it has closed, with its message counts and selected envelope.

    ``envelope_seq`` is null if the session has no envelope or its last one is falsy. A session closes according to
    its own feed's clock, and is rewritten only if a late message changes it.
    """
    seen = AppendOnlyTable(
        messages.sparkSession,
        f"{folder}/sessioned_messages",
        f"{_HEADER_SCHEMA}, defect string",
    )
    sessions = SessionTable(messages.sparkSession, f"{folder}/sessions", settings.gap)
    clocks = FeedClocks(
        messages.sparkSession, f"{folder}/session_timers", settings, settings.gap
    )
    settings.bind(messages.sparkSession, sessions.path, "gap", "topic_base")

    def process_batch(batch_df: DataFrame, run: int) -> None:
        flush_rule = partial(clocks.advance(batch_df, run), deadline="flushed_at")
        routed_df = route_messages(batch_df, settings.topic_base).filter(
            "kind IN ('readings', 'photo')"
        )
        if not routed_df.isEmpty() or sessions.has_due(flush_rule, run):
            sessions.take_in(
                _record_new_messages(seen, routed_df, F.col("defect"), run),
                flush_rule,
                run,
            )

    def read_closed_sessions() -> DataFrame:
        return sessions.read(lambda df: df.filter("is_flushed")).selectExpr(
            *(
                "feed",
                "first.seq AS first_seq",
                "started_at",
                "flushed_at",
                "n_envelopes",
                "n_photos",
            ),
            "IF(last.defect <=> 'falsy_envelope', NULL, envelope_seq) AS envelope_seq",
        )

    return foreach_batch_job(
        messages, folder, "sessions", process_batch, read_closed_sessions
    )


def hourly_traffic(
    messages: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> StreamJob:
    """Incrementally aggregate message counts, payload sizes and rejected payloads by hour and message kind."""
    seen = AppendOnlyTable(
        messages.sparkSession,
        f"{folder}/counted_messages",
        f"{_HEADER_SCHEMA}, n_bytes bigint",
    )
    hourly_table = ChangelogTable(
        messages.sparkSession,
        f"{folder}/hourly_traffic",
        "hour_start timestamp_ntz, kind string, n_messages bigint, n_rejected bigint, payload_bytes bigint, "
        "max_payload_bytes bigint",
    )
    aggs = {
        "n_messages": F.sum,
        "n_rejected": F.sum,
        "payload_bytes": F.sum,
        "max_payload_bytes": F.max,
    }

    def process_batch(batch_df: DataFrame, run: int) -> None:
        if batch_df.isEmpty():
            return
        new_df = _record_new_messages(
            seen, batch_df, utf8_length(F.col("payload")).alias("n_bytes"), run
        ).selectExpr(
            "make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), 0, 0) AS hour_start",
            *(
                "kind",
                "1 AS n_messages",
                "int(verdict NOT IN ('accepted', 'ignored')) AS n_rejected",
            ),
            *("n_bytes AS payload_bytes", "n_bytes AS max_payload_bytes"),
        )
        existing_df = hourly_table.read(
            among(new_df.select("hour_start", "kind").distinct()), run
        )
        grouped = existing_df.unionByName(new_df).groupBy("hour_start", "kind")
        hourly_table.revise(
            existing_df,
            grouped.agg(*(agg(name).alias(name) for name, agg in aggs.items())),
            run,
        )

    without_heartbeats = route_messages(messages, settings.topic_base).filter(
        "seq IS NOT NULL"
    )
    return foreach_batch_job(
        without_heartbeats, folder, "hourly_traffic", process_batch, hourly_table.read
    )


def silent_feeds(
    messages: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    patience: timedelta = timedelta(hours=72),
) -> StreamJob:
    """Maintain a table of the periods in which a feed was inactive for longer than ``patience``.

    A gap is reported as soon as any feed's event time passes that threshold, and ``resumed_at`` is set when the
    feed resumes. The state is one row per span of activity, so messages may arrive arbitrarily late.
    """
    spark = messages.sparkSession
    activity_spans = SnapshotTable(
        spark,
        f"{folder}/feed_activity",
        "feed string, started_at timestamp_ntz, ended_at timestamp_ntz",
    )
    alerts = SnapshotTable(
        spark,
        f"{folder}/silent_feeds",
        "feed string, silent_since timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz",
    )

    def process_batch(batch_df: DataFrame, run: int) -> None:
        new_spans_df = batch_df.groupBy(
            "feed", time_bucket(F.col("ts"), patience).alias("cell")
        ).agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"))
        spans_df = activity_spans.read(before=run).unionByName(
            new_spans_df.drop("cell")
        )
        merged_df = activity_spans.read_run(
            activity_spans.replace(merge_spans(spans_df, ["feed"], patience), run)
        )
        gaps_df = merged_df.select(
            "feed",
            F.col("ended_at").alias("silent_since"),
            (F.col("ended_at") + interval(patience)).alias("alert_at"),
            F.expr(
                "lead(started_at) OVER (PARTITION BY feed ORDER BY started_at) AS resumed_at"
            ),
        )
        alerts.replace(
            gaps_df.filter(
                F.col("alert_at") < merged_df.agg(F.max("ended_at")).scalar()
            ),
            run,
        )

    activity_df = route_messages(messages, settings.topic_base).filter(
        "kind IN ('readings', 'photo')"
    )
    return foreach_batch_job(
        activity_df.select("feed", "ts"),
        folder,
        "silent_feeds",
        process_batch,
        alerts.read,
    )


def _record_new_messages(
    seen: AppendOnlyTable, routed_df: DataFrame, extra_column: Column, run: int
) -> DataFrame:
    """Parse and deduplicate a batch, then append and return the messages that are not already in ``seen``."""
    seen_seqs_df = seen.around(routed_df, "seq", run).select("seq")
    seen.append(
        parse_payloads(routed_df, extra_column)
        .distinct()
        .join(seen_seqs_df, "seq", "left_anti"),
        run,
    )
    return seen.read_run(run)
