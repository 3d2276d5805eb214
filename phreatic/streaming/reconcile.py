"""Streaming reconciliation of live messages.

Each micro-batch is passed to the :class:`Reconciler`. Sessions and pending photos are kept in its tables rather than
in Spark's state store, which would process a whole feed in one task and drop rows older than the watermark.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.clock import to_utc_ntz, interval, timestamp_literal
from phreatic.operators.delivery import is_success
from phreatic.operators.messages import accepted
from phreatic.operators.skew import skew_safe_join
from phreatic.reconciler import Reconciler
from phreatic.sinks.webhook import Webhook
from phreatic.sources.schemas import SCHEMAS
from phreatic.storage.layouts import among
from phreatic.storage.scratch import stage
from phreatic.storage.tables import SnapshotTable
from phreatic.streaming.clocks import FeedClocks, with_heartbeats
from phreatic.streaming.job import StreamJob, foreach_batch_job


def reconcile_stream(
    messages: DataFrame, reconciler: Reconciler, webhook: Webhook | None = None
) -> StreamJob:
    """Reconcile by event time, producing the same result as a batch run regardless of arrival order.

    A session is flushed according to its own feed's clock, and late data still produces corrections. Each batch ends
    by sending what is due to the ``webhook``, including corrections and retractions if it accepts them. A failed call
    blocks its feed until a later batch or restart resumes from that call. Without a webhook, envelopes are only
    written to the outbox.
    The result is :meth:`Reconciler.envelope_summary`; :meth:`Courier.acknowledged` reports what has been delivered.
    """
    settings = reconciler.settings
    dispatcher = reconciler.courier(webhook) if webhook else None
    clocks = FeedClocks(
        reconciler.spark, f"{reconciler.folder}/flush_timers", settings, settings.gap
    )

    def process_batch(batch_df: DataFrame, run: int) -> None:
        reconciler.advance(
            batch_df, partial(clocks.advance(batch_df, run), deadline="flushed_at")
        )
        if dispatcher:
            dispatcher.dispatch(settings.retry_after)

    def prepare() -> None:
        reconciler.store.index_base()
        if dispatcher and reconciler.is_complete():
            dispatcher.dispatch()

    return foreach_batch_job(
        messages,
        reconciler.folder,
        "reconcile",
        process_batch,
        reconciler.envelope_summary,
        prepare,
    )


def reconcile_on_the_clock(
    messages: DataFrame, reconciler: Reconciler, webhook: Webhook
) -> StreamJob:
    """Reconcile by processing time: flush a feed once it has been idle for the session gap.

    Session boundaries still use broker time; otherwise a backlog after downtime would form a single session and lose
    all but its last envelope. A failed envelope does not block its feed: it is retried at the feed's next flush, unless
    a newer one supersedes it. No corrections are sent. The result has one row per call, with the envelope's summary.
    """
    spark = reconciler.spark
    gap = interval(reconciler.settings.gap)
    last_seen = SnapshotTable(
        spark,
        f"{reconciler.folder}/active_feeds",
        "feed string, heard_at timestamp_ntz",
    )

    def process_batch(batch_df: DataFrame, run: int) -> None:
        batch_time, n_messages = batch_df.agg(F.max("now"), F.count("seq")).first()
        is_idle = F.col("heard_at") + gap < timestamp_literal(batch_time)
        if not n_messages and last_seen.read(before=run).filter(is_idle).isEmpty():
            return

        def update_active_feeds() -> DataFrame:
            """Update and return the active feeds. Flush rules run after ingestion, so stored verdicts avoid reparsing."""
            seqs_df = batch_df.select("seq").dropna()
            validated_df = among(seqs_df)(reconciler.received.around(seqs_df, "seq"))
            arrivals_df = accepted(validated_df).select(
                "feed", timestamp_literal(batch_time).alias("heard_at")
            )
            latest_df = (
                last_seen.read(before=run)
                .union(arrivals_df)
                .groupBy("feed")
                .agg(F.max("heard_at").alias("heard_at"))
            )
            return last_seen.read_run(
                last_seen.replace(latest_df.filter(~is_idle), run)
            )

        def flag_closed_sessions(sessions_df: DataFrame) -> DataFrame:
            sessions_df = stage(sessions_df, "sessions")
            last_start_df = sessions_df.groupBy("feed").agg(
                F.max("started_at").alias("open_since")
            )
            joined_df = skew_safe_join(
                sessions_df,
                last_start_df.join(update_active_feeds(), "feed", "left_semi"),
                ["feed"],
            )
            return joined_df.selectExpr(
                "* EXCEPT (open_since)", "NOT started_at <=> open_since AS is_over"
            )

        reconciler.advance(batch_df, flag_closed_sessions)
        _send_pending_envelopes(reconciler, webhook)

    def read_attempts() -> DataFrame:
        attempts_df = webhook.attempts.read().drop("feed")
        envelopes_df = reconciler.envelope_summary()
        return envelopes_df.join(attempts_df, "envelope_seq").select(
            *envelopes_df.columns, "attempt_no", "http_status"
        )

    # The batch timestamp is checkpointed with the offsets, so a replayed batch sees the same time.
    timestamped_df = with_heartbeats(messages).withColumn(
        "now", to_utc_ntz(F.current_timestamp())
    )
    prepare = reconciler.store.index_base
    return foreach_batch_job(
        timestamped_df,
        reconciler.folder,
        "reconcile_on_the_clock",
        process_batch,
        read_attempts,
        prepare,
    )


def _send_pending_envelopes(reconciler: Reconciler, webhook: Webhook) -> None:
    """Send the envelopes produced since the last call, and retain each feed's latest one until it is delivered.

    A retained envelope is retried at its feed's next flush, unless that flush produces a newer one.
    """
    retry_table = SnapshotTable(
        reconciler.spark, f"{webhook.folder}/failed_envelopes", SCHEMAS["outbox"]
    )
    last_sent_run = retry_table.last_run() or 0
    latest_run = reconciler.corrections.last_run() or 0
    if last_sent_run == latest_run:
        return

    def filter_unsent(changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(F.col("run") > last_sent_run)

    feeds_df = (
        filter_unsent(reconciler.sessions.history())
        .filter("is_flushed AND change > 0")
        .groupBy("feed")
        .agg(
            F.expr("min_by(envelope_seq, started_at) IS NULL AS resends"),
            F.expr(
                "max(flushed_at) FILTER (WHERE envelope_seq IS NOT NULL) AS newest_at"
            ),
        )
    )
    retry_df = retry_table.read()
    new_df = reconciler.outbox.read(filter_unsent).select(*retry_df.columns)
    run = webhook.deliver(
        new_df.unionByName(
            retry_df.join(feeds_df.filter("resends"), "feed", "left_semi")
        ),
        holds_back=False,
    )

    responses_df = webhook.attempts.read_run(run).select(
        "envelope_seq", is_success().alias("ok")
    )
    failed_df = new_df.join(
        responses_df.filter("NOT ok"), "envelope_seq", "left_semi"
    ).unionByName(
        retry_df.join(responses_df.filter("ok"), "envelope_seq", "left_anti").join(
            new_df, "envelope_seq", "left_anti"
        )
    )
    retry_table.replace(
        failed_df.join(feeds_df, "feed", "left").filter(
            "newest_at IS NULL OR flushed_at >= newest_at"
        ),
        latest_run,
    )
