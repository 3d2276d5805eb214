"""Derive the delivery status of outbox envelopes from recorded webhook attempts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.operators.skew import skew_safe_join


def is_success() -> Column:
    """Return whether an attempt received a 2xx response. A missing response counts as a failure."""
    return F.expr("coalesce(http_status BETWEEN 200 AND 299, false)")


def with_attempt_summary(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add a summary of each envelope's deduplicated delivery attempts.

    Adds ``n_attempts``, ``n_successes``, ``delivered_at`` (the time of the first success), and the structs
    ``first_attempt`` and ``last_attempt``.
    """
    attempt = F.struct(
        "attempted_at", "attempt_id", "http_status", is_success().alias("succeeded")
    )
    summary = (
        attempts.select("attempt_id", "envelope_seq", "attempted_at", "http_status")
        .distinct()
        .groupBy("envelope_seq")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(is_success()).alias("n_successes"),
            F.min(F.when(is_success(), F.col("attempted_at"))).alias("delivered_at"),
            F.min(attempt).alias("first_attempt"),
            F.max(attempt).alias("last_attempt"),
        )
    )
    return outbox.join(summary, "envelope_seq", "left").fillna(
        0, ["n_attempts", "n_successes"]
    )


def filter_unacknowledged(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return envelopes with no successful attempt, including the columns from :func:`with_attempt_summary`."""
    return with_attempt_summary(outbox, attempts).filter("n_successes = 0")


def undelivered_envelopes(outbox: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return unacknowledged envelopes, flagged as ``superseded`` if their feed has a newer envelope."""
    latest_per_feed = outbox.groupBy("feed").agg(
        F.max("envelope_seq").alias("newest_seq")
    )
    undelivered = skew_safe_join(
        filter_unacknowledged(outbox, attempts), latest_per_feed, ["feed"], "inner"
    )
    return undelivered.withColumn(
        "superseded", F.expr("envelope_seq < newest_seq")
    ).drop("newest_seq")


def is_final() -> Column:
    """Return whether an attempt is terminal: it either succeeded or marks the call as abandoned."""
    return is_success() | F.col("action").eqNullSafe("abandoned")


def call_order() -> list[Column]:
    """Return the sort keys for a feed's calls: by flush time, with a withdrawal before its replacement envelope."""
    return [F.col("flushed_at"), F.col("action") != "withdrawn", F.col("envelope_seq")]


def get_acknowledged_versions(attempts: DataFrame) -> DataFrame:
    """Return the highest acknowledged ``version`` per envelope, with its ``action`` and ``body_sha256``."""
    latest_version = F.max(F.struct("version", "action", "body_sha256")).alias("last")
    return (
        attempts.filter(is_success())
        .groupBy("envelope_seq")
        .agg(latest_version)
        .select("envelope_seq", "last.*")
    )


def get_due_calls(
    changes: DataFrame, queued: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return the webhook calls needed to sync the receiver, at most one per changed or queued envelope.

    Args:
        changes: Envelopes with the ``outbox_run`` that changed them. ``body_sha256`` is null if that run
            removed the body.
        queued: Previously due calls, which also have a ``version``.
        attempts: Delivery attempts. Must include every attempt for the changed and queued envelopes.
    """
    desired_state = F.struct("outbox_run", "body_sha256", "feed", "flushed_at").alias(
        "wanted"
    )
    version = F.struct("version", "body_sha256")
    acked_version = F.when(is_success(), version).alias("held")
    final_version = F.when(is_final(), F.col("version")).alias("settled")
    sources = (
        changes.select("envelope_seq", desired_state),
        queued.select("envelope_seq", desired_state, version.alias("offered")),
        attempts.select(
            "envelope_seq", version.alias("offered"), acked_version, final_version
        ),
    )
    per_envelope = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sources
    ).groupBy("envelope_seq")
    body_changed = F.expr("NOT offered.body_sha256 <=> wanted.body_sha256")
    return (
        per_envelope.agg(
            *(
                F.max(name).alias(name)
                for name in ("wanted", "offered", "held", "settled")
            )
        )
        .withColumn(
            "version", F.zeroifnull("offered.version") + body_changed.cast("int")
        )
        .filter("wanted IS NOT NULL AND version > zeroifnull(settled)")
        .selectExpr(
            *("envelope_seq", "wanted.*", "version"),
            """CASE WHEN wanted.body_sha256 IS NULL THEN 'withdrawn'
                    WHEN held.body_sha256 IS NULL THEN 'new'
                    ELSE 'corrected' END AS action""",
        )
    )
