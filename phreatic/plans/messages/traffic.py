"""Reports on broker traffic and message processing outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.clock import micros_between, millis_between
from phreatic.functions.photos import sha256_hex
from phreatic.functions.text import utf8_length
from phreatic.operators.messages import accepted
from phreatic.operators.sessions import (
    debounce_sessions,
    assign_sessions,
    number_sessions,
    with_reject_reason,
)
from phreatic.operators.skew import skew_safe_join, with_running_aggregates
from phreatic.plans.inputs import read_parsed, read_routed, stage_parsed
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.storage.scratch import stage
from phreatic.storage.tables import single_row_df


def message_triage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each message, deriving ``kind`` from its topic and ``verdict`` from its payload."""
    return read_parsed(spark, data_dir, settings, "photo_id").drop("ts").distinct()


def message_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each accepted message with its session and flush time, and flag each session's last envelope."""
    log = accepted(stage_parsed(spark, data_dir, settings))
    sessions = number_sessions(debounce_sessions(log, settings.gap))
    return assign_sessions(log.distinct(), sessions, settings.gap).selectExpr(
        "seq",
        "feed",
        "kind",
        "session_no",
        "flushed_at",
        "seq <=> envelope_seq AS is_last_envelope",
    )


def feed_daily_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count sent, delivered and dropped messages per feed and day, to identify faulty devices."""
    log = stage_parsed(
        spark,
        data_dir,
        settings,
        "defect",
        F.expr("array_size(flatten(map_values(categories))) AS n_readings"),
        utf8_length(F.col("payload")).alias("n_bytes"),
    )
    outcome = F.expr("""
        CASE WHEN verdict = 'ignored' THEN 'ignored'
             WHEN reject_reason = 'superseded' THEN 'superseded'
             WHEN reject_reason IS NOT NULL THEN 'rejected'
             ELSE IF(kind = 'photo', 'photos', 'delivered') END""")
    outcomes = ("ignored", "delivered", "superseded", "photos", "rejected")
    return (
        with_reject_reason(log.distinct(), debounce_sessions(log, settings.gap))
        .withColumn("outcome", outcome)
        .groupBy("feed", F.to_date("ts").alias("log_date"))
        .agg(
            F.count("*").alias("n_messages"),
            *(
                F.count_if(F.col("outcome") == name).alias(f"n_{name}")
                for name in outcomes
            ),
            F.expr("sum(IF(outcome = 'delivered', n_readings, 0)) AS n_readings"),
            F.sum("n_bytes").alias("payload_bytes"),
        )
    )


def resent_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find envelopes and photos that a device resent unchanged, e.g. after a lost acknowledgement.

    Each duplicate references the first message in its feed with the same topic and payload. A resend in a later
    session reaches the webhook or the audit table a second time.
    """
    fingerprint = sha256_hex(F.concat(sha256_hex(F.col("topic")), "payload")).alias(
        "fingerprint"
    )
    log = read_parsed(spark, data_dir, settings, "defect", fingerprint)
    valid_messages = stage(
        accepted(log).filter("defect IS NULL").distinct(), "messages"
    )
    keys = ["feed", "fingerprint"]
    first_sends = valid_messages.groupBy(*keys).agg(
        F.min(F.struct("ts", "seq")).alias("first"), F.count("*").alias("n_sends")
    )
    return (
        skew_safe_join(valid_messages, first_sends.filter("n_sends > 1"), keys, "inner")
        .filter("seq != first.seq")
        .withColumn("delay_ms", millis_between(F.col("first.ts"), F.col("ts")))
        .selectExpr(
            "seq", "feed", "kind", "first.seq AS first_seq", "delay_ms", "n_sends"
        )
    )


def late_message_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    allowances_s: Sequence[int] = (0, 2, 60, 3600, 86400, 604800),
) -> DataFrame:
    """Count the messages that exceed each allowed-lateness threshold, to help choose one.

    Lateness is how far a message's timestamp lags the maximum timestamp logged before it. Messages that exceed
    the threshold may trigger a correction.
    """
    log = (
        read_routed(spark, data_dir, settings)
        .select("seq", "feed", "ts", "kind")
        .distinct()
    )
    allowed_lateness = F.explode(F.lit(list(allowances_s))).alias("allowance_s")
    late_counts = (
        with_running_aggregates(log, [], ["seq"], maxima={"newest": F.col("ts")})
        .filter("newest > ts")
        .select(
            "feed",
            "kind",
            micros_between(F.col("ts"), F.col("newest")).alias("late_us"),
            allowed_lateness,
        )
        .filter("late_us > allowance_s * 1000000L")
        .groupBy("allowance_s")
        .agg(
            F.count("*").alias("n_late"),
            F.expr("count_if(kind = 'readings') AS n_late_readings"),
            F.expr("count_if(kind = 'photo') AS n_late_photos"),
            F.count_distinct("feed").alias("n_feeds"),
        )
    )
    return (
        single_row_df(spark)
        .select(allowed_lateness)
        .join(late_counts, "allowance_s", "left")
        .fillna(0)
    )
