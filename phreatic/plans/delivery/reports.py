"""Reports on webhook delivery reliability and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.clock import millis_between
from phreatic.operators import delivery
from phreatic.operators.skew import exact_median, with_running_aggregates
from phreatic.sources.tables import read_table
from phreatic.storage.scratch import stage


def undelivered_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List envelopes that were never acknowledged, flagging those superseded by a newer envelope."""
    outbox = read_table(spark, data_dir, "outbox")
    attempts = read_table(spark, data_dir, "delivery_attempts")
    return delivery.undelivered_envelopes(outbox, attempts).selectExpr(
        "envelope_seq",
        "feed",
        "n_attempts",
        "last_attempt.attempted_at AS last_attempt_at",
        "last_attempt.http_status AS last_status",
        "superseded",
    )


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery counts, duplicate deliveries and latency per flush date."""
    outbox = read_table(spark, data_dir, "outbox")
    attempts = read_table(spark, data_dir, "delivery_attempts")
    envelopes = delivery.with_attempt_summary(outbox, attempts).select(
        F.to_date("flushed_at").alias("flush_date"),
        *("n_attempts", "n_successes", "first_attempt.succeeded"),
        millis_between(F.col("flushed_at"), F.col("delivered_at")).alias("delay_ms"),
    )
    envelopes = stage(envelopes, "deliveries")
    daily_stats = envelopes.groupBy("flush_date").agg(
        F.count("*").alias("n_envelopes"),
        F.expr("count_if(n_attempts = 0) AS n_untried"),
        F.expr("count_if(n_successes > 0) AS n_delivered"),
        F.expr("count_if(succeeded) AS n_first_try"),
        F.expr("count_if(n_successes > 1) AS n_doubled"),
        F.max("delay_ms").alias("max_delay_ms"),
    )
    return daily_stats.join(
        exact_median(envelopes, ["flush_date"], "delay_ms"), "flush_date", "left"
    ).selectExpr(*daily_stats.columns[:-1], "median AS median_delay_ms", "max_delay_ms")


def webhook_outages(
    spark: SparkSession, data_dir: str, *, min_failures: int = 3
) -> DataFrame:
    """Find runs of consecutive failed webhook calls and the recovery time of each.

    This is a gaps-and-islands query: an outage's failures and the success that ends it all have the same
    number of preceding successes, which serves as the group key.
    """
    attempts = (
        read_table(spark, data_dir, "delivery_attempts")
        .select(
            "attempt_id",
            "envelope_seq",
            "attempted_at",
            "http_status",
            delivery.is_success().alias("ok"),
        )
        .distinct()
    )
    order_columns = ["attempted_at", "attempt_id"]
    return (
        with_running_aggregates(
            attempts, [], order_columns, sums={"n_successes": F.col("ok").cast("int")}
        )
        .groupBy("n_successes")
        .agg(
            F.min(F.struct(*order_columns))["attempt_id"].alias("first_attempt_id"),
            F.min("attempted_at").alias("started_at"),
            F.expr("max(attempted_at) FILTER (WHERE NOT ok) AS last_failure_at"),
            F.expr("max(attempted_at) FILTER (WHERE ok) AS recovered_at"),
            F.expr("count_if(NOT ok) AS n_failures"),
            F.expr("count_if(http_status IS NULL) AS n_unanswered"),
            F.expr("count(DISTINCT IF(ok, NULL, envelope_seq)) AS n_envelopes"),
        )
        .filter(F.col("n_failures") >= min_failures)
        .drop("n_successes")
    )
