"""Reports on photo outcomes, the pending backlog and the effect of matching parameters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phreatic.functions.clock import (
    interval,
    micros_between,
    millis_between,
    timestamp_literal,
)
from phreatic.operators import matching
from phreatic.operators.catalog import CODE_COLUMN
from phreatic.operators.messages import accepted, extract_photos
from phreatic.operators.sessions import debounce_sessions, get_delivered_readings
from phreatic.operators.skew import skew_safe_join
from phreatic.plans.inputs import read_catalog_instruments, stage_for_matching
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sources.tables import read_table
from phreatic.storage.scratch import stage
from phreatic.storage.tables import single_row_df


def photo_fates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the outcome (consumed, replaced or pending) and wait time of each usable photo."""
    timeline = matching.build_timeline_from_log(
        stage_for_matching(spark, data_dir, settings), settings.gap
    )
    return matching.get_photo_outcomes(timeline).select(
        *("photo_seq", "feed", "photo_id", "fate", "envelope_seq", "settled_at"),
        millis_between(F.col("ts"), F.col("settled_at")).alias("wait_ms"),
    )


def pending_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the daily count and total size of pending photos, which never expire.

    Running totals are computed after the daily aggregation, so the unpartitioned window has one row per date.
    """
    timeline = matching.build_timeline_from_log(
        stage_for_matching(spark, data_dir, settings), settings.gap
    )
    cumulative_window = Window.orderBy("log_date")
    return (
        timeline.filter("photo IS NOT NULL OR found IS NOT NULL")
        .groupBy(F.to_date("at").alias("log_date"))
        .agg(
            F.count("photo").alias("n_arrived"),
            F.expr("count_if(photo IS NOT NULL AND found IS NOT NULL) AS n_replaced"),
            F.expr("count_if(photo IS NULL) AS n_consumed"),
            F.expr(
                "sum(zeroifnull(photo.size_bytes) - zeroifnull(found.size_bytes)) AS added_bytes"
            ),
        )
        .withColumn(
            "n_waiting",
            F.expr("sum(n_arrived - n_replaced - n_consumed)").over(cumulative_window),
        )
        .withColumn("waiting_bytes", F.sum("added_bytes").over(cumulative_window))
        .drop("added_bytes")
    )


def photo_expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    lifetimes_s: Sequence[int] = (60, 600, 3600, 86400, 604800, 2592000),
) -> DataFrame:
    """Compare candidate TTLs for pending photos, which otherwise accumulate indefinitely.

    ``n_lost`` counts consumed photos that waited longer than the TTL. ``n_freed`` and ``freed_bytes``
    cover photos that are still pending and have exceeded the TTL as of the last message in the log.
    """
    log = stage_for_matching(spark, data_dir, settings)
    wait_end = F.coalesce(
        "settled_at", timestamp_literal(log.agg(F.max("ts")).first()[0])
    )
    lifetime_col = F.explode(F.lit(sorted(set(lifetimes_s)))).alias("lifetime_s")
    expiry_counts = (
        matching.get_photo_outcomes(matching.build_timeline_from_log(log, settings.gap))
        .select(
            "fate",
            "size_bytes",
            micros_between(F.col("ts"), wait_end).alias("wait_us"),
            lifetime_col,
        )
        .filter("wait_us > lifetime_s * 1000000L")
        .groupBy("lifetime_s")
        .agg(
            F.expr("count_if(fate = 'consumed') AS n_lost"),
            F.expr("count_if(fate = 'pending') AS n_freed"),
            F.expr("sum(size_bytes) FILTER (WHERE fate = 'pending') AS freed_bytes"),
        )
    )
    return (
        single_row_df(spark)
        .select(lifetime_col)
        .join(expiry_counts, "lifetime_s", "left")
        .fillna(0)
    )


def photo_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count and share of delivered readings with a linked photo, per catalog instrument.

    ``n_missing`` counts readings whose device reported a photo that did not reach the store in time.
    """
    log = stage_for_matching(spark, data_dir, settings)
    readings = get_delivered_readings(log, debounce_sessions(log, settings.gap)).dropna(
        subset=CODE_COLUMN
    )
    readings = matching.join_first_uploads(readings, extract_photos(log))
    counts = (
        matching.join_stored_attachments(
            readings, read_table(spark, data_dir, "stored_photos")
        )
        .groupBy(CODE_COLUMN)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("feed").alias("n_feeds"),
            F.count_if("has_file").alias("n_linked"),
            F.expr("count_if(has_foto AND NOT has_file) AS n_missing"),
        )
    )
    instruments = read_catalog_instruments(spark, data_dir, settings).select(
        CODE_COLUMN
    )
    instrument_counts = instruments.join(counts, CODE_COLUMN, "left").fillna(0)
    return instrument_counts.withColumn(
        "coverage", F.try_divide("n_linked", "n_readings")
    )


def debounce_gap_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    gaps_ms: Sequence[int] = (500, 1000, 2000, 5000, 10000, 60000),
) -> DataFrame:
    """Reconcile the log with several session gaps to compare superseded envelopes against unmatched photos.

    The log is parsed once, and all gaps share the same shuffles by using the gap as an extra partition key.
    """
    log = stage_for_matching(spark, data_dir, settings, "defect")
    gap_ms_col = F.explode(F.lit(sorted(set(gaps_ms)))).alias("gap_ms")
    partition_cols = ["gap_ms", "feed"]
    gap = F.col("gap_ms") * interval(timedelta(milliseconds=1))
    sessions = stage(
        debounce_sessions(log.select("*", gap_ms_col), gap, partition_cols), "sessions"
    )

    envelopes = (
        accepted(log)
        .filter("kind = 'readings'")
        .selectExpr("seq AS envelope_seq", "defect")
        .distinct()
    )
    session_counts = (
        skew_safe_join(sessions, envelopes, ["envelope_seq"])
        .groupBy("gap_ms")
        .agg(
            F.count("*").alias("n_sessions"),
            F.expr(
                "count_if(envelope_seq IS NOT NULL AND defect IS NULL) AS n_delivered"
            ),
            (envelopes.count() - F.count("envelope_seq")).alias("n_superseded"),
        )
    )
    readings = get_delivered_readings(log, sessions).select(
        *partition_cols, "reading_id", "flushed_at", "reading_no"
    )
    photos = extract_photos(log).select(
        "feed", "photo_id", "photo_source", "photo_seq", "ts", gap_ms_col
    )
    match_counts = (
        matching.build_timeline(readings, photos, by=partition_cols)
        .groupBy("gap_ms")
        .agg(
            F.expr("count_if(photo IS NULL AND found IS NOT NULL) AS n_consumed"),
            F.expr("count_if(photo IS NOT NULL AND is_last) AS n_pending"),
        )
    )
    gaps = single_row_df(spark).select(gap_ms_col)
    return (
        gaps.join(session_counts, "gap_ms", "left")
        .join(match_counts, "gap_ms", "left")
        .fillna(0)
    )
