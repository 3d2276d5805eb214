"""Streaming alerts that tolerate out-of-order input and are each written exactly once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.clock import interval, time_bucket
from phreatic.operators.catalog import CODE_COLUMN
from phreatic.operators.delivery import is_success
from phreatic.operators.messages import explode_readings, parse_payloads, route_messages
from phreatic.operators.series import aggregate_daily_values, compute_quartiles
from phreatic.operators.skew import skew_safe_join
from phreatic.session import configure
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sources.tables import to_measurements
from phreatic.storage.layouts import HashBucketLayout, RangeLayout
from phreatic.storage.scratch import stage
from phreatic.storage.tables import AppendOnlyTable, SnapshotTable
from phreatic.streaming.clocks import FeedClocks, global_clock
from phreatic.streaming.job import StreamJob, DeadlineMonitor, foreach_batch_job

# The IQR multiplier for Tukey's outer fences, and the margin by which an outlier must exceed them.
_IQR_MULTIPLIER = 3
_TOLERANCE = 1e-6


def missing_photos(
    messages: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    patience: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Alert when a reading declares a photo but no photo with its id arrives within ``patience`` of it.

    Photos are aggregated to the first and last timestamp per id and time bucket of that length. If any photo in a
    bucket is close enough to a reading, so is one of those two, so a reading joins at most three rows however
    often its photo is resent. Each deadline is evaluated against its own feed's clock.
    """
    spark = messages.sparkSession
    timeout = interval(patience)
    key_cols = ["feed", "reading_id"]
    reading_cols = ("feed", "envelope_seq", "category", "reading_pos", "reading_id")
    clocks = FeedClocks(spark, f"{folder}/photo_timers", settings, patience)
    layout = HashBucketLayout(*key_cols)
    monitor = DeadlineMonitor(
        spark,
        f"{folder}/missing_photos",
        "feed string, envelope_seq bigint, category string, reading_pos int, reading_id string",
        layout,
    )
    photo_times_table = AppendOnlyTable(
        spark,
        f"{folder}/photo_times",
        "feed string, reading_id string, period bigint, first_ts timestamp_ntz, last_ts timestamp_ntz",
        layout=layout,
    )

    def aggregate_by_period(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols, "period").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
        )

    def process_batch(batch_df: DataFrame, run: int) -> None:
        clock = clocks.advance(batch_df, run)
        routed_df = route_messages(batch_df, settings.topic_base).filter(
            "kind IN ('readings', 'photo')"
        )
        if routed_df.isEmpty() and not monitor.has_due(clock, run):
            return
        parsed_df = stage(
            parse_payloads(routed_df, "readings", "photo_id", "size_bytes"), "parsed"
        )
        photos_df = parsed_df.filter("size_bytes IS NOT NULL").withColumn(
            "period", time_bucket(F.col("ts"), patience)
        )
        photos_df = photos_df.selectExpr(
            "feed",
            "photo_id AS reading_id",
            "period",
            "ts AS first_ts",
            "ts AS last_ts",
        )
        photo_times_table.append(aggregate_by_period(photos_df), run)

        photo_readings_df = explode_readings(parsed_df).filter("has_foto")
        new_df = photo_readings_df.select(
            *reading_cols,
            (F.col("ts") + timeout).alias("deadline"),
            F.lit(False).alias("is_raised"),
        )
        existing_df = monitor.to_review(
            new_df.select(*key_cols).union(photos_df.select(*key_cols)), clock, run
        )
        candidates_df = (
            existing_df.unionByName(new_df)
            .groupBy(*reading_cols, "deadline")
            .agg(F.max("is_raised").alias("is_raised"))
        )
        candidates_df = stage(
            candidates_df.withColumn(
                "period", time_bucket(F.col("deadline") - timeout, patience)
            ),
            "cases",
        )
        photo_spans_df = (
            aggregate_by_period(
                photo_times_table.history(
                    only=layout.among(candidates_df.select(*key_cols))
                )
            )
            .withColumn("period", F.explode(F.expr("sequence(period - 1, period + 1)")))
            .groupBy(*key_cols, "period")
            .agg(
                F.collect_list(
                    F.struct(
                        "first_ts",
                        (F.col("last_ts") + timeout + timeout).alias("until"),
                    )
                ).alias("spans")
            )
        )
        has_photo = F.exists(
            "spans",
            lambda span: F.col("deadline").between(span["first_ts"], span["until"]),
        )
        monitor.update(
            existing_df,
            skew_safe_join(candidates_df, photo_spans_df, [*key_cols, "period"]).filter(
                ~has_photo.eqNullSafe(True)
            ),
            clock,
            run,
        )

    def read_alerts() -> DataFrame:
        return monitor.alerts().withColumnRenamed("deadline", "alert_at")

    return foreach_batch_job(
        messages, folder, "missing_photos", process_batch, read_alerts
    )


def overdue_deliveries(
    outbox: DataFrame,
    attempts: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    patience: timedelta = timedelta(minutes=5),
) -> StreamJob:
    """Alert when the webhook does not acknowledge an envelope within ``patience`` of its flush.

    An envelope is evaluated once an attempt or a heartbeat is past its deadline by more than the allowed
    lateness. In either stream, a row without an ``envelope_seq`` is a heartbeat.
    """
    spark = configure(outbox.sparkSession)
    timeout = interval(patience)
    alert_schema = "envelope_seq bigint, feed string, n_failures bigint"
    monitor = DeadlineMonitor(
        spark, f"{folder}/overdue_deliveries", alert_schema, RangeLayout("envelope_seq")
    )
    attempts_table = AppendOnlyTable(
        spark,
        f"{folder}/calls",
        "attempt_id bigint, envelope_seq bigint, at timestamp_ntz, ok boolean",
    )

    def process_batch(batch_df: DataFrame, run: int) -> None:
        max_event_time = F.expr(
            "max(at) FILTER (WHERE attempt_id IS NOT NULL OR envelope_seq IS NULL)"
        )
        watermark, n_events = batch_df.agg(
            max_event_time - interval(settings.lateness), F.count("envelope_seq")
        ).first()
        clock = global_clock(watermark)
        if not n_events and not monitor.has_due(clock, run):
            return
        events_df = stage(batch_df.filter("envelope_seq IS NOT NULL"), "events")
        attempts_table.append(events_df.filter("attempt_id IS NOT NULL"), run)

        new_df = events_df.filter("attempt_id IS NULL").select(
            "envelope_seq", "feed", (F.col("at") + timeout).alias("deadline")
        )
        existing_df = monitor.to_review(events_df.select("envelope_seq"), clock, run)
        candidates = existing_df.unionByName(new_df, allowMissingColumns=True).groupBy(
            "envelope_seq", "feed"
        )
        candidates = stage(
            candidates.agg(
                F.min("deadline").alias("deadline"),
                F.count_if("is_raised").alias("raised"),
            ),
            "cases",
        )
        on_time_df = (
            skew_safe_join(
                attempts_table.around(candidates, "envelope_seq").drop("run"),
                candidates,
                ["envelope_seq"],
                "inner",
            )
            .filter(F.col("at").between(F.col("deadline") - timeout, F.col("deadline")))
            .groupBy("envelope_seq")
            .agg(
                F.bool_or("ok").alias("ok"),
                F.count_distinct("attempt_id").alias("n_failures"),
            )
        )
        unacked_df = (
            candidates.join(on_time_df, "envelope_seq", "left")
            .filter("ok IS NOT TRUE")
            .fillna(0, "n_failures")
        )
        monitor.update(
            existing_df,
            unacked_df.withColumn("is_raised", F.col("raised") > 0),
            clock,
            run,
        )

    def read_alerts() -> DataFrame:
        return monitor.alerts().select("envelope_seq", "feed", "deadline", "n_failures")

    flushes_df = outbox.selectExpr("envelope_seq", "feed", "flushed_at AS at")
    responses_df = attempts.select(
        "envelope_seq",
        "attempt_id",
        F.col("attempted_at").alias("at"),
        is_success().alias("ok"),
    )
    combined_df = flushes_df.unionByName(responses_df, allowMissingColumns=True)
    return foreach_batch_job(
        combined_df, folder, "overdue_deliveries", process_batch, read_alerts
    )


def reading_alerts(
    messages: DataFrame,
    inspections: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    min_days: int = 10,
) -> StreamJob:
    """Alert as soon as a reading arrives that is an IQR outlier relative to its instrument's daily values.

    The quartiles are computed up front from the static ``inspections`` and stored for every batch to join against.
    Redelivered messages are deduplicated against the alerts table, however late they arrive.
    """
    spark = messages.sparkSession
    quartiles_table = SnapshotTable(
        spark,
        f"{folder}/reading_quartiles",
        "cd_piezometro bigint, q1 double, q3 double",
    )
    quartiles_df = quartiles_table.read_run(
        quartiles_table.replace(
            compute_quartiles(
                aggregate_daily_values(to_measurements(inspections)), min_days
            )
        )
    )
    alerts_table = AppendOnlyTable(
        spark,
        f"{folder}/reading_alerts",
        "envelope_seq bigint, category string, reading_pos int, cd_piezometro bigint, valor double, "
        "q1 double, q3 double, direction string",
        ["envelope_seq"],
    )
    value = F.col("valor")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = _IQR_MULTIPLIER * (q3 - q1)
    direction = F.when(value < q1 - margin - _TOLERANCE, "low").when(
        value > q3 + margin + _TOLERANCE, "high"
    )

    def process_batch(batch_df: DataFrame, run: int) -> None:
        readings_df = explode_readings(parse_payloads(batch_df, "readings")).join(
            quartiles_df, CODE_COLUMN
        )
        outliers_df = stage(
            readings_df.withColumn("direction", direction).dropna(subset="direction"),
            "alerts",
        )
        if not outliers_df.isEmpty():
            alerts_table.append(outliers_df, run)

    envelopes_df = route_messages(messages, settings.topic_base).filter(
        "kind = 'readings'"
    )
    return foreach_batch_job(
        envelopes_df,
        folder,
        "reading_alerts",
        process_batch,
        lambda: alerts_table.read().drop("run"),
    )
