"""Intermediate reconciliation results for tracing a message, reading or photo. No output tables are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.envelopes import extract_categories
from phreatic.functions.photos import sha256_hex
from phreatic.functions.topics import first_matching_filter
from phreatic.operators import matching
from phreatic.operators.messages import (
    attach_contents,
    extract_photos,
    photo_contents,
    filter_subscribed_messages,
)
from phreatic.operators.sessions import (
    debounce_sessions,
    get_delivered_envelopes,
    get_delivered_readings,
)
from phreatic.plans.inputs import read_parsed, read_routed, stage_for_matching
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sources.tables import read_table
from phreatic.storage.scratch import stage

_READING_COLUMNS = ("feed", "envelope_seq", "category", "reading_pos", "reading_id")
_PHOTO_COLUMNS = ("photo_seq", "feed", "photo_id", "ts", "size_bytes")


def received_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the messages that match a subscription, each with its first matching topic filter."""
    received = filter_subscribed_messages(
        read_table(spark, data_dir, "messages"), settings.subscriptions
    )
    return received.withColumn(
        "subscription", first_matching_filter(F.col("topic"), settings.subscriptions)
    )


def routed_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each message by topic, without reading its payload."""
    return read_routed(spark, data_dir, settings).drop("payload").distinct()


def payload_defects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the validation verdict and any payload defect of each field message, before sessionization."""
    return (
        read_parsed(spark, data_dir, settings, "defect")
        .filter("verdict != 'ignored'")
        .distinct()
    )


def usable_photos(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the decodable photos, each with the ID parsed from its topic."""
    return extract_photos(
        read_parsed(spark, data_dir, settings, "photo_id", "size_bytes")
    ).select(*_PHOTO_COLUMNS)


def winning_envelopes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest envelope of each session that has one, even if that envelope is malformed."""
    return debounce_sessions(
        read_parsed(spark, data_dir, settings), settings.gap
    ).dropna(subset="envelope_seq")


def photo_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each delivered reading with the photo it consumes, if any."""
    timeline = matching.build_timeline_from_log(
        stage_for_matching(spark, data_dir, settings), settings.gap
    )
    return matching.match_readings(timeline).select(
        *_READING_COLUMNS, "flushed_at", "photo.photo_seq"
    )


def unclaimed_photos(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the photos that are still pending at the end of the log."""
    timeline = matching.build_timeline_from_log(
        stage_for_matching(spark, data_dir, settings), settings.gap
    )
    return matching.get_unmatched_photos(timeline).select(*_PHOTO_COLUMNS)


def decoded_attachments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the file name, size and SHA-256 checksum of each consumed photo."""
    log = stage_for_matching(spark, data_dir, settings, "content")
    consumed = stage(
        matching.get_consumed_photos(
            matching.build_timeline_from_log(log, settings.gap)
        ),
        "consumed",
    )
    return attach_contents(consumed, photo_contents(log)).select(
        "photo_seq",
        "feed",
        "file_name",
        "flushed_at",
        "size_bytes",
        sha256_hex(F.col("content")).alias("sha256"),
    )


def reading_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return whether each delivered reading's file exists in the store once the reading is flushed."""
    return _read_resolved_readings(spark, data_dir, settings).select(
        *_READING_COLUMNS, "file_name", "has_file"
    )


def reading_image_urls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the original and resolved image paths of each delivered reading."""
    return _read_resolved_readings(spark, data_dir, settings).select(
        *_READING_COLUMNS, "own_path", "caminho_imagem"
    )


def rewritten_envelopes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each delivered envelope with its rewritten webhook payload, in outbox format."""
    return outbox_rows(spark, settings, data_dir).select(
        "envelope_seq", "feed", "flushed_at", "payload"
    )


def outbox_rows(spark: SparkSession, settings: Settings, data_dir: str) -> DataFrame:
    """Return the :func:`rewritten_envelopes` rows with the extra count columns stored in the internal outbox."""
    payload = F.expr("IF(categories IS NULL, NULL, payload) AS payload")
    log = stage_for_matching(spark, data_dir, settings, "defect", payload)
    sessions = stage(debounce_sessions(log, settings.gap), "sessions")
    readings = _resolve_readings(
        log, sessions, read_table(spark, data_dir, "stored_photos"), settings
    )
    return matching.rewrite_envelope_payloads(
        get_delivered_envelopes(log, sessions), readings
    )


def rewritten_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the JSON of each delivered reading as it appears in the webhook payload."""
    categories = F.explode(extract_categories(F.parse_json("payload"))).alias(
        "category", "readings"
    )
    return (
        rewritten_envelopes(spark, data_dir, settings)
        .select("feed", "envelope_seq", categories)
        .select("*", F.posexplode("readings").alias("reading_pos", "fields"))
        .select(
            "feed",
            "envelope_seq",
            "category",
            "reading_pos",
            F.to_json("fields").alias("reading"),
        )
    )


def _read_resolved_readings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    log = stage_for_matching(spark, data_dir, settings)
    return _resolve_readings(
        log,
        debounce_sessions(log, settings.gap),
        read_table(spark, data_dir, "stored_photos"),
        settings,
    )


def _resolve_readings(
    log: DataFrame, sessions: DataFrame, stored_photos: DataFrame, settings: Settings
) -> DataFrame:
    readings = matching.join_first_uploads(
        get_delivered_readings(log, sessions), extract_photos(log)
    )
    return matching.resolve_image_url(
        matching.join_stored_attachments(readings, stored_photos),
        settings.photo_base_url,
    )
