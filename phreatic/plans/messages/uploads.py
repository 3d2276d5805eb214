"""Jobs that process photo uploads in the message log, whether or not they match a reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.photos import sha256_hex, photo_id_to_file_name, byte_length
from phreatic.functions.sketches import hll_sketch, approx_quantiles
from phreatic.functions.text import utf8_length
from phreatic.operators.messages import accepted, parse_payloads
from phreatic.plans.inputs import read_routed
from phreatic.session import run_concurrently
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.storage.scratch import output_folder, stage
from phreatic.storage.tables import AppendOnlyTable

_UPLOAD_SCHEMA = "seq bigint, feed string, ts timestamp_ntz, file_name string"


def decode_photos(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decode and archive uploads with their file names, quarantine invalid base64, and list both sets."""
    uploads = parse_payloads(
        _read_photo_messages(spark, data_dir, settings),
        photo_id_to_file_name(F.col("photo_id")).alias("file_name"),
        "content",
        "defect",
        F.expr("IF(content IS NULL, payload, NULL) AS payload"),
    )
    uploads = stage(accepted(uploads), "uploads")
    folder = output_folder(spark, settings)
    archive = AppendOnlyTable(
        spark, f"{folder}/photo_archive", f"{_UPLOAD_SCHEMA}, content binary", ["seq"]
    )
    quarantine = AppendOnlyTable(
        spark, f"{folder}/unusable_photos", f"{_UPLOAD_SCHEMA}, payload string", ["seq"]
    )
    run_concurrently(
        spark,
        lambda: archive.append(
            uploads.filter("defect IS NULL").dropDuplicates(["seq"])
        ),
        lambda: quarantine.append(
            uploads.filter("defect IS NOT NULL").dropDuplicates(["seq"])
        ),
    )
    content = F.col("content")
    written = archive.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return written.select(
        "seq",
        "feed",
        "file_name",
        content.isNotNull().alias("usable"),
        byte_length(content).alias("size_bytes"),
        sha256_hex(content).alias("sha256"),
    )


def last_photo_per_id(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compact the log to the latest valid upload per feed and photo id.

    ``n_uploads > 1`` with ``n_contents = 1`` means the photo was resent rather than retaken.
    """
    uploads = parse_payloads(
        _read_photo_messages(spark, data_dir, settings),
        "photo_id",
        "size_bytes",
        sha256_hex(F.col("content")).alias("sha256"),
    )
    return (
        uploads.filter("size_bytes IS NOT NULL")
        .distinct()
        .groupBy("feed", "photo_id")
        .agg(
            F.expr("max(struct(ts, seq AS photo_seq, size_bytes)) AS last"),
            F.count("*").alias("n_uploads"),
            F.count_distinct("sha256").alias("n_contents"),
        )
        .select(
            "feed",
            "photo_id",
            "last.photo_seq",
            "last.ts",
            "last.size_bytes",
            "n_uploads",
            "n_contents",
        )
    )


def approx_photo_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate monthly distinct photo counts and message sizes, to plan storage and broker limits.

    Includes duplicates and malformed payloads. Sketches are built in a single pass and shuffled instead of rows.
    """
    photo_key_hash = F.xxhash64("feed", "photo_id")
    return (
        _read_photo_messages(spark, data_dir, settings)
        .filter("payload IS NOT NULL")
        .withColumn("n_bytes", utf8_length(F.col("payload")))
        .groupBy(F.trunc(F.to_date("ts"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("n_bytes").alias("payload_bytes"),
            F.hll_sketch_estimate(hll_sketch(photo_key_hash)).alias("approx_photos"),
            approx_quantiles(F.col("n_bytes"), 0.5, 0.99).alias("p"),
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p50_bytes", "p[1] AS p99_bytes")
    )


def _read_photo_messages(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return read_routed(spark, data_dir, settings).filter("kind = 'photo'")
