"""Jobs that populate and validate the photo store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.clock import millis_between
from phreatic.functions.images import image_format, jpeg_dimensions
from phreatic.functions.photos import (
    sha256_hex,
    photo_id_to_file_name,
    file_name_to_photo_id,
    byte_length,
    build_photo_url,
)
from phreatic.operators import matching
from phreatic.operators.messages import photo_contents
from phreatic.plans.inputs import stage_for_matching
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.photo_folder import write_photo_folder
from phreatic.sinks.photo_store import FILE_KEY, PhotoStore
from phreatic.sources.photo_folder import scan_attachments
from phreatic.sources.schemas import SCHEMAS
from phreatic.sources.tables import read_base_table, read_table
from phreatic.storage.scratch import output_folder, stage
from phreatic.storage.tables import AppendOnlyTable, SnapshotTable

CORRECTION_SCHEMA = (
    "photo_seq bigint, feed string, photo_id string, envelope_seq bigint, category string, reading_pos int, "
    "cd_piezometro bigint, delay_ms bigint, caminho_imagem string"
)


def photo_store_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the photos consumed by readings into the store, and return the resulting file inventory.

    ``action`` is ``created``, ``replaced``, or ``kept`` if no upload wrote to the file.
    """
    folder = output_folder(spark, settings)
    store = PhotoStore(
        spark, folder, read_base_table(spark, data_dir, "stored_photos", folder)
    )
    log = stage_for_matching(spark, data_dir, settings, "content")
    consumed_photos = stage(
        matching.get_consumed_photos(
            matching.build_timeline_from_log(log, settings.gap)
        ),
        "consumed",
    )
    store.upsert(consumed_photos, photo_contents(log))
    action = "IF(n_writes = 0, 'kept', IF(in_base, 'replaced', 'created')) AS action"
    return store.inventory().selectExpr(
        *FILE_KEY, action, "n_writes", "photo_seq", "size_bytes", "sha256"
    )


def late_photo_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store photos that arrived after their reading was delivered, and record the corrections.

    Reconciliation leaves these photos pending indefinitely. This job links each one to the latest delivered
    reading with the same id, so that the receiver can be notified of the URL.
    """
    log = stage_for_matching(spark, data_dir, settings, "content")
    repairs = (
        matching.build_timeline_from_log(log, settings.gap)
        .groupBy("feed", F.coalesce("photo.photo_id", "reading.reading_id"))
        .agg(
            F.expr("max(IF(is_last, photo, NULL)) AS photo"),
            F.expr(
                "max(struct(reading.ts, reading.reading_no, reading)).reading AS reading"
            ),
        )
        .filter("photo IS NOT NULL AND reading IS NOT NULL")
        .select(
            *(
                "photo.*",
                "reading.envelope_seq",
                "reading.category",
                "reading.reading_pos",
            ),
            F.zeroifnull("reading.cd_piezometro").alias("cd_piezometro"),
            millis_between(F.col("reading.ts"), F.col("photo.ts")).alias("delay_ms"),
            F.col("photo.ts").alias("flushed_at"),
            photo_id_to_file_name(F.col("photo.photo_id")).alias("file_name"),
        )
        .withColumn(
            "caminho_imagem",
            build_photo_url(F.col("file_name"), settings.photo_base_url),
        )
    )
    repairs = stage(repairs, "repairs")
    folder = output_folder(spark, settings)
    PhotoStore(spark, folder).upsert(repairs, photo_contents(log))
    corrections = AppendOnlyTable(
        spark, f"{folder}/photo_corrections", CORRECTION_SCHEMA, ["photo_seq"]
    )
    corrections.append(repairs)
    return corrections.read().drop("run")


def photo_folder_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Export the store as individual files for a web server, then scan the exported folder.

    Photos whose feed or file name could allow path traversal are quarantined instead.
    """
    folder = output_folder(spark, settings)
    unsafe_photos = write_photo_folder(
        read_table(spark, data_dir, "stored_photos"), f"{folder}/photo_files"
    )
    SnapshotTable(spark, f"{folder}/unsafe_photos", SCHEMAS["stored_photos"]).replace(
        unsafe_photos
    )
    return scan_attachments(spark, f"{folder}/photo_files").select(
        *FILE_KEY,
        file_name_to_photo_id(F.col("file_name")).alias("photo_id"),
        byte_length(F.col("content")).alias("size_bytes"),
        sha256_hex(F.col("content")).alias("sha256"),
    )


def photo_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored file's content is a complete JPEG image, and extract its dimensions."""
    content = F.col("content")
    return (
        read_table(spark, data_dir, "stored_photos")
        .withColumns(
            {"photo_format": image_format(content), "frame": jpeg_dimensions(content)}
        )
        .select(
            *FILE_KEY,
            "photo_format",
            byte_length(content).alias("size_bytes"),
            "frame.*",
        )
    )


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos from different feeds whose file names would collide in a single flat folder.

    Assumes last-write-wins: ``n_lost`` counts the files whose content differs from the most recent one.
    """
    return (
        read_table(spark, data_dir, "stored_photos")
        .groupBy("file_name", sha256_hex(F.col("content")))
        .agg(
            F.count("*").alias("n_files"),
            F.max(F.struct("modified_at", "feed")).alias("newest"),
        )
        .groupBy("file_name")
        .agg(
            F.sum("n_files").alias("n_feeds"),
            F.count("*").alias("n_contents"),
            F.max("newest")["feed"].alias("winner_feed"),
            (F.sum("n_files") - F.max_by("n_files", "newest")).alias("n_lost"),
        )
        .filter("n_feeds > 1")
    )
