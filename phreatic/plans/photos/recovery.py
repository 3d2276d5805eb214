"""Recovery of images discarded during reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.envelopes import extract_device_photos
from phreatic.functions.json_values import as_string, let, get_field
from phreatic.functions.photos import (
    PHOTO_BODY_FIELD,
    decode_data_url,
    sha256_hex,
    photo_id_to_file_name,
    is_data_url,
    byte_length,
)
from phreatic.operators.messages import PHOTO_KEY
from phreatic.plans.inputs import read_parsed
from phreatic.session import run_concurrently
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.photo_store import FILE_KEY, PhotoStore
from phreatic.sources.tables import read_base_table
from phreatic.storage.scratch import output_folder, stage
from phreatic.storage.tables import AppendOnlyTable

QUARANTINE_SCHEMA = "feed string, file_name string, source string, seq bigint, category string, reading_pos int, text string"

_FILE_KEY_COLUMNS = list(FILE_KEY)


def discarded_photo_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write images sent as data URLs to the photo store when they have no valid upload.

    Reconciliation drops a reading's ``foto`` even if it embeds the image (source ``inline``), and rejects photo
    messages encoded as data URLs (source ``upload``). The latest such image per feed and id is ``recovered``,
    or marked ``redundant`` if the file is already in the stored photos or the log has a valid upload for the id.
    Existing files are never overwritten. Data URLs with invalid or empty base64 content are quarantined.
    """
    folder = output_folder(spark, settings)
    store = PhotoStore(
        spark, folder, read_base_table(spark, data_dir, "stored_photos", folder)
    )
    log = stage(
        read_parsed(
            spark,
            data_dir,
            settings,
            "photo_id",
            "size_bytes",
            "readings",
            _extract_data_urls(),
        ),
        "parsed",
    )
    candidates = stage(_extract_recovery_candidates(log), "candidates")

    metadata_columns = (
        byte_length(F.col("content")).alias("size_bytes"),
        sha256_hex(F.col("content")).alias("sha256"),
    )
    valid_candidates = candidates.filter("content IS NOT NULL")
    version = F.struct(
        "ts", "seq", "reading_no", "source", "photo_source", *metadata_columns
    ).alias("version")
    versions = valid_candidates.select(*_FILE_KEY_COLUMNS, version).distinct()
    latest_versions = versions.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.count("*").alias("n_candidates"), F.max("version").alias("last")
    )
    uploaded_files = log.filter("size_bytes IS NOT NULL").select(
        "feed", photo_id_to_file_name(F.col("photo_id"))
    )
    existing_files = (
        store.base.select(*_FILE_KEY_COLUMNS)
        .union(uploaded_files)
        .distinct()
        .withColumn("action", F.lit("redundant"))
    )
    files = latest_versions.join(existing_files, _FILE_KEY_COLUMNS, "left").fillna(
        "recovered", "action"
    )
    files = stage(
        files.selectExpr(
            *_FILE_KEY_COLUMNS,
            "n_candidates",
            "last.*",
            "last.seq AS photo_seq",
            "action",
        ),
        "files",
    )

    missing_files = files.filter("action = 'recovered'").join(
        store.uploads.read(), _FILE_KEY_COLUMNS, "left_anti"
    )
    quarantine = AppendOnlyTable(
        spark, f"{folder}/unsound_photos", QUARANTINE_SCHEMA, ["seq"]
    )
    run_concurrently(
        spark,
        lambda: store.upsert(
            missing_files.withColumnRenamed("ts", "flushed_at"),
            valid_candidates.select(*PHOTO_KEY, "content"),
        ),
        lambda: quarantine.append(
            candidates.filter("content IS NULL").dropDuplicates(list(PHOTO_KEY))
        ),
    )
    return files.select(
        *_FILE_KEY_COLUMNS,
        "n_candidates",
        "source",
        "seq",
        "size_bytes",
        "sha256",
        "action",
    )


def _extract_data_urls() -> Column:
    """Extract a message's data URLs: the upload body, and inline images keyed by category and reading position."""
    body = F.when(
        F.col("kind") == "photo",
        let(get_field(F.col("document"), PHOTO_BODY_FIELD), as_string),
    )
    inline_urls = F.map_filter(
        extract_device_photos(F.col("categories")), lambda _, text: is_data_url(text)
    )
    upload_url = let(body, lambda text: F.when(is_data_url(text), text))
    return F.struct(upload_url.alias("upload"), inline_urls.alias("inline")).alias(
        "urls"
    )


def _extract_recovery_candidates(log: DataFrame) -> DataFrame:
    """Return every data URL, including duplicates, with decoded ``content`` if valid or raw ``text`` otherwise.

    An envelope may contain several data URLs, so ``photo_source`` includes the reading number.
    """
    uploads = log.filter("urls.upload IS NOT NULL").selectExpr(
        "feed",
        "ts",
        "seq",
        "'upload' AS source",
        "'upload' AS photo_source",
        "photo_id",
        "urls.upload AS text",
    )
    readings_by_position = """map_from_entries(transform(readings, (reading, reading_no) -> struct(
        struct(reading.category AS category, reading.reading_pos AS reading_pos),
        struct(reading_no AS reading_no, reading.reading_id AS photo_id))))"""
    zipped = f"map_zip_with(urls.inline, {readings_by_position}, (_, text, reading) -> struct(text AS text, reading AS reading))"
    inline_photos = log.filter("size(urls.inline) > 0").selectExpr(
        "feed", "ts", "seq", f"explode({zipped}) AS (place, found)"
    )
    inline_photos = inline_photos.filter("found.text IS NOT NULL").selectExpr(
        *(
            "feed",
            "ts",
            "seq",
            "'inline' AS source",
            "'inline ' || found.reading.reading_no AS photo_source",
        ),
        *("place.*", "found.reading.*", "found.text"),
    )
    candidates = inline_photos.unionByName(
        uploads, allowMissingColumns=True
    ).withColumn("content", decode_data_url(F.col("text")))
    invalid_text = F.when(F.isnull("content"), F.col("text"))
    return candidates.withColumns(
        {
            "file_name": photo_id_to_file_name(F.col("photo_id")),
            "photo_seq": F.col("seq"),
            "text": invalid_text,
        }
    )
