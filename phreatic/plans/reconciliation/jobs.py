"""Batch and incremental reconciliation of a stored message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.clock import timestamp_literal
from phreatic.operators import matching
from phreatic.operators.messages import extract_photos
from phreatic.operators.sessions import (
    debounce_sessions,
    get_delivered_readings,
    rejects,
)
from phreatic.plans.inputs import split_by_time, stage_for_matching, stage_parsed
from phreatic.reconciler import Reconciler
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.reconciled import ReconciledTables
from phreatic.sinks.sessions import flush_before
from phreatic.sources.tables import read_table
from phreatic.storage.layouts import everything
from phreatic.storage.scratch import output_folder

_READING_COLUMNS = (
    "feed",
    "envelope_seq",
    "category",
    "reading_pos",
    "reading_id",
    "origin",
)


def reconcile_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the full log, and return each delivered reading with the origin and URL of its image.

    Writes the photo store, audit table, outbox, pending photos and rejects. Rerunning with the same output folder
    updates them from the current log and stored photos, and records changes to earlier deliveries in the
    ``corrections`` table. Nothing is written if the input is unchanged.
    """
    messages = read_table(spark, data_dir, "messages")
    reconciler = Reconciler.for_site(spark, data_dir, settings)
    reconciler.reconcile_log(messages)
    return reconciler.readings.read().select(
        *_READING_COLUMNS, "photo_seq", "caminho_imagem"
    )


def reconcile_incremental(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_runs: int = 3,
) -> DataFrame:
    """Reconcile new messages incrementally, using the pending photos as the initial state.

    Unprocessed messages are split into ``n_runs`` time ranges. Each run parses only its own range and resumes
    sessions that span the boundary. The final run flushes all open sessions. The result does not depend on the
    range boundaries or on when the job is called.
    """
    messages = read_table(spark, data_dir, "messages")
    reconciler = Reconciler.for_site(
        spark, data_dir, settings, read_table(spark, data_dir, "pending_photos")
    )
    for _, end in split_by_time(reconciler.unseen(messages), "ts", n_runs)[:-1]:
        reconciler.advance(
            messages.filter(F.col("ts") < timestamp_literal(end)), flush_before(end)
        )
    reconciler.reconcile_log(messages)
    return reconciler.readings.read().select(
        *_READING_COLUMNS, "photo_source", "photo_seq"
    )


def reconcile_single_buffer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate a site's deliveries when all feeds share one debounce timer, buffer and photo folder.

    Feeds can then supersede each other's envelopes and consume each other's photos; ``photo_feed`` identifies the
    photo's source feed. Processing remains distributed, partitioned by time for sessionization and by id for matching.
    """
    log = stage_for_matching(spark, data_dir, settings)
    readings = get_delivered_readings(log, debounce_sessions(log, settings.gap, by=()))
    matched = matching.match_readings(
        matching.build_timeline(readings, extract_photos(log), by=())
    )
    enriched = matching.join_stored_attachments(
        matched, read_table(spark, data_dir, "stored_photos"), by=()
    )
    return matching.with_image_origin(enriched).selectExpr(
        *_READING_COLUMNS, "photo.photo_seq", "photo.feed AS photo_feed"
    )


def reconcile_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Quarantine every device message that reconciliation drops, with its payload and reject reason."""
    payload = F.expr(
        "IF(kind = 'readings' OR defect IS NOT NULL, payload, NULL) AS payload"
    )
    log = stage_parsed(spark, data_dir, settings, "topic", "defect", payload)
    quarantine = ReconciledTables(spark, output_folder(spark, settings)).rejects
    quarantine.replace(everything, rejects(log, debounce_sessions(log, settings.gap)))
    return quarantine.read().select("seq", "feed", "ts", "topic", "reject_reason")
