"""Match photos to readings.

A photo stays pending under its id, with no expiry, until a newer photo replaces it or a delivered reading
consumes it. This needs no iteration: with an id's photos and readings ordered on one timeline, a reading
consumes a photo if and only if that photo is the immediately preceding event.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.clock import min_timestamp
from phreatic.functions.envelopes import rewrite_envelope
from phreatic.functions.photos import photo_id_to_file_name, build_photo_url
from phreatic.operators.messages import extract_photos
from phreatic.operators.sessions import (
    FEED_KEY,
    debounce_sessions,
    get_delivered_readings,
)
from phreatic.operators.skew import skew_safe_join, with_running_aggregates

# Below this many events, sorting in a single task is faster than detecting hot keys.
MIN_EVENTS_TO_SPLIT = 100_000


def build_timeline(
    readings: DataFrame, photos: DataFrame, by: Sequence[str] = FEED_KEY
) -> DataFrame:
    """Build the event timeline of delivered readings and valid photos used by the functions below.

    Photos are ordered by arrival time, and readings by flush time and then document order. Pending photos
    from an earlier log sort first. Each row has either a ``reading`` or a ``photo``, as a struct of its input
    columns, plus ``found``: the photo pending at that time. On photo rows, ``follows`` is the previous photo
    with the same id, whether or not it is still pending.
    """

    def to_events(
        df: DataFrame, event_type: str, event_time: Column, order_col: str
    ) -> DataFrame:
        return df.select(
            *by,
            F.col(f"{event_type}_id").alias("id"),
            event_time.alias("at"),
            F.lit(event_type == "reading").alias("is_reading"),
            F.col(order_col).cast("bigint").alias("place"),
            F.struct("*").alias(event_type),
        )

    photo_events = to_events(photos, "photo", arrival_position(), "photo_seq")
    reading_events = to_events(readings, "reading", F.col("flushed_at"), "reading_no")
    timeline = with_running_aggregates(
        photo_events.unionByName(reading_events, allowMissingColumns=True),
        [*by, "id"],
        ["at", "is_reading", "place"],
        maxima={
            "arrival": F.expr("IF(is_reading, NULL, struct(at, place, photo))"),
            "emptied_at": F.expr("IF(is_reading, at, NULL)"),
        },
        least_rows_to_cut=MIN_EVENTS_TO_SPLIT,
    )
    return timeline.selectExpr(
        *by,
        "at",
        "reading",
        "photo",
        "IF(emptied_at >= arrival.at, NULL, arrival.photo) AS found",
        "IF(is_reading, NULL, arrival.photo) AS follows",
        "arrival IS NOT NULL AS has_upload",
        "is_last",
    )


def arrival_position() -> Column:
    """Return the event time: ``ts`` for a message, or the minimum timestamp for a pending photo from an earlier log."""
    return F.when(F.col("photo_source") == "messages", F.col("ts")).otherwise(
        min_timestamp()
    )


def filter_relevant_photos(photos: DataFrame) -> DataFrame:
    """Filter :func:`get_photo_histories` to each id's last photo before ``since`` and all photos from then on."""
    return photos.filter("followed_at IS NULL OR followed_at >= since")


def build_timeline_from_log(parsed: DataFrame, gap: timedelta) -> DataFrame:
    """Run :func:`build_timeline` on a full parsed log, assuming no photos are pending at its start."""
    readings = get_delivered_readings(parsed, debounce_sessions(parsed, gap))
    return build_timeline(readings, extract_photos(parsed))


def match_readings(timeline: DataFrame) -> DataFrame:
    """Return each reading with the ``photo`` it consumes (or null) and whether its id ``has_upload`` so far."""
    return timeline.filter("reading IS NOT NULL").selectExpr(
        "reading.*", "found AS photo", "has_upload"
    )


def get_consumed_photos(timeline: DataFrame) -> DataFrame:
    """Return the photos to write to the store, with the consuming reading's envelope, code and flush time."""
    consumed = timeline.filter("reading IS NOT NULL AND found IS NOT NULL").selectExpr(
        "found.*", "reading.envelope_seq", "reading.cd_piezometro", "reading.flushed_at"
    )
    return consumed.withColumn("file_name", photo_id_to_file_name(F.col("photo_id")))


def get_unmatched_photos(timeline: DataFrame) -> DataFrame:
    """Return the photos still pending at the end of the timeline."""
    return timeline.filter("is_last AND photo IS NOT NULL").select("photo.*")


def get_photo_outcomes(timeline: DataFrame) -> DataFrame:
    """Return each photo with its outcome (``fate``), outcome time (``settled_at``) and consuming ``envelope_seq``.

    ``fate`` is ``consumed``, ``replaced`` or ``pending``.
    """
    return _compute_outcomes(timeline).select(
        "photo.*", "fate", "settled_at", "envelope_seq"
    )


def get_photo_histories(timeline: DataFrame) -> DataFrame:
    """Return each photo with its ``fate``, ``consumed_at`` and ``followed_at`` (when its id's next photo arrived)."""
    next_arrivals = timeline.filter("follows IS NOT NULL").selectExpr(
        "follows AS photo", "at AS followed_at"
    )
    photos = _compute_outcomes(timeline).join(next_arrivals, "photo", "left")
    return photos.selectExpr(
        "photo.*",
        "fate",
        "IF(fate = 'consumed', settled_at, NULL) AS consumed_at",
        "followed_at",
    )


def _compute_outcomes(timeline: DataFrame) -> DataFrame:
    outcomes = timeline.selectExpr("""inline(array(
            struct(found AS photo, IF(reading IS NULL, 'replaced', 'consumed') AS fate,
                   at AS settled_at, reading.envelope_seq AS envelope_seq),
            struct(IF(is_last, photo, NULL) AS photo, 'pending' AS fate,
                   NULL AS settled_at, NULL AS envelope_seq)))""")
    return outcomes.filter("photo IS NOT NULL")


def join_first_uploads(readings: DataFrame, photos: DataFrame) -> DataFrame:
    """Add ``has_upload`` without building a timeline, for jobs that do not need to match photos to readings."""
    first_uploads = photos.groupBy("feed", F.col("photo_id").alias("reading_id")).agg(
        F.min("ts").alias("first_ts")
    )
    has_upload = F.expr("coalesce(first_ts <= flushed_at, false)")
    return (
        skew_safe_join(readings, first_uploads, ["feed", "reading_id"])
        .withColumn("has_upload", has_upload)
        .drop("first_ts")
    )


def join_stored_attachments(
    readings: DataFrame, attachments: DataFrame, by: Sequence[str] = FEED_KEY
) -> DataFrame:
    """Add ``in_store`` (the reading's file is already stored) and ``has_file`` (``in_store`` or ``has_upload``).

    Only the key columns of ``attachments`` are read.
    """
    join_keys = [*by, "file_name"]
    keyed_readings = readings.withColumn(
        "file_name", photo_id_to_file_name(F.col("reading_id"))
    )
    stored_files = (
        attachments.select(*join_keys).distinct().withColumn("in_store", F.lit(True))
    )
    in_store = F.isnotnull("in_store")
    return skew_safe_join(keyed_readings, stored_files, join_keys).withColumns(
        {"in_store": in_store, "has_file": in_store | F.col("has_upload")}
    )


def resolve_image_url(readings: DataFrame, base_url: str) -> DataFrame:
    """Add ``caminho_imagem``: the file's URL if a file exists, otherwise the reading's own path or null."""
    url = F.when(F.col("has_file"), build_photo_url(F.col("file_name"), base_url))
    return readings.withColumn("caminho_imagem", F.coalesce(url, "own_path"))


def with_image_origin(readings: DataFrame) -> DataFrame:
    """Add the ``origin`` of each matched reading's image: ``fresh``, ``stored``, ``carried`` or ``none``."""
    origin = (
        F.when(F.col("photo").isNotNull(), "fresh")
        .when(F.col("has_file"), "stored")
        .when(F.col("own_path").isNotNull(), "carried")
        .otherwise("none")
    )
    return readings.withColumn("origin", origin)


def rewrite_envelope_payloads(envelopes: DataFrame, readings: DataFrame) -> DataFrame:
    """Rewrite the ``payload`` of well-formed envelopes with the image URLs of their resolved readings.

    Only the URLs are collected per envelope. The document is rewritten in place, which preserves unknown fields
    and empty categories. Also adds ``n_readings`` and ``n_linked``, the number of readings that get a URL.
    """
    link = F.expr(
        "struct(reading_no, category, reading_pos, IF(has_file, caminho_imagem, NULL) AS url)"
    )
    links = readings.groupBy("envelope_seq").agg(
        F.sort_array(F.collect_list(link)).alias("links")
    )
    joined = envelopes.join(links, "envelope_seq", "left")
    counts = {
        "n_readings": F.expr("zeroifnull(array_size(links))"),
        "n_linked": F.expr("zeroifnull(array_size(array_compact(links.url)))"),
    }
    return joined.withColumns({"payload": _rewritten_payload(), **counts}).drop("links")


def build_reading_corrections(changes: DataFrame) -> DataFrame:
    """Build the corrections to send to a receiver from withdrawn (``change`` -1) and added (1) readings.

    ``correction`` is ``added``, ``withdrawn``, or ``relinked`` for an existing reading whose image path changed.
    """
    net_changes = changes.groupBy(
        "feed", "envelope_seq", "category", "reading_pos", "reading_id"
    ).agg(
        F.expr(
            "CASE sum(change) WHEN 1 THEN 'added' WHEN -1 THEN 'withdrawn' ELSE 'relinked' END AS correction"
        ),
        F.expr("max(IF(change < 0, caminho_imagem, NULL)) AS old_path"),
        F.expr("max(IF(change > 0, caminho_imagem, NULL)) AS new_path"),
    )
    return net_changes.filter("correction != 'relinked' OR NOT old_path <=> new_path")


@cache
def _rewritten_payload() -> Column:
    return rewrite_envelope(F.col("payload"), F.col("links"))
