"""Parse raw broker messages into envelopes, readings and photos.

Parsing is row-wise, so it works for both batch and streaming input and needs no shuffle of payloads. A log
may contain duplicate rows; the extractors deduplicate after the wide columns have been dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.functions.envelopes import extract_categories, parse_readings
from phreatic.functions.json_values import (
    as_string,
    is_truthy,
    let,
    get_field,
    parse_json_strict,
)
from phreatic.functions.photos import (
    PHOTO_BODY_FIELD,
    decode_base64,
    decode_plain_payload,
    byte_length,
)
from phreatic.functions.topics import is_subscribed, classify_topic, last_topic_level
from phreatic.operators.skew import repartition_small_input
from phreatic.session import configure

HEADER_COLUMNS = ("seq", "feed", "ts", "kind", "verdict")
PHOTO_KEY = ("photo_source", "photo_seq")


def filter_subscribed_messages(
    messages: DataFrame, topic_filters: Sequence[str]
) -> DataFrame:
    """Return the messages whose topic matches the given MQTT topic filters."""
    return messages.filter(is_subscribed(F.col("topic"), topic_filters))


def route_messages(messages: DataFrame, topic_base: str) -> DataFrame:
    """Add the message ``kind`` and, for photos, the ``photo_id``, both derived from the topic."""
    routed = messages.withColumn("kind", classify_topic(F.col("topic"), topic_base))
    return routed.withColumn(
        "photo_id", F.when(F.col("kind") == "photo", last_topic_level(F.col("topic")))
    )


def parse_payloads(routed: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Parse and validate the payloads of routed messages, returning :data:`HEADER_COLUMNS` and ``extra_cols``.

    ``verdict`` is ``ignored`` (not field traffic), ``invalid_json``, ``null_photo`` or ``accepted``.
    Only accepted messages count as feed activity. Each extra column is an input column, one of the
    following, or an expression over them. Columns that the output does not need are not computed.

    - ``defect``: why the message is unusable, or null. This is either a rejecting verdict or, for an
      accepted message, ``bad_photo``, ``falsy_envelope`` or ``bad_envelope``.
    - ``content`` and ``size_bytes``: the decoded bytes of a valid photo and their length.
    - ``categories``: the raw readings of a well-formed envelope.
    - ``readings``: its typed readings in document order. Can only be requested by name.
    """
    configure(routed.sparkSession)
    parsed = reduce(
        DataFrame.withColumns, _build_parsing_steps(), repartition_small_input(routed)
    )
    if any(isinstance(column, str) and column == "readings" for column in extra_cols):
        parsed = parsed.withColumn("readings", _readings())
    return _select_with_pushdown_barrier(parsed, *HEADER_COLUMNS, *extra_cols)


def parse_outbox(outbox: DataFrame) -> DataFrame:
    """Parse rewritten envelopes into the parsed-message schema expected by :func:`explode_readings`."""
    configure(outbox.sparkSession)
    parsed = repartition_small_input(outbox).withColumn(
        "categories", extract_categories(parse_json_strict(F.col("payload")))
    )
    return _select_with_pushdown_barrier(
        parsed,
        F.col("envelope_seq").alias("seq"),
        "feed",
        F.col("flushed_at").alias("ts"),
        _readings().alias("readings"),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the accepted messages, which are the ones that count as feed activity."""
    return parsed.filter("verdict = 'accepted'")


def explode_readings(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode well-formed envelopes into one row per reading, keeping the envelope's ``passthrough_cols``.

    ``reading_no`` is the reading's index within its envelope, counted across categories.
    """
    envelopes = parsed.filter("size(readings) > 0").dropDuplicates(["seq"])
    exploded = envelopes.select(
        "*", F.posexplode("readings").alias("reading_no", "reading")
    )
    return exploded.selectExpr(
        "feed",
        "seq AS envelope_seq",
        "ts",
        *passthrough_cols,
        "reading_no",
        "reading.*",
    )


def extract_photos(parsed: DataFrame) -> DataFrame:
    """Return one row of metadata per valid photo, without its content."""
    valid_photos = parsed.filter("size_bytes IS NOT NULL")
    return valid_photos.selectExpr(
        "feed",
        "photo_id",
        "'messages' AS photo_source",
        "seq AS photo_seq",
        "ts",
        "size_bytes",
    ).distinct()


def photo_contents(parsed: DataFrame) -> DataFrame:
    """Return the ``content`` of each valid photo, keyed by :data:`PHOTO_KEY`. Rows are not deduplicated."""
    valid_photos = parsed.filter("size_bytes IS NOT NULL")
    # A literal photo_source would be constant-folded out of some shuffle keys, so the bytes would be shuffled twice.
    return valid_photos.selectExpr(
        "IF(content IS NULL, NULL, 'messages') AS photo_source",
        "seq AS photo_seq",
        "content",
    )


def decode_pending(pending_photos: DataFrame) -> DataFrame:
    """Decode the valid pending photos from an earlier log into the :func:`extract_photos` schema plus ``content``."""
    decoded = _select_with_pushdown_barrier(
        pending_photos,
        "feed",
        "photo_id",
        F.lit("pending_photos").alias("photo_source"),
        "photo_seq",
        F.col("received_at").alias("ts"),
        decode_base64(F.col("foto_base64")).alias("content"),
    )
    return decoded.filter("content IS NOT NULL").withColumn(
        "size_bytes", byte_length(F.col("content"))
    )


def attach_contents(photos: DataFrame, contents: DataFrame) -> DataFrame:
    """Join ``content`` onto deduplicated photos.

    This is the only step that shuffles image bytes. The semi join, deduplication and final join share one
    shuffle. If ``photos`` is small, the semi join filters the bytes before that shuffle. The merge hint
    prevents the bytes from being broadcast.
    """
    join_keys = list(PHOTO_KEY)
    matched_contents = contents.join(
        photos.select(*join_keys), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return matched_contents.hint("merge").join(photos, join_keys)


def _select_with_pushdown_barrier(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select through a single-row generator to block predicate pushdown, which would parse the payload twice."""
    return df.select(F.inline(F.array(F.struct(*columns))))


@cache
def _readings() -> Column:
    return parse_readings(F.col("categories"), F.col("payload"))


@cache
def _build_parsing_steps() -> tuple[dict[str, Column], ...]:
    """Build the ``withColumns`` steps, each depending on earlier ones. Cached because the expressions are large."""
    is_envelope = F.col("kind") == "readings"
    is_photo = F.col("kind") == "photo"
    plain_content = F.col("plain_content")
    document = F.col("document")
    verdict = F.col("verdict")
    json_content = decode_base64(let(get_field(document, PHOTO_BODY_FIELD), as_string))
    return (
        {"plain_content": F.when(is_photo, decode_plain_payload(F.col("payload")))},
        {
            "document": F.when(
                is_envelope | (is_photo & plain_content.isNull()),
                parse_json_strict(F.col("payload")),
            )
        },
        {
            "verdict": F.when(~(is_envelope | is_photo), "ignored")
            .when(plain_content.isNull() & document.isNull(), "invalid_json")
            .when(is_photo & F.is_variant_null(document), "null_photo")
            .otherwise("accepted"),
            "content": F.when(is_photo, F.coalesce(plain_content, json_content)),
            "categories": F.when(is_envelope, extract_categories(document)),
        },
        {
            "defect": F.when(verdict.isin("invalid_json", "null_photo"), verdict)
            .when(is_photo & F.col("content").isNull(), "bad_photo")
            .when(
                is_envelope & F.col("categories").isNull(),
                F.when(is_truthy(document), "bad_envelope").otherwise("falsy_envelope"),
            ),
            "size_bytes": byte_length(F.col("content")),
        },
    )
