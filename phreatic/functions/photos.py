"""Expressions for photo file names, URLs and base64 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from phreatic.functions.json_values import let

EXTENSION = ".jpg"
MAX_NAME_BYTES = 255

# The field of a photo message that contains the image.
PHOTO_BODY_FIELD = "fotoBase64"


def photo_id_to_file_name(photo_id: Column) -> Column:
    """Return the stored file name of a reading's photo. It is used only as a key, never opened as a path."""
    return F.concat(photo_id, F.lit(EXTENSION))


def file_name_to_photo_id(file_name: Column) -> Column:
    """Invert :func:`photo_id_to_file_name`, returning null for names without the photo extension."""
    return F.when(
        file_name.endswith(EXTENSION),
        F.left(file_name, F.length(file_name) - len(EXTENSION)),
    )


def is_safe_name(name: Column) -> Column:
    """Check that ``name`` is a valid single path component, which prevents path traversal."""
    return (
        ~name.isin("", ".", "..")
        & (F.octet_length(name) <= MAX_NAME_BYTES)
        & ~name.rlike(r"[/\x00]")
    )


def has_safe_path() -> Column:
    """Check that a row's ``feed`` and ``file_name`` are both safe path components."""
    return is_safe_name(F.col("feed")) & is_safe_name(F.col("file_name"))


def build_photo_url(file_name: Column, base_url: str) -> Column:
    """Return the URL at which a stored file is served."""
    return F.concat(F.lit(base_url), file_name)


def decode_base64(text: Column) -> Column:
    """Decode ``text`` to bytes, or return null if it is not valid base64.

    Line breaks, the URL-safe alphabet and missing padding are accepted; incorrect padding is not. Most photos use
    standard base64, so normalization runs only as a fallback.
    """
    return let(
        text,
        lambda encoded: F.coalesce(
            _decode_standard_base64(encoded),
            let(_normalize_base64(encoded), _decode_standard_base64),
        ),
    )


def is_data_url(text: Column) -> Column:
    """Check whether ``text`` has the ``data:`` scheme, which indicates inline content rather than a location."""
    return text.startswith("data:")


def decode_data_url(url: Column) -> Column:
    """Decode a data URL whose first comma follows ``;base64``. Return null unless it decodes to at least one byte."""

    def decode(header: Column) -> Column:
        content = decode_base64(F.substr(url, F.length(header) + 2))
        return F.when(
            header.endswith(";base64"),
            let(content, lambda data: F.when(byte_length(data) > 0, data)),
        )

    return let(F.substring_index(url, ",", 1), decode)


def decode_plain_payload(payload: Column) -> Column:
    """Decode the image from a payload that is exactly ``{"fotoBase64":"<standard base64>"}``; otherwise return null.

    These payloads make up most of a log's bytes. They can skip JSON parsing because base64 never contains quotes.
    """
    prefix, suffix = f'{{"{PHOTO_BODY_FIELD}":"', '"}'
    length = F.octet_length(payload) - len(prefix + suffix)
    encoded = F.substring(payload.cast("binary"), len(prefix) + 1, length).cast(
        "string"
    )
    is_plain = payload.startswith(prefix) & payload.endswith(suffix) & (length >= 0)
    return F.when(is_plain, let(encoded, _decode_standard_base64))


def byte_length(content: Column) -> Column:
    """Return the length of binary content in bytes."""
    return F.octet_length(content).cast("bigint")


def sha256_hex(content: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of binary content or UTF-8 text."""
    return F.sha2(content, 256)


def _normalize_base64(text: Column) -> Column:
    for char, replacement in (("\r", ""), ("\n", ""), ("-", "+"), ("_", "/")):
        text = F.replace(text, F.lit(char), F.lit(replacement))

    def pad(letters: Column) -> Column:
        pad_length = F.when(letters.endswith("="), 0).otherwise(
            F.pmod(-F.octet_length(letters), 4)
        )
        return F.concat(letters, F.repeat(F.lit("="), pad_length))

    return let(text, pad)


def _decode_standard_base64(letters: Column) -> Column:
    """Decode padded standard base64. Spark ignores whitespace, so the decoded length is checked to reject it."""
    padding = (
        F.when(letters.endswith("=="), 2).when(letters.endswith("="), 1).otherwise(0)
    )
    return let(
        F.try_to_binary(letters, F.lit("base64")),
        lambda content: F.when(
            (byte_length(content) + padding) * 4 == byte_length(letters) * 3, content
        ),
    )
