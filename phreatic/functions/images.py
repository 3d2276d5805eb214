"""Detect image format and dimensions from file signatures and headers."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# File signatures.
JPEG_START = bytes.fromhex("FF D8 FF")
JPEG_END = bytes.fromhex("FF D9")
PNG_START = bytes.fromhex("89 50 4E 47 0D 0A 1A 0A")

# JPEG markers, from ITU-T T.81.
FRAME_MARKERS = (0xC0, 0xC1, 0xC2)
SCAN_MARKER = 0xDA

# Spark's image decoder fails the job if a decoded image reaches 1 GB, at up to four bytes per pixel.
MAX_PIXELS = 250_000_000 - 1


def image_format(content: Column) -> Column:
    """Classify content as ``empty``, ``jpeg``, ``cut_jpeg`` (truncated, with no end marker), ``png`` or ``other``."""
    has_end_marker = F.endswith(content, F.lit(JPEG_END))
    return (
        F.when(F.length(content) == 0, "empty")
        .when(
            _has_jpeg_signature(content),
            F.when(has_end_marker, "jpeg").otherwise("cut_jpeg"),
        )
        .when(F.startswith(content, F.lit(PNG_START)), "png")
        .otherwise("other")
    )


def undecodable_reason(content: Column) -> Column:
    """Return why a file cannot be decoded: ``too_large`` or an unsupported :func:`image_format`; otherwise null."""
    fmt = image_format(content)
    dims = jpeg_dimensions(content)
    png_width, png_height = (
        F.conv(F.hex(F.substring(content, pos, 4)), 16, 10).try_cast("double")
        for pos in (17, 21)
    )
    n_pixels = F.when(fmt == "png", png_width * png_height).otherwise(
        dims["width"].cast("double") * dims["height"]
    )
    return F.when(~fmt.isin("jpeg", "png"), fmt).when(
        n_pixels > MAX_PIXELS, "too_large"
    )


def jpeg_dimensions(content: Column) -> Column:
    """Return a ``width`` and ``height`` struct from a JPEG's top-level frame header; both are null if it is missing."""

    @F.pandas_udf("width int, height int")
    def dimensions(files: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_parse_jpeg_dimensions(data or b"") for data in files],
            columns=["width", "height"],
            dtype="Int32",
        )

    return dimensions(F.when(_has_jpeg_signature(content), content))


def _iter_jpeg_segments(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the marker and body of each JPEG segment, stopping at the first scan or malformed segment."""
    offset = 2
    while offset + 4 <= len(data) and data[offset] == 0xFF:
        marker, length = struct.unpack_from(">BH", data, offset + 1)
        if marker == 0xFF:
            offset += 1
            continue
        if length < 2:
            return
        yield marker, data[offset + 4 : offset + 2 + length]
        if marker == SCAN_MARKER:
            return
        offset += 2 + length


def _has_jpeg_signature(content: Column) -> Column:
    return F.startswith(content, F.lit(JPEG_START))


def _parse_jpeg_dimensions(data: bytes) -> tuple[int | None, int | None]:
    frame = next(
        (body for marker, body in _iter_jpeg_segments(data) if marker in FRAME_MARKERS),
        b"",
    )
    if len(frame) < 5:
        return None, None
    height, width = struct.unpack_from(">HH", frame, 1)
    return width, height
