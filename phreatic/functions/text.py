"""Decoding and cleaning of text from the legacy register, which is stored as Windows-1252 bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ECMAScript whitespace and line terminators, which catalog consumers expect to be trimmed.
WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The five bytes that are undefined in Windows-1252 decode to this character.
REPLACEMENT_CHAR = "\ufffd"

# The only bytes on which Windows-1252 differs from ISO-8859-1, which Spark can decode.
_CP1252_SPECIFIC_BYTES = bytes(range(0x80, 0xA0))


def decode_cp1252(raw: Column) -> Column:
    """Decode a binary column as Windows-1252."""
    return F.translate(
        F.decode(raw, "ISO-8859-1"),
        _CP1252_SPECIFIC_BYTES.decode("latin-1"),
        _CP1252_SPECIFIC_BYTES.decode("cp1252", errors="replace"),
    )


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def cleaned(raw: Column) -> Column:
    """Decode and trim legacy bytes. Nulls are preserved and blank values become the empty string."""
    return trim_whitespace(decode_cp1252(raw))


def utf8_length(text: Column) -> Column:
    """Return the length of the text in bytes, or 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
