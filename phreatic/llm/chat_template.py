"""Formatting and parsing of conversations, using only built-in column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each control
    string. Content therefore cannot inject or terminate a turn, and unescaping restores it exactly.
    """

    turn_start: str = "### "
    role_end: str = ":\n"
    turn_end: str = "</turn>"

    def __post_init__(self) -> None:
        for marker in (self.turn_start, self.role_end, self.turn_end):
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    f"control string {marker!r} needs two characters or more, and no backslash"
                )
            if any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(
                    f"control string {marker!r} overlaps itself, so content could shift it"
                )

    def header(self, role: Column) -> Column:
        """Format the header that precedes a turn's text."""
        escaped = _escape(role, self.turn_start, self.role_end, self.turn_end)
        return F.concat(F.lit(self.turn_start), escaped, F.lit(self.role_end))

    def body(self, text: Column) -> Column:
        """Escape a turn's text."""
        return _escape(text, self.turn_start, self.turn_end)

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array with the ``role`` and ``text`` of each turn."""

        def parse_turn(parts: Column) -> Column:
            role = F.substr(parts[0], F.lit(len(self.turn_start) + 1))
            return F.struct(
                unescape(role).alias("role"), unescape(parts[1]).alias("text")
            )

        turns = F.array_remove(F.split(formatted, _quote_regex(self.turn_end)), "")
        return F.transform(
            F.transform(
                turns, lambda turn: F.split(turn, _quote_regex(self.role_end), 2)
            ),
            parse_turn,
        )


def unescape(escaped: Column) -> Column:
    """Restore the original content of an escaped role or text."""
    return F.regexp_replace(escaped, r"(?s)\\(.)", "$1")


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each span of a loss mask."""

    def extract_spans(content: Column) -> Column:
        slices = F.transform(
            loss_spans,
            lambda span: F.substr(
                content, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return F.transform(
            slices, lambda span_bytes: unescape(span_bytes.cast("string"))
        )

    # The outer transform casts the text to binary once instead of once per span.
    return F.transform(F.array(formatted.cast("binary")), extract_spans)[0]


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"


def _escape(content: Column, *markers: str) -> Column:
    marker_patterns = (
        f"(?<={_quote_regex(marker[0])})(?={_quote_regex(marker[1:])})"
        for marker in markers
    )
    return F.regexp_replace(content, "|".join([r"(?=\\)", *marker_patterns]), r"\\")
