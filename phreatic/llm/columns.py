"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.session import configure


def text_or_empty() -> Column:
    """Return the document text, or the empty string if it is null."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8, which Spark accepts but Python rejects, replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or shared with a different text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a column, replacing any existing column with the same name.

    The struct is expanded by a generator, so a downstream filter on a field cannot make Spark recompute it.
    """
    configure(df.sparkSession)
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )
