"""Detection and removal of documents that overlap with a benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.llm.columns import document_key, unique_column_name
from phreatic.llm.phrase_index import PhraseIndex

WINDOW_WORDS = 10

_COVERED_WORDS_SQL = """
    aggregate(
        sort_array(collect_set(struct(start, end))),
        named_struct('reach', 0L, 'total', 0L),
        (so_far, span) -> named_struct(
            'reach', greatest(so_far.reach, span.end),
            'total', so_far.total + greatest(span.end - greatest(so_far.reach, span.start), 0L)),
        so_far -> so_far.total)
"""


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Measure the overlap of each indexed document with ``benchmark``, as matched by :meth:`PhraseIndex.search`.

    Returns one row per indexed row, with ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), the sorted
    ``item_ids`` of the matched benchmark items, and ``contaminated``. A document or item with null or empty text has
    no words and matches nothing. Rows with a null or duplicate ``doc_id`` are each evaluated on their own text. Items
    that share an id count as one, and an item with a null id contaminates but is not listed. Other columns are
    ignored. Texts are never truncated. An empty benchmark contaminates nothing, and an empty index returns no rows.
    """
    hits = (
        index.search(benchmark, window, slop)
        .groupBy("key")
        .agg(
            F.expr(_COVERED_WORDS_SQL).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            F.isnotnull("n_hit").alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`measure_contamination` would flag, keeping all columns."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = (
        PhraseIndex.build(docs)
        .search(benchmark, window, slop)
        .select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )
