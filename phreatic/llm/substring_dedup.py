"""Substring deduplication: remove passages that already occur in an earlier document.

Every window of consecutive words gets a Rabin-Karp hash. Each batch of texts is first deduplicated locally. Duplicates
found there need no further counting and are partitioned by document, so even a very frequent window adds only one entry
per batch to its hash bucket. Spark shuffles the entries into buckets of bounded size, where the documents containing
each hash are counted. Only duplicate hashes are joined back to their documents, where the matching windows are merged
into maximal intervals.

A second, independent hash selects the bucket. A window can therefore collide only with the roughly one million others
in its bucket, giving a false-positive probability of about 1e-13 regardless of corpus size.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.llm.columns import unique_column_name, text_bytes, with_struct_fields
from phreatic.llm.hash_exchange import ENTRY_SCHEMA, HashEntries, HashExchange
from phreatic.llm.words import (
    WordNgrams,
    to_list_array,
    merge_intervals,
    find_run_starts,
)
from phreatic.session import configure, parallelism
from phreatic.storage.scratch import releasing_shuffles, stage

WINDOW_WORDS = 13

# Arbitrary odd bases for the two rolling hashes.
_KEY_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_HASH_BASE = 0xD6E8FEB86659FD93

_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_REMOVAL_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each text the words covered by a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original texts. Returns
    ``docs`` with the deduplicated ``text``, the original word count ``n_words``, ``n_removed``, and ``removed``: the
    maximal intervals of removed word positions, 0-based and end-exclusive. The remaining text keeps its whitespace.

    A text with nothing to remove, such as a null, empty or short one, is unchanged. Repeats within a document, or
    between rows with the same id, are not removed, so duplicate rows get identical results. Rows with a null id are
    neither modified nor matched against. Other columns pass through unless they share a name with an output column.
    Texts are never truncated, and empty input gives an empty result.
    """
    if width < 1:
        raise ValueError("width must be positive")
    with releasing_shuffles(docs.sparkSession):
        duplicates = stage(find_repeated_windows(docs, width), "repeats")
    hashes_col = unique_column_name(docs, "repeated")
    hashes_by_doc = duplicates.withColumnRenamed("hashes", hashes_col)

    def remove_passages(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), hashes.to_numpy(zero_copy_only=False))
        return pa.array(
            [_remove_windows(text, doc_hashes, width) for text, doc_hashes in rows],
            _REMOVAL_TYPE,
        )

    result = F.arrow_udf(remove_passages, _REMOVAL_SCHEMA)(
        F.col("text").cast("binary"), hashes_col
    )
    return with_struct_fields(docs.join(hashes_by_doc, "doc_id", "left"), result).drop(
        hashes_col
    )


def find_repeated_windows(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Return each ``doc_id`` that shares windows with a smaller id, with those windows' sorted, distinct ``hashes``."""
    spark = configure(docs.sparkSession)
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    exchange = HashExchange.to(
        max(parallelism(spark), math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET))
    )
    entries = texts.mapInArrow(
        partial(_partition_by_hash, width=width, exchange=exchange), ENTRY_SCHEMA
    )
    duplicates = exchange.by_bucket(entries).applyInArrow(
        lambda rows: _find_bucket_duplicates(rows, exchange), ENTRY_SCHEMA
    )
    return exchange.by_bucket(duplicates).applyInArrow(
        _collect_hashes_by_document, "doc_id long, hashes array<long>"
    )


def _partition_by_hash(
    batches: Iterator[pa.RecordBatch], width: int, exchange: HashExchange
) -> Iterator[pa.RecordBatch]:
    """Per batch, partition each hash's first occurrence by hash, and flag and partition its duplicates by document."""
    for batch in batches:
        windows = WordNgrams.of(batch.column(1).to_pylist(), width)
        entries = HashEntries(
            windows.rolling_hashes(_KEY_HASH_BASE).view(np.int64),
            batch.column(0).to_numpy()[windows.rows],
        )
        first_idx, duplicate_idx = _split_first_and_duplicates(entries)
        yield exchange.pack(
            entries[first_idx],
            windows.rolling_hashes(_BUCKET_HASH_BASE)[first_idx],
            flag=False,
        )
        yield _partition_by_document(entries[duplicate_idx], exchange)


def _partition_by_document(
    duplicates: HashEntries, exchange: HashExchange
) -> pa.RecordBatch:
    return exchange.pack(
        duplicates,
        duplicates.doc_ids.view(np.uint64) * np.uint64(_BUCKET_HASH_BASE),
        flag=True,
    )


def _split_first_and_duplicates(entries: HashEntries) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct (hash, doc_id) pair, split into each hash's smallest doc_id and all the others."""
    hashes = entries.hashes
    hash_order = np.argsort(entries.hashes)
    counts = np.diff(find_run_starts(hashes[hash_order]), append=len(hashes))
    repeated_idx = hash_order[np.repeat(counts > 1, counts)]
    repeated_idx = repeated_idx[
        np.lexsort((entries.doc_ids[repeated_idx], hashes[repeated_idx]))
    ]
    distinct_idx = repeated_idx[
        find_run_starts(hashes[repeated_idx], entries.doc_ids[repeated_idx])
    ]
    is_first = np.ones(len(hashes), bool)
    is_first[repeated_idx] = False
    is_first[distinct_idx[find_run_starts(hashes[distinct_idx])]] = True
    return np.flatnonzero(is_first), np.sort(distinct_idx[~is_first[distinct_idx]])


def _find_bucket_duplicates(bucket: pa.Table, exchange: HashExchange) -> pa.Table:
    """Return all duplicate entries in a bucket, repartitioned by document."""
    candidates = HashEntries.unpack(bucket, flag=False)
    _, duplicate_idx = _split_first_and_duplicates(candidates)
    duplicates = candidates[duplicate_idx] + HashEntries.unpack(bucket, flag=True)
    return pa.Table.from_batches(
        [_partition_by_document(duplicates[np.argsort(duplicates.doc_ids)], exchange)]
    )


def _collect_hashes_by_document(bucket: pa.Table) -> pa.Table:
    duplicates = HashEntries.unpack(bucket, flag=True)
    duplicates = duplicates[np.lexsort((duplicates.hashes, duplicates.doc_ids))]
    duplicates = duplicates[find_run_starts(duplicates.hashes, duplicates.doc_ids)]
    starts = find_run_starts(duplicates.doc_ids)
    return pa.table(
        {
            "doc_id": duplicates.doc_ids[starts],
            "hashes": to_list_array(duplicates.hashes, starts),
        }
    )


def _remove_windows(
    text: bytes | None, duplicate_hashes: np.ndarray | None, width: int
) -> tuple:
    if text is None:
        return None, 0, 0, []
    n_words, removed = len(text.split()), []
    if duplicate_hashes is not None:
        hashes = (
            WordNgrams.of([text], width).rolling_hashes(_KEY_HASH_BASE).view(np.int64)
        )
        starts = np.flatnonzero(
            duplicate_hashes.take(
                np.searchsorted(duplicate_hashes, hashes), mode="clip"
            )
            == hashes
        )
        removed = list(zip(*merge_intervals(starts, starts + width)))
    if removed:
        words = _WORD_AND_SPACE_PATTERN.findall(text)
        for start, end in removed:
            words[start:end] = [b""] * (end - start)
        text = b"".join(words).rstrip()
    return (
        text.decode(errors="replace"),
        n_words,
        sum(end - start for start, end in removed),
        removed,
    )
