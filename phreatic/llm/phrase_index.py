"""A positional inverted index with phrase and proximity search.

The index is a Parquet table, partitioned by document as in a search engine. Each row is a segment covering one batch
of texts. It stores their documents and terms, and each term's positions relative to the start of the segment. Posting
lists do not grow with the corpus, so frequent words do not become hot keys.

Each segment is searched in the task that reads it, so postings are never shuffled. For each phrase, the candidate start
positions are those of its rarest term minus that term's offset in the phrase. These are intersected with the other
posting lists from rarest to most common using binary search, so long lists are probed but never scanned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm.columns import document_key, valid_utf8_text
from phreatic.llm.words import (
    TokenizedTexts,
    to_list_array,
    normalize_text,
    normalize_texts,
    merge_intervals,
    find_run_starts,
)
from phreatic.session import configure
from phreatic.storage.files import escape_glob
from phreatic.storage.scratch import scratch_folder, stage
from phreatic.storage.tables import empty_table

# Test items are searched in blocks of about this many words to bound the broadcast size.
BLOCK_WORDS = 500_000

_START_BATCH_SIZE = 1_000_000
_KEY_SCHEMA = "struct<doc_id: long, text_hash: long>"
_INDEX_SCHEMA = f"documents array<struct<key: {_KEY_SCHEMA}, n_words: long>>, terms array<string>, sizes array<int>, positions binary"
_MATCH_SCHEMA = f"key {_KEY_SCHEMA}, item_id string, start long, end long"
_POSITION_TYPE = np.dtype("<u4")

# A segment is several megabytes, so the writer must check the row group size from the first row.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted positional index. Words are runs of digits, letters and non-ASCII characters; A-Z is lowercased."""

    table: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PhraseIndex:
        """Index every word of ``docs`` without a shuffle, writing to the new directory ``path`` or to scratch space."""
        spark = configure(docs.sparkSession)
        path = path or scratch_folder(spark, "postings")
        segments = docs.select(
            document_key().alias("key"), valid_utf8_text().alias("text")
        ).mapInArrow(_build_index_segments, _INDEX_SCHEMA)
        segments.write.options(**_WRITE_OPTIONS).parquet(path)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Open an existing index."""
        return cls(
            configure(spark).read.schema(_INDEX_SCHEMA).parquet(escape_glob(path))
        )

    def documents(self) -> DataFrame:
        """Return the :func:`document_key` and ``n_words`` of each indexed row."""
        return self.table.select(F.inline("documents"))

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Find document spans that match ``window`` consecutive words of an item, or all words of a shorter item.

        ``items`` must have ``item_id`` and ``text`` columns. ``slop`` is the total number of extra words allowed
        between the words of a window. Each result row is a maximal span covered by one item's matches: the
        document's ``key``, the ``item_id`` as a string, and word positions ``start`` and ``end`` (exclusive).
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive, and slop not negative")
        block_matches = [
            self._search_block(block, window, slop)
            for block in _iter_item_blocks(items)
        ]
        return reduce(
            DataFrame.unionByName,
            block_matches,
            empty_table(self.table.sparkSession, _MATCH_SCHEMA),
        )

    def _search_block(
        self, items: list[tuple[str | None, list[bytes]]], window: int, slop: int
    ) -> DataFrame:
        spark = self.table.sparkSession
        term_ids: dict[bytes, int] = {}
        phrases_by_length = defaultdict(list)
        for item_index, (_, words) in enumerate(items):
            terms = np.array(
                [term_ids.setdefault(word, len(term_ids)) for word in words], np.int32
            )
            phrases = np.unique(
                np.lib.stride_tricks.sliding_window_view(
                    terms, min(window, len(terms))
                ),
                axis=0,
            )
            phrases_by_length[phrases.shape[1]].append(
                np.insert(phrases, 0, item_index, axis=1)
            )
        phrase_tables = [
            np.concatenate(phrases) for phrases in phrases_by_length.values()
        ]
        block = spark.sparkContext.broadcast(
            ([item_id for item_id, _ in items], list(term_ids), phrase_tables)
        )
        matches = stage(
            self.table.mapInArrow(
                partial(_search_segments, block=block, slop=slop), _MATCH_SCHEMA
            ),
            "matches",
        )
        block.destroy()
        return matches


def _iter_item_blocks(
    items: DataFrame,
) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, n_words = [], 0
    for item_id, text in items.select(
        F.col("item_id").cast("string"), valid_utf8_text()
    ).toLocalIterator():
        if words := normalize_text(text.encode()).split():
            block.append((item_id, words))
            n_words += len(words)
        if n_words >= BLOCK_WORDS:
            yield block
            block, n_words = [], 0
    if block:
        yield block


def _build_index_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one segment per batch, leaving a one-position gap after each text so that texts are never adjacent."""
    for batch in batches:
        words = TokenizedTexts.of(normalize_texts(batch["text"]))
        postings = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.rows)) + words.rows
        )
        documents = pa.StructArray.from_arrays(
            [batch["key"], words.lengths()], ["key", "n_words"]
        )
        yield pa.record_batch(
            {
                "documents": to_list_array(documents, [0]),
                "terms": to_list_array(words.terms, [0]),
                "sizes": to_list_array(np.bincount(words.codes).astype(np.int32), [0]),
                "positions": [postings.astype(_POSITION_TYPE).tobytes()],
            }
        )


class _Postings:
    """One segment's posting lists for ``query_terms``, stored as one sorted array of ``term << 32 | position``."""

    def __init__(self, segment: pa.RecordBatch, query_terms: pa.Array) -> None:
        # Terms missing from the segment map to index -1, an empty list appended at the end.
        segment_term_ids = (
            pc.index_in(query_terms, segment["terms"].flatten())
            .fill_null(-1)
            .to_numpy()
        )
        segment_list_sizes = np.append(segment["sizes"].flatten().to_numpy(), 0)
        self.sizes = segment_list_sizes[segment_term_ids]
        terms = np.repeat(np.arange(len(query_terms)), self.sizes)
        posting_indices = (
            np.arange(len(terms))
            + (np.cumsum(segment_list_sizes)[segment_term_ids] - np.cumsum(self.sizes))[
                terms
            ]
        )
        positions = np.frombuffer(segment["positions"][0].as_buffer(), _POSITION_TYPE)[
            posting_indices
        ]
        self._entries = np.append(terms << 32 | positions, (len(query_terms) + 1) << 32)

    def positions(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all occurrences of ``terms`` as parallel arrays of indices into ``terms`` and positions."""
        term_indices = np.repeat(np.arange(len(terms)), self.sizes[terms])
        offsets = np.searchsorted(self._entries, (terms + 1) << 32) - np.cumsum(
            self.sizes[terms]
        )
        return (
            term_indices,
            self._entries[np.arange(len(term_indices)) + offsets[term_indices]]
            & 0xFFFFFFFF,
        )

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value >= 2**32 if there is none."""
        return self._entries.take(
            np.searchsorted(self._entries, (terms << 32) + min_positions), mode="clip"
        ) - (terms << 32)


def _search_segments(
    batches: Iterator[pa.RecordBatch], block: Broadcast, slop: int
) -> Iterator[pa.RecordBatch]:
    item_ids, terms, phrase_tables = block.value
    item_ids = pa.array(item_ids, pa.string())
    terms = pa.array(terms, pa.string())
    for segment in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        yield _search_segment(
            segment, _Postings(segment, terms), item_ids, phrase_tables, slop
        )


def _search_segment(
    segment: pa.RecordBatch,
    postings: _Postings,
    item_ids: pa.Array,
    phrase_tables: list[np.ndarray],
    slop: int,
) -> pa.RecordBatch:
    keys, n_words = segment["documents"].flatten().flatten()
    doc_starts = np.append(0, np.cumsum(n_words.to_numpy() + 1))

    # Encode the item index in the high bits so that only spans of the same item are merged.
    starts = ends = np.empty(0, np.int64)
    for phrase_table in phrase_tables:
        for item_indices, first_pos, last_pos in _find_phrases(
            postings, phrase_table.astype(np.int64), slop
        ):
            in_same_doc = (
                last_pos < doc_starts[np.searchsorted(doc_starts, first_pos, "right")]
            )
            starts = np.append(starts, (item_indices << 32 | first_pos)[in_same_doc])
            ends = np.append(ends, (item_indices << 32 | last_pos + 1)[in_same_doc])
            order = np.argsort(starts)
            starts, ends = merge_intervals(starts[order], ends[order])
    doc_indices = np.searchsorted(doc_starts, starts & 0xFFFFFFFF, "right") - 1
    return pa.record_batch(
        {
            "key": keys.take(doc_indices),
            "item_id": item_ids.take(starts >> 32),
            "start": (starts & 0xFFFFFFFF) - doc_starts[doc_indices],
            "end": (ends & 0xFFFFFFFF) - doc_starts[doc_indices],
        }
    )


def _find_phrases(
    postings: _Postings, phrase_table: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the item index and first and last position of each match. Table rows are an item index and its term ids."""
    phrase_table = phrase_table[postings.sizes[phrase_table[:, 1:]].all(axis=1)]
    item_indices = phrase_table[:, 0]
    terms = phrase_table[:, 1:]
    by_rarity = np.argsort(postings.sizes[terms], axis=1)
    batch_ids = (
        np.cumsum(postings.sizes[terms].min(axis=1)) * (slop + 1) // _START_BATCH_SIZE
    )
    for batch_start, batch_end in pairwise(
        [*find_run_starts(batch_ids), len(phrase_table)]
    ):
        batch_rows = np.arange(batch_start, batch_end)
        term_indices, anchors = postings.positions(
            terms[batch_rows, by_rarity[batch_rows, 0]]
        )
        phrases = np.repeat(batch_rows[term_indices], slop + 1)
        first_pos = np.maximum(
            (anchors[:, None] - np.arange(slop + 1)).ravel() - by_rarity[phrases, 0], 0
        )
        for offsets in by_rarity.T[1:]:
            expected_pos = first_pos + offsets[phrases]
            within_slop = (
                postings.next_position(terms[phrases, offsets[phrases]], expected_pos)
                <= expected_pos + slop
            )
            phrases = phrases[within_slop]
            first_pos = first_pos[within_slop]

        # Each term is near its expected position; now verify that the terms also occur in order.
        last_pos = first_pos - 1
        in_order = np.ones(len(first_pos), bool)
        for offset, terms_at_offset in enumerate(terms.T):
            last_pos = postings.next_position(terms_at_offset[phrases], last_pos + 1)
            in_order &= last_pos <= first_pos + (offset and offset + slop)
        yield item_indices[phrases[in_order]], first_pos[in_order], last_pos[in_order]
