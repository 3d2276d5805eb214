"""Compute term frequencies with single-pass in-memory indexing (SPIMI).

Follows Heinz and Zobel, "Efficient Single-Pass Index Construction for Text Databases" (2003). Each task adds postings
to a block until it reaches its memory limit, then spills the block as term-sorted runs, one per hash shard. Even a very
frequent term therefore costs one entry per block. Each shard's runs are then combined with a heap-based k-way merge.

A merge reads at most about ``FAN_IN`` runs, which together are the size of one block. If a shard has more, they are
first merged in intermediate partitions, and the resulting longer runs are split into finer shards. Memory usage is
therefore independent of corpus size.
"""

from __future__ import annotations

import heapq
import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from phreatic.llm.columns import valid_utf8_text
from phreatic.llm.words import TokenizedTexts, to_list_array, find_run_starts
from phreatic.session import configure, parallelism
from phreatic.storage.scratch import stage

BLOCK_BYTES = 32 * 2**20
FAN_IN = 256

# Keep row groups small: Spark decodes up to 4,096 rows of a row group at once, and a single run can be megabytes.
ROW_GROUP_BYTES = 2 * 2**20

# Memory overhead of a Python dict entry, excluding the characters of its key.
_ENTRY_BYTES = 130

_NORMALIZATION_TABLE = bytes(
    byte if chr(byte) in string.ascii_letters or byte >= 0x80 else ord(" ")
    for byte in range(256)
).lower()
_LOW_32_BITS = 0xFFFFFFFF
_RUN_SCHEMA = """
    shard long, keys array<string>, lengths array<int>,
    sources array<string>, holders array<int>, counts array<long>, n_docs array<long>
"""
_FREQUENCY_SCHEMA = "lang string, term string, source string, count long, lang_count long, lang_docs long"


def term_frequencies(docs: DataFrame, least_documents: int = 1) -> DataFrame:
    """Count each ``term`` by ``lang`` and ``source``, keeping terms in at least ``least_documents`` of that language.

    A term is a sequence of ASCII letters and non-ASCII characters, with A-Z lowercased. Each row has the term's
    ``count`` in the source, its ``lang_count`` across all sources, and ``lang_docs``, its document frequency in the
    language.

    A null text, language or source is treated as empty. Every row counts as a document, including duplicates, and other
    columns are ignored. Texts are never truncated, and empty input gives an empty result.
    """
    spark = configure(docs.sparkSession)
    texts = docs.select(
        *group_columns(), valid_utf8_text().cast("binary").alias("text")
    )
    n_shards = FAN_IN
    runs = _spill(
        texts.mapInArrow(
            partial(_build_sorted_runs, block_bytes=BLOCK_BYTES, n_shards=n_shards),
            _RUN_SCHEMA,
        )
    )
    n_runs = runs.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    while n_runs > FAN_IN:
        n_runs = math.ceil(n_runs / FAN_IN)
        n_shards *= min(n_runs, FAN_IN)
        runs = _merge_by_partition(runs, n_runs, n_shards)
    shards = runs.repartition(parallelism(spark), "shard").groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _merge_runs(shard).frequencies(least_documents), _FREQUENCY_SCHEMA
    )


def group_columns() -> list[Column]:
    """Return the ``lang`` and ``source`` grouping columns, normalized to non-null, valid UTF-8 strings."""
    return [
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(name)
        for name in ("lang", "source")
    ]


@dataclass(frozen=True)
class _Postings:
    """A segment of the inverted index.

    Attributes:
        keys: Distinct terms, each followed by a space and its language.
        sources: Distinct sources.
        entries: One column per posting, with four rows: index into ``keys``, index into ``sources``, occurrence count
            and document count.
    """

    keys: pa.Array
    sources: pa.Array
    entries: np.ndarray

    def runs(self, n_shards: int) -> pa.RecordBatch:
        """Build one term-sorted run per shard. Each run has its own ``sources`` dictionary, indexed by ``holders``."""
        shards = (
            np.fromiter(map(xxh3_64_intdigest, _as_list(self.keys)), np.uint64)
            % n_shards
        ).astype(np.int64)
        sort_keys = [("shard", "ascending"), ("key", "ascending")]
        order = pc.sort_indices(
            pa.table({"shard": shards, "key": self.keys}), sort_keys
        ).to_numpy()
        keys, sources, counts, n_docs = _aggregate_postings(
            np.argsort(order)[self.entries[0]], *self.entries[1:]
        )
        key_offsets = find_run_starts(shards[order])
        run_ids = np.searchsorted(key_offsets, keys, "right") - 1
        run_sources, source_indices = np.unique(
            run_ids << 32 | sources, return_inverse=True
        )
        entry_offsets = find_run_starts(run_ids)
        source_offsets = find_run_starts(run_sources >> 32)
        return pa.record_batch(
            {
                "shard": shards[order][key_offsets],
                "keys": to_list_array(self.keys.take(order), key_offsets),
                "lengths": to_list_array(
                    np.bincount(keys).astype(np.int32), key_offsets
                ),
                "sources": to_list_array(
                    self.sources.take(run_sources & _LOW_32_BITS), source_offsets
                ),
                "holders": to_list_array(
                    (source_indices - source_offsets[run_ids]).astype(np.int32),
                    entry_offsets,
                ),
                "counts": to_list_array(counts, entry_offsets),
                "n_docs": to_list_array(n_docs, entry_offsets),
            }
        )

    def frequencies(self, least_documents: int) -> pa.Table:
        """Return per-source counts and per-language totals for terms in at least ``least_documents`` documents."""
        keys, sources, counts, n_docs = _aggregate_postings(*self.entries)
        lang_counts, lang_docs = (
            np.add.reduceat(column, find_run_starts(keys))
            for column in (counts, n_docs)
        )
        keys, sources, counts = (
            column[lang_docs[keys] >= least_documents]
            for column in (keys, sources, counts)
        )
        key_parts = pc.split_pattern(self.keys, " ", max_splits=1)
        return pa.table(
            {
                "lang": pc.list_element(key_parts, 1).take(keys),
                "term": pc.list_element(key_parts, 0).take(keys),
                "source": self.sources.take(sources),
                "count": counts,
                "lang_count": lang_counts[keys],
                "lang_docs": lang_docs[keys],
            }
        )


class _PostingsBuffer:
    """An in-memory block of unsorted postings, with terms and sources dictionary-encoded in arrival order."""

    def __init__(self) -> None:
        self.n_bytes = 0
        self._keys: dict[str, int] = {}
        self._sources: dict[str, int] = {}
        self._entries: list[np.ndarray] = []

    def add(self, batch: _Postings) -> None:
        """Append one batch's postings, remapping its key and source ids to this block's dictionaries."""
        keys, sources, counts, n_docs = batch.entries
        remapped_ids = (
            self._number(batch.keys, self._keys)[keys],
            self._number(batch.sources, self._sources)[sources],
        )
        self._entries.append(np.array([*remapped_ids, counts, n_docs], np.int32))
        self.n_bytes += self._entries[-1].nbytes

    def spill(self, n_shards: int) -> Iterator[pa.RecordBatch]:
        """Yield the block's sorted runs, or nothing if it has no terms."""
        if self._keys:
            keys, sources = (
                pa.array(dictionary.keys(), pa.string())
                for dictionary in (self._keys, self._sources)
            )
            yield _Postings(keys, sources, np.concatenate(self._entries, axis=1)).runs(
                n_shards
            )

    def _number(self, values: pa.Array, dictionary: dict[str, int]) -> np.ndarray:
        n_existing = len(dictionary)
        ids = np.array(
            [
                dictionary.setdefault(value, len(dictionary))
                for value in _as_list(values)
            ],
            np.int32,
        )
        new_values = values.filter(ids >= n_existing)
        self.n_bytes += new_values.nbytes + _ENTRY_BYTES * len(new_values)
        return ids


def _spill(runs: DataFrame) -> DataFrame:
    """Stage runs as Parquet, checking the row group size after every row (by default the first check is after 100)."""
    options = {
        "parquet.block.size": str(ROW_GROUP_BYTES),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
    }
    return stage(
        runs.withColumn("run", F.monotonically_increasing_id()), "runs", **options
    )


def _merge_by_partition(runs: DataFrame, n_partitions: int, n_shards: int) -> DataFrame:
    partitions = runs.withColumn(
        "lane", F.pmod(F.xxhash64("run"), F.lit(n_partitions))
    ).groupBy("shard", "lane")
    return _spill(
        partitions.applyInArrow(
            lambda partition: pa.table(_merge_runs(partition).runs(n_shards)),
            _RUN_SCHEMA,
        )
    )


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], block_bytes: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    block = _PostingsBuffer()
    for batch in batches:
        block.add(_build_postings(batch))
        if block.n_bytes >= block_bytes:
            yield from block.spill(n_shards)
            block = _PostingsBuffer()
    yield from block.spill(n_shards)


def _build_postings(batch: pa.RecordBatch) -> _Postings:
    """Build a batch's postings. Presorting by language and source lets one sort by (term, row) group each posting."""
    batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in _as_list(batch["text"])],
        pa.binary(),
    )
    words = TokenizedTexts.of(normalized.view(pa.string()))
    langs = batch["lang"].dictionary_encode()
    sources = batch["source"].dictionary_encode()

    occurrences = np.sort(words.codes.astype(np.int64) << 32 | words.rows)
    term_doc_starts = find_run_starts(occurrences)
    terms = occurrences[term_doc_starts] >> 32
    rows = occurrences[term_doc_starts] & _LOW_32_BITS
    lang_ids = langs.indices.to_numpy()[rows]
    source_ids = sources.indices.to_numpy()[rows]
    posting_starts = find_run_starts(terms, lang_ids, source_ids)
    key_starts = find_run_starts(terms, lang_ids)
    entries = (
        np.searchsorted(key_starts, posting_starts, "right") - 1,
        source_ids[posting_starts],
        np.diff(term_doc_starts[posting_starts], append=len(occurrences)),
        np.diff(posting_starts, append=len(term_doc_starts)),
    )
    keys = pc.binary_join_element_wise(
        words.terms.take(terms[key_starts]),
        langs.dictionary.take(lang_ids[key_starts]),
        " ",
    )
    return _Postings(keys, sources.dictionary, np.array(entries))


def _merge_runs(runs: pa.Table) -> _Postings:
    """Combine term-sorted runs with a heap-based k-way merge, assigning the same id to equal keys."""

    def flatten_column(column: str) -> pa.Array:
        return runs[column].combine_chunks().flatten()

    def get_offsets(column: str) -> np.ndarray:
        return np.append(0, np.cumsum(pc.list_value_length(runs[column]).to_numpy()))

    keys = _as_list(flatten_column("keys"))
    merged_keys, key_ids = [], [0] * len(keys)
    cursors = (
        zip(keys[start:end], count(start))
        for start, end in pairwise(get_offsets("keys").tolist())
    )
    for key, position in heapq.merge(*cursors):
        if not merged_keys or key != merged_keys[-1]:
            merged_keys.append(key)
        key_ids[position] = len(merged_keys) - 1

    sources = flatten_column("sources").dictionary_encode()
    source_indices = (
        np.repeat(get_offsets("sources")[:-1], np.diff(get_offsets("holders")))
        + flatten_column("holders").to_numpy()
    )
    entries = (
        np.repeat(key_ids, flatten_column("lengths")),
        sources.indices.to_numpy()[source_indices],
        flatten_column("counts"),
        flatten_column("n_docs"),
    )
    return _Postings(
        pa.array(merged_keys, pa.string()), sources.dictionary, np.array(entries)
    )


def _aggregate_postings(
    keys: np.ndarray, sources: np.ndarray, *measures: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum the measures into one posting per key and source, sorted by key and then source."""
    composite_keys = keys.astype(np.int64) << 32 | sources
    order = np.argsort(composite_keys)
    starts = find_run_starts(composite_keys[order])
    sums = (
        np.add.reduceat(measure[order], starts, dtype=np.int64) for measure in measures
    )
    return keys[order[starts]], sources[order[starts]], *sums


def _as_list(texts: pa.Array) -> list:
    """Convert to a list via NumPy, several times faster than ``to_pylist``, which creates an Arrow scalar per value."""
    return texts.to_numpy(zero_copy_only=False).tolist()
