"""Pack documents into training sequences with little padding and no unnecessary splits.

Spark builds a histogram of piece lengths, :mod:`phreatic.llm.packing_plan` turns it into slots, and the
n-th piece of each length is assigned to the n-th slot of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phreatic.llm.columns import (
    unique_column_name,
    quoted,
    valid_utf8_text,
    with_struct_fields,
)
from phreatic.llm.encoding import create_worker_encoder
from phreatic.llm.packing_plan import SequenceBatch, plan_packing
from phreatic.session import parallelism
from phreatic.storage.scratch import stage

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into pieces of ``capacity`` tokens; the first may be shorter.

    Each piece has ``doc_id``, its index ``piece``, its ``start`` offset in the document, ``length``, and ``ids`` as
    little-endian 32-bit integers. A null or empty text yields one piece containing only ``end_id``. Every row is
    processed, regardless of text length or a null or duplicate id. Other columns are ignored, and empty input
    returns no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = create_worker_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = encoder.get().encode(batch["text"])
            token_ids, doc_offsets = (
                encoded.values.to_numpy(),
                encoded.offsets.to_numpy().astype(np.int64),
            )
            n_full_pieces, first_lengths = np.divmod(np.diff(doc_offsets) - 1, capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_full_pieces + 1)
            piece_indices = np.arange(len(row_indices)) - np.searchsorted(
                row_indices, row_indices
            )
            ends = first_lengths[row_indices] + 1 + piece_indices * capacity
            starts = np.maximum(ends - capacity, 0)
            piece_bytes = [
                token_ids[start:end].tobytes()
                for start, end in zip(
                    doc_offsets[row_indices] + starts, doc_offsets[row_indices] + ends
                )
            ]
            metadata = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
            }
            yield pa.record_batch(
                metadata
                | {"length": ends - starts, "ids": pa.array(piece_bytes, pa.binary())}
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both starting at 0 with no gaps.

    Requires ``doc_id``, ``piece`` and ``length``; other columns pass through unless they share a name with an output
    column. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``. Pieces of equal length are
    assigned to slots by a hash of their key, and duplicate rows each get a slot. Empty input returns no rows.
    """
    pieces = stage(pieces, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, n_pieces in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{n_pieces} pieces have no length between 1 and {capacity}"
            )
        histogram[length] = n_pieces
    rank_col = unique_column_name(pieces, "rank")
    ranked = _with_rank_in_length(pieces, rank_col)
    return with_struct_fields(
        ranked, _slot(plan_packing(histogram), F.col("length"), F.col(rank_col))
    ).drop(rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids``, ``doc_ids`` and ``lengths`` in piece order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.length AS lengths"),
    )


def _with_rank_in_length(pieces: DataFrame, rank_col: str) -> DataFrame:
    """Rank the pieces of each length from 0. Lengths are salted to avoid skew, as most pieces may be full-length."""
    salt_col = unique_column_name(pieces, "lane")
    salted = pieces.withColumn(
        salt_col,
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parallelism(pieces.sparkSession))),
    )
    bucket_sizes = salted.groupBy("length", salt_col).agg(F.count("*").alias(rank_col))
    rank_offsets = bucket_sizes.withColumn(
        rank_col,
        F.sum(rank_col).over(Window.partitionBy("length").orderBy(salt_col))
        - F.col(rank_col),
    )
    # Break ties between duplicate keys by position in the staged files, so a recomputed task assigns the same ranks.
    tiebreaker_col = unique_column_name(pieces, "place")
    with_tiebreaker = salted.withColumn(
        tiebreaker_col,
        F.struct(F.xxhash64("_metadata.file_name"), "_metadata.row_index"),
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", salt_col).orderBy(
                "doc_id", "piece", tiebreaker_col
            )
        )
        - 1
    )
    ranked = with_tiebreaker.join(rank_offsets, ["length", salt_col]).withColumn(
        rank_col, F.col(rank_col) + rank_in_bucket
    )
    return ranked.select(*map(quoted, pieces.columns), rank_col)


def _slot(plan: list[SequenceBatch], length: Column, rank: Column) -> Column:
    """Map a piece's length and rank to its sequence and offset. The lookup table has only a few runs per length."""
    runs, n_sequences = [], 0
    for batch in plan:
        offset = 0
        for run_length, count in batch.runs:
            runs.append(
                (run_length, n_sequences, offset, count, count * batch.n_sequences)
            )
            offset += run_length * count
        n_sequences += batch.n_sequences
    run_lengths, first_sequence_ids, offsets, slots_per_sequence, slot_counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    first_slots = np.cumsum(slot_counts) - slot_counts

    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = (
            first_slots[np.searchsorted(run_lengths, lengths.to_numpy())]
            + ranks.to_numpy()
        )
        run_indices = np.searchsorted(first_slots, slots, "right") - 1
        sequence_indices, positions = np.divmod(
            slots - first_slots[run_indices], slots_per_sequence[run_indices]
        )
        fields = [
            first_sequence_ids[run_indices] + sequence_indices,
            offsets[run_indices] + positions * run_lengths[run_indices],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return F.arrow_udf(assign_slots, "sequence_id long, offset long")(length, rank)
