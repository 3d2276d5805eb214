"""Tests for packing document pieces into token sequences."""

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from phreatic.llm.jobs import END_ID, SEQUENCE_TOKENS, TOKENIZER_FILE, sequence_layout
from phreatic.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from phreatic.llm.packing_plan import (
    N_STRATA,
    pack_best_fit_decreasing,
    find_best_triples,
    fit_pattern_counts,
    plan_packing,
)
from phreatic.llm.resources import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    reference_encode,
)


def _n_sequences(plan):
    return sum(batch.n_sequences for batch in plan)


def _assert_gapless(pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


@pytest.mark.parametrize(
    ("capacity", "n_pieces"), [(1, 5), (7, 0), (64, 3), (512, 10**9), (8192, 50_000)]
)
def test_plan_assigns_each_piece_once_with_little_padding(capacity, n_pieces):
    lengths = np.arange(1, capacity + 1)
    weights = np.exp(-3 * lengths / capacity)
    histogram = np.append(
        0, np.random.default_rng(0).multinomial(n_pieces, weights / weights.sum())
    )
    plan = plan_packing(histogram)
    packed_counts = np.zeros_like(histogram)
    for runs, n_sequences in plan:
        assert 0 < sum(length * count for length, count in runs) <= capacity
        for length, count in runs:
            packed_counts[length] += count * n_sequences
    assert list(packed_counts) == list(histogram)
    assert _n_sequences(plan) <= 1.005 * math.ceil(histogram[1:] @ lengths / capacity)


def test_least_squares_finds_triples_missed_by_best_fit():
    histogram = 1000 * np.bincount([26, 33, 41, 27, 35, 38], minlength=101)
    patterns, fitted_counts = fit_pattern_counts(histogram)
    pattern_counts = dict(zip(map(tuple, patterns.tolist()), np.rint(fitted_counts)))
    assert pattern_counts == {(41, 33, 26): 1000, (38, 35, 27): 1000}
    assert (
        _n_sequences(plan_packing(histogram))
        == 2000
        < _n_sequences(pack_best_fit_decreasing(histogram))
    )


@pytest.mark.parametrize("capacity", [30, 4096, 131_072])
def test_pricing_finds_exact_fit_triples_at_any_capacity(capacity):
    rng = np.random.default_rng(1)
    for _ in range(30):
        split_points = np.sort(rng.choice(np.arange(1, capacity), 2, replace=False))
        triple = sorted(
            np.diff(split_points, prepend=0, append=capacity).tolist(), reverse=True
        )
        histogram = 1000 * np.bincount(triple, minlength=capacity + 1)
        assert any(
            triple in find_best_triples(histogram, histogram, stratum).tolist()
            for stratum in range(N_STRATA)
        )
        assert _n_sequences(plan_packing(histogram)) == 1000


def test_small_inputs_pack_close_to_brute_force_optimum():
    def count_next_fit_bins(lengths):
        free_space = [0]
        for length in lengths:
            free_space += [20] * (length > free_space[-1])
            free_space[-1] -= length
        return len(free_space) - 1

    cases = np.random.default_rng(2).integers(1, 15, (100, 7)).tolist()
    planned_counts = [
        _n_sequences(plan_packing(np.bincount(lengths, minlength=21)))
        for lengths in cases
    ]
    excess = [
        n - min(map(count_next_fit_bins, set(permutations(lengths))))
        for n, lengths in zip(planned_counts, cases)
    ]
    assert set(excess) <= {0, 1} and sum(excess) <= 3


def test_edge_cases_are_split_packed_and_assembled_losslessly(spark):
    capacity, expected = 96, []
    for (doc_id, _), ids in zip(
        EDGE_CASE_ROWS, reference_encode(text for _, text in EDGE_CASE_ROWS)
    ):
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                    "own",
                )
            )
    pieces_df = tokenize_and_split(
        documents(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(TOKENIZER_FILE),
        END_ID,
        capacity,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'own' AS rank", "-1 AS OFFSET"), capacity
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)

    packed_rows = packed_df.collect()
    _assert_gapless(packed_rows, capacity)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id].startswith(piece.ids, 4 * piece.offset)
        for piece in packed_rows
    )


@pytest.mark.parametrize("length", ["0", "11", "NULL"])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, bigint({length}) AS length"), 10
        )


def test_sample_data_sequence_count_is_near_lower_bound(spark, sample_dir):
    sequence_lengths = _assert_gapless(
        sequence_layout(spark, sample_dir).collect(), SEQUENCE_TOKENS
    )
    assert (
        len(sequence_lengths)
        <= math.ceil(sequence_lengths.total() / SEQUENCE_TOKENS) + 2
    )
