"""Tests for SimHash clustering against a brute-force all-pairs comparison."""

from collections import defaultdict
from functools import reduce
from operator import and_, or_, xor
from random import Random

import pytest
from xxhash import xxh64_intdigest

from phreatic import configure
from phreatic.llm import simhash
from phreatic.llm.bk_tree import BKTree
from phreatic.llm.hamming_shards import build_shard_masks, assign_shards
from phreatic.llm.jobs import near_duplicates
from phreatic.llm.simhash import drop_near_duplicates, find_hamming_edges
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_same_rows,
    documents,
    random_text,
    split_on_whitespace,
    write_corpus,
)
from tests.support.tables import frame, read_rows


def _reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def _hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def _near_pairs(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and _hamming_distance(a, b) <= radius
    ]


def _connected_components(values, edges):
    components = {value: frozenset([value]) for value in values}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def _clustered_values():
    """Return clustered signed 64-bit values, each within a few bits of its cluster centre."""
    rng = Random(6)
    centres = [0, *(rng.getrandbits(64) for _ in range(4))]
    bit_flips = (
        [1 << rng.randrange(64) for _ in range(rng.randint(0, 5))] for _ in range(700)
    )
    return sorted(
        {
            (reduce(xor, bits, rng.choice(centres)) + 2**63) % 2**64 - 2**63
            for bits in bit_flips
        }
    )


def test_bk_tree_radius_search_matches_brute_force():
    values = _clustered_values()
    tree = BKTree(BKTree.of(values).nodes)
    for radius, probe in zip(range(7), values[::50]):
        assert sorted(tree.within(probe, radius)) == [
            value for value in values if _hamming_distance(value, probe) <= radius
        ]
    assert list(BKTree().within(0, 64)) == []


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**11])
@pytest.mark.parametrize("radius", [0, 3, 12])
def test_some_shard_mask_excludes_all_differing_bits_within_radius(
    n_fingerprints, radius
):
    rng = Random(7)
    masks = build_shard_masks(n_fingerprints, radius)
    for _ in range(300):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not differing_bits & mask for mask in masks)


def _unmasked_bits(n_values, radius):
    return [
        bit
        for bit in range(63)
        if not build_shard_masks(n_values, radius)[0] >> bit & 1
    ]


def _assert_shards_cover_pairs(spark, values, radius):
    assignments = assign_shards(
        frame(spark, "fingerprint bigint", [(value,) for value in values]), radius, 16
    ).collect()
    shards_by_value = defaultdict(set)
    values_by_shard = defaultdict(list)
    for value, shard, _ in assignments:
        shards_by_value[value].add(shard)
        values_by_shard[shard].append(value)
    pairs = _near_pairs(values, radius)
    assert pairs and all(shards_by_value[a] & shards_by_value[b] for a, b in pairs)
    return list(values_by_shard.values())


def test_skewed_fingerprints_produce_small_or_dense_shards(spark):
    rng = Random(8)
    bits = _unmasked_bits(1500, 3)[:22]
    values = {
        -(2**63) + sum(rng.getrandbits(1) << bit for bit in bits) for _ in range(1500)
    }
    for shard in _assert_shards_cover_pairs(spark, values, 3):
        n_varying_bits = (reduce(or_, shard) ^ reduce(and_, shard)).bit_count()
        # Splitting on four blocks of only about three bits each no longer halves the number of candidate pairs.
        assert len(shard) <= (16 if n_varying_bits > 13 else len(values) / 30)


@pytest.mark.parametrize("radius", [3, 7])
def test_shard_is_not_split_unless_it_reduces_candidate_pairs(spark, radius):
    bits = _unmasked_bits(64, radius)[:6]
    values = {
        sum((pattern >> i & 1) << bit for i, bit in enumerate(bits))
        for pattern in range(64)
    }
    assert max(map(len, _assert_shards_cover_pairs(spark, values, radius))) == 64


@pytest.mark.parametrize(
    "most_broadcast_nodes", [0, 10**6], ids=["shuffled", "broadcast"]
)
def test_splitting_oversized_shards_preserves_connected_components(
    spark, monkeypatch, most_broadcast_nodes
):
    monkeypatch.setattr("phreatic.llm.simhash.TREE_SIZE", 8)
    monkeypatch.setattr(
        "phreatic.llm.simhash.MOST_BROADCAST_NODES", most_broadcast_nodes
    )
    values = _clustered_values()
    edges = find_hamming_edges(
        frame(spark, "fingerprint bigint", [(value,) for value in values]), 3
    ).collect()
    assert _connected_components(values, edges) == _connected_components(
        values, _near_pairs(values, 3)
    )


def test_fingerprints_and_components_match_reference(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("phreatic.llm.simhash._LINKS_PER_TASK", 20)
    edit_chain = [
        (5000 + step, f"{random_text(1, 900)} {random_text(2, 6 * step)}")
        for step in range(40)
    ]
    rows = (
        [row[:2] for row in read_rows(sample_dir, "documents")[:200]]
        + EDGE_CASE_ROWS
        + edit_chain
    )
    fingerprints = [_reference_simhash(text) for _, text in rows]
    components = _connected_components(fingerprints, _near_pairs(set(fingerprints), 3))

    def get_min_doc_id(value):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in components[value] and doc_id is not None
        ]
        return min(ids, default=None)

    result_df = near_duplicates(
        spark,
        write_corpus(tmp_path, documents=[(*row, None, None, None) for row in rows]),
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{value:016x}", get_min_doc_id(value))
            for (doc_id, _), value in zip(rows, fingerprints)
        ],
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (30, "TWO\twords")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        {row for row in EDGE_CASE_ROWS if row[0] == 1 or split_on_whitespace(row[1])},
    )


def test_bk_trees_are_large_and_search_visits_few_nodes(spark, monkeypatch):
    staged, original_stage = {}, simhash.stage
    monkeypatch.setattr(
        simhash,
        "stage",
        lambda df, purpose: staged.setdefault(purpose, original_stage(df, purpose)),
    )
    assert find_hamming_edges(
        spark.range(12_000).selectExpr("xxhash64(id) AS fingerprint"), 3
    ).isEmpty()
    trees = [BKTree(row.tree) for row in staged["trees"].collect()]
    visit_ratios = [
        len(list(tree.visits(tree.nodes[-1][0], 3))) / len(tree.nodes) for tree in trees
    ]
    assert (
        min(len(tree.nodes) for tree in trees) > 128
        and sum(visit_ratios) / len(visit_ratios) < 0.25
    )


def test_text_column_is_shuffled_once(spark, sample_dir, capsys):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(
        session.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain("formatted")
    operators = capsys.readouterr().out.split("\n\n")
    assert (
        sum(") Exchange" in operator and "text#" in operator for operator in operators)
        == 1
    )
