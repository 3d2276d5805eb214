"""Tests for MinHash clustering against a brute-force all-pairs comparison. The texts are synthetic."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from phreatic.llm import minhash
from phreatic.llm.minhash import drop_similar_documents, cluster_similar_documents
from phreatic.llm.signatures import MinHashScheme, SignatureIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_same_rows,
    documents,
    random_text,
    split_on_whitespace,
)

FOUR_WORD_SCHEME = MinHashScheme(shingle_words=4)


def get_shingles(text, width):
    words = split_on_whitespace(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def reference_minhash(rows, scheme):
    shingle_sets = [get_shingles(text, scheme.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and n_shared >= scheme.similarity * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    members = [
        [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        for label in labels
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, members)
    ]


def edited(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture
def staged_rows(monkeypatch):
    """Record the row count of each intermediate table that the operator stages."""
    counts, original_stage = {}, minhash.stage

    def stage_and_count(df, purpose):
        staged_df = original_stage(df, purpose)
        counts[purpose] = staged_df.count()
        return staged_df

    monkeypatch.setattr(minhash, "stage", stage_and_count)
    return counts


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    at_threshold = [(20, " ".join(words[:103])), (21, " ".join(words[:83]).upper())]
    below_threshold = [(22, "x ".join(words)), (23, "x ".join(words[:83]) + "x")]
    rows = [
        *EDGE_CASE_ROWS,
        *at_threshold,
        *below_threshold,
        (24, "ONE"),
        (25, "two\twords"),
        (26, "Été"),
        (27, "été"),
    ]
    expected = reference_minhash(rows, FOUR_WORD_SCHEME)
    assert {
        (21, 80, 20),
        (23, 80, 23),
        (24, 1, 4),
        (25, 1, -5),
        (27, 1, 27),
        (2, 0, 2),
    } <= set(expected)
    assert_same_rows(
        cluster_similar_documents(documents(spark, rows), FOUR_WORD_SCHEME), expected
    )

    deduped_df = drop_similar_documents(
        docs_df := documents(spark, rows), FOUR_WORD_SCHEME
    )
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [row for row, ref in zip(rows, expected) if ref[0] == ref[2]],
    )


@pytest.mark.parametrize(
    "scheme", [MinHashScheme(), MinHashScheme(2, Fraction(9, 10), 200)]
)
def test_finds_near_threshold_edges_across_small_blocks(spark, monkeypatch, scheme):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 20_000)
    rng, edit_chain = Random(1), [random_text(1, 150)]
    for _ in range(60):
        edit_chain.append(edited(edit_chain[-1], rng, rng.choice((1, 2, 3, 4))))
    variants = [
        edited(random_text(seed, 150), rng, rng.randint(1, 5))
        for seed in (2, 3)
        for _ in range(120)
    ]
    with_boilerplate = [
        f"{random_text(4, 100)} {random_text(seed, rng.randint(8, 40))}"
        for seed in range(100, 180)
    ]
    texts = edit_chain + variants + with_boilerplate + variants[:9]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    expected = reference_minhash(rows, scheme)
    assert 30 < len({component for *_, component in expected}) < len(rows) - 100
    assert_same_rows(
        cluster_similar_documents(documents(spark, rows), scheme), expected
    )


def test_large_clusters_and_boilerplate_avoid_pairwise_comparison(
    spark, monkeypatch, staged_rows
):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 100_000)
    rng, n = Random(2), 1500
    variants = [edited(random_text(1, 200), rng, 1) for _ in range(n)]
    with_boilerplate = [
        f"{random_text(2, 50)} {random_text(seed, 150)}" for seed in range(10, 10 + n)
    ]
    clusters_df = cluster_similar_documents(
        documents(
            spark, enumerate([*variants, *[random_text(3, 200)] * n, *with_boilerplate])
        )
    )
    singletons = [(doc_id, 1) for doc_id in range(2 * n, 3 * n)]
    assert_same_rows(
        clusters_df.groupBy("component_id").count(), [(0, n), (n, n), *singletons]
    )
    assert (staged_rows["sets"], staged_rows["contenders"], staged_rows["visits"]) == (
        2 * n + 1,
        n,
        0,
    )


def test_templated_pages_need_few_cross_block_probes(spark, monkeypatch, staged_rows):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 30_000)
    rng = Random(4)
    lengths = [rng.randint(25, 60) for _ in range(500)] + [17, 18, 19]
    pages = [
        " ".join([random_text(1, 150), *(f"p{page}w{word}" for word in range(n))])
        for page, n in enumerate(lengths)
    ]
    rows = list(enumerate(pages))
    expected = reference_minhash(rows, MinHashScheme())
    assert [component for *_, component in expected[-4:]] == [499, 500, 500, 500]
    assert_same_rows(cluster_similar_documents(documents(spark, rows)), expected)
    # Besides the three similar pages, a few survive pruning because their long prefixes reach non-hot posting lists.
    assert (
        staged_rows["contenders"] == len(rows)
        and staged_rows["thinned"] < 15
        and staged_rows["visits"] < 60
    )


def test_block_with_only_probes_returns_no_edges():
    probe = {
        "is_member": False,
        "is_probe": True,
        "size": 0,
        "home": 0,
        "text": random_text(1, 20).encode(),
    }
    block = pa.Table.from_pylist([probe | {"root": 1}, probe | {"root": 2}])
    assert minhash._search_block(block, FOUR_WORD_SCHEME).to_pydict() == {
        "high": [],
        "low": [],
    }


def test_prefix_filter_and_skip_merge_match_brute_force():
    rng = np.random.default_rng(3)
    signatures = (
        (rng.random((300, 32)) < rng.random((300, 1)))
        * rng.integers(1, 3, (300, 32))
        * 32
    )
    signatures += np.arange(32)
    index = SignatureIndex(signatures)
    is_candidate = rng.random(300) < 0.9
    for probe, min_collisions in zip(signatures, rng.integers(1, 33, 300)):
        collisions = (signatures == probe).sum(axis=1)
        matches = index.matches(probe, min_collisions, is_candidate)
        assert sorted(matches) == list(
            np.flatnonzero((collisions >= min_collisions) & is_candidate)
        )
        assert list(collisions[matches]) == sorted(collisions[matches], reverse=True)


def test_collision_counts_are_binomial_and_exceed_cutoff():
    def compute_signature(seed, start, end):
        return FOUR_WORD_SCHEME.signature(
            FOUR_WORD_SCHEME.shingles(
                " ".join(f"{seed}-{n}" for n in range(start, end)).encode()
            )
        )

    collisions = np.array(
        [
            (compute_signature(seed, 0, 93) == compute_signature(seed, 10, 103)).sum()
            for seed in range(3000)
        ]
    )
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.3)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.1)
    assert collisions.min() > FOUR_WORD_SCHEME.least_collisions > 64


@pytest.mark.parametrize(
    "fields",
    [{"shingle_words": 0}, {"similarity": 0}, {"similarity": Fraction(1, 100)}],
)
def test_invalid_scheme_raises(fields):
    with pytest.raises(ValueError):
        MinHashScheme(**fields)
