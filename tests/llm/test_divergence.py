"""Tests for term frequencies and divergences against a dense reference implementation. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phreatic.llm import divergence, term_index
from phreatic.llm.divergence import SourceProfiles
from phreatic.llm.jobs import source_divergence
from phreatic.llm.term_index import term_frequencies
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SCHEMAS,
    ascii_lower,
    assert_same_rows,
    random_text,
    write_corpus,
)
from tests.support.tables import frame


def edge_case_corpus():
    rng = Random(1)
    langs = ("en", "en", "a b", "", None)
    sources = (*"abcdefg", "é", "", None, "hot", "hot", "hot", "hot")
    texts = [
        *EDGE_CASE_ROWS * 3,
        *(
            (seed, random_text(seed, rng.randrange(200)).title())
            for seed in range(100, 300)
        ),
    ]
    rows = [
        (doc_id, text, rng.choice(langs), rng.choice(sources)) for doc_id, text in texts
    ]
    without_terms = [
        (1, "12 + 3", "en", "numbers"),
        (2, "rare", "xx", "a"),
        (3, None, "xx", "b"),
    ]
    tied = (
        [(4, "b a ￿ 💧", "yy", "a")] * 3
        + [(5, "c", "yy", name) for name in "bcd"]
        + [(6, "z", "zz", "a")] * 3
    )
    return [(*row, None) for row in rows + without_terms + tied]


def count_terms(rows):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall("[a-z\x80-\U0010ffff]+", ascii_lower(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    return counts, doc_freqs


def reference_report(counts, vocabularies, n_terms):
    def smoothed_distribution(term_counts, vocabulary):
        total = sum(term_counts[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocabulary
        }

    def rank_by_score(scores):
        sorted_items = sorted(
            scores.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [(*item, rank) for rank, item in enumerate(sorted_items, start=1)]

    for lang, sources in counts.items():
        vocabulary = vocabularies[lang]
        overall = smoothed_distribution(sum(sources.values(), Counter()), vocabulary)
        profiles = {
            source: smoothed_distribution(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in profiles.items():
            others = {other: q for other, q in profiles.items() if other != source}
            pair_scores = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in q)
                for other, q in others.items()
            }
            overrepresented = {
                term: q
                for term, q in overall.items()
                if sources[source][term] and p[term] > q
            }
            term_scores = {
                term: (p[term] - q) ** 2 // q for term, q in overrepresented.items()
            }
            yield from (
                (lang, source, "pair", *row) for row in rank_by_score(pair_scores)
            )
            yield from (
                (lang, source, "term", *row)
                for row in rank_by_score(term_scores)[:n_terms]
            )


@pytest.fixture(params=["roomy", "cramped"])
def memory(request, spark, monkeypatch):
    """Run with default or low memory limits. "cramped" forces small blocks, multi-level merges and several source bands."""
    if request.param == "cramped":
        monkeypatch.setattr(term_index, "BLOCK_BYTES", 150_000)
        monkeypatch.setattr(term_index, "FAN_IN", 3)
        monkeypatch.setattr(divergence, "SOURCES_PER_BAND", 2)
        monkeypatch.setattr(divergence, "POSTINGS_PER_SHARE", 500)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4k")
    yield request.param
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def test_term_frequencies_are_exact_regardless_of_spills(spark, memory, monkeypatch):
    levels, original_spill = [], term_index._spill
    monkeypatch.setattr(
        term_index,
        "_spill",
        lambda runs_df: levels.append(original_spill(runs_df)) or levels[-1],
    )
    rows = edge_case_corpus()
    counts, doc_freqs = count_terms(rows)
    expected = [
        (
            lang,
            term,
            source,
            n,
            sum(other[term] for other in sources.values()),
            doc_freqs[lang][term],
        )
        for lang, sources in counts.items()
        for source, term_counts in sources.items()
        for term, n in term_counts.items()
        if doc_freqs[lang][term] >= 2
    ]
    docs_df = frame(spark, SCHEMAS["documents"], rows).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )
    assert_same_rows(
        term_frequencies(docs_df.repartition(2), least_documents=2), expected
    )

    assert len(levels) == 1 if memory == "roomy" else len(levels) > 2
    assert all(
        runs_df.filter("keys != sort_array(array_distinct(keys))").isEmpty()
        for runs_df in levels
    )
    assert (
        levels[-1]
        .groupBy("shard")
        .count()
        .filter(F.col("count") > term_index.FAN_IN)
        .isEmpty()
    )


def test_large_runs_spill_to_separate_row_groups(spark, monkeypatch):
    levels, original_spill = [], term_index._spill
    monkeypatch.setattr(
        term_index,
        "_spill",
        lambda runs_df: levels.append(original_spill(runs_df)) or levels[-1],
    )
    monkeypatch.setattr(term_index, "FAN_IN", 3)
    term_expr = (
        "translate(sha2(string(1000 * id + n), 512), '0123456789', 'ghijklmnop')"
    )
    text_expr = (
        f"array_join(transform(sequence(0, 999), n -> {term_expr}), ' ') AS text"
    )
    docs_df = spark.range(60, numPartitions=1).selectExpr(
        text_expr, "'en' AS lang", "'a' AS source"
    )
    assert term_frequencies(docs_df).count() == 60_000
    (metadata,) = map(pq.read_metadata, levels[0].inputFiles())
    assert [
        metadata.row_group(index).num_rows for index in range(metadata.num_row_groups)
    ] == [1, 1, 1]


def test_report_matches_dense_reference(spark, tmp_path, memory):
    rows = edge_case_corpus()
    counts, doc_freqs = count_terms(rows)
    vocabularies = {
        lang: [term for term, n in freqs.items() if n >= 3]
        for lang, freqs in doc_freqs.items()
    }
    expected = list(reference_report(counts, vocabularies, 200))
    assert ("xx", "a", "pair", "b", 0, 1) in expected and max(
        row[-1] for row in expected
    ) == 200
    assert_same_rows(
        source_divergence(spark, write_corpus(tmp_path, documents=rows)), expected
    )


def test_large_counts_do_not_overflow(spark, monkeypatch):
    counts = {
        "en": {"a": Counter(x=10**13), "b": Counter(y=10**13, z=1), "c": Counter()}
    }
    postings = [
        ("en", term, source, n, n)
        for source, term_counts in counts["en"].items()
        for term, n in term_counts.items()
    ]
    index_df = frame(
        spark,
        "lang string, term string, source string, count bigint, lang_count bigint",
        postings,
    )
    monkeypatch.setattr(divergence, "term_frequencies", lambda *_: index_df)
    profiles = SourceProfiles.of(
        frame(spark, "lang string, source string", [("en", source) for source in "abc"])
    )
    expected = [
        (lang, source, *rest)
        for lang, source, _, *rest in reference_report(counts, {"en": "xyz"}, 0)
    ]
    assert max(row[3] for row in expected) > 10**17
    assert_same_rows(profiles.divergences(), expected)
