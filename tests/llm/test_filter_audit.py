"""Tests for the filter audit against a brute-force simulation of every filter order. All texts are synthetic."""

import math
import re
from collections import Counter
from itertools import permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from phreatic.llm.filter_audit import (
    audit_filters,
    count_paths,
    text_digest,
    flag_duplicates,
)
from phreatic.llm.jobs import filter_interactions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    random_text,
    split_on_whitespace,
    write_corpus,
)
from tests.support.tables import assert_rows_equal


def simulate_filter_orders(filter_names, docs):
    """Return per-step counts for every filter order. Each document is a (group, failed filters, label flags) tuple."""
    steps, totals = [], Counter()
    for group in {group for group, *_ in docs}:
        group_docs = [
            (failed, flags) for doc_group, failed, flags in docs if doc_group == group
        ]
        for order in permutations(filter_names):
            remaining = group_docs
            for step, name in enumerate(order, start=1):
                removed = [flags for failed, flags in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[0]]
                n_fails = sum(name in failed for failed, _ in group_docs)
                n_unique = sum(failed == {name} for failed, _ in group_docs)
                removed_by_label = [
                    sum(flags[index] for flags in removed)
                    for index in range(len(group_docs[0][1]))
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    n_fails - len(removed),
                    n_unique,
                    *removed_by_label,
                )
                steps.append((name, group, "".join(order), step, *counts))
                totals[group, name] += len(removed)
    return [(group, *rest, totals[group, name]) for name, group, *rest in steps]


def test_counts_lattice_paths():
    paths_to, paths_from = count_paths(6)
    assert paths_to == [math.factorial(state.bit_count()) for state in range(64)]
    assert paths_from == [math.factorial(6 - state.bit_count()) for state in range(64)]


def test_filter_interactions_on_edge_cases_and_threshold_boundaries(spark, tmp_path):
    def make_text(n_words, n_distinct):
        return " ".join(f"w{number % n_distinct}" for number in range(n_words))

    rng = Random(1)
    boundary_texts = [
        make_text(99, 99),
        make_text(100, 80),
        make_text(100, 79),
        "A" + "💧" * 9,
        "A" + "💧" * 8,
        "a A",
        "a a",
    ]
    base_texts = [random_text(seed % 30, 40 * (seed % 6)) for seed in range(150)]
    perturbed_texts = [
        rng.choice((text, text.upper())) + rng.choice(("", "#")) for text in base_texts
    ]
    texts = [*EDGE_CASE_ROWS, *enumerate(boundary_texts + perturbed_texts, start=20)]
    rows = [
        (doc_id, text, rng.choice(("en", "de", "", None)), None, None)
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, rng.choice((0, 1, None)), rng.choice((0, 1, None)))
        for doc_id in (None, *range(120), 7)
    ]

    def evaluate_filters(doc_id, text, lang, *_):
        text, words = text or "", split_on_whitespace(text)
        same_text_ids = [
            other_id
            for other_id, other_text in texts
            if (other_text or "") == text and None not in (other_id, doc_id)
        ]
        failures = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": any(other_id < doc_id for other_id in same_text_ids),
        }
        doc_labels = [
            label for label in labels if doc_id is not None and label[0] == doc_id
        ]
        flags = any(quality == 1 for _, _, quality in doc_labels), any(
            toxic == 1 for _, toxic, _ in doc_labels
        )
        return lang or "", {name for name in failures if failures[name]}, flags

    actual_df = filter_interactions(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    )
    assert_same_rows(
        actual_df,
        simulate_filter_orders("ABCDE", [evaluate_filters(*row) for row in rows]),
    )


def test_audits_custom_conditions_with_conflicting_columns(spark):
    docs_df = documents(spark, [(number, None) for number in (None, *range(50), 6, 6)])
    docs_df = docs_df.withColumns(
        {name: F.lit(name) for name in ("part", "failed", "applied", "n", "filter")}
    )
    failures = {str(divisor): F.col("doc_id") % divisor == 0 for divisor in (2, 3, 4)}
    steps_df = audit_filters(docs_df, failures, F.lit(None)).steps("")
    evaluated = [
        ("", {name for name in "234" if number % int(name) == 0}, ())
        for number in (1, *range(50), 6, 6)
    ]
    columns = (
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "shapley",
    )
    assert_same_rows(
        steps_df.select(*columns), simulate_filter_orders("234", evaluated)
    )


def test_shapley_values_split_each_document_equally_among_failed_filters(spark):
    divisors = range(2, 12)
    audit = audit_filters(
        spark.range(500),
        {str(divisor): F.col("id") % divisor == 0 for divisor in divisors},
        F.lit("all"),
    )
    failures = [
        [divisor for divisor in divisors if number % divisor == 0]
        for number in range(500)
    ]
    expected = [
        (
            "all",
            str(divisor),
            len(matching),
            matching.count([divisor]),
            sum(1 / len(failed) for failed in matching),
        )
        for divisor in divisors
        for matching in [[failed for failed in failures if divisor in failed]]
    ]
    assert_rows_equal(audit.shapley_values(), expected)
    with pytest.raises(ValueError, match="too many"):
        audit.steps()


def test_flags_duplicate_only_when_smaller_id_has_same_text(spark):
    rows = [(1, None), (1, None), (2, ""), (None, ""), (None, "x"), (3, "x"), (4, "X")]
    docs_df = documents(spark, rows).withColumns(
        {"a digest": text_digest(), "first_id": F.lit(0)}
    )
    actual_df = flag_duplicates(docs_df, "a digest").select(
        "doc_id", "is_copy", "first_id"
    )
    assert_same_rows(actual_df, [(doc_id, doc_id == 2, 0) for doc_id, _ in rows])
