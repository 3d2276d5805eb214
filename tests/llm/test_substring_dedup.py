"""Tests for substring deduplication against a reference that indexes every n-gram in a dictionary."""

import hashlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from phreatic import configure
from phreatic.llm.hash_exchange import FAN_OUT, HashExchange
from phreatic.llm.jobs import repeated_passages
from phreatic.llm.substring_dedup import _partition_by_hash, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    random_text,
    split_on_whitespace,
    write_corpus,
)


def _reference_dedup(rows, width):
    def get_ngrams(text):
        words = split_on_whitespace(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None),
        key=lambda row: row[0],
        reverse=True,
    ):
        min_doc_ids |= dict.fromkeys(get_ngrams(text), doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        span_starts = sorted(i for i in removed if i - 1 not in removed)
        span_ends = sorted(i + 1 for i in removed if i + 1 not in removed)
        retained = [
            word for i, word in enumerate(split_on_whitespace(text)) if i not in removed
        ]
        yield doc_id, len(retained) + len(removed), len(removed), list(
            zip(span_starts, span_ends)
        ), retained, "repeated"


def _dense_rows():
    rng = Random(2)
    texts = [
        " ".join(rng.choices("abcdefgh", k=rng.randint(0, 30))) for _ in range(300)
    ]
    return [(rng.randint(-50, 250), text) for text in texts]


@pytest.mark.parametrize("fan_out", [FAN_OUT, 3], ids=["direct", "by groups"])
@pytest.mark.parametrize(
    ("rows", "width"), [(EDGE_CASE_ROWS, 13), (_dense_rows(), 4)], ids=["odd", "dense"]
)
def test_removes_only_ngrams_seen_in_earlier_documents(
    spark, monkeypatch, rows, width, fan_out
):
    monkeypatch.setattr("phreatic.llm.hash_exchange.FAN_OUT", fan_out)
    small_batch_session = configure(spark.newSession())
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    deduped_df = remove_repeated_passages(documents(small_batch_session, rows), width)
    words_expr = r"regexp_extract_all(coalesce(text, ''), '\\S+', 0)"
    result_df = deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "removed", words_expr, "repeated"
    )
    assert_same_rows(result_df, _reference_dedup(rows, width))


def test_preserves_whitespace_and_keeps_first_of_many_duplicates(spark):
    passage = random_text(1, 13)
    rows = [(1, f" {passage}\n"), (2, f"Title\n\n{passage} tail\tend"), (3, None)]
    duplicates = [(doc_id, passage) for doc_id in range(4, 3000)]
    expected = [
        rows[0],
        (2, "Title\n\ntail\tend"),
        rows[2],
        *((doc_id, "") for doc_id, _ in duplicates),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows + duplicates)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_shared_footer_does_not_skew_partitions():
    texts = [
        f"{random_text(doc_id, 3)} {random_text(-1, 13)}".encode()
        for doc_id in range(20_000)
    ]
    batches = pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(1000)
    table = pa.Table.from_batches(
        _partition_by_hash(iter(batches), 13, HashExchange.to(50))
    )
    sizes = np.bincount(
        table["destination"].to_numpy(),
        table["hashes"].combine_chunks().value_lengths().to_numpy(),
    )
    assert sizes.max() < 1.2 * np.median(sizes)


def test_report_contains_sha256_of_retained_words(spark, tmp_path):
    report_df = repeated_passages(
        spark,
        write_corpus(
            tmp_path, documents=[(*row, None, None, None) for row in EDGE_CASE_ROWS]
        ),
    )
    digests = [
        (row[0], hashlib.sha256(" ".join(row[4]).encode()).hexdigest())
        for row in _reference_dedup(EDGE_CASE_ROWS, 13)
    ]
    assert_same_rows(report_df.select("doc_id", "kept_sha256"), digests)
