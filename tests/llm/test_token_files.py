"""Tests for text encoding and for round-tripping token IDs through ORC files."""

import struct
import zlib
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from phreatic.llm.encoding import Encoder
from phreatic.llm.jobs import END_ID, TOKENIZER_FILE, token_export
from phreatic.llm.resources import resolve_tokenizer_path
from phreatic.llm.token_files import (
    OrcLayout,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    reference_encode,
    random_text,
)
from tests.support.metrics import count_scanned_rows
from tests.support.tables import read_rows


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr("phreatic.llm.encoding._REMEMBERED_BYTES", 50_000)
    rng = Random(3)
    parts = [*"ab Z9 \n\t.,!?'-é×你💧", "  ", "'s", "'ll", " the", "<|endoftext|>"]
    parts += "\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000\u0301"
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(4000)]
    texts += [text or "" for _, text in EDGE_CASE_ROWS]
    encoder = Encoder(resolve_tokenizer_path(name).read_text(encoding="utf-8"), END_ID)
    text_array = pa.array(texts, pa.large_string())
    actual = [
        ids
        for start in range(0, len(texts), 500)
        for ids in encoder.encode(text_array.slice(start, 500)).to_pylist()
    ]
    assert actual == reference_encode(texts, name)
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[END_ID], [END_ID]]


def test_edge_cases_round_trip_with_contiguous_offsets_in_doc_id_order(spark, tmp_path):
    path = str(tmp_path / "corpus [1]")
    docs_df = documents(spark, EDGE_CASE_ROWS)
    write_token_files(docs_df, path, resolve_tokenizer_path(TOKENIZER_FILE), END_ID)
    tokens_df = read_token_files(spark, path)
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    assert_same_rows(
        tokens_df.select("doc_id", "ids"), zip(doc_ids, reference_encode(texts))
    )
    rows = tokens_df.drop("ids").orderBy("start").collect()
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, path, resolve_tokenizer_path(TOKENIZER_FILE), END_ID)


def test_orc_stripes_and_indexes_support_predicate_pushdown(spark, tmp_path, capsys):
    docs_df = documents(spark, [(2 * i, random_text(i, 12)) for i in range(30_000)])
    bytes_by_fpp = {}
    for fpp in (0.001, 0.5):
        path = str(tmp_path / str(fpp))
        write_token_files(
            docs_df,
            path,
            resolve_tokenizer_path(TOKENIZER_FILE),
            END_ID,
            OrcLayout(20_000, bloom_error=fpp),
        )
        files = [
            orc.ORCFile(file)
            for file in sorted((tmp_path / str(fpp) / "tokens").glob("*.orc"))
        ]
        bytes_by_fpp[fpp] = sum(file.content_length for file in files)
    assert (
        bytes_by_fpp[0.001] - bytes_by_fpp[0.5] > 30_000
    ), "a finer Bloom filter takes over a byte more per id"
    assert all(
        file.row_index_stride == 1000 and file.file_version == "0.12" for file in files
    )
    assert (
        sum(file.nstripes for file in files)
        > len(files)
        == read_manifest(spark, path).count()
    )
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(0, 60_000, 2))

    lookup_df = read_token_files(spark, path).filter("doc_id IN (7, 8)")
    assert_same_rows(
        lookup_df.select("doc_id", "ids"),
        [(8, *reference_encode([random_text(4, 12)]))],
    )
    assert (
        count_scanned_rows(spark, lookup_df.collect) < 1100
    ), "one group of a thousand rows, and the manifest"
    lookup_df.explain("formatted")
    assert "In(doc_id, [7,8])" in capsys.readouterr().out


def test_file_count_scales_with_corpus_size(spark, tmp_path):
    path = str(tmp_path / "corpus")
    text = random_text(1, 20)
    n_files = 3 * spark.sparkContext.defaultParallelism
    docs_df = documents(spark, [(doc_id, text) for doc_id in range(10 * n_files)])
    layout = OrcLayout(shard_text_bytes=10 * len(text.encode()))
    write_token_files(
        docs_df, path, resolve_tokenizer_path(TOKENIZER_FILE), END_ID, layout
    )
    assert_same_rows(read_manifest(spark, path).select("n_docs"), [(10,)] * n_files)
    n_tokens = len(*reference_encode([text]))
    offsets = [(doc_id, doc_id * n_tokens) for doc_id in range(10 * n_files)]
    assert_same_rows(read_token_files(spark, path).select("doc_id", "start"), offsets)


def test_sample_data_export_matches_reference(spark, sample_dir):
    doc_ids, texts, *_ = zip(*sorted(read_rows(sample_dir, "documents")))
    encoded = reference_encode(texts)
    checksums = (
        zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)) for tokens in encoded
    )
    offsets = accumulate(map(len, encoded), initial=0)
    assert_same_rows(
        token_export(spark, sample_dir),
        zip(doc_ids, offsets, map(len, encoded), checksums),
    )
