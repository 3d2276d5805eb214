"""Jobs that run each operator over a corpus directory and return a per-document report.

Reports contain counts and hashes instead of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm.chat_template import ChatTemplate, extract_masked_texts
from phreatic.llm.columns import text_or_empty
from phreatic.llm.decontamination import measure_contamination
from phreatic.llm.divergence import SourceProfiles
from phreatic.llm.encoding import ID_TYPE
from phreatic.llm.filter_audit import audit_filters, text_digest, flag_duplicates
from phreatic.llm.license_templates import LICENSE_NAMES
from phreatic.llm.licenses import scan_licenses
from phreatic.llm.minhash import cluster_similar_documents
from phreatic.llm.packing import tokenize_and_split, pack_pieces
from phreatic.llm.phrase_index import PhraseIndex
from phreatic.llm.quality import LENGTH_RULE, REPETITION_RULE, evaluate_quality
from phreatic.llm.reply_trees import format_turns
from phreatic.llm.resources import resolve_tokenizer_path
from phreatic.llm.signatures import MinHashScheme
from phreatic.llm.simhash import cluster_near_duplicates
from phreatic.llm.substring_dedup import remove_repeated_passages
from phreatic.llm.tables import read_corpus_table, read_documents
from phreatic.llm.token_counts import count_tokens, read_vocabulary
from phreatic.llm.token_files import read_token_files, write_token_files
from phreatic.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from phreatic.operators.skew import skew_safe_join
from phreatic.storage.scratch import scratch_folder, stage

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
END_ID = 0
SEQUENCE_TOKENS = 2048
TOP_TERMS = 200


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, subword tokens and unknown words in each document."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(PIECE_VOCABULARY_FILE, tokenizer_dir)
    )
    counts_df = count_tokens(read_documents(spark, data_dir), vocabulary)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words substring deduplication removes from each document, with a hash of the remaining text."""
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        F.size("removed").alias("n_intervals"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a license family and which license notices it contains."""
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    name_matches = F.filter(
        "matches", lambda match: match["label"].isin(list(LICENSE_NAMES))
    )
    return scanned_df.withColumn("names", name_matches).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("names.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write token ids as ORC files to ``path`` or a scratch directory, then read them back and report checksums."""

    def compute_checksums(ids: pa.Array) -> pa.Array:
        ids_per_doc = ids.to_numpy(zero_copy_only=False)
        return pa.array(
            [
                zlib.crc32(doc_ids.astype(ID_TYPE, copy=False))
                for doc_ids in ids_per_doc
            ],
            pa.int64(),
        )

    path = path or scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, path, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), END_ID
    )
    ids_crc32 = F.arrow_udf(compute_checksums, "long")("ids").alias("ids_crc32")
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences and report each piece's sequence and offset."""
    return build_packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces of ``docs``, with a checksum replacing each piece's token ids."""
    pieces_df = tokenize_and_split(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        END_ID,
        SEQUENCE_TOKENS,
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
    return packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def chat_round_trip(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations (one row per turn), parse them back, and report on the turns and the loss-span text."""
    parsed_df = format_turns(turns_df, template).select(
        "conv_id",
        template.read_turns(F.col("text")).alias("turns"),
        F.array_join(
            extract_masked_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return cluster_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout split."""
    docs = read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it is too short or repetitive, and the result of all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([LENGTH_RULE.name, REPETITION_RULE.name])
    )
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which benchmark items they match."""
    index = PhraseIndex.build(read_documents(spark, data_dir))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's MinHash cluster (four-word shingles) and whether it is the cluster's representative."""
    clusters_df = cluster_similar_documents(
        read_documents(spark, data_dir), MinHashScheme(shingle_words=4)
    )
    return clusters_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language and filter order, how many documents five filters remove, including labelled ones.

    A rejects short texts, B repetitive texts, C excessive uppercase, D markup symbols, and E exact duplicates.
    """
    text = text_or_empty()
    n_words = F.size("words").cast("long")
    reject_rules = {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < 80 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        > 10 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }
    words = F.explode(F.array(F.regexp_extract_all(text, F.lit(r"\S+"), 0))).alias(
        "words"
    )
    words_df = read_documents(spark, data_dir).select("doc_id", "lang", "text", words)
    flags_df = words_df.withColumns(reject_rules).select(
        "doc_id", "lang", text_digest().alias("digest"), *reject_rules
    )
    label_aggs = (
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    )
    labels_df = (
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    )
    audit = audit_filters(
        skew_safe_join(
            flag_duplicates(stage(flags_df, "judged"), "digest"), labels_df, ["doc_id"]
        ),
        {name: F.col(name) for name in reject_rules} | {"E": F.col("is_copy")},
        part=F.col("lang"),
        losses={"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
    )
    metric_cols = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        "good_lost",
        "toxic_lost",
        "shapley",
    )
    return audit.steps(separator="").select(
        "part", "filter_order", "step", *metric_cols
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pairwise divergence between sources of the same language, and each source's most distinctive terms."""
    profiles = SourceProfiles.of(read_documents(spark, data_dir))
    pairs_df = profiles.divergences().selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    terms_df = profiles.telling_terms(TOP_TERMS).selectExpr(
        "lang", "source", "'term'", "term", "value", "rank"
    )
    return pairs_df.union(terms_df)
