"""Read and write a tokenized corpus as ORC files.

The ``tokens`` directory has one shard file per ``doc_id`` range, with one row per document in ascending order.
ORC stores the token IDs and their counts as run-length encoded integer streams, in stripes that can be read in
parallel. Row indexes and a Bloom filter on ``doc_id`` let selective reads skip irrelevant files, stripes and
row groups. The ``manifest`` directory has one row per shard and is written last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phreatic.llm.columns import valid_utf8_text, text_or_empty
from phreatic.llm.encoding import create_worker_encoder
from phreatic.storage.files import escape_glob

_TOKEN_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, shard_start long"

# Cap the shard count to bound the manifest size. Past this limit, shards get larger instead.
MAX_SHARDS = 500_000


@dataclass(frozen=True)
class OrcLayout:
    """Shard, stripe and index settings for the ORC files.

    Attributes:
        stripe_bytes: Stripe size in bytes. A stripe is the unit of read parallelism.
        rows_per_index: Documents per row index entry and Bloom filter. ORC requires at least 1,000.
        bloom_error: False positive rate of the Bloom filter.
        shard_text_bytes: Approximate bytes of text that each task sorts and encodes into one file. A small corpus
            is split further, into one file per core.
    """

    stripe_bytes: int = 32 * 2**20
    rows_per_index: int = 1000
    bloom_error: float = 0.01
    shard_text_bytes: int = 256 * 2**20

    def options(self) -> dict[str, str]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            # Format 0.12 enables RLE v2, and the COMPRESSION strategy bit-packs IDs without alignment padding.
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.row.index.stride": str(self.rows_per_index),
            "orc.rows.between.memory.checks": "1000",
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_error),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write the token IDs to a new directory, sorted by ``doc_id``.

    Texts are range-partitioned in a single shuffle; token IDs are never shuffled. Null or empty text encodes to
    just ``end_id``. Rows with a null ``doc_id`` sort first, and rows with duplicate IDs are all written, ordered
    by text hash. Other columns are ignored, and empty input produces a readable, empty corpus. Texts are never
    truncated. An existing corpus at ``path`` is never overwritten.
    """
    spark = docs.sparkSession
    encoder = create_worker_encoder(spark, tokenizer_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            token_ids = encoder.get().encode(batch["text"])
            n_tokens = token_ids.value_lengths().to_numpy().astype(np.int64)
            doc_offsets = batch_offset + np.cumsum(n_tokens) - n_tokens
            batch_offset += n_tokens.sum()
            position_columns = {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "start_in_shard": doc_offsets,
            }
            yield pa.record_batch(
                position_columns | {"n_tokens": n_tokens, "ids": token_ids}
            )

    sort_keys = ("doc_id", F.xxhash64("text"))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), valid_utf8_text().alias("text")
    )
    sorted_texts = texts.repartitionByRange(
        _choose_shard_count(docs, layout), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sharded_texts = sorted_texts.withColumn("shard", F.spark_partition_id())
    sharded_texts.mapInArrow(encode_partition, _TOKEN_SCHEMA).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")

    shard_stats = (
        _read_orc_table(spark, path, "tokens", _TOKEN_SCHEMA)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_stats.withColumn("shard_start", shard_start).write.orc(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per shard with its ``doc_id`` range, counts and global token offset (``shard_start``)."""
    return _read_orc_table(spark, path, "manifest", _MANIFEST_SCHEMA)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document.

    Filters on ``doc_id`` are pushed down to the ORC indexes. The manifest, at most ``MAX_SHARDS`` rows, is broadcast.
    """
    shard_offsets = F.broadcast(
        read_manifest(spark, path).select("shard", "shard_start")
    )
    tokens_with_offsets = _read_orc_table(spark, path, "tokens", _TOKEN_SCHEMA).join(
        shard_offsets, "shard"
    )
    return tokens_with_offsets.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def _choose_shard_count(docs: DataFrame, layout: OrcLayout) -> int:
    n_bytes = docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return min(max(n_cores, math.ceil(n_bytes / layout.shard_text_bytes)), MAX_SHARDS)


def _read_orc_table(
    spark: SparkSession, path: str, table: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).orc(f"{escape_glob(path)}/{table}")
