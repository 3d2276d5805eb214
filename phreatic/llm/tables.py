"""Readers for corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phreatic.operators.skew import repartition_small_input
from phreatic.session import configure
from phreatic.sources.schemas import SchemaError

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns, raising ``SchemaError`` if a required column is missing."""
    table = configure(spark).read.parquet(f"{data_dir}/{name}.parquet")
    if missing := sorted(
        set(REQUIRED_COLUMNS[name]) - set(map(str.lower, table.columns))
    ):
        raise SchemaError(f"table {name} lacks {', '.join(missing)}")
    return table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_small_input(read_corpus_table(spark, data_dir, "documents"))
