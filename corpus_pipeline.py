"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is checkpointed as Parquet in the shared checkpoint folder and read back by the next stage,
so losing an executor recomputes at most part of one stage.

Every stage processes full texts without truncation, treats null text as empty, and returns no rows for empty input.
The first four preserve all columns, regardless of name. Rows with a null or duplicate id are evaluated individually
on their own text, and the second stage keeps one row from each set of duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.llm.columns import quoted
from phreatic.llm.decontamination import drop_contaminated
from phreatic.llm.jobs import build_packing_layout, read_training_labels
from phreatic.llm.simhash import drop_near_duplicates
from phreatic.llm.substring_dedup import remove_repeated_passages
from phreatic.llm.tables import read_corpus_table
from phreatic.llm.toxicity import drop_toxic, train_toxicity_model
from phreatic.operators.skew import repartition_small_input
from phreatic.storage.scratch import stage


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the toxicity model on ``docs`` and the labels in ``sf_dir``, and drop the rows it classifies as toxic.

    Null and empty texts have nothing to classify and are kept. Labels with a null id or value are ignored.
    """
    docs = repartition_small_input(docs)
    return drop_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(
        repartition_small_input(docs), shingle_words=3, radius=3
    )


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, update ``n_chars``, and drop fully removed documents.

    Rows with nothing removed, such as those with a null id or text, are unchanged, as are all other columns.
    """
    input_df = repartition_small_input(docs).select(
        "doc_id", "text", F.struct("*").alias("original")
    )
    deduped_df = remove_repeated_passages(input_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    result_df = deduped_df.select(
        F.when(F.col("n_removed") > 0, updated)
        .otherwise(F.col("original"))
        .alias("kept")
    )
    return result_df.select(*(f"kept.{quoted(name)}" for name in docs.columns))


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is contaminated by the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        repartition_small_input(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, treating null text as empty, and assign each chunk a position in a training sequence."""
    return build_packing_layout(repartition_small_input(docs))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("best_fit_packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus folder and return the output of the final stage."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        df = stage(transform(spark, df, sf_dir), name)
    return df
