"""Image decoding on the JVM."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.session import parallelism, run_concurrently, with_options
from phreatic.sinks.photo_folder import write_photo_folder
from phreatic.storage.files import TemporaryFolder, escape_glob
from phreatic.storage.scratch import scratch_folder, stage
from phreatic.storage.tables import empty_table

# Approximate maximum number of files per batch (``wave``), because Spark lists a read's files on a single node.
FILES_PER_WAVE = 200_000

# Run batches concurrently so executors can write or decode one while another is being listed.
MAX_CONCURRENT_BATCHES = 3

# The image source would rerun code generation for every file, which costs as much as decoding a small image.
_NO_CODEGEN_CONF = {"spark.sql.codegen.factoryMode": "NO_CODEGEN"}

_IMAGE_SCHEMA = "image struct<origin: string, height: int, width: int, nChannels: int, mode: int, data: binary>"


def describe_images(
    contents: DataFrame, n_contents: int, description: Column
) -> DataFrame:
    """Return the ``sha256`` and ``description`` of each distinct ``content`` that can be decoded.

    ``description`` is an expression over the decoded ``image`` column, so pixels are never stored or shuffled.
    Spark's decoder only reads files, so the contents are written to scratch space in batches. The number of batches
    is derived from ``n_contents``, the approximate row count. Spark estimates even a tiny file at several megabytes,
    so each batch is coalesced to avoid a task and an output file for every few images.
    """
    spark = contents.sparkSession

    def select_description(images: DataFrame) -> DataFrame:
        return images.select(
            F.substring_index("image.origin", "/", -1).alias("sha256"), description
        )

    scratch_dir = scratch_folder(spark, "images")
    n_batches = n_contents // FILES_PER_WAVE + 1
    batched = contents.dropDuplicates(["sha256"]).withColumn(
        "wave", F.pmod(F.xxhash64("sha256"), F.lit(n_batches))
    )
    batched.write.partitionBy("wave").parquet(f"{scratch_dir}/contents")
    batched = spark.read.schema(batched.schema).parquet(
        escape_glob(f"{scratch_dir}/contents")
    )

    def describe_batches(batch_ids: list[int]) -> DataFrame:
        result = select_description(empty_table(spark, _IMAGE_SCHEMA))
        decode_session = with_options(spark, _NO_CODEGEN_CONF)
        for batch_id in batch_ids:
            folder = TemporaryFolder(spark, scratch_dir)
            files = batched.filter(F.col("wave") == batch_id).selectExpr(
                "'all' AS feed", "sha256 AS file_name", "content"
            )
            write_photo_folder(files, folder.uri)
            images = (
                decode_session.read.format("image")
                .option("dropInvalid", True)
                .load(escape_glob(f"{folder.path}/all"))
            )
            result = result.union(
                stage(
                    select_description(images.coalesce(parallelism(spark))), "described"
                )
            )
            folder.remove()
        return result

    batch_ids = [
        batch_id for (batch_id,) in batched.select("wave").distinct().collect()
    ]
    workers = (
        partial(describe_batches, batch_ids[i::MAX_CONCURRENT_BATCHES])
        for i in range(MAX_CONCURRENT_BATCHES)
    )
    return reduce(DataFrame.union, run_concurrently(spark, *workers))
