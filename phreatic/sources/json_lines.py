"""Readers for JSON Lines, the landing format of extracts and broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.json_values import let
from phreatic.session import configure

# JSON writer options for a lossless round trip.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of text files as they arrive at ``path``."""
    return configure(spark).readStream.text(path)


def parse_lines(text_df: DataFrame, schema: str) -> DataFrame:
    """Parse each non-blank ``line`` into a ``row`` struct, which is null if the line does not match ``schema``.

    Spark ignores anything after the first JSON value, such as a second record after a missing newline. To detect
    this, the line is wrapped in an object whose next field must parse as the line's own hash.
    """
    checksum = F.xxhash64("line")
    parsed = F.from_json(
        F.concat(
            F.lit('{"row":'),
            "line",
            F.lit(',"seal":'),
            checksum.cast("string"),
            F.lit("}"),
        ),
        f"row struct<{schema}>, seal bigint, unfit string",
        {"columnNameOfCorruptRecord": "unfit"},
    )
    row = let(
        parsed,
        lambda wrapper: F.when(
            (wrapper["seal"] == checksum) & wrapper["unfit"].isNull(), wrapper["row"]
        ),
    )
    lines = text_df.filter("trim(value) != ''").select(F.col("value").alias("line"))
    return lines.withColumn("row", F.explode(F.array(row)))
