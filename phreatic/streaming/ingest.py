"""Ingest the files landed by a broker bridge into the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phreatic.functions.photos import sha256_hex
from phreatic.functions.topics import first_matching_filter
from phreatic.session import run_concurrently
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sources.json_lines import parse_lines
from phreatic.sources.schemas import SCHEMAS
from phreatic.storage.scratch import stage
from phreatic.storage.tables import AppendOnlyTable
from phreatic.streaming.job import StreamJob, foreach_batch_job


def ingest_messages(
    lines: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> StreamJob:
    """Append the subscribed messages in a stream of JSON lines to the log table, deduplicated by ``seq``.

    Lines that are malformed, or missing any field other than the payload, are quarantined. Duplicates are
    detected however late they arrive: each batch is anti-joined with the log itself, reading only the batch's
    ``seq`` range. The job's result is the log with each payload replaced by its SHA-256 digest.
    """
    spark = lines.sparkSession
    log_table = AppendOnlyTable(
        spark,
        f"{folder}/messages",
        f"{SCHEMAS['messages']}, log_date date, subscription string",
    )
    quarantine_table = AppendOnlyTable(
        spark, f"{folder}/unreadable_lines", "line string"
    )
    has_required_fields = " AND ".join(
        f"row.{name} IS NOT NULL" for name in ("seq", "feed", "ts", "topic")
    )

    def process_batch(batch_df: DataFrame, run: int) -> None:
        staged_df = stage(batch_df, "landed")
        new_df = log_table.unseen(
            staged_df.filter("line IS NULL"), ["seq"], run
        ).dropDuplicates(["seq"])
        malformed_df = staged_df.filter("line IS NOT NULL")
        run_concurrently(
            spark,
            lambda: log_table.append(new_df, run),
            lambda: quarantine_table.append(malformed_df, run),
        )

    def read_log() -> DataFrame:
        digest = sha256_hex(F.col("payload")).alias("payload_sha256")
        return log_table.read().select(
            "seq", "feed", "ts", "log_date", "topic", "subscription", digest
        )

    parsed_df = (
        parse_lines(lines, SCHEMAS["messages"])
        .selectExpr(
            "row.*",
            "date(row.ts) AS log_date",
            f"IF({has_required_fields}, NULL, line) AS line",
        )
        .withColumn(
            "subscription",
            first_matching_filter(F.col("topic"), settings.subscriptions),
        )
        .filter("line IS NOT NULL OR subscription IS NOT NULL")
    )
    return foreach_batch_job(
        parsed_df, folder, "ingest_messages", process_batch, read_log
    )
