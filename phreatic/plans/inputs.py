"""Input readers and preprocessing shared by multiple jobs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.clock import timestamp_literal
from phreatic.operators.catalog import clean_register, filter_active
from phreatic.operators.messages import parse_payloads, route_messages
from phreatic.operators.series import aggregate_daily_values
from phreatic.settings import Settings
from phreatic.sources.tables import read_measurements, read_table
from phreatic.storage.scratch import stage


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all instruments, deduplicated and with cleaned text."""
    return clean_register(read_table(spark, data_dir, "instruments"))


def read_active(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the active instruments of all companies, deduplicated and with cleaned text."""
    return clean_register(
        filter_active(
            read_table(spark, data_dir, "instruments"), settings.active_status
        )
    )


def read_catalog_instruments(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the configured company's active instruments, deduplicated and with cleaned text."""
    instruments = read_table(spark, data_dir, "instruments")
    return clean_register(
        filter_active(instruments, settings.active_status, settings.company)
    )


def read_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum reading per instrument code and date."""
    return aggregate_daily_values(read_measurements(spark, data_dir))


def read_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the photo audit with the file store's key columns, mapping code 0 (no instrument) to null."""
    audit = read_table(spark, data_dir, "photo_audit").withColumnRenamed(
        "nm_arquivo", "file_name"
    )
    return audit.withColumn("cd_piezometro", F.nullifzero("cd_piezometro"))


def read_routed(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read the message log and classify each message by kind."""
    return route_messages(read_table(spark, data_dir, "messages"), settings.topic_base)


def read_parsed(
    spark: SparkSession, data_dir: str, settings: Settings, *extra_columns: str | Column
) -> DataFrame:
    """Read and parse the message log, for jobs that scan it once."""
    return parse_payloads(read_routed(spark, data_dir, settings), *extra_columns)


def stage_parsed(
    spark: SparkSession, data_dir: str, settings: Settings, *extra_columns: str | Column
) -> DataFrame:
    """Materialize the parsed message log as a scratch table, for jobs that scan it multiple times."""
    return stage(read_parsed(spark, data_dir, settings, *extra_columns), "parsed")


def stage_for_matching(
    spark: SparkSession, data_dir: str, settings: Settings, *extra_columns: str | Column
) -> DataFrame:
    """Call :func:`stage_parsed` with the columns needed to match photos to readings."""
    return stage_parsed(
        spark, data_dir, settings, "photo_id", "size_bytes", "readings", *extra_columns
    )


def split_by_time(
    df: DataFrame, column: str, n_periods: int
) -> list[tuple[DataFrame, datetime]]:
    """Split ``df`` into consecutive periods of equal length, each paired with its exclusive end time."""
    min_ts, max_ts = df.agg(F.min(column), F.max(column)).first()
    if min_ts is None:
        return []
    period_length = (max_ts - min_ts) // n_periods + timedelta(microseconds=1)
    period_ends = [min_ts + period_length * (period + 1) for period in range(n_periods)]
    ts = F.col(column)
    return [
        (
            df.filter(
                (ts >= timestamp_literal(end - period_length))
                & (ts < timestamp_literal(end))
            ),
            end,
        )
        for end in period_ends
    ]
