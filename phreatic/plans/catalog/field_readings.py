"""Ingest field readings into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.envelopes import MISSING_IDS, extract_reading_dates
from phreatic.operators.catalog import (
    CODE_COLUMN,
    with_latest_reading,
    explode_records,
    with_topic,
)
from phreatic.operators.sessions import debounce_sessions, get_delivered_readings
from phreatic.operators.skew import skew_safe_join
from phreatic.plans.catalog.publishing import publish_catalog
from phreatic.plans.inputs import read_catalog_instruments, stage_parsed
from phreatic.session import run_concurrently
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.topics import RetainedTopics
from phreatic.sources.tables import read_measurements, read_table
from phreatic.storage.scratch import output_folder, stage
from phreatic.storage.tables import SnapshotTable

FIELD_INSPECTION_SCHEMA = "feed string, reading_id string, envelope_seq bigint, cd_piezometro bigint, dt_inspecao date, qt_leitura double"


def field_readings_to_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store delivered field readings as inspections and publish the catalog from the combined history.

    Readings are deduplicated by feed and reading id, keeping the latest version, so a correction replaces the
    original. They are written to a separate table; ``inspections`` is not modified. Readings with a missing id,
    a missing value or an unknown instrument are quarantined. Returns the published catalog with the number of
    inspections added per instrument.
    """
    output_dir = output_folder(spark, settings)
    field_table = SnapshotTable(
        spark, f"{output_dir}/field_inspections", FIELD_INSPECTION_SCHEMA
    )
    quarantine_table = SnapshotTable(
        spark,
        f"{output_dir}/unfit_field_readings",
        f"{FIELD_INSPECTION_SCHEMA}, reason string",
    )
    known_codes = (
        read_table(spark, data_dir, "instruments")
        .selectExpr(CODE_COLUMN, "true AS is_known")
        .distinct()
    )
    rejection_reason = (
        F.when(F.col("reading_id").isin(*MISSING_IDS), "missing_id")
        .when(F.isnull("qt_leitura"), "no_value")
        .when(F.isnull("is_known"), "unknown_instrument")
    )
    validated = skew_safe_join(
        _get_latest_readings(spark, data_dir, settings), known_codes, [CODE_COLUMN]
    ).withColumn("reason", rejection_reason)
    validated = stage(validated, "readings")
    run_concurrently(
        spark,
        lambda: field_table.replace(validated.filter("reason IS NULL")),
        lambda: quarantine_table.replace(validated.filter("reason IS NOT NULL")),
    )

    history = read_measurements(spark, data_dir).unionByName(
        field_table.read(), allowMissingColumns=True
    )
    instruments = with_topic(
        read_catalog_instruments(spark, data_dir, settings), settings.topic_base
    )
    published = publish_catalog(
        with_latest_reading(instruments, history),
        RetainedTopics(spark, f"{output_dir}/topics"),
    )
    records_with_counts = explode_records(published).join(
        field_table.read().groupBy(CODE_COLUMN).count(), CODE_COLUMN, "left"
    )
    return records_with_counts.selectExpr(
        CODE_COLUMN, "zeroifnull(count) AS n_added", "dt_inspecao", "qt_leitura"
    )


def _get_latest_readings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return the latest delivered reading per feed and id, using the envelope date if the reading has none."""
    messages = stage_parsed(
        spark,
        data_dir,
        settings,
        "readings",
        extract_reading_dates(F.col("categories")).alias("dates"),
    )
    reading_dates = (
        messages.selectExpr("seq AS envelope_seq", "inline(dates)")
        .filter("stated_date IS NOT NULL")
        .distinct()
    )
    inspection_date = F.coalesce("stated_date", F.to_date("ts")).alias("dt_inspecao")
    version = F.struct(
        "ts",
        "envelope_seq",
        "reading_no",
        CODE_COLUMN,
        inspection_date,
        F.col("valor").alias("qt_leitura"),
    )
    return (
        get_delivered_readings(messages, debounce_sessions(messages, settings.gap))
        .join(reading_dates, ["envelope_seq", "category", "reading_pos"], "left")
        .groupBy("feed", "reading_id")
        .agg(F.max(version).alias("last"))
        .select("feed", "reading_id", "last.*")
    )
