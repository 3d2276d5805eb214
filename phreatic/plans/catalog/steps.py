"""Intermediate results of the catalog refresh, for tracing record lineage. Nothing is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phreatic.operators.catalog import (
    group_by_type,
    concat_fragments,
    latest_inspection_date,
)
from phreatic.plans.catalog.publishing import catalog_records
from phreatic.plans.inputs import read_catalog_instruments
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sources.tables import read_measurements
from phreatic.storage.scratch import stage


def catalog_instruments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the configured company's active instruments with the type group each is published under."""
    return read_catalog_instruments(spark, data_dir, settings)


def last_inspection_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inspection date per instrument code, including codes missing from the register."""
    return latest_inspection_date(read_measurements(spark, data_dir))


def topic_payloads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the JSON array that a refresh would publish to each topic."""
    return concat_fragments(
        group_by_type(stage(catalog_records(spark, data_dir, settings), "catalog"))
    )
