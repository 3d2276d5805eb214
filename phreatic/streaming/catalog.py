"""Streaming jobs that keep the catalog up to date as inspections arrive and the instrument register changes.

The latest reading is stored for every code, registered or not, so an instrument added to the catalog later keeps its
earlier readings. The latest reading is a max aggregate, so duplicate, out-of-order and arbitrarily late inspections are
all handled correctly. The catalog is refreshed on every start and after every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from phreatic.operators.catalog import (
    CODE_COLUMN,
    clean_register,
    filter_active,
    group_by_type,
    get_latest_per_code,
    explode_records,
    with_topic,
)
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.topics import RetainedTopics
from phreatic.sources.tables import to_measurements
from phreatic.storage.layouts import HashBucketLayout
from phreatic.storage.scratch import scratch_scope, stage
from phreatic.storage.tables import ChangelogTable, SnapshotTable
from phreatic.streaming.job import StreamJob, foreach_batch_job

# The instrument register as a DataFrame, or a function that loads its current state.
RegisterSource = DataFrame | Callable[[], DataFrame]

_LATEST_SCHEMA = "cd_piezometro bigint, dt_inspecao date, qt_leitura double"
_CATALOG_SCHEMA = (
    "cd_piezometro bigint, topic string, dt_inspecao date, qt_leitura double"
)


def live_catalog(
    inspections: DataFrame,
    instruments: RegisterSource,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamJob:
    """Maintain a table of the catalog's instruments with their topics and latest readings."""
    catalog_table = SnapshotTable(
        inspections.sparkSession, f"{folder}/live_catalog", _CATALOG_SCHEMA
    )
    return _build_catalog_stream_job(
        inspections,
        instruments,
        folder,
        "live_catalog",
        settings,
        catalog_table.replace,
        catalog_table.read,
    )


def published_catalog(
    inspections: DataFrame,
    instruments: RegisterSource,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamJob:
    """Sync the retained topics: add new instruments, remove retired ones and move those whose type changed.

    A topic is overwritten in full, and only if its array changed, so devices never download the same data twice. The
    topic of a type that no longer exists is left as is, as on a broker. The job's result is the records in the topics.
    """
    topics = RetainedTopics(inspections.sparkSession, f"{folder}/topics")

    def publish(catalog_df: DataFrame) -> None:
        topics.publish_changes(group_by_type(stage(catalog_df, "catalog")))

    def read_records() -> DataFrame:
        return explode_records(topics.read())

    return _build_catalog_stream_job(
        inspections,
        instruments,
        folder,
        "published_catalog",
        settings,
        publish,
        read_records,
    )


def _build_catalog_stream_job(
    inspections: DataFrame,
    instruments: RegisterSource,
    folder: str,
    name: str,
    settings: Settings,
    write_catalog: Callable[[DataFrame], object],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    spark = inspections.sparkSession
    latest_table = ChangelogTable(
        spark,
        f"{folder}/{name}_readings",
        _LATEST_SCHEMA,
        HashBucketLayout(CODE_COLUMN),
    )

    def refresh_catalog() -> None:
        register_df = instruments() if callable(instruments) else instruments
        active_df = clean_register(
            filter_active(register_df, settings.active_status, settings.company)
        )
        with scratch_scope(spark):
            write_catalog(
                with_topic(active_df, settings.topic_base).join(
                    latest_table.read(), CODE_COLUMN, "left"
                )
            )

    def process_batch(batch_df: DataFrame, run: int) -> None:
        updates_df = stage(get_latest_per_code(batch_df), "offers")
        existing_df = latest_table.read(
            latest_table.layout.among(updates_df.select(CODE_COLUMN)), run
        )
        latest_table.revise(
            existing_df,
            get_latest_per_code(existing_df.unionByName(updates_df)),
            run,
            updates_df.count(),
        )
        refresh_catalog()

    return foreach_batch_job(
        to_measurements(inspections).drop("loaded_at"),
        folder,
        name,
        process_batch,
        read_result,
        refresh_catalog,
    )
