"""Publish the catalog that field devices download before a site visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.json_values import (
    ARRAY,
    as_integer,
    as_number,
    as_string,
    get_field,
    parse_json_strict,
)
from phreatic.operators.catalog import (
    CODE_COLUMN,
    group_by_type,
    with_latest_reading,
    explode_records,
    with_topic,
)
from phreatic.operators.skew import skew_safe_join
from phreatic.plans.inputs import read_active, read_catalog_instruments
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.topics import RetainedTopics
from phreatic.sources.tables import read_measurements, read_table
from phreatic.storage.scratch import output_folder, stage


def catalog_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the catalog as a flat table of active instruments with their topic and latest reading.

    The latest reading is the maximum value on the instrument's latest inspection date. Nothing is written.
    """
    instruments = with_topic(
        read_catalog_instruments(spark, data_dir, settings), settings.topic_base
    )
    return with_latest_reading(instruments, read_measurements(spark, data_dir)).select(
        "topic",
        CODE_COLUMN,
        *(
            "id_piezometro",
            "nm_piezometro",
            "tp_piezometro",
            "cd_empresa",
            "fg_situacao",
        ),
        *("dt_inspecao", "qt_leitura"),
    )


def catalog_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the catalog as one JSON array per instrument type and return the records read back from the sink.

    If an input cannot be read, the job fails and leaves the topics unchanged.
    """
    sink = RetainedTopics(spark, f"{output_folder(spark, settings)}/topics")
    return explode_records(
        publish_catalog(catalog_records(spark, data_dir, settings), sink)
    )


def catalog_all_companies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish every company's catalog under ``<base>/<company>/<type>`` and return a summary per topic."""
    instruments = read_active(spark, data_dir, settings).filter(
        "cd_empresa IS NOT NULL"
    )
    catalog = with_latest_reading(instruments, read_measurements(spark, data_dir))
    sink = RetainedTopics(spark, f"{output_folder(spark, settings)}/company_topics")
    published = publish_catalog(
        with_topic(catalog, settings.topic_base, "cd_empresa"), sink
    )
    return (
        explode_records(published)
        .groupBy("cd_empresa", "topic")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.isnull("dt_inspecao")).alias("n_without_date"),
            F.count_if(F.isnull("qt_leitura")).alias("n_without_reading"),
            F.min("dt_inspecao").alias("oldest_date"),
            F.max("dt_inspecao").alias("newest_date"),
            F.max("qt_leitura").alias("max_reading"),
        )
    )


def catalog_republish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the catalog into the broker's retained topics and return the resulting state of every topic.

    ``action`` is ``created``, ``replaced``, or ``kept`` if the topic's instrument type is no longer in the
    catalog. The counts are null if the payload is not a JSON array.
    """
    catalog = stage(catalog_records(spark, data_dir, settings), "catalog")
    output_dir = output_folder(spark, settings)
    sink = RetainedTopics(spark, f"{output_dir}/topics")
    broker_topics = read_table(spark, data_dir, "retained_topics")
    existing_topics = sink.read().select("topic").union(broker_topics.select("topic"))
    sink.publish(group_by_type(catalog), broker_topics)
    return (
        sink.payloads()
        .join(
            existing_topics.selectExpr("topic", "true AS existed").distinct(),
            "topic",
            "left",
        )
        .join(
            catalog.selectExpr("topic", "true AS refreshed").distinct(), "topic", "left"
        )
        .withColumn("records", _parse_retained_records())
        .select(
            "topic",
            F.expr(
                "IF(refreshed, IF(existed, 'replaced', 'created'), 'kept') AS action"
            ),
            F.array_size("records").cast("bigint").alias("n_records"),
            F.array_size(F.filter("records", _has_reading))
            .cast("bigint")
            .alias("n_with_reading"),
            "payload",
        )
    )


def catalog_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the changes a refresh would make, per topic and instrument, without publishing.

    ``change_type`` is ``added``, ``removed``, ``changed``, ``unchanged`` or ``stale``. A stale record remains
    visible to devices because its type is no longer in the catalog, so its topic is not overwritten.
    """
    record = F.col("record")
    date_string = F.regexp_extract(
        as_string(get_field(record, "DT_INSPECAO")), r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
    )
    old_values = F.struct(
        "place",
        date_string.try_cast("date").alias("old_date"),
        as_number(get_field(record, "QT_LEITURA")).alias("old_reading"),
    )
    old_records = (
        read_table(spark, data_dir, "retained_topics")
        .select(
            "topic", F.posexplode(_parse_retained_records()).alias("place", "record")
        )
        .groupBy(
            "topic", as_integer(get_field(record, "CD_PIEZOMETRO")).alias(CODE_COLUMN)
        )
        .agg(F.max(old_values).alias("old"))
        .dropna(subset=CODE_COLUMN)
        .select("topic", CODE_COLUMN, "old.*")
    )
    new_records = catalog_records(spark, data_dir, settings).selectExpr(
        "topic",
        CODE_COLUMN,
        "dt_inspecao AS new_date",
        "qt_leitura AS new_reading",
        "true AS is_new",
    )
    refreshed_topics = new_records.selectExpr("topic", "true AS refreshed").distinct()
    change_type = """
        CASE WHEN place IS NULL THEN 'added'
             WHEN is_new IS NULL THEN IF(refreshed, 'removed', 'stale')
             WHEN old_date <=> new_date AND old_reading <=> new_reading THEN 'unchanged'
             ELSE 'changed' END AS change_type"""
    return skew_safe_join(
        old_records.join(new_records, ["topic", CODE_COLUMN], "full"),
        refreshed_topics,
        ["topic"],
    ).selectExpr(
        "topic",
        CODE_COLUMN,
        change_type,
        "old_date",
        "new_date",
        "old_reading",
        "new_reading",
    )


def publish_catalog(catalog: DataFrame, sink: RetainedTopics) -> DataFrame:
    """Publish a catalog and return the payload fragments written for its topics."""
    catalog = stage(catalog, "catalog")
    run = sink.publish(group_by_type(catalog))
    return sink.read_run(run).join(
        catalog.select("topic").distinct(), "topic", "left_semi"
    )


def _parse_retained_records() -> Column:
    return parse_json_strict(F.col("payload")).try_cast(ARRAY)


def _has_reading(record: Column) -> Column:
    reading = get_field(record, "QT_LEITURA")
    return reading.isNotNull() & ~F.is_variant_null(reading)
