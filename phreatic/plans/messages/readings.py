"""Jobs that process the readings sent by field devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phreatic.functions.envelopes import MISSING_IDS, extract_field_types
from phreatic.functions.topics import READINGS_KEYWORD
from phreatic.operators.catalog import CODE_COLUMN, clean_register, is_active
from phreatic.operators.messages import explode_readings, parse_payloads
from phreatic.operators.series import join_previous_value
from phreatic.operators.sessions import (
    debounce_sessions,
    get_delivered_readings,
    assign_sessions,
)
from phreatic.operators.skew import skew_safe_join
from phreatic.plans.inputs import (
    read_daily_values,
    read_routed,
    split_by_time,
    stage_parsed,
)
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.current_readings import CurrentReadings
from phreatic.sources.tables import read_table
from phreatic.storage.scratch import output_folder, stage


def field_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten all well-formed envelopes, delivered or not, into a table of readings with typed keys."""
    return _read_all_readings(spark, data_dir, settings).drop("ts", "reading_no")


def reading_field_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile reading fields and their JSON types, with first and last seen times, to detect schema drift."""
    fields = extract_field_types(F.col("categories")).alias("fields")
    return (
        parse_payloads(_read_envelope_messages(spark, data_dir, settings), fields)
        .dropDuplicates(["seq"])
        .select("feed", "ts", F.inline("fields"))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("feed").alias("n_feeds"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def reading_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate readings against the instrument register and id rules, returning one row per violation."""
    in_catalog = is_active(settings.active_status) & (
        F.col("cd_empresa") == settings.company
    )
    instruments = read_table(spark, data_dir, "instruments").withColumn(
        "in_catalog", in_catalog.eqNullSafe(True)
    )
    register = clean_register(instruments).select(
        CODE_COLUMN, "in_catalog", "type_group"
    )
    id_window = Window.partitionBy("envelope_seq", "reading_id").orderBy("reading_no")
    readings = _read_all_readings(spark, data_dir, settings).withColumn(
        "occurrence", F.row_number().over(id_window)
    )

    reading_id = F.col("reading_id")
    checks = {
        "missing_id": reading_id.isin(*MISSING_IDS),
        "unsafe_id": reading_id.rlike(r"[/\\]"),
        "misrouted_id": reading_id.contains(READINGS_KEYWORD),
        "repeated_id": F.col("occurrence") > 1,
        "no_value": F.isnull("valor"),
        "no_code": F.isnull(CODE_COLUMN),
        "unknown_instrument": F.isnotnull(CODE_COLUMN) & F.isnull("in_catalog"),
        "not_in_catalog": ~F.col("in_catalog"),
        "wrong_category": F.col("type_group") != F.col("category"),
    }
    violation = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        skew_safe_join(readings, register, [CODE_COLUMN])
        .select(
            "feed",
            "envelope_seq",
            "category",
            "reading_pos",
            "reading_id",
            violation.alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )


def readings_vs_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each delivered reading with its instrument's latest daily value from an earlier date."""
    columns = ("envelope_seq", "category", "reading_pos", CODE_COLUMN, "valor")
    readings = _read_delivered_readings(spark, data_dir, settings).dropna(
        subset=[CODE_COLUMN, "valor"]
    )
    readings = stage(
        readings.select(*columns, F.to_date("ts").alias("sent_on")), "readings"
    )
    return join_previous_value(
        readings, read_daily_values(spark, data_dir), "sent_on"
    ).selectExpr(
        *columns,
        "previous_date",
        "previous_reading",
        "valor - previous_reading AS difference",
    )


def lost_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recover readings that were never delivered because their envelope was superseded.

    Returns the latest occurrence per feed and id. Ids that were delivered at any time are excluded.
    """
    log = stage_parsed(spark, data_dir, settings, "readings")
    sessions = debounce_sessions(log, settings.gap).withColumnRenamed(
        "envelope_seq", "replaced_by"
    )
    return (
        assign_sessions(
            explode_readings(log),
            sessions.filter("replaced_by IS NOT NULL"),
            settings.gap,
        )
        .groupBy("feed", "reading_id")
        .agg(
            F.expr("bool_or(envelope_seq = replaced_by) AS was_delivered"),
            F.count("*").alias("n_occurrences"),
            F.max(
                F.struct(
                    "ts",
                    "envelope_seq",
                    "reading_no",
                    CODE_COLUMN,
                    "valor",
                    "replaced_by",
                )
            ).alias("last"),
        )
        .filter("NOT was_delivered")
        .select("feed", "reading_id", "n_occurrences", "last.*")
        .drop("ts", "reading_no")
    )


def current_readings_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_loads: int = 2,
) -> DataFrame:
    """Upsert delivered readings in batches, keeping the latest version of each across resends and corrections."""
    readings = stage(_read_delivered_readings(spark, data_dir, settings), "readings")
    table = CurrentReadings(spark, output_folder(spark, settings))
    for batch, _ in split_by_time(readings, "ts", n_loads):
        table.upsert(batch)
    return table.read()


def _read_envelope_messages(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return read_routed(spark, data_dir, settings).filter("kind = 'readings'")


def _read_all_readings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return explode_readings(
        parse_payloads(_read_envelope_messages(spark, data_dir, settings), "readings")
    )


def _read_delivered_readings(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    log = stage_parsed(spark, data_dir, settings, "readings")
    return get_delivered_readings(log, debounce_sessions(log, settings.gap))
