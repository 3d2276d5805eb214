"""Jobs for the audit table, which maps stored photos to instruments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.photos import (
    photo_id_to_file_name,
    byte_length,
    build_photo_url,
)
from phreatic.functions.topics import last_topic_level
from phreatic.operators import matching
from phreatic.operators.catalog import CODE_COLUMN
from phreatic.operators.messages import explode_readings, parse_outbox
from phreatic.operators.skew import with_running_aggregates
from phreatic.plans.catalog.publishing import catalog_records
from phreatic.plans.inputs import read_file_audit, stage_for_matching
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.audit import (
    AuditTable,
    DatabaseAuditTable,
    ParquetAuditTable,
    audit_rows,
    to_audit_rows,
)
from phreatic.sinks.photo_store import FILE_KEY
from phreatic.sources.schemas import SCHEMAS
from phreatic.sources.tables import read_base_table, read_table
from phreatic.storage.scratch import output_folder
from phreatic.storage.tables import SnapshotTable


def photo_audit_append(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: AuditTable | None = None,
) -> DataFrame:
    """Append one row per consumed photo to the existing audit rows, and return the full table.

    ``target`` defaults to the configured audit database, or to a Parquet table if none is configured. Writes are
    insert-only and idempotent.
    """
    folder = output_folder(spark, settings)
    database = settings.audit_database
    target = target or (
        DatabaseAuditTable(spark, database)
        if database
        else ParquetAuditTable(spark, folder)
    )
    target.append(
        to_audit_rows(read_base_table(spark, data_dir, "photo_audit", folder))
    )
    timeline = matching.build_timeline_from_log(
        stage_for_matching(spark, data_dir, settings), settings.gap
    )
    target.append(
        audit_rows(matching.get_consumed_photos(timeline), settings.photo_base_url)
    )
    return target.read().selectExpr(
        "IF(source = 'existing', 'existing', 'new') AS source",
        *("source_id", "feed", CODE_COLUMN, "nm_arquivo", "caminho_completo"),
    )


def store_audit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the photo store with the audit table, returning one row per file.

    ``file_state`` is the first match among ``unaudited``, ``missing_file``, ``conflicting`` (audited
    for multiple instruments), ``reuploaded`` and ``ok``.
    """
    audit_stats = (
        read_file_audit(spark, data_dir)
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("n_audit_rows"),
            F.count_distinct(CODE_COLUMN).alias("n_codes"),
            F.max(F.struct("inserted_at", "audit_id"))["audit_id"].alias(
                "last_audit_id"
            ),
        )
    )
    stored_photos = read_table(spark, data_dir, "stored_photos").withColumn(
        "size_bytes", byte_length(F.col("content"))
    )
    file_state = """
        CASE WHEN n_audit_rows = 0 THEN 'unaudited'
             WHEN size_bytes IS NULL THEN 'missing_file'
             WHEN n_codes > 1 THEN 'conflicting'
             WHEN n_audit_rows > 1 THEN 'reuploaded'
             ELSE 'ok' END AS file_state"""
    return (
        audit_stats.join(stored_photos, list(FILE_KEY), "full")
        .fillna(0, ["n_audit_rows", "n_codes"])
        .selectExpr(
            *FILE_KEY,
            file_state,
            "n_audit_rows",
            "n_codes",
            "last_audit_id",
            "size_bytes",
        )
    )


def audit_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill missing audit rows into a copy of the table, and return the backfilled rows.

    An unaudited file takes its instrument from the first outbox reading that references it. New rows get
    sequential ids starting after the current maximum ``audit_id``.
    """
    schema = f"{SCHEMAS['photo_audit']}, envelope_seq bigint"
    table = SnapshotTable(
        spark, f"{output_folder(spark, settings)}/backfilled_audit", schema
    )
    existing_rows = read_table(spark, data_dir, "photo_audit")
    keys = ["feed", "nm_arquivo"]
    first_readings = (
        explode_readings(parse_outbox(read_table(spark, data_dir, "outbox")))
        .groupBy("feed", photo_id_to_file_name(F.col("reading_id")).alias("nm_arquivo"))
        .agg(F.min(F.struct("envelope_seq", "reading_no", CODE_COLUMN)).alias("first"))
    )
    missing_rows = (
        read_table(spark, data_dir, "stored_photos")
        .selectExpr("feed", "file_name AS nm_arquivo", "modified_at AS inserted_at")
        .join(existing_rows.select(*keys).distinct(), keys, "left_anti")
        .join(first_readings, keys)
        .select(
            *keys,
            "inserted_at",
            "first.envelope_seq",
            F.zeroifnull(f"first.{CODE_COLUMN}").alias(CODE_COLUMN),
        )
    )
    next_id = (existing_rows.agg(F.max("audit_id")).first()[0] or 0) + 1
    new_rows = (
        with_running_aggregates(missing_rows, [], keys, sums={"n_before": F.lit(1)})
        .withColumn("audit_id", F.col("n_before") + next_id)
        .withColumn(
            "caminho_completo",
            build_photo_url(F.col("nm_arquivo"), settings.photo_base_url),
        )
    )
    table.replace(existing_rows.unionByName(new_rows, allowMissingColumns=True))
    backfilled_rows = table.read().filter("envelope_seq IS NOT NULL")
    return backfilled_rows.select(
        *keys, "envelope_seq", CODE_COLUMN, "caminho_completo", "inserted_at"
    )


def audit_url_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rewrite every URL in a copy of the audit table to use the configured photo server, and report each change."""
    table = SnapshotTable(
        spark,
        f"{output_folder(spark, settings)}/migrated_audit",
        SCHEMAS["photo_audit"],
    )
    migrated_rows = table.read()
    rows = migrated_rows.unionByName(
        read_table(spark, data_dir, "photo_audit").join(
            migrated_rows, "audit_id", "left_anti"
        )
    )
    run = table.replace(
        rows.withColumn(
            "caminho_completo",
            build_photo_url(F.col("nm_arquivo"), settings.photo_base_url),
        )
    )

    previous_urls = rows.selectExpr("audit_id", "caminho_completo AS old_url")
    old_url = F.col("old_url")
    new_url = F.col("caminho_completo")
    return previous_urls.join(table.read_run(run), "audit_id").select(
        "audit_id",
        F.left(old_url, F.length(old_url) - F.length(last_topic_level(old_url))).alias(
            "old_base"
        ),
        new_url,
        F.when(old_url.isNull(), "filled")
        .when(old_url == new_url, "unchanged")
        .otherwise("rewritten")
        .alias("action"),
    )


def catalog_with_latest_photo(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each catalog instrument with its latest reading and its latest photo still in the store.

    A file is attributed to the instrument in its latest audit row, since later uploads overwrite earlier ones.
    """
    latest_photos = (
        read_file_audit(spark, data_dir)
        .groupBy(*FILE_KEY)
        .agg(F.max(F.struct("inserted_at", "audit_id", CODE_COLUMN)).alias("last"))
        .join(read_table(spark, data_dir, "stored_photos"), list(FILE_KEY), "left_semi")
        .select(*FILE_KEY, "last.*")
        .groupBy(CODE_COLUMN)
        .agg(
            F.count("*").alias("n"),
            F.max(F.struct("inserted_at", "audit_id", *FILE_KEY)).alias("newest"),
        )
    )
    return (
        catalog_records(spark, data_dir, settings)
        .join(latest_photos, CODE_COLUMN, "left")
        .selectExpr(
            *(CODE_COLUMN, "dt_inspecao", "qt_leitura", "zeroifnull(n) AS n_photos"),
            *("newest.feed", "newest.file_name", "newest.inserted_at AS photo_at"),
        )
    )
