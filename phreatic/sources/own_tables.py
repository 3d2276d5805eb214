"""Read job output tables as input tables, so that an output folder can be used as a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.sinks.audit import ParquetAuditTable
from phreatic.sinks.photo_store import PhotoStore
from phreatic.sinks.topics import RetainedTopics
from phreatic.sources.schemas import SCHEMAS
from phreatic.storage.files import glob
from phreatic.storage.tables import (
    AppendOnlyTable,
    ChangelogTable,
    SnapshotTable,
    empty_table,
)


def read_output_table(
    spark: SparkSession, folder: str, name: str, read_input: Callable[[], DataFrame]
) -> DataFrame | None:
    """Return the job output in ``folder`` that corresponds to the named input table, or None.

    Photos, audit rows, topics and delivery attempts are merged with the folder's input table of that name, if any.
    Other output tables are used only as a fallback when there is no such input.
    """

    def has_input(table_name: str) -> bool:
        return bool(glob(spark, folder, f"{table_name}.parquet"))

    def read_base() -> DataFrame:
        return read_input() if has_input(name) else empty_table(spark, SCHEMAS[name])

    def merge_with_base(updates: DataFrame, key: str) -> DataFrame:
        return (
            read_base()
            .join(updates.select(key), key, "left_anti")
            .unionByName(updates, allowMissingColumns=True)
        )

    path, schema = f"{folder}/{name}", SCHEMAS[name]
    outbox = ChangelogTable(spark, f"{folder}/outbox", SCHEMAS["outbox"])
    match name:
        case "instruments" | "inspections" if (
            not has_input(name) and SnapshotTable(spark, path, schema).last_run()
        ):
            return SnapshotTable(spark, path, schema).read()
        case "messages" if (
            not has_input(name)
            and (message_log := AppendOnlyTable(spark, path, schema)).last_run()
        ):
            return message_log.read()
        case "outbox" if not has_input(name) and outbox.last_run():
            return outbox.read()
        case "delivery_attempts" if (
            attempts := AppendOnlyTable(spark, path, schema)
        ).last_run() or outbox.last_run():
            return read_base().unionByName(attempts.read(), allowMissingColumns=True)
        case "retained_topics" if (
            topics := RetainedTopics(spark, f"{folder}/topics")
        ).last_run():
            return merge_with_base(topics.payloads(), "topic")
        case "stored_photos" if PhotoStore(spark, folder).uploads.last_run():
            return PhotoStore(spark, folder, read_base()).files()
        case "photo_audit" if (audit := ParquetAuditTable(spark, folder)).last_run():
            audit_id = F.expr(
                "IF(source = 'existing', source_id, xxhash64(source, source_id))"
            )
            return merge_with_base(
                audit.read().withColumn("audit_id", audit_id), "audit_id"
            )
    return None
