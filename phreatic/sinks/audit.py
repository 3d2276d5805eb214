"""The audit table, with one row per photo written, in Parquet or in a database.

Rows are keyed by ``source`` and ``source_id``: the photo's source and seq, or ``existing`` and the
``audit_id`` for a row imported from the ``photo_audit`` table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phreatic.functions.photos import build_photo_url
from phreatic.sources.relational import JdbcSource
from phreatic.storage.layouts import RangeLayout
from phreatic.storage.scratch import stage
from phreatic.storage.tables import ChangelogTable

AUDIT_SCHEMA = (
    "source string, source_id bigint, feed string, envelope_seq bigint, cd_piezometro bigint, "
    "nm_arquivo string, caminho_completo string, inserted_at timestamp_ntz"
)
AUDIT_KEY = ("source", "source_id")


class ParquetAuditTable(ChangelogTable):
    """Parquet audit table. Only reconciliation retracts rows, when a late message invalidates a photo's use."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, f"{folder}/audit", AUDIT_SCHEMA, RangeLayout("source_id")
        )

    def append(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table."""
        self.revise(
            df.limit(0),
            df.join(self.read().select(*AUDIT_KEY), list(AUDIT_KEY), "left_anti"),
        )


@dataclass(frozen=True)
class DatabaseAuditTable:
    """JDBC audit table. It must already exist with the columns of :data:`AUDIT_SCHEMA`.

    Define a primary key on :data:`AUDIT_KEY`. A task that is lost just after its commit then fails the
    job instead of inserting duplicates, and a retry inserts the missing rows.
    """

    spark: SparkSession
    database: JdbcSource
    name: str = "photo_audit"

    def read(self) -> DataFrame:
        """Read all audit rows."""
        return self.database.read(
            self.spark, self.name, StructType.fromDDL(AUDIT_SCHEMA), "source_id"
        )

    def append(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table. Only the input's id range is queried."""
        min_id, max_id = df.agg(F.min("source_id"), F.max("source_id")).first()
        if min_id is not None:
            existing_keys = (
                self.read()
                .filter(F.col("source_id").between(min_id, max_id))
                .select(*AUDIT_KEY)
            )
            new_rows = df.join(existing_keys, list(AUDIT_KEY), "left_anti")
            self.database.insert(
                stage(new_rows.to(StructType.fromDDL(AUDIT_SCHEMA)), "audit"), self.name
            )


AuditTable = ParquetAuditTable | DatabaseAuditTable


def audit_rows(consumed_photos: DataFrame, base_url: str) -> DataFrame:
    """Build one audit row per consumed photo. A reading without an instrument is audited under code 0."""
    return consumed_photos.select(
        F.col("photo_source").alias("source"),
        F.col("photo_seq").alias("source_id"),
        "feed",
        "envelope_seq",
        F.zeroifnull("cd_piezometro").alias("cd_piezometro"),
        F.col("file_name").alias("nm_arquivo"),
        build_photo_url(F.col("file_name"), base_url).alias("caminho_completo"),
        F.col("flushed_at").alias("inserted_at"),
    )


def to_audit_rows(photo_audit: DataFrame) -> DataFrame:
    """Convert ``photo_audit`` rows to the audit table's format."""
    return photo_audit.withColumn("source", F.lit("existing")).withColumnRenamed(
        "audit_id", "source_id"
    )
