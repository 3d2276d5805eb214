"""The table of current readings, upserted by feed and reading id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.envelopes import MISSING_IDS
from phreatic.session import run_concurrently
from phreatic.storage.tables import AppendOnlyTable, SnapshotTable

_READING_SCHEMA = "feed string, reading_id string, envelope_seq bigint, reading_no int, cd_piezometro bigint, valor double"


class CurrentReadings:
    """The latest version of each reading, even when loads overlap or arrive out of order.

    A load's new envelopes are first appended to ``versions``, and each run of that table is then merged into
    the current table exactly once. Counts stay correct if a load is replayed or crashes between the two steps.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        version_schema = f"{_READING_SCHEMA}, ts timestamp_ntz"
        current_schema = f"{_READING_SCHEMA}, n_versions bigint, first_ts timestamp_ntz, last_ts timestamp_ntz"
        keys = ["reading_no", "envelope_seq"]
        self.versions = AppendOnlyTable(
            spark, f"{folder}/reading_versions", version_schema, keys
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/readings_without_id", version_schema, keys
        )
        self._current = SnapshotTable(
            spark, f"{folder}/current_readings", current_schema
        )

    def upsert(self, readings: DataFrame) -> None:
        """Upsert delivered readings, and quarantine those with a missing id."""
        is_missing_id = F.col("reading_id").isin(*MISSING_IDS)
        run_concurrently(
            readings.sparkSession,
            lambda: self.quarantine.append(readings.filter(is_missing_id)),
            lambda: self.versions.append(readings.filter(~is_missing_id)),
        )
        for run in range(self._current.next_run(), self.versions.next_run()):
            self._current.replace(
                _merge_versions(self._current.read(), self.versions.read_run(run)), run
            )

    def read(self) -> DataFrame:
        """Return one row per feed and reading id."""
        return self._current.read().drop("reading_no")


def _merge_versions(current: DataFrame, versions: DataFrame) -> DataFrame:
    updates = versions.selectExpr(
        "* EXCEPT (ts)", "1L AS n_versions", "ts AS first_ts", "ts AS last_ts"
    )
    return (
        current.unionByName(updates)
        .groupBy("feed", "reading_id")
        .agg(
            F.max(
                F.struct(
                    "last_ts", "envelope_seq", "reading_no", "cd_piezometro", "valor"
                )
            ).alias("last"),
            F.sum("n_versions").alias("n_versions"),
            F.min("first_ts").alias("first_ts"),
        )
        .select("feed", "reading_id", "last.*", "n_versions", "first_ts")
    )
