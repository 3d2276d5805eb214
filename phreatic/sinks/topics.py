"""Retained topics: the latest array published to each topic, for a bridge to forward to the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.clock import to_utc_ntz
from phreatic.functions.photos import sha256_hex
from phreatic.operators.catalog import concat_fragments
from phreatic.storage.scratch import stage
from phreatic.storage.tables import SnapshotTable


class RetainedTopics(SnapshotTable):
    """Topic payloads, each stored as ``text`` rows ordered by ``fragment``. Refreshes are atomic."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            "topic string, fragment bigint, text string, published_at timestamp_ntz",
        )

    def publish(
        self, fragments: DataFrame, broker_topics: DataFrame | None = None
    ) -> int:
        """Overwrite the topics in ``fragments`` and return the run number. As on a broker, others are unchanged.

        ``broker_topics`` is a ``retained_topics`` table, whose topics are imported if missing from this table.
        """
        existing = self.read()
        if broker_topics is not None:
            broker_fragments = broker_topics.selectExpr(
                "topic", "0L AS fragment", "payload AS text", "published_at"
            )
            existing = existing.unionByName(
                broker_fragments.join(existing.select("topic"), "topic", "left_anti")
            )
        unchanged = existing.join(
            fragments.select("topic").distinct(), "topic", "left_anti"
        )
        return self.replace(
            unchanged.unionByName(
                fragments.withColumn("published_at", to_utc_ntz(F.now()))
            )
        )

    def publish_changes(self, fragments: DataFrame) -> None:
        """:meth:`publish` only the topics whose payload has changed. If none has, nothing is written."""

        def hash_fragments(df: DataFrame, is_new: bool) -> DataFrame:
            digest = sha256_hex(F.col("text")).alias("sha256")
            return df.select("topic", "fragment", digest, F.lit(is_new).alias("new"))

        fragments = stage(fragments, "fragments")
        by_digest = (
            hash_fragments(fragments, True)
            .union(hash_fragments(self.read(), False))
            .groupBy("topic", "fragment", "sha256")
        )
        by_topic = by_digest.agg(
            F.count("*").alias("n_sides"), F.max("new").alias("new")
        ).groupBy("topic")
        changed_topics = by_topic.agg(
            F.expr("min(n_sides) = 1 AND max(new) AS is_changed")
        ).filter("is_changed")
        if not (changed_topics := stage(changed_topics, "topics")).isEmpty():
            self.publish(fragments.join(changed_topics, "topic", "left_semi"))

    def payloads(self) -> DataFrame:
        """Return one row per topic, with the ``retained_topics`` schema."""
        return concat_fragments(self.read(), "published_at")
