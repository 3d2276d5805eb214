"""Site-specific configuration."""

from __future__ import annotations

import json
import tomllib
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from phreatic.sources.relational import JdbcSource
from phreatic.storage.files import read_or_create_text


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    Attributes:
        output_dir: Folder for output tables. If unset, each call writes to a new temporary folder
            that lasts for the lifetime of the Spark application.
        company: ID of the company whose instruments make up the catalog.
        active_status: Status code that marks an instrument as active in the register.
        topic_base: Prefix of the catalog topics. Incoming messages under it are this service's own publications.
        refresh_hour: Local hour of the daily catalog refresh.
        refresh_zone: Time zone of ``refresh_hour``.
        subscriptions: MQTT topic filters for field messages.
        gap: Session gap, i.e. the period of inactivity after which a feed is flushed.
        lateness: How long a stream waits for late data before it flushes a session or raises an alert.
            Messages that arrive later than this are not dropped, but produce a correction.
        photo_base_url: Prefix of photo URLs, including the trailing slash.
        webhook_url: Endpoint that rewritten envelopes are posted to. If unset, delivery is a dry run.
        corrections_url: Endpoint notified when late data updates or retracts an acknowledged envelope. May be the
            same as ``webhook_url``. If unset, the receiver keeps the version it first acknowledged.
        retry_after: Initial backoff before a running stream retries a failed call. Doubles after each failure.
        concurrent_feeds: Maximum number of feeds that one task sends concurrently.
        photo_folder: Folder served by the web server, laid out as ``<feed>/<file name>``. If set, reconciliation
            looks up stored files there, and writes each consumed photo there before its URL can be sent.
        source_database: Database from which ``load`` reads the instrument register and the inspections.
        audit_database: Database whose ``photo_audit`` table also receives the reconciliation audit rows.
    """

    output_dir: str | None = None
    company: int = 18
    active_status: str = "A"
    topic_base: str = "site/lista"
    refresh_hour: int = 6
    refresh_zone: str = "America/Sao_Paulo"
    subscriptions: tuple[str, ...] = ("site/campo/leituras", "site/campo/fotos/#")
    gap: timedelta = timedelta(seconds=2)
    lateness: timedelta = timedelta(minutes=1)
    photo_base_url: str = "http://photos.example:3001/ver-fotos/"
    webhook_url: str | None = None
    corrections_url: str | None = None
    retry_after: timedelta = timedelta(seconds=1)
    concurrent_feeds: int = 8
    photo_folder: str | None = None
    source_database: JdbcSource | None = None
    audit_database: JdbcSource | None = None

    def __post_init__(self) -> None:
        if self.gap <= timedelta(0):
            raise ValueError("gap must be positive")
        if min(self.lateness, self.retry_after) < timedelta(0):
            raise ValueError("lateness and retry_after must not be negative")
        if not self.subscriptions:
            raise ValueError("at least one subscription is needed")
        if self.concurrent_feeds < 1:
            raise ValueError("concurrent_feeds must be positive")

    def bind(self, spark: SparkSession, table_path: str, *names: str) -> None:
        """Persist the named settings on a table's first use, and raise ``ValueError`` if they later differ.

        This prevents an incrementally updated table from mixing results computed with different settings.
        """
        current = {name: str(getattr(self, name)) for name in names}
        persisted = json.loads(
            read_or_create_text(
                spark, f"{table_path}/_settings.json", json.dumps(current)
            )
        )
        if mismatches := [
            f"{name} was {persisted.get(name)}, not {value}"
            for name, value in current.items() - persisted.items()
        ]:
            raise ValueError(
                f"{table_path} was written with other settings ({'; '.join(mismatches)}); use a new folder"
            )

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file. Durations are in seconds, and missing keys use their defaults."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        for duration_key in values.keys() & {"gap", "lateness", "retry_after"}:
            values[duration_key] = timedelta(seconds=values[duration_key])
        for database_key in values.keys() & {"source_database", "audit_database"}:
            values[database_key] = JdbcSource(**values[database_key])
        if "subscriptions" in values:
            values["subscriptions"] = tuple(values["subscriptions"])
        return cls(**values)


DEFAULT_SETTINGS = Settings()
