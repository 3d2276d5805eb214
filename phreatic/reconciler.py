"""Incremental reconciliation of an out-of-order message log, shared by batch, scheduled and streaming jobs.

Late messages are never dropped. A run first persists its input. It then recomputes the sessions near those messages,
and the timeline of each ``(feed, id)`` affected by those sessions or by new photos, from the earliest affected time.
Only changed rows are written, and the tables always match a full recomputation over everything received.

The tables are laid out by their lookup keys, so a run also reads little more than the affected rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.functions.clock import min_timestamp, day_number_sql, timestamp_literal
from phreatic.functions.photos import photo_id_to_file_name, is_safe_name
from phreatic.operators import matching
from phreatic.operators.messages import (
    PHOTO_KEY,
    decode_pending,
    parse_payloads,
    route_messages,
)
from phreatic.operators.sessions import (
    get_delivered_envelopes,
    get_delivered_readings,
    rejects,
)
from phreatic.operators.skew import skew_safe_join
from phreatic.session import run_concurrently
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.audit import AUDIT_KEY, DatabaseAuditTable, audit_rows
from phreatic.sinks.courier import Courier
from phreatic.sinks.photo_store import (
    FILE_LAYOUT,
    FILE_KEY,
    to_upload_rows,
    get_latest_uploads,
)
from phreatic.sinks.reconciled import BY_PHOTO, BY_READING, ReconciledTables
from phreatic.sinks.sessions import FlushRule, flush_all, flush_before
from phreatic.sinks.webhook import Webhook
from phreatic.sources.photo_folder import existing_files
from phreatic.sources.tables import read_base_table, read_table
from phreatic.storage.layouts import (
    Layout,
    RowFilter,
    among,
    everything,
    is_small_table,
)
from phreatic.storage.scratch import output_folder, stage
from phreatic.storage.tables import empty_table

_READING_KEY = ("feed", "reading_id")
_PHOTO_COLUMNS = ("feed", "photo_id", *PHOTO_KEY, "ts", "size_bytes")
_DELIVERED_COLUMNS = (
    *_READING_KEY,
    *("envelope_seq", "category", "reading_pos", "reading_no", "ts", "flushed_at"),
    *("cd_piezometro", "valor", "own_path"),
)
_LINK_COLUMNS = (
    "envelope_seq",
    "reading_no",
    "category",
    "reading_pos",
    "in_store",
    "has_upload",
    "caminho_imagem",
)


class Reconciler(ReconciledTables):
    """Matches photos to readings and persists the results in the tables of one output folder.

    Args:
        stored: Files that exist independently of this folder's uploads. Only their names are read. If the settings
            define a ``photo_folder``, files are looked up there instead, and consumed photos are written to it.
        pending: A ``pending_photos`` table. Its usable rows are treated as arriving before all messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        stored: DataFrame | None = None,
        pending: DataFrame | None = None,
    ) -> None:
        super().__init__(spark, folder, settings, stored)
        self._pending = pending

    @classmethod
    def for_site(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        pending: DataFrame | None = None,
    ) -> Reconciler:
        """Create a reconciler for the configured output folder, seeded with the stored photos in ``data_dir``."""
        folder = output_folder(spark, settings)
        stored = read_base_table(spark, data_dir, "stored_photos", folder)
        reconciler = cls(spark, folder, settings, stored, pending)
        if reconciler.photo_folder:
            reconciler._bind_settings()
            reconciler.photo_folder.export(stored)
        return reconciler

    @classmethod
    def with_photo_folder(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Reconciler:
        """Reconcile a site's full log into its tables and a photo folder, and return the reconciler.

        The photo folder defaults to ``photo_files`` in the output folder if none is configured.
        """
        messages = read_table(spark, data_dir, "messages")
        folder = output_folder(spark, settings)
        photo_folder = settings.photo_folder or f"{folder}/photo_files"
        reconciler = cls.for_site(
            spark,
            data_dir,
            replace(settings, output_dir=folder, photo_folder=photo_folder),
        )
        reconciler.reconcile_log(messages)
        return reconciler

    def reconcile_log(self, messages: DataFrame) -> None:
        """Ingest new messages, flush all sessions, and revalidate all photo links against the current store."""
        self.advance(messages, flush_all, check_links=True)

    def advance(
        self, messages: DataFrame, flush_rule: FlushRule, check_links: bool = False
    ) -> None:
        """Ingest new messages and flush the sessions that are due according to ``flush_rule``.

        A crashed run is completed first. If there is nothing to do, no table is written. Raises ``ValueError`` if the
        output folder was written with a different gap, base URL, topic base or photo folder.
        """
        self._bind_settings()
        last_run = self.received.last_run()
        if not self.is_complete():
            _ReconciliationRun(self, last_run).complete(flush_before(None))
        new_inputs = [
            df
            for df in (self._new_messages(messages), self._new_pending())
            if df is not None
        ]
        stale_ids = self._stale_ids() if check_links and last_run else None
        if new_inputs or stale_ids is not None or self.sessions.has_due(flush_rule):
            batch = empty_table(self.spark, self.received.schema)
            for df in new_inputs:
                batch = batch.unionByName(df, allowMissingColumns=True)
            _ReconciliationRun(
                self, self.received.append(batch, self.next_run())
            ).complete(flush_rule, stale_ids)
        self._pending = None

    def unseen(self, messages: DataFrame) -> DataFrame:
        """Return the ``seq`` and ``ts`` of the field messages that have not been ingested yet."""
        return self.received.unseen(
            self._field_traffic(messages).select("seq", "ts"), ["seq"]
        )

    def files_apart_from_uploads(self, reading_ids: DataFrame) -> DataFrame:
        """Return the files for the given reading IDs that exist independently of reconciliation uploads."""
        file_keys = _with_file_name(reading_ids).select(*FILE_KEY).distinct()
        return (
            self.photo_folder.foreign_files(file_keys)
            if self.photo_folder
            else self.store.in_base(file_keys)
        )

    def publish_files(self, file_keys: DataFrame) -> None:
        """Write each file's latest upload to the photo folder, or restore its original. Keys must be distinct."""
        if not (file_keys := stage(file_keys, "names")).isEmpty():
            uploads = stage(
                get_latest_uploads(
                    self.store.uploads.read(FILE_LAYOUT.among(file_keys))
                ),
                "files",
            )
            self.photo_folder.publish(file_keys, self.store.with_contents(uploads))

    def courier(self, webhook: Webhook) -> Courier:
        """Create a dispatcher that sends the outbox to a webhook.

        An envelope can be queued behind a failed call for a long time, so any linked uploads that are missing from
        the photo folder are restored just before it is sent.
        """
        return Courier(
            self.outbox,
            webhook,
            self._restore_linked_files if self.photo_folder else None,
        )

    def _restore_linked_files(self, calls: DataFrame) -> None:
        envelopes = stage(calls.select("envelope_seq"), "envelopes")
        seqs = envelopes.toDF("seq")
        reading_filter = _build_reading_filter(
            among(seqs)(self.received.around(seqs, "seq"))
        )
        linked_readings = self.readings.read(
            lambda df: among(envelopes)(reading_filter(df)).filter("has_upload")
        )
        file_keys = stage(
            _with_file_name(linked_readings).select(*FILE_KEY).distinct(), "names"
        )
        self.publish_files(
            file_keys.join(
                existing_files(file_keys, self.photo_folder.path),
                list(FILE_KEY),
                "left_anti",
            )
        )

    def _bind_settings(self) -> None:
        self.settings.bind(
            self.spark,
            self.received.path,
            "gap",
            "photo_base_url",
            "topic_base",
            "photo_folder",
        )

    def _field_traffic(self, messages: DataFrame) -> DataFrame:
        return route_messages(messages, self.settings.topic_base).filter(
            "kind IN ('readings', 'photo')"
        )

    def _new_messages(self, messages: DataFrame) -> DataFrame | None:
        """Return new field messages as ``received`` rows, or None. Only payloads in their seq/ts range are read."""
        bounds = self.unseen(messages).selectExpr(
            "min(seq)", "max(seq)", "min(ts)", "max(ts)"
        )
        min_seq, max_seq, min_ts, max_ts = bounds.first()
        if min_seq is None:
            return None
        in_range = F.col("seq").between(min_seq, max_seq) & F.col("ts").between(
            timestamp_literal(min_ts), timestamp_literal(max_ts)
        )
        is_usable = F.isnotnull("content") & self._may_store()
        incoming = self._field_traffic(messages).filter(in_range)
        existing = self.received.read().filter(in_range)
        if not existing.isEmpty():
            # Duplicates are usually few, so the anti join can drop them without shuffling payloads.
            duplicates = stage(
                among(incoming.select("seq"))(existing.select("seq")), "copies"
            )
            incoming = incoming.join(duplicates, "seq", "left_anti")
        return parse_payloads(
            incoming,
            *("topic", "readings", "photo_id", "size_bytes", "content"),
            F.lit("messages").alias("photo_source"),
            F.when(is_usable, F.col("seq")).alias("photo_seq"),
            F.when(~is_usable, F.col("payload")).alias("payload"),
            F.when(F.isnull("content") | is_usable, F.col("defect"))
            .otherwise("unsafe_name")
            .alias("defect"),
        )

    def _new_pending(self) -> DataFrame | None:
        """Return new photos from ``pending`` as ``received`` rows, or None. These rows have a null ``seq``."""
        if self._pending is None:
            return None
        existing_keys = self.received.read().filter("seq IS NULL").select(*PHOTO_KEY)
        new_photos = (
            decode_pending(self._pending)
            .filter(self._may_store())
            .join(existing_keys, list(PHOTO_KEY), "left_anti")
        )
        return None if new_photos.isEmpty() else new_photos

    def _may_store(self) -> Column:
        """Return a predicate for storable photos. A table accepts any name, but a folder needs path-safe names."""
        if not self.settings.photo_folder:
            return F.lit(True)
        return is_safe_name(F.col("feed")) & is_safe_name(
            photo_id_to_file_name(F.col("photo_id"))
        )

    def _stale_ids(self) -> DataFrame | None:
        """Return the reading IDs whose link depends on a file that has since been added or removed, or None."""
        link_history = (
            self.readings.history()
            .filter("NOT has_upload")
            .withColumnRenamed("in_store", "assumed")
        )
        net_counts = link_history.groupBy(*_READING_KEY, "has_upload", "assumed").agg(
            F.sum("change").alias("n_standing")
        )
        active_links = net_counts.filter("n_standing > 0")
        checked_links = matching.join_stored_attachments(
            active_links,
            self.files_apart_from_uploads(active_links.select(*_READING_KEY)),
        )
        stale_ids = stage(
            checked_links.filter("in_store != assumed").select(*_READING_KEY), "stale"
        )
        return None if stale_ids.isEmpty() else stale_ids


class _ReconciliationRun:
    """Applies one run of ``received`` to the derived tables.

    Each step reads only earlier runs and the output of previous steps, and skips tables that already contain the
    run. The steps are therefore idempotent, and rerunning them after a crash completes the run.
    """

    def __init__(self, tables: Reconciler, number: int) -> None:
        self.tables = tables
        self.settings = tables.settings
        self.number = number
        self.new = tables.received.read_run(number)
        self.is_first = tables.received.last_run(before=number) is None
        self.n_rows = 0 if is_small_table(self.new) else self.new.count()
        self.has_long_history = not self.is_first and not is_small_table(
            tables.received.read(before=number)
        )

    def complete(
        self, flush_rule: FlushRule, stale_ids: DataFrame | None = None
    ) -> None:
        """Write this run to every table that does not contain it yet."""
        tables = self.tables
        tables.sessions.take_in(self.new, flush_rule, self.number, self.n_rows)
        sessions = tables.sessions.read_run(self.number)
        log = self.new.unionByName(self._earlier(sessions))
        flushes = sessions.filter("is_flushed")
        run_concurrently(
            tables.spark,
            lambda: self._revise_rejects(log, sessions),
            lambda: self._revise_matches(log, flushes, stale_ids),
        )
        readings = tables.readings.read_run(self.number)
        uploads = _with_file_name(readings.filter("origin = 'fresh'"))
        run_concurrently(
            tables.spark,
            lambda: self._revise_outbox(flushes, readings),
            lambda: self._revise_audit(uploads),
            lambda: self._revise_files(uploads, readings),
        )

    def _among(self, layout: Layout, keys: DataFrame) -> RowFilter:
        """Return a row filter for ``keys``. The first run affects all rows, so it skips the filtering joins."""
        return everything if self.is_first else layout.among(keys)

    def _once(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a reused DataFrame, unless the history is small enough that recomputing it is cheaper."""
        return stage(df, label) if self.has_long_history else df

    def _earlier(self, envelopes: DataFrame) -> DataFrame:
        """Return the messages from earlier runs whose ``seq`` matches an ``envelope_seq`` in ``envelopes``."""
        seqs = envelopes.selectExpr("envelope_seq AS seq")
        candidates = self.tables.received.around(seqs, "seq", self.number).drop(
            "content"
        )
        return self._once(
            among(seqs)(candidates.filter("kind = 'readings'")).to(self.new.schema),
            "envelopes",
        )

    def _revise_rejects(self, log: DataFrame, sessions: DataFrame) -> None:
        current_sessions = sessions.filter("change > 0").select(
            "envelope_seq", "flushed_at", "is_flushed"
        )
        rejected = rejects(log, current_sessions).filter("is_flushed IS NOT FALSE")
        table = self.tables.rejects
        table.replace(
            self._among(table.layout, log.select("seq")), rejected, self.number
        )

    def _touched_ids(self, log: DataFrame, stale_ids: DataFrame | None) -> DataFrame:
        """Return the IDs whose timelines may have changed, with the earliest affected time in ``since``."""
        reading_id_col = F.expr(
            "explode(IF(photo_seq IS NULL, readings.reading_id, array(photo_id))) AS reading_id"
        )
        events = log.select(
            "feed", reading_id_col, matching.arrival_position().alias("since")
        )
        if stale_ids is not None:
            events = events.union(stale_ids.withColumn("since", min_timestamp()))
        affected_ids = (
            events.groupBy(*_READING_KEY)
            .agg(F.min("since").alias("since"))
            .withColumn("day", F.expr(day_number_sql("since")))
        )
        return affected_ids if self.is_first else stage(affected_ids, "ids")

    def _revise_matches(
        self, log: DataFrame, flushes: DataFrame, stale_ids: DataFrame | None
    ) -> None:
        """Recompute the affected part of each timeline, then update the readings and photo outcomes."""
        tables, run_number = self.tables, self.number
        affected_ids = self._touched_ids(log, stale_ids)
        photo_ids = affected_ids.selectExpr(
            "feed", "reading_id AS photo_id", "since", "day"
        )
        prune_readings = BY_READING.near(affected_ids)
        prune_photos = BY_PHOTO.near(photo_ids)

        def filter_affected_readings(df: DataFrame) -> DataFrame:
            return (
                prune_readings(df)
                .join(affected_ids.drop("day"), list(_READING_KEY))
                .filter("flushed_at >= since")
            )

        def filter_affected_photos(df: DataFrame) -> DataFrame:
            return matching.filter_relevant_photos(
                prune_photos(df).join(photo_ids.drop("day"), ["feed", "photo_id"])
            )

        old_readings, old_photos = run_concurrently(
            tables.spark,
            lambda: self._once(
                tables.readings.read(filter_affected_readings, run_number), "readings"
            ),
            lambda: self._once(
                tables.photos.read(filter_affected_photos, run_number), "photos"
            ),
        )
        # An earlier reading only matters if it consumed the latest photo, so represent it with a placeholder row.
        placeholders = old_photos.join(photo_ids, ["feed", "photo_id"]).filter(
            "consumed_at < since"
        )
        placeholders = placeholders.selectExpr(
            "feed",
            "photo_id AS reading_id",
            "consumed_at AS flushed_at",
            "0 AS reading_no",
        )
        retracted, flushed = (
            changes.select("envelope_seq", "flushed_at")
            for changes in _split_changes(flushes)
        )
        retained = old_readings.join(retracted, "envelope_seq", "left_anti").select(
            *_DELIVERED_COLUMNS
        )
        delivered = retained.union(
            get_delivered_readings(log, flushed).select(*_DELIVERED_COLUMNS)
        )
        timeline = matching.build_timeline(
            delivered.unionByName(placeholders, allowMissingColumns=True),
            old_photos.select(*_PHOTO_COLUMNS).union(
                self.new.filter("photo_seq IS NOT NULL")
                .select(*_PHOTO_COLUMNS)
                .distinct()
            ),
        )
        timeline = stage(timeline, "timeline")

        readings = matching.match_readings(timeline).filter("envelope_seq IS NOT NULL")
        stored_files = tables.files_apart_from_uploads(
            readings if self.is_first else affected_ids
        )
        linked_readings = matching.resolve_image_url(
            matching.join_stored_attachments(readings, stored_files),
            self.settings.photo_base_url,
        )
        new_readings = matching.with_image_origin(linked_readings).select(
            "*", "photo.photo_source", "photo.photo_seq"
        )
        run_concurrently(
            tables.spark,
            lambda: tables.readings.revise(
                old_readings, new_readings, run_number, self.n_rows
            ),
            lambda: tables.photos.revise(
                old_photos,
                matching.get_photo_histories(timeline),
                run_number,
                self.n_rows,
            ),
        )

    def _revise_outbox(self, flushes: DataFrame, readings: DataFrame) -> None:
        columns = ("envelope_seq", "flushed_at", "change")
        outbox = self.tables.outbox
        changes = flushes.select(*columns)
        if not self.is_first:
            changes = self._once(
                changes.union(readings.select(*columns)).distinct(), "changed"
            )
        affected_filter = self._among(outbox.layout, changes.select("envelope_seq"))
        current_flushes = changes.filter("change > 0").drop("change")
        prior_messages = self._earlier(current_flushes)
        envelopes = get_delivered_envelopes(
            self.new.unionByName(prior_messages), current_flushes
        )
        outbox.replace(
            affected_filter,
            matching.rewrite_envelope_payloads(envelopes, self._links(prior_messages)),
            self.number,
        )

    def _links(self, prior_messages: DataFrame) -> DataFrame:
        """Return photo links for new envelopes and ``prior_messages``. Only the latter have readings in past runs."""
        reading_filter = _build_reading_filter(prior_messages)
        envelope_filter = among(prior_messages.selectExpr("seq AS envelope_seq"))

        def select_links(df: DataFrame) -> DataFrame:
            if not self.is_first:
                is_current_run = F.col("run") == self.number
                df = df.filter(is_current_run).unionByName(
                    envelope_filter(reading_filter(df.filter(~is_current_run)))
                )
            return df.select(*_LINK_COLUMNS, "change")

        return self.tables.readings.read(select_links).withColumn(
            "has_file", F.expr("in_store OR has_upload")
        )

    def _revise_audit(self, uploads: DataFrame) -> None:
        """Update the audit tables. The database table is insert-only, so it keeps rows for retracted uploads."""
        audit = self.tables.audit
        base_url = self.settings.photo_base_url
        new_rows = audit_rows(uploads.filter("change > 0"), base_url)
        audit.replace(
            audit.layout.among(audit_rows(uploads, base_url).select(*AUDIT_KEY)),
            new_rows,
            self.number,
        )
        if self.settings.audit_database:
            DatabaseAuditTable(self.tables.spark, self.settings.audit_database).append(
                new_rows
            )

    def _revise_files(self, uploads: DataFrame, readings: DataFrame) -> None:
        """Update uploads and photo files. Corrections are written last, so they act as the files' commit marker."""
        self.tables.store.uploads.revise(
            *_split_changes(to_upload_rows(uploads)), self.number, self.n_rows
        )
        if self.tables.photo_folder:
            self._write_files(readings)
        self._write_corrections(readings)

    def _write_files(self, readings: DataFrame) -> None:
        """Publish files whose upload changed or was retracted, and restore linked files deleted externally."""
        readings_by_file = _with_file_name(readings.filter("has_upload")).groupBy(
            *FILE_KEY
        )
        linked_files = readings_by_file.agg(
            F.expr("bool_or(origin = 'fresh') AS is_replaced")
        )
        unchanged_files = existing_files(
            linked_files.filter("NOT is_replaced"), self.tables.photo_folder.path
        )
        self.tables.publish_files(
            linked_files.join(unchanged_files, list(FILE_KEY), "left_anti").select(
                *FILE_KEY
            )
        )

    def _write_corrections(self, readings: DataFrame) -> None:
        """Append corrections. A new reading only counts as one if its feed was already flushed up to its timestamp."""
        flush_watermarks = self.tables.sessions.flushed_until(readings, self.number)
        late_changes = skew_safe_join(
            readings, flush_watermarks, ["feed"], "inner"
        ).filter("ts <= flushed_until")
        self.tables.corrections.append(
            matching.build_reading_corrections(late_changes), self.number
        )


def _split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    return changes.filter("change < 0"), changes.filter("change > 0")


def _build_reading_filter(log: DataFrame) -> RowFilter:
    reading_ids = log.selectExpr(
        "feed",
        "explode(readings.reading_id) AS reading_id",
        f"{day_number_sql('ts')} AS day",
    )
    return BY_READING.near(reading_ids)


def _with_file_name(readings: DataFrame) -> DataFrame:
    return readings.withColumn("file_name", photo_id_to_file_name(F.col("reading_id")))
