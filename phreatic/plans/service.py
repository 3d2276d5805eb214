"""End-to-end job that runs the full service."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phreatic.operators.messages import filter_subscribed_messages
from phreatic.plans.catalog.publishing import catalog_snapshot
from phreatic.reconciler import Reconciler
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.webhook import Webhook
from phreatic.sources.tables import read_table
from phreatic.storage.scratch import output_folder


def service_run(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the catalog, reconcile the subscribed messages, and return the row count of each written output.

    All input schemas are validated before anything is written. If a webhook is configured, unacknowledged
    envelopes are sent to it. The job is idempotent: a rerun into the same folder returns the same counts.
    """
    table_names = ("instruments", "inspections", "messages", "stored_photos")
    inputs = {name: read_table(spark, data_dir, name) for name in table_names}
    settings = replace(settings, output_dir=output_folder(spark, settings))

    catalog_records = catalog_snapshot(spark, data_dir, settings)
    reconciler = Reconciler.for_site(spark, data_dir, settings)
    reconciler.reconcile_log(
        filter_subscribed_messages(inputs["messages"], settings.subscriptions)
    )
    if settings.webhook_url:
        reconciler.courier(
            Webhook.configured(spark, reconciler.folder, settings)
        ).dispatch()

    outputs = {
        "catalog_records": catalog_records,
        "catalog_topics": catalog_records.select("topic").distinct(),
        "envelopes": reconciler.outbox.read(lambda df: df.drop("payload")),
        "audit_rows": reconciler.audit.read(),
        "photo_files": reconciler.store.file_names(),
        "pending_photos": reconciler.waiting_photos(),
        "rejects": reconciler.rejects.read(lambda df: df.drop("payload")),
    }
    counts = (
        df.agg(F.lit(name).alias("output_name"), F.count("*").alias("n_rows"))
        for name, df in outputs.items()
    )
    return reduce(DataFrame.unionByName, counts)
