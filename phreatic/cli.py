"""Command-line interface: ``phreatic list``, ``run``, ``stream``, ``load`` and ``held``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from phreatic.operators.messages import filter_subscribed_messages
from phreatic.plans.index import batch_jobs
from phreatic.plans.inspections.extracts import load_relational
from phreatic.reconciler import Reconciler
from phreatic.session import build_session
from phreatic.settings import DEFAULT_SETTINGS, Settings
from phreatic.sinks.courier import Courier
from phreatic.sinks.reconciled import ReconciledTables
from phreatic.sinks.webhook import Webhook
from phreatic.sources.json_lines import stream_lines
from phreatic.sources.relational import JsonLinesSource
from phreatic.sources.tables import read_table, stream_table
from phreatic.storage.files import glob
from phreatic.streaming import alerts, monitors, reconcile
from phreatic.streaming.catalog import live_catalog, published_catalog
from phreatic.streaming.clocks import HEARTBEAT_TOPIC, with_heartbeats, with_ticks
from phreatic.streaming.ingest import ingest_messages
from phreatic.streaming.job import StreamJob

STREAM_JOBS = {
    job.__name__: job
    for job in (
        ingest_messages,
        reconcile.reconcile_stream,
        reconcile.reconcile_on_the_clock,
        live_catalog,
        published_catalog,
        monitors.session_log,
        monitors.hourly_traffic,
        monitors.silent_feeds,
        alerts.missing_photos,
        alerts.overdue_deliveries,
        alerts.reading_alerts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for command, jobs in (("run", batch_jobs()), ("stream", STREAM_JOBS)):
            for name, job in jobs.items():
                print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    settings = Settings.from_toml(args.settings) if args.settings else DEFAULT_SETTINGS
    settings = replace(settings, output_dir=args.output or settings.output_dir)
    if args.command != "run" and not settings.output_dir:
        raise SystemExit(
            f"{args.command} needs --output, or output_dir in the settings"
        )
    if (
        args.command != "held"
        and not args.data
        and not (args.command == "load" and settings.source_database)
    ):
        raise SystemExit(f"{args.command} needs --data")
    args.action(build_session(args.master), settings, args)


def _run(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    job = batch_jobs()[args.job]
    params = inspect.signature(job).parameters
    if ("instant" in params) != bool(args.instant):
        raise SystemExit(
            f"{args.job} {'takes no' if args.instant else 'needs'} --instant"
        )
    options = {
        name: value
        for name, value in (("settings", settings), ("instant", args.instant))
        if name in params
    }
    _output_result(job(spark, args.data, **options), args.result)


def _load(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    source = JsonLinesSource(args.data) if args.data else settings.source_database
    _output_result(load_relational(spark, source, settings.output_dir), args.result)


def _held(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    output_dir = settings.output_dir
    courier = Courier(
        ReconciledTables(spark, output_dir).outbox,
        Webhook.configured(spark, output_dir, settings),
    )
    if args.give_up is not None:
        if courier.pending().filter(f"envelope_seq = {args.give_up}").isEmpty():
            raise SystemExit(f"no call is waiting for envelope {args.give_up}")
        courier.give_up(args.give_up, args.reason)
    columns = (
        "feed",
        "envelope_seq",
        "version",
        "action",
        "n_attempts",
        "attempted_at",
        "http_status",
        "error_text",
    )
    _output_result(
        courier.cursors().select(*columns, "n_held").sort("n_held", ascending=False),
        args.result,
    )


def _stream(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    job = _build_stream_job(spark, settings, args)
    if args.every is None:
        job.catch_up()
        _output_result(job.result(), args.result)
    else:
        job.start(timedelta(seconds=args.every)).awaitTermination()


def _build_stream_job(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> StreamJob:
    """Build the selected streaming job, using the tables in the data folder as streaming sources."""
    job = STREAM_JOBS[args.job]
    output_dir = settings.output_dir

    def read_stream(table: str) -> DataFrame:
        is_job_output = not glob(spark, args.data, f"{table}.parquet") and glob(
            spark, args.data, table
        )
        return stream_table(
            spark,
            f"{args.data}/{table}{'/run=*/attempt=*' if is_job_output else '.parquet'}",
            table,
        )

    def add_clock_events(df: DataFrame, ts_col: str = "ts") -> DataFrame:
        df = with_heartbeats(df, ts_col) if args.heartbeats else df
        return with_ticks(df) if args.timers and ts_col == "ts" else df

    match args.job:
        case "ingest_messages":
            return job(stream_lines(spark, args.data), output_dir, settings)
        case "reconcile_stream" | "reconcile_on_the_clock":
            reconciler = Reconciler.for_site(spark, args.data, settings)
            messages = filter_subscribed_messages(
                read_stream("messages"), (*settings.subscriptions, HEARTBEAT_TOPIC)
            )
            return job(
                add_clock_events(messages),
                reconciler,
                Webhook.configured(spark, output_dir, settings),
            )
        case "live_catalog" | "published_catalog":
            return job(
                read_stream("inspections"),
                lambda: read_table(spark, args.data, "instruments"),
                output_dir,
                settings,
            )
        case "reading_alerts":
            return job(
                read_stream("messages"),
                read_table(spark, args.data, "inspections"),
                output_dir,
                settings,
            )
        case "overdue_deliveries":
            outbox = add_clock_events(read_stream("outbox"), "flushed_at")
            return job(
                outbox,
                add_clock_events(read_stream("delivery_attempts"), "attempted_at"),
                output_dir,
                settings,
            )
    return job(add_clock_events(read_stream("messages")), output_dir, settings)


def _output_result(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data",
        help="folder of the input; without it, load reads the settings' source_database",
    )
    common.add_argument("--output", help="folder for the tables that the job keeps")
    common.add_argument(
        "--result",
        help="new folder for the result as Parquet; without it the top is shown",
    )
    common.add_argument("--settings", help="TOML file with settings")
    common.add_argument("--master", help="Spark master, unless started by spark-submit")

    parser = argparse.ArgumentParser(
        prog="phreatic", description="Spark jobs for field inspections."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", parents=[common], help="run a batch job")
    run.add_argument("job", choices=batch_jobs(), metavar="job")
    run.add_argument(
        "--instant",
        type=datetime.fromisoformat,
        help="for a rollback, the moment in UTC to go back to",
    )
    run.set_defaults(action=_run)
    stream = commands.add_parser("stream", parents=[common], help="run a streaming job")
    stream.add_argument("job", choices=STREAM_JOBS, metavar="job")
    stream.add_argument(
        "--every",
        type=float,
        help="keep running, with this many seconds between batches",
    )
    stream.add_argument(
        "--heartbeats", action="store_true", help="let event time follow the clock"
    )
    stream.add_argument(
        "--timers",
        action="store_true",
        help="settle what a feed has open once it has gone idle",
    )
    stream.set_defaults(action=_stream)
    load = commands.add_parser(
        "load", parents=[common], help="load the source database or extracts of it"
    )
    load.set_defaults(action=_load)
    held = commands.add_parser(
        "held",
        parents=[common],
        help="list the feeds whose calls of the webhook are held up",
    )
    held.add_argument(
        "--give-up",
        type=int,
        metavar="SEQ",
        help="first drop this envelope's call, while no job runs",
    )
    held.add_argument(
        "--reason",
        default="given up by hand",
        help="what to record for the call that is dropped",
    )
    held.set_defaults(action=_held)
    return parser
