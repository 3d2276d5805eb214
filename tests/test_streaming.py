"""Tests for the streaming jobs. Unless noted, each job is stopped and restarted between micro-batches."""

import hashlib
import json
import time
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from phreatic.sinks.topics import RetainedTopics
from phreatic.sources.json_lines import stream_lines
from phreatic.sources.tables import read_table, stream_table
from phreatic.streaming import alerts, monitors
from phreatic.streaming.catalog import live_catalog, published_catalog
from phreatic.streaming.clocks import (
    HEARTBEAT_TOPIC,
    TICK_TOPIC,
    FeedClocks,
    with_ticks,
)
from phreatic.streaming.ingest import ingest_messages
from phreatic.streaming.reconcile import reconcile_on_the_clock, reconcile_stream
from tests.support.tables import (
    assert_rows_equal,
    at,
    make_envelope,
    list_data_files,
    frame,
    photo,
    make_raw_envelope,
    write_tables,
)

HOUR_SECONDS = 3600


class StreamingHarness:
    """Test harness that runs streaming jobs against a landing directory and an output directory."""

    def __init__(self, spark, home):
        self.spark = spark
        self.landing = home / "landing"
        self.output = str(home / "output")

    def open(self, table):
        (self.landing / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        return stream_table(self.spark, f"{self.landing}/{table}.parquet", table)

    def feed(self, job, **tables):
        write_tables(self.landing, **tables)
        job.catch_up()
        return job.result()

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after the last batch wrote all its output."""
        commits = list(Path(self.output).glob("progress/*/commits/[0-9]*"))
        latest_commit = max(commits, key=lambda commit: int(commit.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def streams(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def make_heartbeat(seconds, feed=None):
    return None, feed, at(seconds), HEARTBEAT_TOPIC, None


def make_tick(seconds):
    return None, None, at(10**8 + seconds), TICK_TOPIC, None


def test_feed_timer_expires_only_after_idle_timeout(spark, streams, settings):
    clocks = FeedClocks(spark, streams.output, settings, patience=timedelta(seconds=40))
    deadlines_df = frame(
        spark,
        "feed string, deadline timestamp_ntz",
        [(feed, at(40)) for feed in ("a", "b", "earlier")],
    )
    batches = [
        ([photo(1, 0, 7, feed="earlier")], []),
        ([make_tick(0)], []),
        ([photo(2, 0, 7), photo(3, 0, 7, feed="b"), make_tick(50)], []),
        ([make_tick(101)], ["earlier"]),
        ([photo(4, 1, 7)], []),
        ([make_tick(150)], ["earlier"]),
        (
            [
                (5, "b", at(0), "ping", None),
                (6, "b", at(10**9), TICK_TOPIC, None),
                make_tick(151),
            ],
            ["earlier", "b"],
        ),
        ([make_tick(251)], ["earlier", "b", "a"]),
    ]
    for batch_id, (batch, expired_feeds) in enumerate(batches, start=1):
        for _ in ("first try", "after a crash"):
            flag_expired = clocks.advance(frame(spark, "messages", batch), batch_id)
            assert_rows_equal(
                flag_expired(deadlines_df, "deadline").filter("is_over").select("feed"),
                zip(expired_feeds),
            )
    assert clocks.timers.read().isEmpty()


def test_ticks_flush_last_session_of_idle_feed_regardless_of_event_time(
    streams, settings
):
    zero_lateness_settings = replace(settings, lateness=timedelta(0))
    job = monitors.session_log(
        with_ticks(streams.open("messages")), streams.output, zero_lateness_settings
    )
    write_tables(
        streams.landing,
        messages=[make_envelope(1, 0, 7), make_envelope(2, 10**10, 7, feed="b")],
    )
    query = job.start(timedelta(seconds=1))
    deadline = time.monotonic() + 120
    try:
        while job.result().count() < 2:
            assert time.monotonic() < deadline and not query.awaitTermination(1)
    finally:
        query.stop()


def test_session_is_written_after_it_closes(streams):
    job = monitors.session_log(streams.open("messages"), streams.output)
    assert streams.feed(
        job,
        messages=[
            make_envelope(5, 0, 7),
            photo(4, 0, 7),
            make_envelope(6, 0, 7, feed="b"),
        ],
    ).isEmpty()
    second_batch = [
        make_envelope(5, 0, 7),
        make_envelope(1, 2, 8),
        photo(2, 4.000001, 7),
        make_raw_envelope(3, 3, ""),
    ]
    streams.feed(
        job,
        messages=[
            *second_batch,
            make_raw_envelope(7, 1, "0", feed="b"),
            make_heartbeat(100),
        ],
    )
    assert_rows_equal(
        streams.feed(job, messages=[make_heartbeat(900)]),
        [
            ("a", 4, at(0), at(4), 2, 1, 1),
            ("a", 2, at(4.000001), at(6.000001), 0, 1, None),
            ("b", 6, at(0), at(3), 2, 0, None),
        ],
    )


def test_late_message_merges_previously_written_sessions(streams):
    job = monitors.session_log(streams.open("messages"), streams.output)
    assert (
        streams.feed(
            job,
            messages=[
                make_envelope(1, 0, 7),
                photo(2, 4, 7),
                make_heartbeat(99 * HOUR_SECONDS),
            ],
        ).count()
        == 2
    )
    streams.forget_last_commit()
    assert_rows_equal(
        streams.feed(job, messages=[photo(3, 2, 8), photo(2, 4, 7)]),
        [("a", 1, at(0), at(6), 1, 2, 1)],
    )


def test_hourly_traffic_deduplicates_messages_and_excludes_heartbeats(streams):
    job = monitors.hourly_traffic(streams.open("messages"), streams.output)
    first_batch = [
        make_raw_envelope(1, 0, '"é"'),
        make_raw_envelope(2, HOUR_SECONDS - 0.000001, None),
        (3, "a", at(HOUR_SECONDS), "ping", "x"),
    ]
    streams.feed(job, messages=first_batch)
    result_df = streams.feed(
        job,
        messages=[
            *first_batch[1:],
            make_heartbeat(HOUR_SECONDS + 5),
            make_heartbeat(9 * HOUR_SECONDS),
        ],
    )
    assert_rows_equal(
        result_df,
        [(at(0), "readings", 2, 1, 4, 4), (at(HOUR_SECONDS), "other", 1, 0, 1, 1)],
    )
    pre_epoch_offset = -486_000 * HOUR_SECONDS
    result_df = streams.feed(
        job,
        messages=[
            first_batch[0],
            make_raw_envelope(4, 1, "12345"),
            make_raw_envelope(5, pre_epoch_offset + 1, "1"),
        ],
    )
    expected = [
        (at(pre_epoch_offset), "readings", 1, 0, 1, 1),
        (at(0), "readings", 3, 1, 9, 5),
    ]
    assert_rows_equal(result_df.filter("kind = 'readings'"), expected)


def test_silent_feed_alert_stays_open_until_feed_resumes(streams):
    job = monitors.silent_feeds(streams.open("messages"), streams.output)
    messages_at_threshold = [
        photo(1, 0, 7),
        photo(2, 72 * HOUR_SECONDS, 7, feed="b"),
        make_heartbeat(99 * HOUR_SECONDS),
    ]
    assert streams.feed(job, messages=messages_at_threshold).isEmpty()
    assert_rows_equal(
        streams.feed(job, messages=[photo(3, 73 * HOUR_SECONDS, 7, feed="b")]),
        [("a", at(0), at(72 * HOUR_SECONDS), None)],
    )
    result_df = streams.feed(
        job, messages=[make_raw_envelope(4, 80 * HOUR_SECONDS, None)]
    )
    assert_rows_equal(
        result_df, [("a", at(0), at(72 * HOUR_SECONDS), at(80 * HOUR_SECONDS))]
    )


def test_missing_photos_uses_inclusive_window_bounds(streams):
    job = alerts.missing_photos(streams.open("messages"), streams.output)
    envelope = make_envelope(
        1,
        0,
        *({"id": reading_id, "foto": "x"} for reading_id in "abcdef"),
        {"id": "g", "foto": ""},
    )
    streams.feed(
        job,
        messages=[
            envelope,
            photo(2, -600, "a"),
            photo(3, -600.000001, "b"),
            photo(4, 0, "e", feed="z"),
        ],
    )
    resent_photos = [photo(100 + second, second, "f") for second in range(50)]
    streams.feed(
        job,
        messages=[
            envelope,
            photo(5, 600, "c"),
            photo(6, 600.000001, "d"),
            *resent_photos,
            make_heartbeat(700),
        ],
    )
    result_df = streams.feed(job, messages=[make_heartbeat(9 * HOUR_SECONDS)])
    assert_rows_equal(
        result_df,
        [
            ("a", 1, "PP", position, "abcdef"[position], at(600))
            for position in (1, 3, 4)
        ],
    )
    late_messages = [
        envelope,
        photo(7, 5, "b"),
        make_envelope(8, 9, {"id": "a", "foto": "x"}),
        make_heartbeat(9 * HOUR_SECONDS),
    ]
    assert_rows_equal(
        streams.feed(job, messages=late_messages).select("envelope_seq", "reading_id"),
        [(1, "d"), (1, "e"), (8, "a")],
    )


def test_overdue_deliveries_counts_only_attempts_within_delivery_window(streams):
    job = alerts.overdue_deliveries(
        streams.open("outbox"), streams.open("delivery_attempts"), streams.output
    )

    def make_attempt(attempt_id, seq, seconds, status):
        return attempt_id, seq, at(seconds), status, None, None

    streams.feed(
        job,
        outbox=[(seq, "a", at(0), "{}") for seq in (1, 2, 3, 4)],
        delivery_attempts=[
            make_attempt(1, 1, 0, 503),
            make_attempt(2, 2, 0, None),
            make_attempt(3, 3, -1, 200),
            make_attempt(4, 99, 0, 200),
        ],
    )
    later_attempts = [
        make_attempt(2, 2, 0, None),
        make_attempt(5, 1, 300, 204),
        make_attempt(6, 2, 300.000001, 200),
        make_attempt(7, 2, 9, 500),
    ]
    result_df = streams.feed(
        job,
        outbox=[(None, None, at(HOUR_SECONDS), None)],
        delivery_attempts=[
            *later_attempts,
            make_attempt(None, None, HOUR_SECONDS, None),
        ],
    )
    assert_rows_equal(
        result_df, [(2, "a", at(300), 2), (3, "a", at(300), 0), (4, "a", at(300), 0)]
    )
    result_df = streams.feed(
        job,
        delivery_attempts=[
            make_attempt(8, 3, 7, 200),
            make_attempt(9, 4, 7, 500),
            make_attempt(7, 2, 9, 500),
        ],
    )
    assert_rows_equal(result_df, [(2, "a", at(300), 2), (4, "a", at(300), 1)])


def test_reading_alerts_flags_outliers_beyond_tukey_outer_fences(spark, streams):
    history = [
        (code, date(2024, 1, day), float(day), at(0))
        for code in (1, 2)
        for day in range(1, 12 - code)
    ]
    job = alerts.reading_alerts(
        streams.open("messages"), frame(spark, "inspections", history), streams.output
    )
    readings = (
        (1, 23),
        (1, 23.00001),
        (1, -12),
        (1, -13),
        (2, 999),
        (3, 999),
        (1, "999"),
    )
    message = make_envelope(
        1, 0, *({"CD_PIEZOMETRO": code, "valor": value} for code, value in readings)
    )
    streams.feed(job, messages=[message])
    streams.forget_last_commit()
    expected = [
        (1, "PP", 1, 1, 23.00001, 3.0, 8.0, "high"),
        (1, "PP", 3, 1, -13.0, 3.0, 8.0, "low"),
    ]
    late_message = make_envelope(
        2, -99 * HOUR_SECONDS, {"CD_PIEZOMETRO": 1, "valor": 50}
    )
    assert_rows_equal(
        streams.feed(job, messages=[message, late_message]),
        [*expected, (2, "PP", 0, 1, 50.0, 3.0, 8.0, "high")],
    )


def test_live_catalog_keeps_latest_inspection_regardless_of_arrival_order(
    spark, streams
):
    instruments_df = frame(
        spark,
        "instruments",
        [(code, None, None, b"PP ", "A", 18) for code in (1, 2, 3, 3)],
    )
    job = live_catalog(streams.open("inspections"), instruments_df, streams.output)
    day1, day2 = date(2025, 1, 1), date(2025, 1, 2)
    streams.feed(
        job,
        inspections=[
            (1, day2, 3.0, at(0)),
            (2, day1, 9.0, at(0)),
            (4, day1, 1.0, at(0)),
        ],
    )
    late_inspections = [
        (1, day1, 9.0, at(1)),
        (1, day2, 5.0, at(1)),
        (2, day2, float("nan"), at(1)),
        (3, None, 1.0, at(1)),
    ]
    expected = [(1, day2, 5.0), (2, day2, None), (3, None, None)]
    assert_rows_equal(
        streams.feed(job, inspections=late_inspections)
        .filter("topic = 'site/lista/PP'")
        .drop("topic"),
        expected,
    )


def test_live_catalog_includes_earlier_readings_of_newly_registered_instrument(
    spark, streams
):
    def build_job(*codes):
        instruments_df = frame(
            spark, "instruments", [(code, None, None, b"PP", "A", 18) for code in codes]
        )
        return live_catalog(streams.open("inspections"), instruments_df, streams.output)

    streams.feed(build_job(1), inspections=[(2, date(2025, 1, 1), 9.0, at(0))])
    assert_rows_equal(
        streams.feed(build_job(2)).select("cd_piezometro", "qt_leitura"), [(2, 9.0)]
    )


def test_published_catalog_tracks_registry_and_republishes_only_changed_topics(
    spark, streams
):
    def read_registry():
        return frame(
            spark,
            "instruments",
            [(code, None, None, *row, 18) for code, row in registry.items()],
        )

    def run_catalog_job(**tables):
        records_df = streams.feed(job, **tables)
        return records_df.selectExpr(
            "substring_index(topic, '/', -1)", "cd_piezometro", "qt_leitura"
        )

    def get_publish_times():
        topics_df = RetainedTopics(spark, f"{streams.output}/topics").payloads()
        return dict(topics_df.select("topic", "published_at").collect())

    registry = {
        1: (b"PP", "A"),
        9000: (b"PP", "A"),
        3: (b"GONE", "A"),
        4: (b"SAME", "A"),
    }
    job = published_catalog(streams.open("inspections"), read_registry, streams.output)
    day = date(2025, 1, 1)
    inspections = [(code, day, float(code), at(0)) for code in (1, 3, 5)]
    expected = [("PP", 1, 1.0), ("PP", 9000, None), ("GONE", 3, 3.0), ("SAME", 4, None)]
    assert_rows_equal(run_catalog_job(inspections=inspections), expected)
    initial_publish_times = get_publish_times()

    registry |= {9000: (b"PP", "I"), 3: (b"PR", "A"), 5: (b"PR", "A")}
    expected = [
        ("PP", 1, 1.0),
        ("GONE", 3, 3.0),
        ("SAME", 4, None),
        ("PR", 3, 7.0),
        ("PR", 5, 5.0),
    ]
    assert_rows_equal(
        run_catalog_job(inspections=[(3, day, 7.0, at(1)), (5, day, 2.0, at(1))]),
        expected,
    )
    assert {
        topic
        for topic, _ in initial_publish_times.items() & get_publish_times().items()
    } == {"site/lista/GONE", "site/lista/SAME"}

    files_before_replay = list_data_files(streams.output)
    streams.forget_last_commit()
    assert_rows_equal(run_catalog_job(), expected)
    assert list_data_files(streams.output) == files_before_replay


def test_ingest_deduplicates_subscribed_messages_and_quarantines_malformed_lines(
    spark, tmp_path
):
    def make_line(seq, topic="site/campo/fotos", payload="é\n"):
        return json.dumps(
            {
                "seq": seq,
                "feed": "a",
                "ts": at(0.000001).isoformat(),
                "topic": topic,
                "payload": payload,
            }
        )

    # These malformed lines are synthetic test data.
    malformed_lines = [
        "not json",
        make_line(8)[:-1],
        make_line(9) + " x",
        make_line("nine"),
        make_line(None),
        "[]",
        '{"seq": 10}',
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ingest_messages(
        stream_lines(spark, str(landing_dir)), str(tmp_path / "output")
    )
    lines_by_file = {
        "1": [
            make_line(1),
            make_line(1),
            make_line(2, "site/campo/fotos2"),
            *malformed_lines,
        ],
        "2": [make_line(1), make_line(3, payload=None)],
    }
    for filename, lines in lines_by_file.items():
        (landing_dir / filename).write_text("\n".join(lines))
        job.catch_up()

    common_fields = (
        "a",
        at(0.000001),
        at(0).date(),
        "site/campo/fotos",
        "site/campo/fotos/#",
    )
    assert_rows_equal(
        job.result(),
        [
            (1, *common_fields, hashlib.sha256("é\n".encode()).hexdigest()),
            (3, *common_fields, None),
        ],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "output" / "unreadable_lines"))
    assert_rows_equal(
        quarantine_df.select("line"), [(line,) for line in malformed_lines]
    )
