"""Tests for reports, using small hand-computed cases with boundary values."""

import json
from datetime import date, datetime, timedelta

from phreatic.plans.catalog.history import catalog_history, latest_inspection_rows
from phreatic.plans.catalog.publishing import catalog_diff
from phreatic.plans.delivery.reports import delivery_report, webhook_outages
from phreatic.plans.inspections.levels import (
    month_start_levels,
    reading_outliers,
    stuck_readings,
)
from phreatic.plans.messages.readings import lost_readings, reading_validation
from phreatic.plans.messages.traffic import resent_messages
from phreatic.plans.messages.uploads import last_photo_per_id
from phreatic.plans.photos.audit import store_audit_check
from phreatic.plans.reconciliation.jobs import reconcile_single_buffer
from phreatic.plans.reconciliation.reports import (
    pending_backlog,
    photo_expiry_sweep,
    photo_fates,
)
from tests.support.tables import (
    assert_rows_equal,
    at,
    make_envelope,
    photo,
    make_raw_envelope,
    write_tables,
)

DAY_SECONDS = 86400
SECONDS_TO_MIDNIGHT = DAY_SECONDS // 2


def _make_attempt(attempt_id, seq, seconds, status):
    return attempt_id, seq, at(seconds), status, None, None


def _make_date(day):
    return date(2025, 3, day)


def test_load_at_exactly_6am_is_included_in_same_day_refresh(spark, tmp_path):
    six_am_sao_paulo = datetime(2025, 3, 10, 9)
    microsecond = timedelta(microseconds=1)
    inspections = [
        (1, _make_date(1), 1.0, six_am_sao_paulo),
        (1, _make_date(1), 2.0, six_am_sao_paulo + microsecond),
        (1, date(2025, 2, 1), 9.0, six_am_sao_paulo + timedelta(days=3)),
        (1, _make_date(2), None, six_am_sao_paulo + timedelta(days=5)),
        (2, None, 1.0, six_am_sao_paulo),
    ]
    instruments = [(code, None, None, None, "A", 18) for code in (1, 2)]
    assert_rows_equal(
        catalog_history(
            spark,
            write_tables(tmp_path, instruments=instruments, inspections=inspections),
        ),
        [
            (1, _make_date(10), _make_date(11), _make_date(1), 1.0),
            (1, _make_date(11), _make_date(15), _make_date(1), 2.0),
            (1, _make_date(15), None, _make_date(2), None),
        ],
    )


def test_catalog_diff_distinguishes_removed_from_stale_records(spark, tmp_path):
    def to_json_array(*records):
        field_names = ("CD_PIEZOMETRO", "DT_INSPECAO", "QT_LEITURA")
        return json.dumps([dict(zip(field_names, record)) for record in records])

    inspected_at = "2025-03-01T00:00:00.000Z"
    data_dir = write_tables(
        tmp_path,
        instruments=[(code, None, None, b"PP", "A", 18) for code in (1, 2, 3, 4)],
        inspections=[(code, _make_date(1), 5.0, at(0)) for code in (1, 2)],
        retained_topics=[
            (
                "site/lista/PP",
                to_json_array(
                    (1, inspected_at, 4),
                    (1, inspected_at, 5),
                    (2, inspected_at, None),
                    (3,),
                    (5,),
                ),
                at(0),
            ),
            ("site/lista/PV", to_json_array((4, inspected_at, 1.5)), at(0)),
        ],
    )
    assert_rows_equal(
        catalog_diff(spark, data_dir),
        [
            ("site/lista/PP", 1, "unchanged", _make_date(1), _make_date(1), 5.0, 5.0),
            ("site/lista/PP", 2, "changed", _make_date(1), _make_date(1), None, 5.0),
            ("site/lista/PP", 3, "unchanged", None, None, None, None),
            ("site/lista/PP", 4, "added", None, None, None, None),
            ("site/lista/PP", 5, "removed", None, None, None, None),
            ("site/lista/PV", 4, "stale", _make_date(1), None, 1.5, None),
        ],
    )


def test_delivery_report_floors_delays_and_groups_by_flush_date(spark, tmp_path):
    outbox = [(seq, "a", at(0), "{}") for seq in (1, 2, 3, 4)] + [
        (5, "a", at(SECONDS_TO_MIDNIGHT), "{}")
    ]
    attempts = [
        _make_attempt(1, 1, -0.0005, 200),
        _make_attempt(2, 1, 9, 299),
        _make_attempt(3, 2, 1, 300),
        _make_attempt(4, 2, 1, 200),
    ]
    attempts += [
        _make_attempt(4, 2, 1, 200),
        _make_attempt(5, 3, 1, None),
        _make_attempt(6, 5, SECONDS_TO_MIDNIGHT, 199),
        _make_attempt(7, 99, 0, 200),
    ]
    assert_rows_equal(
        delivery_report(
            spark, write_tables(tmp_path, outbox=outbox, delivery_attempts=attempts)
        ),
        [
            (_make_date(1), 4, 1, 2, 1, 1, 499.5, 1000),
            (_make_date(2), 1, 0, 0, 0, 0, None, None),
        ],
    )


def test_outage_requires_three_consecutive_failures(spark, tmp_path):
    statuses = (500, 500, 200, None, 300, 503, 299, 199, None, None, 500)
    attempts = [
        _make_attempt(i, i // 2, i // 2, status) for i, status in enumerate(statuses)
    ]
    assert_rows_equal(
        webhook_outages(
            spark, write_tables(tmp_path, delivery_attempts=attempts + attempts[:2])
        ),
        [(3, at(1), at(2), at(3), 3, 1, 2), (7, at(3), at(5), None, 4, 2, 3)],
    )


def test_backlog_counts_photo_until_flush_date(spark, tmp_path):
    messages = [
        photo(1, 0, 7, b"1"),
        photo(2, 10, 7, b"22"),
        photo(3, 20, 8, b"4444"),
        make_envelope(4, SECONDS_TO_MIDNIGHT - 2, 7),
    ]
    messages.append(photo(5, 3 * DAY_SECONDS, 8, b""))
    assert_rows_equal(
        pending_backlog(spark, write_tables(tmp_path, messages=messages)),
        [
            (_make_date(1), 3, 1, 0, 2, 6),
            (_make_date(2), 0, 0, 1, 1, 4),
            (_make_date(4), 1, 1, 0, 1, 0),
        ],
    )


def test_month_start_levels_are_interpolated_across_gaps_up_to_120_days(
    spark, tmp_path
):
    start_date = date(2025, 1, 2)
    inspections = [
        (1, start_date, 0.0),
        (1, start_date + timedelta(days=120), 120.0),
        (2, start_date, 0.0),
    ]
    inspections += [
        (2, start_date + timedelta(days=121), 121.0),
        (3, _make_date(1), 1.0),
        (3, _make_date(1), 2.0),
    ]
    interpolated_rows = [
        (1, date(2025, month, 1), level, True)
        for month, level in ((2, 30.0), (3, 58.0), (4, 89.0), (5, 119.0))
    ]
    assert_rows_equal(
        month_start_levels(
            spark,
            write_tables(tmp_path, inspections=[(*row, at(0)) for row in inspections]),
        ),
        [*interpolated_rows, (3, _make_date(1), 2.0, False)],
    )


def test_single_buffer_shares_envelopes_photos_and_files_across_feeds(spark, tmp_path):
    messages = [
        make_envelope(1, 0, 7),
        photo(2, 2, 7),
        make_envelope(3, 4, 7, 8, 9, feed="b"),
        make_envelope(4, 6.000001, 7),
    ]
    data_dir = write_tables(
        tmp_path, messages=messages, stored_photos=[("c", "8.jpg", b"", at(0))]
    )
    assert_rows_equal(
        reconcile_single_buffer(spark, data_dir),
        [
            ("b", 3, "PP", 0, "7", "fresh", 2, "a"),
            ("b", 3, "PP", 1, "8", "stored", None, None),
            ("b", 3, "PP", 2, "9", "none", None, None),
            ("a", 4, "PP", 0, "7", "stored", None, None),
        ],
    )


def test_detects_resends_by_feed_topic_and_payload(spark, tmp_path):
    messages = [
        make_envelope(9, 0, 7),
        make_envelope(9, 0, 7),
        make_envelope(2, 1.9999, 7),
        make_envelope(3, 60, 7),
        make_envelope(4, 0, 8),
    ]
    messages += [
        make_envelope(5, 0, 7, feed="b"),
        photo(6, 0, 1),
        photo(7, 0, 1),
        photo(8, 0, 2),
    ]
    assert_rows_equal(
        resent_messages(spark, write_tables(tmp_path, messages=messages)),
        [
            (2, "a", "readings", 9, 1999, 3),
            (3, "a", "readings", 9, 60000, 3),
            (7, "a", "photo", 6, 0, 2),
        ],
    )


def test_photo_expires_only_after_exceeding_ttl(spark, tmp_path):
    messages = [
        photo(1, 0, 7),
        make_envelope(2, 58, 7),
        photo(3, 0, 8, b"12345"),
        photo(4, 40, 9, b"12"),
        make_envelope(5, 100),
    ]
    assert_rows_equal(
        photo_expiry_sweep(
            spark, write_tables(tmp_path, messages=messages), lifetimes_s=(59, 60, 100)
        ),
        [(59, 1, 2, 7), (60, 0, 1, 5), (100, 0, 0, 0)],
    )


def test_latest_inspection_rows_include_all_ties(spark, tmp_path):
    instruments = [
        (code, None, None, None, status, 18)
        for code, status in ((1, "A "), (1, "A "), (2, "A"), (3, " A"))
    ]
    tied_rows = [(1, date(2060, 1, 1), value, at(0)) for value in (2.0, 2.0, None)]
    inspections = [
        *tied_rows,
        (1, _make_date(1), 9.0, at(9)),
        (2, None, 1.0, at(0)),
        (3, _make_date(1), 1.0, at(0)),
    ]
    result_df = latest_inspection_rows(
        spark, write_tables(tmp_path, instruments=instruments, inspections=inspections)
    )
    assert_rows_equal(result_df, [*tied_rows, (2, None, None, None)])


def test_last_photo_orders_by_timestamp_and_counts_equivalent_encodings_once(
    spark, tmp_path
):
    def make_upload(seq, seconds, body):
        return (
            seq,
            "a",
            at(seconds),
            "site/campo/fotos/7",
            json.dumps({"fotoBase64": body}),
        )

    messages = [
        make_upload(9, 0, "/+8="),
        make_upload(1, 5, "_-8"),
        *[make_upload(2, 5, "AQ==")] * 2,
        make_upload(3, 6, "A"),
    ]
    result_df = last_photo_per_id(
        spark, write_tables(tmp_path, messages=[*messages, photo(4, 0, "7 ", b"")])
    )
    assert_rows_equal(
        result_df, [("a", "7", 2, at(5), 1, 3, 2), ("a", "7 ", 4, at(0), 0, 1, 1)]
    )


def test_photo_is_pending_until_flushed_or_replaced(spark, tmp_path):
    messages = [
        photo(1, 0, 7),
        photo(2, 10.0009, 7),
        make_envelope(3, 20, 7),
        photo(4, 21.5, 8),
        photo(5, 30, 7),
    ]
    assert_rows_equal(
        photo_fates(spark, write_tables(tmp_path, messages=messages)).drop("feed"),
        [
            (1, "7", "replaced", None, at(10.0009), 10_000),
            (2, "7", "consumed", 3, at(23.5), 13_499),
            (4, "8", "pending", None, None, None),
            (5, "7", "pending", None, None, None),
        ],
    )


def test_reading_is_lost_only_if_its_feed_never_delivers_its_id(spark, tmp_path):
    versions = (
        {"id": "lost", "CD_PIEZOMETRO": code, "valor": code / 2} for code in (1, 3)
    )
    messages = [
        make_envelope(1, -9, "earlier"),
        make_envelope(2, 0, "earlier", "later", "lost"),
        make_envelope(3, 1, *versions, {}),
    ]
    messages += [
        make_raw_envelope(4, 2, "0"),
        make_envelope(5, 9, "later"),
        make_envelope(6, 9, "lost", feed="b"),
    ]
    result_df = lost_readings(spark, write_tables(tmp_path, messages=messages))
    assert_rows_equal(
        result_df,
        [("a", "lost", 3, 3, 3, 1.5, 4), ("a", "undefined", 1, 3, None, None, 4)],
    )


def test_reading_validation_reports_each_problem_type(spark, tmp_path):
    valid_reading = {"CD_PIEZOMETRO": 1, "valor": 0}
    invalid_cases = {
        "missing_id": {"id": ""},
        "unsafe_id": {"id": "a\\b"},
        "misrouted_id": {"id": "leituras-1"},
        "repeated_id": {"id": "sound"},
        "no_value": {"valor": "1.5"},
        "no_code": {"CD_PIEZOMETRO": 0},
        "unknown_instrument": {"CD_PIEZOMETRO": 9},
        "not_in_catalog": {"CD_PIEZOMETRO": 2},
        "wrong_category": {"CD_PIEZOMETRO": 3},
    }
    readings = [
        valid_reading | {"id": name} | overrides
        for name, overrides in ({"sound": {}} | invalid_cases).items()
    ]
    instruments = [
        (1, None, None, b"PP ", "A", 18),
        (2, None, None, b"PP", "A", 19),
        (3, None, None, b"pp", "A", 18),
    ]
    data_dir = write_tables(
        tmp_path, messages=[make_envelope(1, 0, *readings)], instruments=instruments * 2
    )
    assert_rows_equal(
        reading_validation(spark, data_dir).select("reading_pos", "problem"),
        enumerate(invalid_cases, start=1),
    )


def _make_inspection_series(code, values):
    return [
        (code, _make_date(day), value, at(0))
        for day, value in enumerate(values, start=1)
    ]


def test_flags_outliers_above_modified_z_score_threshold(spark, tmp_path):
    # With median 5.5 and median absolute deviation 2.5, the threshold of 3.5 is 12.97 from the median.
    values = [-7.4, *map(float, range(2, 10)), 18.5]
    inspections = (
        _make_inspection_series(1, values)
        + _make_inspection_series(2, [*values[:8], 999.0])
        + _make_inspection_series(3, [1.0] * 9 + [999.0])
    )
    result_df = reading_outliers(spark, write_tables(tmp_path, inspections=inspections))
    assert_rows_equal(
        result_df, [(1, _make_date(10), 18.5, 5.5, 2.5, 13 / 1.4826 / 2.5)]
    )


def test_flags_five_equal_daily_values_as_stuck_ignoring_nulls(spark, tmp_path):
    values = [1.0, 1.0, None, 1.0, 1.0, 1.0, *[2.0] * 4, *[1.0] * 6]
    result_df = stuck_readings(
        spark,
        write_tables(
            tmp_path,
            inspections=_make_inspection_series(1, values)
            + _make_inspection_series(1, [0.0, 1.0]),
        ),
    )
    assert_rows_equal(
        result_df,
        [
            (1, _make_date(1), _make_date(6), 5, 1.0, False),
            (1, _make_date(11), _make_date(16), 6, 1.0, True),
        ],
    )


def test_store_audit_check_reports_each_file_status(spark, tmp_path):
    stored_photos = [
        ("a", name, b"12", at(0))
        for name in ("unaudited", "conflicting", "reuploaded", "ok")
    ]
    audited_files = [
        ("OK", 1),
        ("conflicting", 1),
        ("conflicting", 2),
        ("reuploaded", 0),
        ("reuploaded", 1),
        ("ok", 0),
    ]
    audit_rows = [
        (i, "a", code, name, None, at(-(i // 2)))
        for i, (name, code) in enumerate(audited_files)
    ]
    assert_rows_equal(
        store_audit_check(
            spark,
            write_tables(tmp_path, stored_photos=stored_photos, photo_audit=audit_rows),
        ).drop("feed"),
        [
            ("unaudited", "unaudited", 0, 0, None, 2),
            ("OK", "missing_file", 1, 1, 0, None),
            ("conflicting", "conflicting", 2, 2, 1, 2),
            ("reuploaded", "reuploaded", 2, 1, 3, 2),
            ("ok", "ok", 1, 0, 5, 2),
        ],
    )
