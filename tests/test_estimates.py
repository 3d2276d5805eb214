"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from collections import defaultdict

from phreatic.plans.inspections.summaries import (
    approx_inspected_instruments,
    approx_reading_quantiles,
)
from phreatic.plans.messages.uploads import approx_photo_volume
from tests.support import model
from tests.support.tables import read_rows


def _is_close_count(estimate, items):
    return abs(estimate - len(set(items))) <= max(2, 0.05 * len(set(items)))


def _is_close_quantile(estimate, values, quantile):
    ranks = [
        rank for rank, value in enumerate(sorted(values), start=1) if value == estimate
    ]
    return any(
        abs(rank - quantile * len(values)) <= 0.001 * len(values) + 1 for rank in ranks
    )


def test_approx_inspected_instruments_within_error_bounds(spark, data_dir):
    codes_by_period = defaultdict(list)
    for code, day, _, _ in read_rows(data_dir, "inspections"):
        if code is not None and day is not None:
            for period in (
                ("month", f"{day:%Y-%m}"),
                ("year", f"{day:%Y}"),
                ("total", "all"),
            ):
                codes_by_period[period].append(code)
    rows = approx_inspected_instruments(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*period, len(codes)) for period, codes in codes_by_period.items()
    )
    assert all(
        _is_close_count(row.approx_instruments, codes_by_period[row[:2]])
        for row in rows
    )


def test_approx_reading_quantiles_within_error_bounds(spark, data_dir):
    type_by_code = {
        row[0]: (row[3] or b"").decode("cp1252").strip() or "OUTROS"
        for row in read_rows(data_dir, "instruments")
    }
    readings = defaultdict(list)
    for code, day, value, _ in read_rows(data_dir, "inspections"):
        if (
            code in type_by_code
            and day is not None
            and value is not None
            and math.isfinite(value)
        ):
            readings[type_by_code[code], day.year].append(value)
    rows = approx_reading_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, len(values)) for group, values in readings.items()
    )
    for row in rows:
        assert all(
            _is_close_quantile(estimate, readings[row[:2]], q)
            for estimate, q in zip(row[3:], (0.05, 0.5, 0.95))
        )


def test_approx_photo_volume_within_error_bounds(spark, data_dir):
    sizes = defaultdict(list)
    photo_keys = defaultdict(list)
    for _, feed, ts, topic, payload in read_rows(data_dir, "messages"):
        if model.classify_topic(topic) == "photo" and payload is not None:
            sizes[ts.date().replace(day=1)].append(len(payload.encode()))
            photo_keys[ts.date().replace(day=1)].append((feed, topic.split("/")[-1]))
    rows = approx_photo_volume(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (month, len(values), sum(values)) for month, values in sizes.items()
    )
    for month, _, _, n_photos, median, p99 in rows:
        assert _is_close_count(n_photos, photo_keys[month])
        assert _is_close_quantile(median, sizes[month], 0.5) and _is_close_quantile(
            p99, sizes[month], 0.99
        )
