"""Tests for upserts into the current readings table."""

from phreatic.sinks.current_readings import CurrentReadings
from tests.support.tables import assert_rows_equal, at, frame


def test_upsert_handles_out_of_order_and_overlapping_batches(spark, settings):
    schema = (
        "feed string, reading_id string, envelope_seq bigint, reading_no int, cd_piezometro bigint, "
        "valor double, ts timestamp_ntz"
    )
    older_rows = [("a", "7", 9, 0, 1, 1.0, at(0)), ("a", "null", 9, 1, 1, 1.0, at(0))]
    newer_rows = [("a", "7", 2, 0, 1, 2.0, at(9)), ("a", "7", 2, 1, None, None, at(9))]
    table = CurrentReadings(spark, settings.output_dir)
    for batch in (newer_rows, older_rows, older_rows + newer_rows):
        table.upsert(frame(spark, schema, batch))
    assert_rows_equal(table.read(), [("a", "7", 2, None, None, 3, at(0), at(9))])
    assert_rows_equal(table.quarantine.read().drop("run"), older_rows[1:])
