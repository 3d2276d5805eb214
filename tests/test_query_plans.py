"""Tests for physical plan properties that affect performance at scale."""

import pytest

from phreatic.operators.bloom import bloom_filter_rows
from phreatic.plans.catalog.publishing import catalog_records
from phreatic.plans.index import batch_jobs
from phreatic.plans.reconciliation.steps import (
    decoded_attachments,
    reading_files,
    received_messages,
    routed_messages,
)


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job):
        job(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def _extract_scan_details(plan):
    return "\n".join(
        line
        for line in plan.splitlines()
        if line.startswith(("ReadSchema", "PushedFilters"))
    )


def test_catalog_uses_predicate_pushdown_and_partial_aggregation(plan_of):
    plan = plan_of(catalog_records)
    assert "EqualTo(cd_empresa,18)" in _extract_scan_details(
        plan
    ) and "loaded_at" not in _extract_scan_details(plan)
    assert "partial_max" in plan and "Window" not in plan


def test_semi_join_filters_inspections_by_company_before_sort(plan_of):
    plan_lines = plan_of(catalog_records).split("\n\n")[0].splitlines()
    (join_index,) = (
        i for i, line in enumerate(plan_lines) if "BroadcastHashJoin LeftSemi" in line
    )
    assert (
        "SortAggregate" in plan_lines[join_index - 2]
        and "Sort " in plan_lines[join_index - 1]
    )
    assert "Scan parquet" in "".join(plan_lines[join_index:][:4])


@pytest.mark.parametrize(
    ("word_bits", "most_strangers"),
    [(20, 5), (10, 4000)],
    ids=["roomy", "eight keys per word"],
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, word_bits, most_strangers
):
    monkeypatch.setattr("phreatic.operators.bloom.WORD_BITS", word_bits)
    filtered_df = bloom_filter_rows(
        spark.range(-8192, 100_000),
        spark.range(-8192, 0).selectExpr("int(id) AS id"),
        "id",
    )
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id < 0)", "count_if(id >= 0)"
    ).first()
    assert n_true_positives == 8192 and n_false_positives <= most_strangers


def test_subscription_filter_is_pushed_down(plan_of):
    assert "StringStartsWith(topic,site/campo/fotos/)" in _extract_scan_details(
        plan_of(received_messages)
    )


def test_unused_payload_and_content_columns_are_pruned(plan_of):
    assert "payload" not in _extract_scan_details(plan_of(routed_messages))
    assert "content" not in _extract_scan_details(plan_of(reading_files))


def test_image_bytes_are_shuffled_at_most_once(plan_of):
    operators = plan_of(decoded_attachments).split("\n\n")
    assert (
        sum(
            ") Exchange" in operator and "content" in operator for operator in operators
        )
        <= 1
    )


@pytest.mark.parametrize(
    "name",
    ["message_triage", "last_photo_per_id", "payload_defects", "winning_envelopes"],
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(batch_jobs()[name]).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "field_readings",
        "rewritten_envelopes",
        "message_sessions",
        "late_message_report",
        "readings_vs_history",
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(plan_of, name):
    plan = plan_of(batch_jobs()[name])
    assert not any(
        operator in plan
        for operator in ("EvalPython", "MapInArrow", "CartesianProduct", "NestedLoop")
    )
