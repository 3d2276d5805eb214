"""End-to-end CLI tests, from raw extracts and landed messages to reports built on the pipeline's output."""

import json
from datetime import date, timedelta

import pytest

from phreatic import Settings
from phreatic.cli import STREAM_JOBS, main
from phreatic.sources.json_lines import WRITE_OPTIONS
from tests.support.tables import (
    assert_rows_equal,
    at,
    make_envelope,
    frame,
    photo,
    write_tables,
)


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("run catalog_snapshot: Publish") for line in lines)
    assert all(line.endswith(".") for line in lines)


def test_loads_and_validates_settings_from_toml(tmp_path):
    path = tmp_path / "site.toml"
    path.write_text('gap = 0.5\nsubscriptions = ["a/#"]')
    assert Settings.from_toml(path) == Settings(
        gap=timedelta(milliseconds=500), subscriptions=("a/#",)
    )
    path.write_text("gap = 0")
    with pytest.raises(ValueError, match="gap"):
        Settings.from_toml(path)


def test_pipeline_runs_end_to_end_in_one_directory(spark, tmp_path):
    sources = {
        "extracts/instruments": frame(
            spark, "instruments", [(3, b"P-3", b"Po\xe7o", b"PP", "A", 7)]
        ),
        "extracts/inspections": frame(
            spark, "inspections", [(3, date(2025, 1, 1), 1.5, at(0))]
        ),
        "landing": frame(
            spark,
            "messages",
            [make_envelope(1, 0, {"id": 9, "CD_PIEZOMETRO": 3}), photo(2, 1, 9)],
        ),
    }
    for name, df in sources.items():
        df.write.options(**WRITE_OPTIONS).json(str(tmp_path / name))
    site_dir = write_tables(tmp_path / "site", stored_photos=[])
    (tmp_path / "site.toml").write_text(
        f"company = 7\noutput_dir = {json.dumps(site_dir)}"
    )

    def run_cli(*args, data_dir=site_dir):
        result_path = tmp_path / "results" / args[-1]
        main(
            [
                *args,
                "--data",
                str(data_dir),
                "--settings",
                str(tmp_path / "site.toml"),
                "--result",
                str(result_path),
            ]
        )
        return spark.read.parquet(str(result_path))

    run_cli("load", data_dir=tmp_path / "extracts")
    run_cli("stream", "ingest_messages", data_dir=tmp_path / "landing")
    assert dict(run_cli("run", "service_run").collect())["audit_rows"] == 1
    assert_rows_equal(
        run_cli("run", "catalog_diff").select("cd_piezometro", "change_type"),
        [(3, "unchanged")],
    )
    assert_rows_equal(
        run_cli("run", "undelivered_envelopes"), [(1, "a", 0, None, None, False)]
    )
    assert_rows_equal(
        run_cli("run", "catalog_with_latest_photo"),
        [(3, date(2025, 1, 1), 1.5, 1, "a", "9.jpg", at(3))],
    )


@pytest.mark.parametrize("job", sorted(STREAM_JOBS.keys() - {"ingest_messages"}))
def test_stream_job_starts_and_stops_on_empty_input(
    spark, empty_dir, tmp_path, capsys, job
):
    main(["stream", job, "--data", empty_dir, "--output", str(tmp_path)])
    assert capsys.readouterr().out.count("\n|") == 1
