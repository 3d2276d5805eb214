"""What holds for all corpus jobs: they agree with their SQL, and cope without rows."""

from functools import partial

import pytest

import corpus_pipeline
from phreatic.llm import jobs
from phreatic.llm.cli import JOBS, main
from phreatic.llm.tables import read_corpus_table
from phreatic.plans.statements import build_statement, statement_path
from phreatic.sources.schemas import SchemaError
from tests.llm.corpus import write_corpus
from tests.support.cases import run_checks_concurrently
from tests.support.tables import assert_matches_sql


@pytest.mark.parametrize(
    "job", [job for job in JOBS.values() if statement_path(job).exists()]
)
def test_a_job_agrees_with_its_statement(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, build_statement(job))


@pytest.mark.parametrize("n_rows", [0, 1], ids=["no rows", "only nulls"])
def test_every_job_copes_without_any_text(spark, tmp_path, n_rows):
    nulls = {"documents": (None,) * 5, "labels": (None,) * 3, "benchmark": (None, None)}
    data_dir = write_corpus(
        tmp_path, **{name: [row] * n_rows for name, row in nulls.items()}
    )

    def check(job):
        per_row = {jobs.filter_interactions: 600, jobs.source_divergence: 0}.get(job, 1)
        assert len(job(spark, data_dir).collect()) == per_row * n_rows, job.__name__

    run_checks_concurrently(
        *(partial(check, job) for job in (corpus_pipeline.run, *JOBS.values()))
    )


def test_the_command_line_writes_a_report(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "MIT License", None, None, None)])
    main(["license_report", "--data", data_dir, "--result", str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).first().labels == "mit"


def test_a_table_without_a_required_column_is_refused(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(SchemaError, match="lacks doc_id, text"):
        read_corpus_table(spark, str(tmp_path), "documents")
