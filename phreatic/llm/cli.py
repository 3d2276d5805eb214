"""Command-line interface for the jobs that report on a corpus directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from phreatic.llm import jobs
from phreatic.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.token_counts,
        jobs.repeated_passages,
        jobs.license_report,
        jobs.token_export,
        jobs.sequence_layout,
        jobs.near_duplicates,
        jobs.toxicity_scores,
        jobs.quality_report,
        jobs.benchmark_overlap,
        jobs.similar_documents,
        jobs.filter_interactions,
        jobs.source_divergence,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its report."""
    parser = argparse.ArgumentParser(
        prog="python -m phreatic.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--data", required=True, help="corpus folder")
    parser.add_argument(
        "--result", required=True, help="new folder for the report as Parquet"
    )
    parser.add_argument("--master", help="Spark master, unless started by spark-submit")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.data).write.parquet(args.result)
