"""Helpers for running parametrized test cases concurrently, since one small Spark job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_checks_concurrently(*checks: Callable[[], object]) -> None:
    """Run independent checks in a thread pool and raise the first failure in argument order."""
    with ThreadPoolExecutor(5) as pool:
        for future in [pool.submit(check) for check in checks]:
            future.result()


def start_cases(
    request: pytest.FixtureRequest, run_case: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit every selected test that uses the requesting fixture and yield the futures keyed by test name."""
    selected_items = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)
