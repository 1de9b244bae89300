"""Run a test's parametrized cases concurrently, since a Spark job on small tables leaves most cores idle."""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

THREADS = 4


def run_cases_concurrently(
    request: pytest.FixtureRequest, test_fn: Callable, check_fn: Callable[..., None]
) -> dict[str, Future]:
    """Run ``check_fn(session, **params)`` for each selected case of ``test_fn`` and return the futures by case name.

    Each thread uses its own SparkSession, so concurrent cases do not share configuration.
    """
    spark: SparkSession = request.getfixturevalue("spark")
    thread_local = threading.local()

    def run_case(params: dict) -> None:
        if not hasattr(thread_local, "session"):
            thread_local.session = spark.newSession()
        check_fn(thread_local.session, **params)

    with ThreadPoolExecutor(THREADS) as pool:
        cases = [item for item in request.session.items if item.function is test_fn]
        return {
            case.name: pool.submit(run_case, case.callspec.params) for case in cases
        }
