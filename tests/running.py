"""Run queries concurrently, since each spends most of its time waiting on small Spark jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from doorstep.queries.catalog import all_queries

Results = dict[str, Future[pa.Table]]


@contextmanager
def running(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[Results]:
    """Submit the named queries to a thread pool and yield their futures, keyed by query name."""
    queries = all_queries()
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)


def selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the `name` parameter of each selected test that uses the calling fixture."""
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return [item.callspec.params["name"] for item in dependent_tests]
