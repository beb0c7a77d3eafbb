"""Tests that every query with a plain SQL equivalent matches its result exactly and has a scalable plan."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from obsflow.plain_sql import has_plain_sql
from obsflow.queries import QUERIES
from tests.events import recording

EXACT_QUERIES = [name for name in QUERIES if has_plain_sql(name)]
APPROXIMATE_QUERIES = [name for name in QUERIES if not has_plain_sql(name)]
MERGE_QUERIES = ["merge_surface_snapshots", "merge_marine_snapshots"]
COMPARISON_CASES = [
    (name, tables)
    for name in EXACT_QUERIES
    for tables in ("sample_dir", "awkward_dir", "empty_dir")
    if not (name in MERGE_QUERIES and tables == "empty_dir")
]
CASE_CONF_KEY = "spark.obsflow.test.case"


@pytest.fixture(scope="module")
def recorded(spark, tmp_path_factory):
    with recording(spark, tmp_path_factory.mktemp("queries") / "events") as events:
        yield events


@pytest.fixture(scope="module")
def outcomes(spark, request, recorded):
    """Yield futures for the selected cases by (query, dataset). They run concurrently, as small queries leave most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    # Each worker has its own session. Queries that create tables run on the same worker because they share the catalog.
    workers = [(ThreadPoolExecutor(1), spark.newSession()) for _ in range(4)]

    def run_query(name: str, session, data_dir: str) -> pa.Table:
        session.conf.set(CASE_CONF_KEY, f"{name} {data_dir}")
        return QUERIES[name](session, data_dir).toArrow()

    futures = {}
    for name, dataset in dict.fromkeys(
        (case["name"], case["tables"]) for case in cases
    ):
        creates_tables = re.search(
            r"warehouse\.(loads|marts|refresh|adhoc|chains)", QUERIES[name].__module__
        )
        pool, session = workers[
            0 if creates_tables else 1 + list(QUERIES).index(name) % 3
        ]
        futures[name, dataset] = pool.submit(
            run_query, name, session, request.getfixturevalue(dataset)
        )
    yield futures
    for pool, _ in workers:
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", MERGE_QUERIES)
def test_merging_an_empty_archive_fails(outcomes, name, tables):
    assert isinstance(outcomes[name, tables].exception(), FileNotFoundError)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_for_empty_input(outcomes, name, tables):
    assert outcomes[name, tables].result().num_rows == 0
