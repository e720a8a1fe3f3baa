"""Test each built-in query against its reference SQL, on sample data and on out-of-order edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from wordweir.plans.catalog import QUERIES, get_query_sql


@pytest.fixture(scope="module")
def runs(request, spark, sample_dir, awkward_dir):
    """Run the selected comparisons in a thread pool, since on small tables they mostly wait for Spark."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            get_query_sql(name),
            data_dirs[tables],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
def test_query_matches_reference_sql(runs, name, tables):
    runs[name, tables].result()
