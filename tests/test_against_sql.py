"""Compare each job that has equivalent SQL against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql
from tillwork.registry import all_jobs, equivalent_sql

JOBS, STATEMENTS = all_jobs(), equivalent_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_source, odd_source, empty_source):
    """Run the selected comparisons concurrently, since running small jobs sequentially leaves most cores idle."""
    sources = {"sample": sample_source, "odd": odd_source, "empty": empty_source}

    def compare(name, tables):
        session = spark.newSession()
        for key, value in LARGE_DATA_CONF.items() if tables == "odd" else ():
            session.conf.set(key, value)
        assert_matches_sql(
            JOBS[name](session, sources[tables]), sources[tables], STATEMENTS[name]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()
