"""Tests that every query with a reference SQL definition returns the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from countinghouse.catalog import REPORTS
from countinghouse.plans.queries import loaded_warehouse
from tests.comparison import DEFINITIONS, assert_matches_sql

QUERIES = {
    name: query
    for package in ("plans", "marts", "quality", "incremental", "identity")
    for name, query in inspect.getmembers(
        import_module(f"countinghouse.{package}.queries"), inspect.isfunction
    )
    if name in DEFINITIONS and query.__module__.endswith(".queries")
}
CASES = [
    (setting, name)
    for setting in ("sample", "messy_without_broadcasts", "empty")
    for name in QUERIES
]
CASES += [("messy_and_stored", name) for name in REPORTS if name in DEFINITIONS]


@pytest.fixture(scope="module")
def comparisons(request, spark, shuffling_spark, data_dir, messy_dir, empty_dir):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    settings = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "messy_without_broadcasts": (shuffling_spark, messy_dir),
        "empty": (spark, empty_dir),
    }

    def compare(setting: str, name: str) -> None:
        if setting in settings:
            session, input_dir = settings[setting]
            assert_matches_sql(QUERIES[name](session, input_dir), input_dir, name)
        else:
            assert_matches_sql(
                REPORTS[name](warehouse_future.result()), messy_dir, name
            )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    warehouse_future = pool.submit(loaded_warehouse, spark, messy_dir)
    yield {
        (case["setting"], case["name"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("setting", "name"), CASES)
def test_query_matches_sql(comparisons, setting, name):
    comparisons[setting, name].result()
