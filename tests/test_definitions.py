"""Check that each query with a SQL definition returns the same rows as that definition.

Query planning dominates the runtime on tables this small, so the checks run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from burdenhouse.catalog import get_all_queries
from burdenhouse.definitions import has_sql_definition
from burdenhouse.errors import MissingSource
from tests.support import LARGE_DATA_SETTINGS, assert_matches_definition

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_REQUIRING_SOURCES = [
    "usa_extract",
    "deu_extract",
    "swe_extract",
    "che_extract",
    "warehouse_load",
    "warehouse_refresh",
    "warehouse_analysis",
]
CASES = [
    *(("sample", name) for name in QUERIES_WITH_SQL),
    *(("odd_without_broadcasts", name) for name in QUERIES_WITH_SQL),
    *(("empty", name) for name in QUERIES),
]


def check_filled(spark, data_dir, name):
    assert assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir) > 0


def check_empty(spark, data_dir, name):
    if name in QUERIES_REQUIRING_SOURCES:
        with pytest.raises(MissingSource):
            QUERIES[name](spark, data_dir)
    elif name in QUERIES_WITH_SQL:
        assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)
    elif name == "approx_source_profile":
        assert QUERIES[name](spark, data_dir).collect() == [("all", 0, 0, 0, 0)]
    else:
        assert QUERIES[name](spark, data_dir).collect() == []


@pytest.fixture(scope="module")
def running_checks(request, spark, sample_dir, odd_dir, empty_dir):
    """Submit the selected cases to a thread pool in test order and yield their futures."""
    large_data_session = spark.newSession()
    for setting, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(setting, value)
    checks = {
        "sample": (check_filled, spark.newSession(), sample_dir),
        "odd_without_broadcasts": (check_filled, large_data_session, odd_dir),
        "empty": (check_empty, spark.newSession(), empty_dir),
    }
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in module_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {(tables, name): pool.submit(*checks[tables], name) for tables, name in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(running_checks, tables, name):
    running_checks[tables, name].result()
