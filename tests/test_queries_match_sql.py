"""Tests that every query with a SQL definition matches DuckDB's result for that SQL.

Each query runs against sample, edge-case and empty tables. The checks spend most of their time
waiting for small Spark jobs, so they run concurrently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import odd_rows
from tests.support import assert_matches_sql, queries_with_sql, write_inputs

QUERIES = queries_with_sql()


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    edge_case_dir = write_inputs(
        tmp_path_factory.mktemp("odd"),
        behavior_log=odd_rows.make_edge_case_log(),
        behavior_feed=odd_rows.make_edge_case_feed(),
        behavior_csv=odd_rows.make_edge_case_uploads(),
        store_turnover=odd_rows.make_edge_case_turnover(),
    )
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    return {"sample": f"{data_root}/sf0.001", "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def checks(request, spark, folders):
    def check_query(name: str, tables: str) -> None:
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark, folders[tables]), sql, folders[tables])

    cases = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(check_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["odd", "empty", "sample"])
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
