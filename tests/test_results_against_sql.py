"""Check every deterministic query against its reference SQL on DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.catalogue import discover_sql_queries
from tests.support.compare import (
    assert_same_rows,
    assert_same_types,
    collect_rows,
    run_typed_sql,
)

SQL_BY_QUERY = discover_sql_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Cases run concurrently as small queries leave cores idle."""

    def run_query(query, folder: str) -> tuple[list[dict], list[tuple[str, str]]]:
        result_df = query(spark, folder)
        return collect_rows(result_df), result_df.dtypes

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(
                run_query, case["query"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(request, results, query, tables):
    expected_rows, expected_types = run_typed_sql(
        request.getfixturevalue(tables), SQL_BY_QUERY[query]
    )
    assert expected_rows or tables != "sample"
    rows, types = results[query, tables].result()
    assert_same_rows(rows, expected_rows)
    assert_same_types(types, expected_types)
