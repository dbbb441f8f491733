"""Each query with a reference SQL statement returns the same rows as DuckDB running that statement,
on the regular tables and on a small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from scorelens.plans import analysis, coverage, deliveries, loan_history, pipeline, queries, reference_sql
from scorelens.streaming import jobs
from tests.compare import diff_summary, duck, rows_of_duck, rows_of_spark, same_rows

MODULES = [queries, coverage, analysis, deliveries, pipeline, loan_history, jobs]


def query_function(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    return None


NAMES = [n for n in reference_sql.names() if query_function(n) is not None]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(tables_dir):
    c = duck(tables_dir)
    yield c
    c.close()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, tables_dir, con, name):
    df = query_function(name)(spark, tables_dir)
    cols, expected = rows_of_duck(con, reference_sql.statement(name))
    assert df.columns == cols
    got = rows_of_spark(df)
    assert same_rows(got, expected), diff_summary(got, expected)
