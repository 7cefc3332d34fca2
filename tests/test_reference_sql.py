"""Each query with reference SQL returns exactly the rows its SQL states, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from shelfline.jobs import continuous, loading, operations, reporting
from shelfline.jobs.sql import ledger_sql, reference_sql
from tests.compare import assert_matches_sql

JOBS = {}
for module in (loading, reporting, operations, continuous):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            JOBS.setdefault(name, fn)

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    assert_matches_sql(JOBS[name](spark, root), SQL[name], root)


LEDGER_SQL = ledger_sql()


@pytest.fixture(scope="module")
def ledger(spark, sf_small, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("ledger") / "ledger")
    loading.ledger_events(spark, sf_small).write.parquet(folder)
    return folder


@pytest.mark.parametrize("name", sorted(LEDGER_SQL))
def test_report_matches_reference_sql_over_the_ledger(spark, sf_small, ledger, name):
    assert_matches_sql(JOBS[name](spark, sf_small), LEDGER_SQL[name], sf_small, ledger=ledger)
