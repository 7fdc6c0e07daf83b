"""Each job that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerframe import jobs
from ledgerframe.streaming import jobs as stream_jobs
from ledgerframe.sql import oracle_queries
from tests.rowcompare import as_bag, diff

TABLES = [
    "holders", "accounts", "ledger", "fx_rates", "transfer_requests", "payroll_batches",
    "change_log", "departments", "staff", "projects", "assignments", "catalog_events",
    "orders", "lineitem", "part", "customer",
]


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, folder):
    base_dir = os.path.join(data_root, folder)
    job = getattr(jobs, name, None) or getattr(stream_jobs, name)
    got = job(spark, base_dir).collect()
    want = duck_rows(base_dir, oracle_queries()[name])
    assert as_bag(got) == as_bag(want), diff(got, want)
