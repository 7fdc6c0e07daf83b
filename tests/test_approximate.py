"""Approximate jobs against exact brute-force answers on the small tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerframe import jobs
from ledgerframe.operators.versions import completed_transactions
from ledgerframe.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_counterparties_within_bounds(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    txns = completed_transactions(Tables(spark, base).ledger, ["from_account_id", "to_account_id", "created_at"])
    exact = txns.where("from_account_id IS NOT NULL AND to_account_id IS NOT NULL").groupBy(
        "from_account_id", F.to_date("created_at").alias("day")
    ).agg(F.count_distinct("to_account_id").alias("x"), F.count(F.lit(1)).alias("n"))
    joined = exact.join(jobs.approx_distinct_counterparties(spark, base), ["from_account_id", "day"], "full")
    bad = joined.where(
        "x IS NULL OR counterparties_est IS NULL OR n != transaction_count "
        "OR (x <= 10 AND counterparties_est != x) OR abs(counterparties_est - x) > 0.05 * x"
    )
    assert joined.count() > 0 and bad.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    txns = completed_transactions(Tables(spark, base).ledger, ["type", "amount_kzt", "created_at"])
    values = {
        (r.type, r.day): r.v for r in txns.groupBy("type", F.to_date("created_at").alias("day"))
        .agg(F.sort_array(F.collect_list("amount_kzt")).alias("v")).collect()
    }
    got = jobs.approx_amount_quantiles(spark, base).collect()
    assert len(got) == len(values)
    for r in got:
        v = values[(r.type, r.day)]
        assert r.n == len(v)
        for p, q in [(0.5, r.p50_kzt), (0.95, r.p95_kzt)]:
            target, tol = math.ceil(p * len(v)), max(1, 0.01 * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
