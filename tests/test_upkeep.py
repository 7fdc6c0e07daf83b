"""Upkeep jobs, rounding and late facts on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerframe.functions.scalar import mean_money
from ledgerframe.operators.asof import lookup_rate, rate_segments
from ledgerframe.plans import payroll, upkeep

D = Decimal


def test_search_shows_the_current_version_only(spark):
    day = lambda d, h=0: dt.datetime(2026, 2, d, h)
    rows = [
        (1, day(1), "transfer", "completed", D(5), 1, 2, "Loan PAYMENT", day(1)),
        (2, day(3), "transfer", "pending", D(5), 1, 2, "payment", day(3)),
        (2, day(3), "transfer", "completed", D(5), 1, 2, "rent", day(4)),  # the later version has no match
        (3, day(3), "deposit", "failed", None, None, 2, "50% payment", day(3)),
        (4, day(3), "deposit", "failed", None, None, 2, "repayments", day(3)),
        (5, dt.datetime(2026, 3, 1), "deposit", "failed", None, None, 2, "payment", day(3)),
        (6, day(3), "deposit", "failed", None, None, 2, None, day(3)),
    ]
    schema = (
        "transaction_id long, created_at timestamp_ntz, type string, status string, amount_kzt decimal(12,2), "
        "from_account_id long, to_account_id long, description string, recorded_at timestamp_ntz"
    )
    ledger = spark.createDataFrame(rows, schema)
    find = lambda text, k: [
        r.transaction_id
        for r in upkeep.search_transactions(ledger, text, dt.date(2026, 2, 1), dt.date(2026, 2, 28), k).collect()
    ]
    assert find("Payment", 10) == [4, 3, 1]
    assert find("payment", 2) == [4, 3]
    assert find("%", 10) == [3]


def test_departments_follow_their_staff(spark):
    departments = spark.createDataFrame([(1, D(10)), (2, D(20)), (3, D(30)), (4, None)], "dept_id int, budget decimal(12,2)")
    staff = spark.createDataFrame([(1, D("100.01")), (1, D("100.02")), (2, None), (None, D(7))], "dept_id int, salary decimal(10,2)")
    projects = spark.createDataFrame([(3,), (3,), (None,)], "dept_id int")
    budgets = {r.dept_id: (r.budget_before, r.budget, r.updated) for r in upkeep.set_budgets_from_pay(departments, staff).collect()}
    assert budgets == {1: (10, D("120.02"), True), 2: (20, None, True), 3: (30, 30, False), 4: (None, None, False)}
    remaining, deleted = upkeep.split_unstaffed(departments, staff, projects)
    assert sorted(r.dept_id for r in remaining.collect()) == [1, 2]
    assert {r.dept_id: r.orphaned_projects for r in deleted.collect()} == {3: 2, 4: 0}
    assert upkeep.split_unstaffed(remaining, staff, projects)[1].count() == 0


def test_composite_keys(spark):
    table = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 2), (None, None), (None, None)], "a long, b int")
    found = {tuple(r) for r in upkeep.composite_key_problems(table, "t", "a", "b").collect()}
    assert found == {("t", 1, 1, "repeated", 2), ("t", None, 2, "null", 1), ("t", None, None, "null", 2)}


def test_means_are_rounded_once(spark):
    values = spark.range(20001).select(F.when(F.col("id") < 10000, "0.01").otherwise("0.00").cast("decimal(12,2)").alias("v"))
    assert values.agg(mean_money("v")).first()[0] == D("0.00")


def test_open_rates_hold_after_the_last_rate(spark):
    rates = spark.createDataFrame(
        [(1, "USD", "KZT", D("450"), dt.datetime(2026, 1, 1), None), (2, "EUR", "KZT", D("500"), dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1))],
        "rate_id long, from_currency string, to_currency string, rate decimal(10,6), valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    facts = spark.createDataFrame(
        [("USD", dt.datetime(2031, 3, 5)), ("EUR", dt.datetime(2031, 3, 5)), ("USD", dt.datetime(2025, 3, 5)), ("USD", None)],
        "cur string, t timestamp_ntz",
    )
    for broadcastable in (True, False):
        found = lookup_rate(facts, rate_segments(rates), F.col("cur"), F.lit("KZT"), F.col("t"), broadcastable=broadcastable)
        assert [r.t for r in found.where("fx_rate IS NOT NULL").collect()] == [dt.datetime(2031, 3, 5)]
        assert found.count() == 4


def test_payroll_amounts_keep_their_written_form(spark):
    items = '[{"iin":"1","amount":100.50},{"iin":"2", "amount" : 1e2},{"iin":"3","amount":"7,5"},{"iin":"4","description":"\\"amount\\": 5"}]'
    flat = payroll.payroll_items_flat(spark.createDataFrame([(1, "KZ1", items)], "batch_id long, company_account_number string, payments string"))
    assert [r.amount_text for r in flat.orderBy("position").collect()] == ["100.50", "1e2", "7,5", None]
