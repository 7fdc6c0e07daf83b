"""Customer links, fund trails, balance histories and account versions, against small made-up rows
and brute force."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerframe import jobs
from ledgerframe.operators import schema
from ledgerframe.plans import history, holdings, tracing
from ledgerframe.sources.tables import SCHEMAS, Tables

D = Decimal
DAY = dt.timedelta(days=1)


def current(rows):
    """Completed transactions by id, each as its latest version."""
    last = {}
    for r in rows:
        if r.transaction_id not in last or last[r.transaction_id].recorded_at < r.recorded_at:
            last[r.transaction_id] = r
    return {i: r for i, r in last.items() if r.status == "completed"}


def trail(rows):
    txns = current(rows)
    found = {i: (0, i) for i, r in txns.items() if r.amount_kzt > 5_000_000}
    step, newest = 0, dict(found)
    while newest:
        step += 1
        by_account = defaultdict(list)
        for i, (_, source) in newest.items():
            by_account[txns[i].to_account_id].append((txns[i].created_at, source))
        newest = {}
        for i, r in txns.items():
            if i in found or r.from_account_id is None:
                continue
            near = [s for at, s in by_account[r.from_account_id] if dt.timedelta(0) < r.created_at - at <= 7 * DAY]
            if near:
                newest[i] = (step, min(near))
        found |= newest
    return found


def test_trails_match_brute_force(spark, sf_small):
    ledger = Tables(spark, sf_small).ledger
    got = {r.transaction_id: (r.step, r.source_id) for r in tracing.trace_large_funds(ledger).collect()}
    assert got == trail(ledger.collect())


def test_trail_limits_are_exact(spark):
    start = dt.datetime(2026, 1, 10, 5)
    micro = dt.timedelta(microseconds=1)
    made_up = [  # id, from, to, kzt, time
        (1, None, 7, 6_000_000, start),
        (2, 7, 8, 1, start),                   # same instant: too early
        (3, 7, 8, 1, start + 7 * DAY),         # the last moment
        (4, 7, 8, 1, start + 7 * DAY + micro),
        (5, 8, 7, 1, start + 8 * DAY),
        (6, 7, None, 1, start + 9 * DAY),      # a withdrawal ends the trail
        (7, None, 9, 1, start + 9 * DAY + micro),
        (8, None, 9, 5_000_000, start),
    ]
    rows = [(i, a, b, D(k), "KZT", D(1), D(k), "transfer", "completed", t, t, None, t) for i, a, b, k, t in made_up]
    ledger = spark.createDataFrame(rows, SCHEMAS["ledger"])
    got = {r.transaction_id: (r.step, r.source_id) for r in tracing.trace_large_funds(ledger).collect()}
    assert got == {1: (0, 1), 3: (1, 1), 5: (2, 1), 6: (3, 1)}
    assert tracing.trace_large_funds(ledger.limit(0)).count() == 0


def test_customers_are_linked_through_others(spark):
    made_up = [
        (5, "11", "+7 701 000 11 22", "a@x.kz"),
        (3, "12", "8 (701) 0001122", None),
        (9, "13", None, " A@X.kz "),
        (4, " 1 4", "123", ""),
        (6, "14", "123", ""),
        (7, "15", "", ""),
    ]
    holders = spark.createDataFrame(made_up, "customer_id long, iin string, phone string, email string")
    got = sorted(tuple(r) for r in tracing.customer_link_groups(holders).collect())
    assert got == [(3, 3, 3), (4, 4, 2), (5, 3, 3), (6, 4, 2), (9, 3, 3)]
    assert tracing.customer_link_groups(holders.limit(0)).count() == 0


def test_balances_are_counted_back_from_the_stored_one(spark):
    at = lambda d, m=1: dt.datetime(2026, m, d, 12)
    account = lambda i, cur, balance: (i, 1, str(i), cur, balance, True, at(1), None)
    accounts = spark.createDataFrame(
        [account(1, "KZT", D(1000)), account(2, " usd", D(50)), account(3, "EUR", D(5)), account(4, "KZT", None)],
        SCHEMAS["accounts"],
    )
    made_up = [  # id, from, to, amount, currency, kzt, time
        (1, 1, 2, D(500), "KZT", D(500), at(2)),
        (2, 2, 3, D(10), "USD", D(5000), at(3)),    # no rate into EUR
        (3, None, 1, D(7), None, D(70), at(3)),     # no currency: the KZT amount counts
        (4, 1, 1, D(9), "KZT", D(9), at(1)),
        (5, 1, None, D(100), "KZT", D(100), at(5)),  # after the last day
        (6, None, 1, D(3), "KZT", D(3), at(28, 2)),
    ]
    rows = [(i, a, b, x, c, D(1), k, "transfer", "completed", t, t, None, t) for i, a, b, x, c, k, t in made_up]
    ledger = spark.createDataFrame(rows, SCHEMAS["ledger"])
    rates = spark.createDataFrame([(1, "KZT", "USD", D("0.002"), at(1), None)], SCHEMAS["fx_rates"])
    first, last = dt.date(2026, 1, 1), dt.date(2026, 1, 3)
    got = defaultdict(list)
    for r in holdings.account_balance_history(accounts, ledger, rates, first, last).orderBy("day").collect():
        got[r.account_id].append((r.net_change, r.balance))
    assert got == {
        1: [(D(0), D(1527)), (D(-500), D(1027)), (D(70), D(1097))],
        2: [(D(0), D(59)), (D(1), D(60)), (D(-10), D(50))],
        3: [(D(0), None), (D(0), None), (None, D(5))],
        4: [(D(0), None)] * 3,
    }


def test_balances_are_summed_before_the_calendar_is_filled_in(spark):
    accounts, ledger, rates = (spark.createDataFrame([], SCHEMAS[name]) for name in ("accounts", "ledger", "fx_rates"))
    plan = holdings.account_balance_history(accounts, ledger, rates)._jdf.queryExecution().analyzed().toString()
    assert plan.index("Generate explode(sequence") < plan.index("Window [")


def test_amounts_are_dealt_to_accounts_with_their_sign(spark):
    accounts, ledger, rates = (spark.createDataFrame([], SCHEMAS[name]) for name in ("accounts", "ledger", "fx_rates"))
    plan = holdings.account_balance_history(accounts, ledger, rates)._jdf.queryExecution().optimizedPlan().toString()
    assert "sign#" not in plan


def test_balances_with_odd_movements(spark):
    D, day = Decimal, dt.datetime(2026, 1, 1, 9)
    accounts = spark.createDataFrame(
        [(i, 1, f"KZ{i}", c, D(10), True, day, None) for i, c in [(1, " kzt"), (2, "USD"), (3, None)]], SCHEMAS["accounts"]
    )
    made_up = [  # id, from, to, amount
        (1, 1, 2, D("2.50")), (1, 1, 2, D("2.50")),  # delivered twice; half a cent in USD
        (2, 2, None, D("2.50")), (3, 2, 99, D("7.50")), (4, 3, None, D(1)), (5, None, None, D(1)), (None, 1, 2, D(1)),
    ]
    rows = [(i, a, b, x, "KZT", D(1), x, "transfer", "completed", day, day, None, day) for i, a, b, x in made_up]
    rates = spark.createDataFrame([(1, "KZT", "USD", D("0.002"), day, None)], SCHEMAS["fx_rates"])
    history = holdings.account_balance_history(
        accounts, spark.createDataFrame(rows, SCHEMAS["ledger"]), rates, day.date(), day.date()
    )
    # 0.01 came into account 2, and 0.01 and 0.02 went out.
    assert {r.account_id: (r.net_change, r.balance) for r in history.collect()} == {
        1: (D("-2.50"), D(10)), 2: (D("-0.02"), D(10)), 3: (None, D(10)),
    }


@pytest.mark.parametrize("moment", [dt.datetime(2026, 1, 20), dt.datetime(2026, 2, 15, 7), dt.datetime(2027, 1, 1)])
def test_versions_valid_at_a_moment_are_the_snapshot(spark, sf_small, moment):
    t = Tables(spark, sf_small)
    changes = history.committed_changes(t.change_log)
    versions = history.account_versions(t.accounts, changes)
    now = F.lit(moment).cast("timestamp_ntz")
    valid = versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= now))
                           & (F.col("valid_to").isNull() | (F.col("valid_to") > now)))
    columns = history.SNAPSHOT_COLUMNS
    key = lambda r: r[0]
    want = sorted(map(tuple, history.snapshot(t.accounts, changes, moment).select(*columns).collect()), key=key)
    assert sorted(map(tuple, valid.select(*columns).collect()), key=key) == want


def test_settlement_report_adds_up(spark, sf_tiny):
    report = jobs.settlement_chain_report(spark, sf_tiny).collect()
    outcomes = jobs.settle_transfers(spark, sf_tiny).collect()
    alone = {r.request_id: r.error_code for r in jobs.screen_transfers(spark, sf_tiny).collect()}
    total = lambda c: sum(r[c] for r in report)
    codes = [r.error_code for r in outcomes]
    assert total("accepted_count") == codes.count(None)
    assert total("rejected_count") == len(codes) - codes.count(None)
    assert total("error4_count") == codes.count("error4") and total("error6_count") == codes.count("error6")
    assert total("accepted_kzt") == sum(r.amount_kzt for r in outcomes if r.error_code is None)
    chained = [r for r in outcomes if r.error_code in ("error4", "error6") and alone[r.request_id] is None]
    assert total("chained_count") == len(chained)


def test_staff_load_takes_stored_defaults(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    names = {r.dept_id: r.dept_name for r in t.departments.collect()}
    loaded = {r.employee_id: r for r in jobs.load_staff_with_defaults(spark, sf_tiny).collect()}
    staff = t.staff.collect()
    assert len(loaded) == len(staff)
    for r in staff:
        place = None if r.status == "Inactive" else names.get(r.dept_id)
        assert loaded[r.employee_id].department == (place or "General")
        assert loaded[r.employee_id].status == ("Active" if r.status is None else r.status)
        assert loaded[r.employee_id].salary == r.salary


def test_changed_defaults_count_from_the_next_load_on(spark, sf_tiny, scratch):
    output = spark.conf.get("ledgerframe.output.dir")
    spark.conf.set("ledgerframe.output.dir", f"{scratch}/changed-defaults")
    try:
        departments = lambda df: {r.employee_id: r.department for r in df.collect()}
        earlier = jobs.load_staff_with_defaults(spark, sf_tiny)
        before = departments(earlier)
        schema.set_default(spark, jobs.employee_defaults(spark), "department", "Pool")
        after = departments(jobs.load_staff_with_defaults(spark, sf_tiny))
    finally:
        spark.conf.set("ledgerframe.output.dir", output)
    assert "General" in before.values() and departments(earlier) == before
    assert after == {i: "Pool" if name == "General" else name for i, name in before.items()}
