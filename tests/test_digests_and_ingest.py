"""Comparison of two states by digests, digests of ledger versions, and replayed loads."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from ledgerframe.operators.digests import changed_ranges, key_range
from ledgerframe.plans import bank_quality, history, ingest
from ledgerframe.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 1, 5, 12)


def test_only_ranges_with_differences_are_named(spark):
    rows = {k: (k, k % 5 or None, None if k % 5 else 7) for k in range(-300, 3000)}
    before = [*rows.values(), (None, 1, 1), rows[2000], rows[2000]]
    changed = dict(rows)
    changed[10] = (10, 7, None)  # the same values in other columns
    changed[900] = (900, 8, 8)
    del changed[-5]
    after = [*changed.values(), (None, 1, 1), rows[2001], rows[2001]]  # other rows are repeated
    schema = "id long, a int, b int"
    states = [spark.createDataFrame(s, schema) for s in (before, after)]
    found = changed_ranges(*states, "id", ["id", "a", "b"], range_keys=100)
    assert {r.key_range for r in found.collect()} == {0, 9, -1, 20}
    assert changed_ranges(states[0], states[0], "id", ["id", "a", "b"]).count() == 0
    assert {r[0] for r in states[0].select(key_range("id", 100)).distinct().collect()} == set(range(-3, 30))


def test_audit_equals_a_full_comparison(spark):
    schema = "account_id long, customer_id long, account_number string, currency string, balance decimal(12,2), is_active boolean"
    row = lambda k, balance="1.00", active=True: (k, k // 2, f"KZ{k}", "KZT", balance and Decimal(balance), active)
    before = {k: row(k) for k in range(2000)}
    after = {**before, 3: row(3, None), 700: row(700, "2.00"), 701: row(701, active=None), 5000: row(5000)}
    del after[1999]
    states = [spark.createDataFrame(list(s.values()), schema) for s in (before, after)]
    got = {r.record_id: r for r in history.audit_changes(*states, "tester", NOON).collect()}
    assert {k: r.action for k, r in got.items()} == {3: "UPDATE", 700: "UPDATE", 701: "UPDATE", 5000: "INSERT", 1999: "DELETE"}
    assert json.loads(got[3].new_values)["balance"] is None
    assert got[5000].old_values is None and got[1999].new_values is None


def _ledger(spark, rows):
    """Made-up ledger rows (id, sender, receiver, amount, status, minutes until delivery)."""
    return spark.createDataFrame(
        [
            (i, a, b, Decimal(amount), "KZT", Decimal(1), Decimal(amount), "transfer", status, NOON, None, None,
             NOON + dt.timedelta(minutes=late))
            for i, a, b, amount, status, late in rows
        ],
        SCHEMAS["ledger"],
    )


def test_versions_conflict_only_in_what_must_stay(spark):
    ledger = _ledger(spark, [
        (1, 1, 2, "5", "pending", 0), (1, 1, 2, "5", "completed", 9),
        (2, 1, 2, "5", "completed", 0), (2, 1, 2, "6", "completed", 1),
        (3, 1, None, "5", "completed", 0), (3, None, 1, "5", "completed", 0),  # the same values in other columns
        (4, 1, 9, "0", "lost", 0),
    ])
    accounts = spark.createDataFrame([(1,), (2,)], "account_id long")
    got = {tuple(r) for r in bank_quality.check_ledger_quality(ledger, accounts).collect()}
    assert got == {
        ("conflicting_versions", 2), ("conflicting_versions", 3),
        ("amount_not_positive", 4), ("bad_status", 4), ("unknown_to", 4),
    }


def test_replayed_load_changes_nothing(spark, scratch):
    accounts = spark.createDataFrame([(1,), (2,)], "account_id long")
    first = _ledger(spark, [(1, 1, 2, "5", "pending", 0), (2, 1, 2, "0", "pending", 0), (2, 1, 2, "0", "pending", 0)])
    second = _ledger(spark, [(1, 1, 2, "5", "completed", 3), (3, 1, 7, "4", "completed", 0)])
    table, quarantine = (os.path.join(scratch, "replayed", name) for name in ("transactions", "quarantine"))
    for at, feed in enumerate((first, second, first, second)):
        stored = ingest.ingest_batch(spark, feed, accounts, table, quarantine, has_current=at > 0)
    assert [(r.transaction_id, r.status) for r in stored.collect()] == [(1, "completed")]
    bad = spark.read.parquet(quarantine).select("transaction_id", "rejected_rule").collect()
    assert sorted(map(tuple, bad)) == [(2, "amount_not_positive"), (3, "unknown_to")]
