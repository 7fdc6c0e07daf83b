"""Ordered settlement against a brute-force replay of the rules.

All rows here are made up for the test: a handful of customers, accounts,
rates and transfer requests, including the odd cases (unknown and inactive
accounts, blocked customers, NULL balance and limit, missing rates, zero and
negative amounts, numbers with spaces and lower case).
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerframe import jobs
from ledgerframe.sources.tables import Tables

T0 = dt.datetime(2026, 3, 10, 9, 0, 0)

ACCOUNTS = [
    # account_id, customer_id, number, currency, balance, is_active
    (1, 10, "KZ01", "KZT", Decimal("100.00"), True),
    (2, 10, "KZ02", "USD", Decimal("50.00"), True),
    (3, 20, "KZ03", "KZT", Decimal("1000.00"), True),
    (4, 20, "KZ04", "KZT", None, True),
    (5, 30, "KZ05", "KZT", Decimal("500.00"), True),
    (6, 40, "KZ06", "EUR", Decimal("10.00"), False),
    (7, 50, "KZ07", "GBP", Decimal("10.00"), True),
]
HOLDERS = [
    # customer_id, status, daily_limit_kzt
    (10, "active", Decimal("150.00")),
    (20, " Active ", None),
    (30, "blocked", Decimal("1000.00")),
    (40, "active", Decimal("1000.00")),
    (50, "active", Decimal("1000.00")),
]
RATES = [
    # rate_id, from, to, rate, valid_from, valid_to
    (1, "USD", "KZT", Decimal("2.000000"), dt.datetime(2026, 1, 1), None),
    (2, "KZT", "USD", Decimal("0.500000"), dt.datetime(2026, 1, 1), None),
    (3, "USD", "KZT", Decimal("3.000000"), dt.datetime(2026, 3, 10, 12), dt.datetime(2026, 3, 10, 13)),
    (4, "EUR", "KZT", Decimal("4.000000"), dt.datetime(2026, 1, 1), None),
]
LEDGER = [
    # a completed debit of customer 10 earlier the same day, and a later pending version of another
    (900, 1, 3, Decimal("30.00"), "KZT", Decimal("1"), Decimal("30.00"), "transfer", "completed",
     dt.datetime(2026, 3, 10, 8, 0), dt.datetime(2026, 3, 10, 8, 0), None, dt.datetime(2026, 3, 10, 8, 1)),
    (901, 1, 3, Decimal("40.00"), "KZT", Decimal("1"), Decimal("40.00"), "transfer", "completed",
     dt.datetime(2026, 3, 10, 8, 5), None, None, dt.datetime(2026, 3, 10, 8, 6)),
    (901, 1, 3, Decimal("40.00"), "KZT", Decimal("1"), Decimal("40.00"), "transfer", "failed",
     dt.datetime(2026, 3, 10, 8, 5), None, None, dt.datetime(2026, 3, 10, 9, 30)),
]
NUMBERS = {1: "KZ01", 2: "KZ02", 3: "KZ03", 4: "KZ04", 5: "KZ05", 6: "KZ06", 7: "KZ07"}


def _rate(pair, t):
    best = None
    for rid, a, b, r, vf, vt in RATES:
        if (a, b) == pair and vf <= t and (vt is None or t <= vt):
            if best is None or (vf, rid) > best[0]:
                best = ((vf, rid), r)
    return None if best is None else best[1]


def _conv(x, a, b, t):
    if x is None or a is None or b is None:
        return None
    if a == b:
        return x
    r = _rate((a, b), t)
    return None if r is None else (x * r).quantize(Decimal("0.01"), ROUND_HALF_UP)


def brute_force(requests, ordered: bool):
    acc = {a[0]: a for a in ACCOUNTS}
    by_number = {a[2]: a[0] for a in ACCOUNTS}
    hold = {h[0]: h for h in HOLDERS}
    ledger_debits = [(900, 1, Decimal("30.00"), dt.datetime(2026, 3, 10, 8, 0))]
    avail = {}
    spent = {}
    out = {}
    for rid, t, frm, to, amount, cur in sorted(requests, key=lambda r: (r[1], r[0])):
        cur = cur.strip().upper()
        fa = by_number.get(frm.replace(" ", "").upper())
        ta = by_number.get(to.replace(" ", "").upper())
        fa_row, ta_row = acc.get(fa), acc.get(ta)
        code = None
        debit = _conv(amount, cur, fa_row[3] if fa_row else None, t)
        credit = _conv(amount, cur, ta_row[3] if ta_row else None, t)
        kzt = _conv(amount, cur, "KZT", t)
        if fa_row is None or not fa_row[5]:
            code = "error1"
        elif ta_row is None or not ta_row[5]:
            code = "error2"
        elif fa_row[1] not in hold or hold[fa_row[1]][1].strip().lower() != "active":
            code = "error3"
        elif debit is None:
            code = "error5"
        else:
            cust = fa_row[1]
            bal = avail.get(fa, fa_row[4]) if ordered else fa_row[4]
            limit = hold[cust][2]
            outflow = sum(a for _, acct, a, c in ledger_debits
                          if acc[acct][1] == cust and c.date() == t.date() and c < t)
            if ordered:
                outflow += spent.get((cust, t.date()), Decimal("0"))
            if bal is not None and debit > bal:
                code = "error4"
            elif credit is None or kzt is None:
                code = "error5"
            elif limit is not None and outflow + kzt > limit:
                code = "error6"
            elif amount is None or amount <= 0:
                code = "invalid_amount"
            elif ordered:
                if bal is not None:
                    avail[fa] = bal - debit
                spent[(cust, t.date())] = spent.get((cust, t.date()), Decimal("0")) + kzt
        out[rid] = code
    return out


def _frames(spark, requests):
    accounts = spark.createDataFrame(
        [(a, c, n, cur, b, act, T0, None) for a, c, n, cur, b, act in ACCOUNTS],
        "account_id long, customer_id long, account_number string, currency string, balance decimal(12,2), "
        "is_active boolean, opened_at timestamp_ntz, closed_at timestamp_ntz",
    )
    holders = spark.createDataFrame(
        [(c, f"00000000000{c}", "Made Up", None, None, s, T0, lim) for c, s, lim in HOLDERS],
        "customer_id long, iin string, full_name string, phone string, email string, status string, "
        "created_at timestamp_ntz, daily_limit_kzt decimal(12,2)",
    )
    rates = spark.createDataFrame(
        RATES, "rate_id long, from_currency string, to_currency string, rate decimal(10,6), "
        "valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    ledger = spark.createDataFrame(
        LEDGER, "transaction_id long, from_account_id long, to_account_id long, amount decimal(12,2), "
        "currency string, exchange_rate decimal(10,6), amount_kzt decimal(12,2), type string, status string, "
        "created_at timestamp_ntz, completed_at timestamp_ntz, description string, recorded_at timestamp_ntz",
    )
    reqs = spark.createDataFrame(
        [(rid, t, f, to, a, c, None) for rid, t, f, to, a, c in requests],
        "request_id long, requested_at timestamp_ntz, from_account_number string, to_account_number string, "
        "amount decimal(15,2), currency string, description string",
    )
    return reqs, accounts, holders, rates, ledger


def _random_requests(seed: int, n: int = 40):
    rng = random.Random(seed)
    numbers = list(NUMBERS.values()) + ["KZ99", " kz01", "KZ 03"]
    out = []
    for rid in range(1, n + 1):
        t = T0 + dt.timedelta(minutes=rng.randint(0, 300))
        amount = rng.choice([None, Decimal("0"), Decimal("-5.00"),
                             Decimal(rng.randint(1, 9000)) / 100, Decimal(rng.randint(1, 200))])
        out.append((rid, t, rng.choice(numbers), rng.choice(numbers), amount, rng.choice(["KZT", "usd ", "EUR", "GBP"])))
    return out


def _odd_ledger(spark):
    """Frames of two requests of customer 10, with odd ledger rows and an account listed twice."""
    reqs, accounts, holders, rates, ledger = _frames(
        spark, [(1, T0, "KZ01", "KZ03", Decimal("1"), "KZT"), (2, T0, "KZ99", "KZ03", Decimal("1"), "KZT")]
    )
    early = dt.datetime(2026, 3, 10, 8, 20)
    rows = [(910, None, 500, early), (911, 1, 500, None), (912, 1, 20, early), (912, 1, 20, early), (913, 3, 500, early),
            (914, 1, 500, early - dt.timedelta(days=1)), (915, 2, 5, early), (916, 1, None, early)]
    odd = [(i, a, 3, Decimal(1), "KZT", Decimal(1), x if x is None else Decimal(x), "transfer", "completed", t, t, None, early)
           for i, a, x, t in rows]
    twice = accounts.union(accounts.where("account_id = 2"))
    return reqs, twice, holders, rates, ledger.union(spark.createDataFrame(odd, ledger.schema))


def test_posted_rows_carry_the_rate_used(spark, sf_small):
    """Every new ledger row has a rate and a KZT amount that agree with its amount."""
    t = Tables(spark, sf_small)
    run = jobs._payroll_run(spark, sf_small)
    settled = jobs._settlement_run(spark, sf_small)["ledger_additions"]
    for path in (f"{run}/ledger_additions", settled):
        rows = spark.read.parquet(path).collect()
        assert rows
        for r in rows:
            assert (r.currency.strip().upper() == "KZT") <= (r.exchange_rate == 1)
            assert abs(r.amount * r.exchange_rate - r.amount_kzt) <= Decimal("0.005")
    assert t.ledger.schema["amount_kzt"].dataType == spark.read.parquet(settled).schema["amount_kzt"].dataType
