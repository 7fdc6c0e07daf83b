"""Joint loads, month closing, layouts, lookups and searches. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerframe.operators import json_index, storage
from ledgerframe.operators.loads import Feed, Reference, load_together, stored_table
from ledgerframe.plans import enquiry, month_close
from ledgerframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 2, 1)


@pytest.fixture
def folder(scratch):
    return tempfile.mkdtemp(prefix="stored-", dir=scratch)


def _feeds(spark, people, orders):
    return {
        "people": Feed(spark.createDataFrame(people, "id long, name string"), {"name_missing": F.col("name").isNotNull()}),
        "orders": Feed(
            spark.createDataFrame(orders, "person long, total double"),
            {"bad_total": F.col("total") >= 0},
            {"unknown_person": Reference("person", "people", "id")},
        ),
    }


def test_one_broken_rule_stops_the_whole_load(spark, folder):
    report = lambda df: {(r.table_name, r.rule): (r.bad_rows, r.loaded) for r in df.collect()}
    stored = lambda name: sorted(map(tuple, stored_table(spark, folder, name).collect()))
    assert stored_table(spark, folder, "people") is None
    refused = load_together(spark, _feeds(spark, [(1, None)], [(1, 1.0)]), folder)
    assert report(refused)["people", "name_missing"] == (1, False) and stored_table(spark, folder, "people") is None
    good = [(1, "a"), (1, "a"), (2, "")], [(1, 0.0), (2, 5.0)]
    assert set(report(load_together(spark, _feeds(spark, *good), folder)).values()) == {(0, True)}
    assert stored("people") == sorted(good[0]) and stored("orders") == sorted(good[1])
    for people, orders, rule, bad in [
        ([(3, "c")], [(3, 1.0), (4, 1.0), (4, 1.0), (None, 1.0)], ("orders", "unknown_person"), 3),
        ([(3, "c")], [(3, -1.0), (3, None)], ("orders", "bad_total"), 2),
    ]:
        found = report(load_together(spark, _feeds(spark, people, orders), folder))
        assert found.pop(rule) == (bad, False) and set(found.values()) == {(0, False)}
        assert stored("people") == sorted(good[0]) and stored("orders") == sorted(good[1])
    load_together(spark, _feeds(spark, [(9, "z")], []), folder)
    assert stored("people") == [(9, "z")] and stored("orders") == []


def _transaction(tid, created, recorded, status="completed", sender=1, receiver=2):
    amount = Decimal("10.00")
    return (tid, sender, receiver, amount, "KZT", Decimal("1"), amount, "transfer", status, created, None, "made up", recorded)


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}


def test_closing_a_month_replaces_its_days_only(spark, folder):
    day = lambda n, hour=0: T0 + dt.timedelta(days=n, hours=hour)
    rows = [
        _transaction(1, day(-1), day(-1), "pending"), _transaction(1, day(0), day(1), "pending"),
        _transaction(1, day(3), day(4)),  # moved to another day: 1 February is left without rows
        _transaction(2, day(5), day(5)), _transaction(2, day(5), day(5)),
        _transaction(3, day(27, 23), day(40)), _transaction(3, day(28), day(50)), _transaction(3, day(28), day(50)),
    ]
    ledger = spark.createDataFrame(rows, SCHEMAS["ledger"])
    path = f"{folder}/ledger"
    storage.write_partitioned(ledger, "created_date", F.to_date("created_at"), path)
    before = {f: t for f, t in _files(path).items() if "2026-02" not in f}
    stored = lambda: sorted((r.transaction_id, r.created_at, r.recorded_at) for r in spark.read.parquet(path).collect())
    want = sorted((r[0], r[9], r[12]) for r in [rows[0], rows[2], *rows[4:]])
    for _ in range(2):
        month_close.close_month(spark, path, T0.date())
        assert stored() == want
        assert {f: t for f, t in _files(path).items() if "2026-02" not in f} == before and len(before) > 1


def test_either_key_reads_few_files(spark, folder):
    draw = random.Random(3)
    sender = lambda: draw.choice([None, 1, 1, draw.randrange(2, 400), draw.randrange(2, 400), draw.randrange(2, 400)])
    rows = [_transaction(i, T0 + dt.timedelta(minutes=draw.randrange(90_000)), T0, sender=sender()) for i in range(6000)]
    ledger = spark.createDataFrame(rows + rows[:5], SCHEMAS["ledger"])
    df = spark.read.parquet(storage.write_two_keys(ledger, "created_at", "from_account_id", f"{folder}/ledger"))
    assert df.exceptAll(ledger).count() == ledger.exceptAll(df).count() == 0
    for key in ("created_at", "from_account_id"):
        spans = df.groupBy(F.input_file_name()).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
        assert len(spans) >= 64
        values = sorted(r[0] for r in df.select(key).where(F.col(key).isNotNull()).collect())
        for at in range(0, len(values), 97):
            low, high = values[at], values[min(at + 50, len(values) - 1)]
            if sum(low <= v <= high for v in values) <= 0.01 * len(rows):
                assert sum(s.low is not None and s.low <= high and s.high >= low for s in spans) <= len(spans) / 2


def _rows_scanned(df) -> int:
    """Rows that the scans of ``df`` took out of their files."""
    df.collect()
    plan, total = [df._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            node = node.executedPlan()
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            total += node.metrics().apply("numOutputRows").value()
        plan += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_lookups_skip_what_cannot_match(spark, folder):
    n = 40_000
    accounts = spark.range(n).select(F.col("id").alias("account_id"), F.concat(F.lit("kz "), F.hex(F.xxhash64("id"))).alias("account_number"))
    rows = [_transaction(i, T0, T0, sender=i % 50 or None, receiver=(i * 7) % 50) for i in range(500)]
    ledger = spark.createDataFrame(rows + [_transaction(3, T0, T0 + dt.timedelta(1), "failed", 3, 3)], SCHEMAS["ledger"])
    enquiry.store_for_enquiries(accounts.repartition(16), ledger, folder)
    number = accounts.where("account_id = 3").first().account_number
    for text in (number, number.lower().replace("z ", "Z\t").replace("a", " a")):
        got = {(r.transaction_id, r.side) for r in enquiry.account_transactions(spark, folder, text).collect()}
        want = {(r[0], "both" if r[1] == r[2] else "out" if r[1] == 3 else "in") for r in rows if 3 in r[1:3] and r[0] != 3}
        assert got == want | {(3, "both")}
    numbers = spark.read.parquet(f"{folder}/numbers")
    assert 0 < _rows_scanned(numbers.where(F.col("number") == number.replace(" ", "").upper())) <= n / 4
    assert _rows_scanned(enquiry.account_transactions(spark, folder, number)) < 500
    assert enquiry.account_transactions(spark, folder, "none").count() == 0


def test_json_search_equals_a_full_scan(spark, folder):
    draw = random.Random(6)
    objects = [
        {"a": draw.choice([1, 1.0, "1", None, True, False, 12.5]), "b": draw.choice(["x", "X", "x ", 'q"', "null"]), "c": i % 3}
        for i in range(300)
    ]
    objects += [{}, {"a": None}, {"b": "x", "nested": {"a": 1}}]
    import json

    docs = [(i, json.dumps(o)) for i, o in enumerate(objects)] + [(900, None), (901, "no json")]
    json_index.write_index(spark.createDataFrame(docs, "id long, doc string"), "id", "doc", folder, files=4)
    searches = {
        "number": {"a": 1}, "text": {"a": "1"}, "true": {"a": True}, "none": {"a": None}, "half": {"a": 12.50},
        "three": {"a": 1.0, "b": "x", "c": 2}, "quoted": {"b": 'q"'}, "word": {"b": "null"}, "absent": {"a": 1, "z": 1}, "empty": {},
    }
    same = lambda x, y: type(x) in (int, float) and type(y) in (int, float) and x == y or (type(x) is type(y) and x == y)
    want = {
        (name, i) for name, fields in searches.items() for i, o in enumerate(objects)
        if fields and all(k in o and same(o[k], v) for k, v in fields.items())
    }
    found = json_index.search(spark, folder, searches, "id")
    assert {(r.search, r.id) for r in found.collect()} == want and len({name for name, _ in want}) == 8
    assert found.columns == ["search", "id", "doc"]
