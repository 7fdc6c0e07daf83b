"""Validated loads, payroll, CSV round trip and storage layouts on small rows built here.

Names, ids and JSON salary lists below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerframe.operators import storage
from ledgerframe.plans import bank_quality, payroll
from ledgerframe.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 5, 10, 0)


def test_validate_holders_first_rule_wins(spark):
    rows = [
        (1, "000000000001", "A", None, None, "active", T0, None),
        (2, " 00000000002", "B", None, None, "Active", T0, None),   # 12 chars with a space: bad_status
        (3, "00000000003", "C", None, None, "active", T0, None),    # 11 chars
        (4, "000000000004", "D", None, None, None, T0, None),       # NULL status passes
        (5, "000000000004", "E", None, None, "frozen", T0, None),   # duplicate iin
        (6, "000000000006", "F", None, None, "ACTIVE ", T0, None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["holders"])
    got = {r.customer_id: r.rejected_rule for r in bank_quality.validate_holders(df).collect()}
    assert got == {1: None, 2: "bad_status", 3: "iin_length", 4: "iin_duplicate", 5: "iin_duplicate",
                   6: "bad_status"}


def test_normalize_contacts(spark):
    rows = [(1, " 0000 0000 0001 ", "  ASEM\t  BEK  ", "+7 (701) 123-45-67", "  A.B@MAIL.TEST ", "active", T0, None),
            (2, "000000000002", None, None, None, None, T0, None)]
    got = {r.customer_id: r for r in bank_quality.normalize_holder_contacts(
        spark.createDataFrame(rows, SCHEMAS["holders"])).collect()}
    assert got[1].iin_clean == "000000000001"
    assert got[1].name_clean == "ASEM BEK" and got[1].name_length == 8
    assert got[1].phone_digits == "77011234567" and got[1].email_clean == "a.b@mail.test"
    assert got[1].contact_card == "ASEM BEK <a.b@mail.test>"
    assert got[2].contact_card == " <>" and got[2].name_clean is None


def test_payroll_batch_codes(spark):
    accounts = spark.createDataFrame([
        (1, 100, "KZ0001", "KZT", Decimal("1000.00"), True, T0, None),
        (2, 200, "KZ0002", "KZT", Decimal("0.00"), True, T0, None),
        (3, 201, "KZ0003", "USD", Decimal("0.00"), True, T0, None),
        (4, 300, "KZ0004", "KZT", Decimal("10.00"), True, T0, None),
    ], SCHEMAS["accounts"])
    holders = spark.createDataFrame([
        (200, "111111111111", "P", None, None, "active", T0, None),
        (201, "222222222222", "Q", None, None, "active", T0, None),
    ], SCHEMAS["holders"])

    def items(*pairs):
        return json.dumps([{"iin": i, "amount": a, "description": d} for i, a, d in pairs])

    batches = spark.createDataFrame([
        (1, "kz 0001", T0, items(("111111111111", 100, "salary"), ("222222222222", 50.5, None),
                                 ("111111111111", -5, "x"))),
        (2, "KZ0001", T0 + dt.timedelta(hours=1), items(("111111111111", 1, None))),
        (3, "KZ9999", T0, items(("111111111111", 1, None))),
        (4, "KZ0004", T0, items(("111111111111", "12,5", None))),
        (5, "KZ0004", T0 - dt.timedelta(days=1), items(("111111111111", 11, None))),
    ], SCHEMAS["payroll_batches"])
    out = {(r.batch_id, r.position): (r.amount, r.payee_account_id, r.error_code)
           for r in payroll.payroll_batch(batches, accounts, holders).collect()}
    assert out[(1, 0)] == (Decimal("100.00"), 2, None)
    assert out[(1, 1)] == (Decimal("50.50"), None, "error8")   # payee has no KZT account
    assert out[(1, 2)][2] == "invalid_amount"
    assert out[(2, 0)][2] == "batch_in_progress"
    assert out[(3, 0)][2] == "error7"
    assert out[(4, 0)][2] == "batch_in_progress"                # batch 5 came first
    assert out[(5, 0)][2] == "err103"
    summary = {r.batch_id: r for r in payroll.payroll_summary(
        batches, payroll.payroll_batch(batches, accounts, holders)).collect()}
    assert json.loads(summary[1].failed_details) == [
        {"iin": "222222222222", "amount": 50.5, "error": "error8"},
        {"iin": "111111111111", "amount": -5.0, "error": "invalid_amount"},
    ]
    assert summary[1].total_amount == Decimal("145.50") and summary[1].successful_payments == 1
    assert json.loads(summary[4].failed_details) == [] and summary[4].total_amount is None


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, scratch):
    df = spark.createDataFrame(
        [
            (dt.date(2026, 1, 1), ' a, "b" ', Decimal("1.50"), None),
            (dt.date(2026, 1, 2), "", Decimal("-2.00"), 3),
            (dt.date(2026, 1, 3), None, None, 4),
        ],
        "d date, s string, m decimal(10,2), n bigint",
    )
    path = storage.export_csv(df, os.path.join(tempfile.mkdtemp(dir=scratch), "out"))
    back = storage.read_csv(spark, path, df.schema)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert '" a, ""b"" "' in text and text.startswith("d,s,m,n")
    # The empty string is written quoted and NULL as an empty field.
    assert '2026-01-02,"",-2.00,3' in text and "2026-01-01,\" a, \"\"b\"\" \",1.50," in text
    assert back.orderBy("d").collect() == df.orderBy("d").collect()


def test_sorted_layout_files_do_not_overlap(spark, scratch):
    rows = [(i, dt.datetime(2026, 1, 1) + dt.timedelta(minutes=(i * 37) % 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    path = storage.write_sorted(df, "created_at", os.path.join(tempfile.mkdtemp(dir=scratch), "s"), files=4)
    ranges = (
        spark.read.parquet(path).withColumn("f", F.input_file_name())
        .groupBy("f").agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")).orderBy("lo").collect()
    )
    assert len(ranges) > 1
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo
    assert spark.read.parquet(path).count() == 2000


def test_migration_and_nightly_close_jobs(spark, data_root):
    from ledgerframe import jobs

    base = os.path.join(data_root, "sf0.001")
    migrated = jobs.migrate_table_schema(spark, base)
    assert "closed_at" not in migrated.columns and "branch_code" in migrated.columns
    assert dict(migrated.dtypes)["balance"] == "decimal(15,2)"
    assert migrated.where(F.col("branch_code") != "HQ").count() == 0
    assert migrated.count() == spark.read.parquet(os.path.join(base, "accounts.parquet")).count()
    steps = {r.step: r.row_count for r in jobs.end_of_day_close(spark, base).collect()}
    assert {"settlement.outcomes", "payroll.outcomes", "conservation", "accounts",
            "daily_transaction_report", "suspicious_activity"} <= set(steps)
    requests = spark.read.parquet(os.path.join(base, "transfer_requests.parquet")).count()
    assert steps["settlement.outcomes"] == requests


def test_layout_jobs_keep_every_row(spark, data_root):
    from ledgerframe import jobs

    base = os.path.join(data_root, "sf0.001")
    ledger = spark.read.parquet(os.path.join(base, "ledger.parquet"))
    bucketed = jobs.write_ledger_bucketed(spark, base)
    assert bucketed.exceptAll(ledger).count() == 0 and ledger.exceptAll(bucketed).count() == 0
    name = [t.name for t in spark.catalog.listTables() if t.name.startswith("ledger_bucketed_")][-1]
    info = {r[0].strip(): (r[1] or "").strip() for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert info.get("Num Buckets") == "64" and "from_account_id" in info.get("Bucket Columns", "")
    parted = jobs.write_ledger_partitioned(spark, base)
    assert parted.where(F.to_date("created_at") != F.col("created_date")).count() == 0
    assert parted.drop("created_date").exceptAll(ledger).count() == 0 and parted.count() == ledger.count()


def test_summary_refresh_replaces_in_full(spark, scratch):
    table = os.path.join(tempfile.mkdtemp(dir=scratch), "summary")
    first = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    second = spark.createDataFrame([(3, 30)], "k int, v int")
    storage.materialize(first, table)
    assert sorted(storage.read_current(spark, table).collect()) == sorted(first.collect())
    storage.refresh(second, table)
    assert storage.read_current(spark, table).collect() == second.collect()


def test_ingest_merge_is_order_and_batch_independent(spark, data_root):
    from ledgerframe.plans import ingest
    from tests.rowcompare import as_bag

    base = os.path.join(data_root, "sf0.001")
    ledger = spark.read.parquet(os.path.join(base, "ledger.parquet"))
    accounts = spark.read.parquet(os.path.join(base, "accounts.parquet"))
    good, bad = ingest.split_feed(ledger, accounts)
    assert good.count() + bad.count() == ledger.count()
    whole = ingest.merge_transactions(None, good)
    a, b, c = good.randomSplit([0.3, 0.3, 0.4], seed=5)
    stepwise = ingest.merge_transactions(ingest.merge_transactions(ingest.merge_transactions(None, c), a), b)
    replayed = ingest.merge_transactions(stepwise, good)
    want = as_bag(whole.collect())
    assert as_bag(stepwise.collect()) == want and as_bag(replayed.collect()) == want


def test_change_jobs_account_for_every_row(spark, data_root):
    from ledgerframe.plans import bank_quality, staff

    base = os.path.join(data_root, "odd")
    people = spark.read.parquet(os.path.join(base, "staff.parquet"))
    moved, remaining = staff.archive_split(people)
    assert moved.unionByName(remaining).exceptAll(people).count() == 0
    assert moved.count() + remaining.count() == people.count()
    holders = spark.read.parquet(os.path.join(base, "holders.parquet"))
    accounts = spark.read.parquet(os.path.join(base, "accounts.parquet"))
    report, next_holders = bank_quality.delete_restrict_holders(holders, accounts)
    deleted = report.where("deleted").count()
    assert next_holders.count() == holders.count() - deleted
    assert report.where("deleted AND blocking_accounts > 0").count() == 0


def test_a_dominant_day_is_split_over_files(spark, scratch):
    rows = spark.range(400_000, numPartitions=8).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("body"),
        F.when(F.col("id") % 100 == 0, F.lit("2026-01-02")).otherwise(F.lit("2026-01-01")).alias("at"),
    )
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4MB")
    try:
        path = storage.write_partitioned(rows, "day", F.col("at"), os.path.join(scratch, "dominant-day"))
        storage.write_bucketed(rows, "id", 16, "dominant_day", os.path.join(scratch, "few-bucket-files"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    files = lambda *parts: [f for f in os.listdir(os.path.join(scratch, *parts)) if f.endswith(".parquet")]
    assert len(files("dominant-day", "day=2026-01-01")) > 1
    assert len(files("dominant-day", "day=2026-01-02")) <= 2
    assert len(files("few-bucket-files")) <= 32
    assert spark.read.parquet(path).count() == spark.table("dominant_day").count() == 400_000


def test_merged_rows_of_a_task_do_not_grow_with_the_table(spark, monkeypatch):
    from ledgerframe.operators import versions

    monkeypatch.setattr(versions, "ROWS_PER_TASK", 3)
    rows = spark.range(10).select(F.col("id").alias("transaction_id"))
    assert versions.dealt_by_key(rows).rdd.getNumPartitions() == 4
