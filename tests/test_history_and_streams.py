"""Change-log replay on a hand-built log, and streaming jobs against their batch forms.

The change-log rows, ledger rows and accounts here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal
from glob import glob

import pytest

from ledgerframe.plans import alerts, history, ingest
from ledgerframe.sources.tables import SCHEMAS
from ledgerframe.streaming import audit_stream, jobs, ledger_streams
from tests.rowcompare import as_bag

T0 = dt.datetime(2026, 2, 1)


def _log(spark, rows):
    full = []
    for seq, txn, op, sp, key, bal in rows:
        after = None if bal is None else (Decimal(bal), True, "KZT")
        full.append((seq, txn, op, sp, key, after, T0 + dt.timedelta(minutes=seq)))
    return spark.createDataFrame(full, SCHEMAS["change_log"])


LOG_ROWS = [
    # seq, txn, op, savepoint, key, balance
    (1, 1, "UPDATE", None, 10, "1.00"),
    (2, 1, "SAVEPOINT", "s1", None, None),
    (3, 1, "UPDATE", None, 10, "2.00"),       # undone by seq 5
    (4, 2, "INSERT", None, 20, "7.00"),       # txn 2 never ends
    (5, 1, "ROLLBACK_TO", "s1", None, None),
    (6, 1, "UPDATE", None, 11, "3.00"),
    (7, 1, "COMMIT", None, None, None),
    (8, 3, "DELETE", None, 11, None),
    (9, 3, "ROLLBACK_TO", "nosuch", None, None),  # no such savepoint: undoes nothing
    (10, 3, "COMMIT", None, None, None),
    (11, 4, "UPDATE", None, 10, "9.00"),
    (12, 4, "ROLLBACK", None, None, None),
]


def _accounts(spark):
    rows = [(10, 1, "KZ10", "KZT", Decimal("0.50"), True, T0, None),
            (11, 1, "KZ11", "KZT", Decimal("5.00"), True, T0, None)]
    return spark.createDataFrame(rows, SCHEMAS["accounts"])


def test_committed_changes_and_snapshot(spark):
    log = _log(spark, LOG_ROWS)
    got = sorted((r.seq, r.commit_seq) for r in history.committed_changes(log).collect())
    assert got == [(1, 7), (6, 7), (8, 10)]
    snap = {r.account_id: r.balance for r in history.snapshot(_accounts(spark), history.committed_changes(log)).collect()}
    assert snap == {10: Decimal("1.00")}
    before = {r.account_id: r.balance for r in history.snapshot(
        _accounts(spark), history.committed_changes(log), T0 + dt.timedelta(minutes=8)).collect()}
    assert before == {10: Decimal("1.00"), 11: Decimal("3.00")}


def _ledger_rows():
    rows = []
    tid = 0
    for minute in range(0, 50, 2):
        tid += 1
        created = T0 + dt.timedelta(minutes=minute // 4, seconds=minute)
        rows.append((tid, 1, 2, Decimal("10.00"), "KZT", Decimal("1"), Decimal("10.00"), "transfer",
                     "pending", created, None, "made up", created))
        rows.append((tid, 1, 2, Decimal("10.00"), "KZT", Decimal("1"), Decimal("10.00"), "transfer",
                     "completed", created, created, "made up", created + dt.timedelta(hours=1)))
    # a bad row, an exact re-delivery and a late reversal of transaction 3
    rows.append((999, 1, 2, Decimal("-1.00"), "KZT", Decimal("1"), Decimal("-1.00"), "transfer", "completed",
                 T0, T0, None, T0))
    rows.append(rows[0])
    rows.append((3, 1, 2, Decimal("10.00"), "KZT", Decimal("1"), Decimal("10.00"), "transfer", "reversed",
                 rows[4][9], rows[4][9], "made up", T0 + dt.timedelta(days=1)))
    # two debits 30 seconds apart across midnight, delivered in different files
    for tid, created in [(501, T0 + dt.timedelta(days=2, seconds=-10)), (502, T0 + dt.timedelta(days=2, seconds=20))]:
        rows.append((tid, 1, 2, Decimal("10.00"), "KZT", Decimal("1"), Decimal("10.00"), "transfer", "completed",
                     created, created, "made up", created + dt.timedelta(hours=tid - 500)))
    return rows


def _write_feed(spark, rows, folder, parts=4):
    """Split made-up ledger rows into several files in recorded_at order."""
    rows = sorted(rows, key=lambda r: r[12])
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, SCHEMAS["ledger"]).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_streams_equal_batch_forms_across_restarts(spark, scratch):
    rows = _ledger_rows()
    accounts = spark.createDataFrame(
        [(1, 5, "KZ1", "KZT", Decimal("0"), True, T0, None), (2, 6, "KZ2", "KZT", Decimal("0"), True, T0, None)],
        SCHEMAS["accounts"],
    )
    root = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    first, second = rows[: len(rows) // 2], rows[len(rows) // 2:]
    _write_feed(spark, first, f"{root}/feed", parts=2)
    source = f"{root}/feed/*"
    folder = lambda name: (os.path.join(root, name), os.path.join(root, f"ck-{name}"))

    def run():
        feed = ledger_streams.file_stream(spark, source, SCHEMAS["ledger"], files_per_trigger=1)
        ledger_streams.load_transactions(feed, accounts, *folder("ingest"))
        ledger_streams.raise_frequent(feed, accounts, *folder("freq"))
        ledger_streams.raise_rapid(feed, *folder("rapid"))

    run()
    # More files arrive while the jobs are stopped; the restarts resume from their checkpoints.
    _write_feed(spark, second, f"{root}/feed2", parts=3)
    for i in range(3):
        spark.read.parquet(f"{root}/feed2/part{i:03d}").coalesce(1).write.parquet(f"{root}/feed/late{i:03d}")
    run()
    # Running again with nothing new changes nothing.
    run()

    ledger = spark.createDataFrame(rows, SCHEMAS["ledger"])
    good, _ = ingest.split_feed(ledger, accounts)
    batch_table = ingest.merge_transactions(None, good)
    assert as_bag(ledger_streams.transactions(spark, folder("ingest")[0]).collect()) == as_bag(batch_table.collect())
    quarantine = spark.read.parquet(folder("ingest")[0] + "/quarantine")
    assert [(r.transaction_id, r.rejected_rule) for r in quarantine.collect()] == [(999, "amount_not_positive")]
    # The load remembers no transactions beside the table.
    assert not os.path.exists(folder("ingest")[1] + "/transactions/state")
    want_alerts = alerts.flag_frequent(ledger, accounts).collect()
    got_alerts = ledger_streams.frequent_alerts(spark, folder("freq")[0]).collect()
    assert want_alerts and as_bag(got_alerts) == as_bag(want_alerts)
    want_pairs = {(r.transaction_id, r.next_transaction_id) for r in alerts.flag_rapid(ledger).collect()}
    got_pairs = {(r.transaction_id, r.next_transaction_id) for r in ledger_streams.rapid_alerts(spark, folder("rapid")[0]).collect()}
    assert got_pairs == want_pairs and want_pairs


def _expected_audit(log_rows, stored):
    """Brute-force audit records: replay commits in order, tracking each key's image."""
    by_seq = sorted(log_rows)
    commits = {txn: seq for seq, txn, op, sp, key, bal in by_seq if op == "COMMIT"}
    undone = set()
    for seq, txn, op, sp, key, bal in by_seq:
        if op == "ROLLBACK_TO":
            marks = [s for s, t, o, p, k, b in by_seq if t == txn and o == "SAVEPOINT" and p == sp and s < seq]
            if marks:
                undone |= {s for s, t, o, p, k, b in by_seq if t == txn and max(marks) < s < seq}
    changes = sorted(
        (commits[txn], seq, op, key, bal) for seq, txn, op, sp, key, bal in by_seq
        if op in ("INSERT", "UPDATE", "DELETE") and txn in commits and seq not in undone
    )
    image = {k: {"account_id": k, "balance": float(b), "is_active": True, "currency": "KZT"} for k, b in stored.items()}
    out = {}
    for commit_seq, seq, op, key, bal in changes:
        new = None if op == "DELETE" else {"account_id": key, "balance": float(bal), "is_active": True, "currency": "KZT"}
        out[seq] = (key, op, image.get(key), new)
        image[key] = new
    return out


def test_stream_audit_matches_replay(spark, scratch):
    rows = LOG_ROWS + [
        (13, 5, "UPDATE", None, 10, "4.00"),
        (14, 6, "INSERT", None, 12, "8.00"),
        (15, 5, "COMMIT", None, None, None),
        (16, 6, "UPDATE", None, 12, "9.50"),
        (17, 6, "COMMIT", None, None, None),
        (18, 7, "UPDATE", None, 11, "1.00"),
        (19, 7, "COMMIT", None, None, None),
    ]
    root = tempfile.mkdtemp(prefix="audit-", dir=scratch)
    log = _log(spark, rows)
    for i, (lo, hi) in enumerate([(1, 6), (7, 12), (13, 16), (17, 19)]):
        log.where(f"seq BETWEEN {lo} AND {hi}").coalesce(1).write.parquet(f"{root}/log/part{i}")
    accounts = _accounts(spark)
    # The job stops after two files and resumes with the rest.
    for source in (f"{root}/log/part[01]", f"{root}/log/*", f"{root}/log/*"):
        feed = ledger_streams.file_stream(spark, source, SCHEMAS["change_log"], files_per_trigger=1)
        audit_stream.audit_accounts(feed, accounts, f"{root}/out", f"{root}/ck")
    records = audit_stream.audit_records(spark, f"{root}/out").collect()
    got = {r.seq: (r.record_id, r.action, None if r.old_values is None else json.loads(r.old_values),
                   None if r.new_values is None else json.loads(r.new_values)) for r in records}
    assert len(got) == len(records)
    assert got == _expected_audit(rows, {10: "0.50", 11: "5.00"})


def test_stream_audit_needs_no_state_per_account(spark, scratch):
    root = tempfile.mkdtemp(prefix="audit-", dir=scratch)
    far = 1_000_003  # ids this far apart have no neighbours
    rows = [(seq, txn * far, op, mark, key and key * far, balance) for seq, txn, op, mark, key, balance in LOG_ROWS]
    _log(spark, rows).write.parquet(f"{root}/change_log.parquet")
    audit_stream.audit_accounts(jobs._arriving(spark, root, "change_log", SCHEMAS["change_log"]), _accounts(spark), f"{root}/out", f"{root}/ck")
    records = audit_stream.audit_records(spark, f"{root}/out").collect()
    assert {r.seq: (r.record_id, r.action) for r in records} == {seq: change[:2] for seq, change in _expected_audit(rows, {}).items()}
    assert not glob(f"{root}/ck/*/state")


@pytest.mark.parametrize("table", ["ledger", "change_log"])
def test_many_small_files_come_in_one_batch(spark, scratch, table):
    root = tempfile.mkdtemp(prefix="small-", dir=scratch)
    rows = spark.createDataFrame(_ledger_rows(), SCHEMAS["ledger"]) if table == "ledger" else _log(spark, LOG_ROWS)
    rows.repartition(5).write.parquet(f"{root}/{table}.parquet")
    batches = []
    arriving = jobs._arriving(spark, root, table, SCHEMAS[table])
    ledger_streams.write_batches(arriving, lambda batch, number: batches.append(batch.count()), f"{root}/ck")
    assert batches == [rows.count()]


def test_rapid_alerts_take_one_batch_a_step_for_many_small_files(spark, scratch):
    root = tempfile.mkdtemp(prefix="rapid-", dir=scratch)
    ledger = spark.createDataFrame(_ledger_rows(), SCHEMAS["ledger"])
    ledger.repartition(5).write.parquet(f"{root}/ledger.parquet")
    ledger_streams.raise_rapid(jobs._arriving(spark, root, "ledger", SCHEMAS["ledger"]), f"{root}/out", f"{root}/ck")
    want = {(r.transaction_id, r.next_transaction_id) for r in alerts.flag_rapid(ledger).collect()}
    assert {(r.transaction_id, r.next_transaction_id) for r in ledger_streams.rapid_alerts(spark, f"{root}/out").collect()} == want
    assert [len(glob(f"{root}/ck/{step}/offsets/[0-9]*")) for step in ("debits", "alerts")] == [1, 1]


def test_rapid_alerts_need_no_state_per_transaction(spark, scratch):
    root = tempfile.mkdtemp(prefix="spread-", dir=scratch)
    far = 1_000_003  # ids this far apart have no neighbours
    ledger = spark.createDataFrame([(row[0] * far, *row[1:]) for row in _ledger_rows()], SCHEMAS["ledger"])
    ledger.write.parquet(f"{root}/ledger.parquet")
    ledger_streams.raise_rapid(jobs._arriving(spark, root, "ledger", SCHEMAS["ledger"]), f"{root}/out", f"{root}/ck")
    want = alerts.flag_rapid(ledger).select("transaction_id", "next_transaction_id", "from_account_id", "created_at").collect()
    assert want and as_bag(ledger_streams.rapid_alerts(spark, f"{root}/out").collect()) == as_bag(want)
    assert not glob(f"{root}/ck/*/state")
