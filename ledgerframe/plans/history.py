"""Change-log replay: committed changes, point-in-time snapshots, drift and audit.

The change log records data changes (INSERT, UPDATE, DELETE on accounts) and
transaction control rows (SAVEPOINT, ROLLBACK_TO, COMMIT, ROLLBACK) of
interleaved transactions. A change survives when its transaction commits and
no ROLLBACK_TO undid it. Snapshots apply the surviving changes, latest
(commit_seq, seq) per key, on top of the stored accounts table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.scalar import json_from_row, ntz
from ledgerframe.operators.digests import changed_ranges, within
from ledgerframe.operators.prefix import prefix_aggregate

DATA_OPS = ["INSERT", "UPDATE", "DELETE"]
SNAPSHOT_COLUMNS = ["account_id", "customer_id", "account_number", "currency", "balance", "is_active"]


def rollback_spans(log: DataFrame) -> DataFrame:
    """(txn_id, lo, hi): seq ranges undone by a ROLLBACK_TO.

    ``lo`` is the seq of the latest SAVEPOINT of the same name in the same
    transaction before the ROLLBACK_TO at ``hi``: a running maximum of
    savepoint seqs per (transaction, name), rather than a pairwise join.
    """
    marks = log.where(F.col("op").isin("SAVEPOINT", "ROLLBACK_TO")).select(
        "txn_id", "savepoint", "seq", "op",
        F.when(F.col("op") == "SAVEPOINT", F.col("seq")).alias("_sp_seq"),
    )
    return (
        prefix_aggregate(marks, ["txn_id", "savepoint"], ["seq"], "_sp_seq", "lo", fn="max")
        .where((F.col("op") == "ROLLBACK_TO") & F.col("lo").isNotNull())
        .select("txn_id", "lo", F.col("seq").alias("hi"))
    )


def committed_changes(log: DataFrame) -> DataFrame:
    """Data changes of committed transactions that no savepoint rollback undid.

    Undone changes are found with a sweep per transaction: each span adds +1
    at its start and -1 at its end, and a change whose running sum is
    positive lies inside some span.
    """
    commits = log.where(F.col("op") == "COMMIT").groupBy("txn_id").agg(
        F.min(F.struct("seq", "logged_at")).alias("_c")
    ).select("txn_id", F.col("_c.seq").alias("commit_seq"), F.col("_c.logged_at").alias("committed_at"))
    changes = log.where(F.col("op").isin(DATA_OPS)).join(commits, "txn_id", "left_semi")
    spans = rollback_spans(log)
    events = (
        spans.select("txn_id", F.col("lo").alias("seq"), F.lit(1).alias("delta"))
        .unionByName(spans.select("txn_id", F.col("hi").alias("seq"), F.lit(-1).alias("delta")))
        .groupBy("txn_id", "seq").agg(F.sum("delta").alias("delta"))
        .join(commits.select("txn_id"), "txn_id", "left_semi")
    )
    swept = changes.select("txn_id", "seq", F.lit(0).cast("bigint").alias("delta"), F.lit(True).alias("_is_change")) \
        .unionByName(events.withColumn("_is_change", F.lit(False)))
    undone = prefix_aggregate(swept, ["txn_id"], ["seq"], "delta", "_depth").where(
        F.col("_is_change") & (F.col("_depth") > 0)
    ).select("seq")
    return (
        changes.join(undone, "seq", "left_anti")
        .join(commits, "txn_id")
        .select("seq", "txn_id", "op", "key", "after", "commit_seq",
                F.col("committed_at").cast(T.TimestampNTZType()).alias("committed_at"))
    )


def change_images(changes: DataFrame) -> DataFrame:
    """The new image of every committed change that has one, as a JSON object of the account."""
    after = F.col("after")
    image = json_from_row(
        F.col("key").alias("account_id"), after["balance"].alias("balance"),
        after["is_active"].alias("is_active"), after["currency"].alias("currency"),
    )
    kept = changes.where((F.col("op") != "DELETE") & after.isNotNull())
    return kept.select("seq", F.col("key").alias("record_id"), F.col("committed_at").alias("changed_at"), image.alias("new_values"))


def snapshot(accounts: DataFrame, changes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Accounts as they stood at ``as_of`` (every surviving change when None)."""
    live = changes if as_of is None else changes.where(F.col("committed_at") <= ntz(as_of))
    last = live.where(F.col("key").isNotNull()).groupBy(F.col("key").alias("account_id")).agg(
        F.max(F.struct("commit_seq", "seq", "op", "after")).alias("_last")
    )
    stored = accounts.select(*SNAPSHOT_COLUMNS)
    joined = stored.join(last, "account_id", "full")
    changed = F.col("_last").isNotNull()
    return joined.where(~changed | (F.col("_last.op") != "DELETE")).select(
        "account_id", "customer_id", "account_number",
        F.when(changed, F.col("_last.after.currency")).otherwise(F.col("currency")).alias("currency"),
        F.when(changed, F.col("_last.after.balance")).otherwise(F.col("balance")).cast("decimal(12,2)").alias("balance"),
        F.when(changed, F.col("_last.after.is_active")).otherwise(F.col("is_active")).alias("is_active"),
    )


def account_versions(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version an account went through, with the time span in which it was valid.

    Stored rows open the history with NULL ``commit_seq`` and ``valid_from``. A version
    ends when the account's next change commits, a deletion included. The next change is
    found with a running maximum from the latest commit backwards, so an account with
    very many changes spans many tasks.
    """
    last_of_txn = (
        changes.where(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("account_id"), "commit_seq")
        .agg(F.max(F.struct("seq", "op", "after", "committed_at")).alias("c"))
        .select("account_id", "commit_seq", (-F.col("commit_seq")).alias("back"), "c.op", "c.after", "c.committed_at")
    )
    tells = last_of_txn.withColumn("asks", F.lit(1)).withColumn("change", F.struct("back", "committed_at"))
    asks = last_of_txn.withColumn("asks", F.lit(0)).withColumn("change", F.lit(None).cast(tells.schema["change"].dataType))
    followed = prefix_aggregate(tells.unionByName(asks), ["account_id"], ["back", "asks"], "change", "next", fn="max")
    stored = accounts.select(*SNAPSHOT_COLUMNS)
    changed = (
        followed.where((F.col("asks") == 0) & (F.col("op") != "DELETE"))
        .select(
            "account_id", "commit_seq", F.col("committed_at").alias("valid_from"),
            F.col("next.committed_at").alias("valid_to"), "after.currency", "after.balance", "after.is_active",
        )
        .join(stored.select("account_id", "customer_id", "account_number"), "account_id", "left")
    )
    first = last_of_txn.groupBy("account_id").agg(F.min_by("committed_at", "commit_seq").alias("valid_to"))
    opening = stored.join(first, "account_id", "left").withColumns({
        "commit_seq": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast(T.TimestampNTZType()),
    })
    return opening.unionByName(changed).select(
        "account_id", "commit_seq", "valid_from", "valid_to", "customer_id", "account_number",
        "currency", "balance", "is_active",
    )


def snapshot_drift(accounts: DataFrame, changes: DataFrame, t1: dt.datetime, t2: dt.datetime,
                   threshold: str = "1000000.00") -> DataFrame:
    """Accounts above ``threshold`` that appeared, vanished or changed between t1 and t2."""
    bound = F.lit(threshold).cast("decimal(14,2)")
    a = snapshot(accounts, changes, t1).where(F.col("balance") > bound).select(
        "account_id", F.col("balance").alias("balance_t1"),
        F.col("is_active").alias("_a1"), F.col("currency").alias("_c1"), F.lit(True).alias("_in1"),
    )
    b = snapshot(accounts, changes, t2).where(F.col("balance") > bound).select(
        "account_id", F.col("balance").alias("balance_t2"),
        F.col("is_active").alias("_a2"), F.col("currency").alias("_c2"), F.lit(True).alias("_in2"),
    )
    j = a.join(b, "account_id", "full")
    in_a, in_b = F.col("_in1").isNotNull(), F.col("_in2").isNotNull()
    same = (
        F.col("balance_t1").eqNullSafe(F.col("balance_t2"))
        & F.col("_a1").eqNullSafe(F.col("_a2"))
        & F.col("_c1").eqNullSafe(F.col("_c2"))
    )
    kind = (
        F.when(in_a & ~in_b, "vanished")
        .when(~in_a & in_b, "appeared")
        .when(~same, "changed")
    )
    return j.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "account_id", "kind", "balance_t1", "balance_t2"
    )


def audit_changes(before: DataFrame, after: DataFrame, actor: str, as_of: dt.datetime) -> DataFrame:
    """Insert, update and delete audit records with full JSON row images.

    Unchanged rows emit nothing; NULLs compare equal. Both states are read twice: once
    for digests of key ranges, once for the rows of the ranges that differ.
    """
    cols = SNAPSHOT_COLUMNS
    ranges = changed_ranges(before, after, "account_id", cols)
    before, after = (within(state, ranges, "account_id") for state in (before, after))
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    j = b.join(a, F.col("b_account_id") == F.col("a_account_id"), "full")
    same = None
    for c in cols:
        eq = F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        same = eq if same is None else same & eq
    in_b, in_a = F.col("_in_b").isNotNull(), F.col("_in_a").isNotNull()
    action = F.when(in_a & ~in_b, "INSERT").when(in_b & ~in_a, "DELETE").when(~same, "UPDATE")
    old_img = F.when(in_b, json_from_row(*[F.col(f"b_{c}").alias(c) for c in cols]))
    new_img = F.when(in_a, json_from_row(*[F.col(f"a_{c}").alias(c) for c in cols]))
    return j.withColumn("action", action).where(F.col("action").isNotNull()).select(
        F.lit("accounts").alias("table_name"),
        F.coalesce("a_account_id", "b_account_id").alias("record_id"),
        "action",
        old_img.alias("old_values"),
        new_img.alias("new_values"),
        F.lit(actor).alias("changed_by"),
        ntz(as_of).alias("changed_at"),
    )
