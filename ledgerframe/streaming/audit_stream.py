"""Continuous audit feed from the account change log.

A transaction's log rows wait in a table of open transactions until its COMMIT arrives.
Then each surviving change gets an audit record with the account's image before and after.
The image before comes from the change before, which may lie in an earlier batch's records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.scalar import json_from_row
from ledgerframe.plans.history import committed_changes
from ledgerframe.sources.tables import SCHEMAS
from ledgerframe.streaming.ledger_streams import put_batch, read_written, write_batches

LOG_SCHEMA = SCHEMAS["change_log"]
AUDIT_COLUMNS = ["seq", "table_name", "record_id", "action", "old_values", "new_values", "changed_by", "changed_at"]
AUDIT_SCHEMA = (
    "seq long, table_name string, record_id long, action string, old_values string, new_values string, "
    "changed_by string, changed_at timestamp_ntz, commit_seq long, batch long"
)


def audit_accounts(log: DataFrame, accounts: DataFrame, folder: str, checkpoint: str, actor: str = "audit_stream") -> None:
    """Append an audit record for every change that a COMMIT in ``log`` makes final."""
    stored = accounts.select(
        F.col("account_id").alias("record_id"), json_from_row("account_id", "balance", "is_active", "currency").alias("stored")
    )

    def audit(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = read_written(spark, f"{folder}/open/batch={number - 1}", LOG_SCHEMA).unionByName(batch)
        ended = rows.where(F.col("op").isin("COMMIT", "ROLLBACK")).select("txn_id")
        put_batch(rows.join(ended, "txn_id", "left_anti"), f"{folder}/open", number)
        earlier = read_written(spark, f"{folder}/audit", AUDIT_SCHEMA).where(F.col("batch") < number)
        put_batch(records(committed_changes(rows), stored, earlier, actor), f"{folder}/audit", number)

    write_batches(log, audit, f"{checkpoint}/audit")


def records(changes: DataFrame, stored: DataFrame, earlier: DataFrame, actor: str) -> DataFrame:
    """An audit record per change; before its first change an account's image is the ``stored`` one."""
    after = F.col("after")
    image = json_from_row(
        F.col("key").alias("account_id"), after["balance"].alias("balance"),
        after["is_active"].alias("is_active"), after["currency"].alias("currency"),
    )
    known = earlier.groupBy("record_id").agg(F.max(F.struct("commit_seq", "seq", "new_values")).alias("known"))
    before = F.lag(F.struct("new_values")).over(Window.partitionBy("record_id").orderBy("commit_seq", "seq"))
    old = F.when(F.col("before").isNotNull(), F.col("before.new_values")).when(F.col("known").isNotNull(), F.col("known.new_values"))
    return (
        changes.select(
            "seq", "commit_seq", F.col("key").alias("record_id"), F.col("op").alias("action"),
            F.when(F.col("op") != "DELETE", image).alias("new_values"), F.col("committed_at").alias("changed_at"),
        )
        .withColumn("before", before)
        .join(known, "record_id", "left").join(stored, "record_id", "left")
        .withColumns({"old_values": old.otherwise(F.col("stored")), "table_name": F.lit("accounts"), "changed_by": F.lit(actor)})
        .select(*AUDIT_COLUMNS, "commit_seq")
    )


def audit_records(spark: SparkSession, folder: str) -> DataFrame:
    """All audit records appended so far."""
    return read_written(spark, f"{folder}/audit", AUDIT_SCHEMA).select(*AUDIT_COLUMNS)
