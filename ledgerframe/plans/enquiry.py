"""Enquiries about one account, answered from tables stored for lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.scalar import account_key
from ledgerframe.operators.storage import write_for_lookups
from ledgerframe.operators.versions import current_transactions

SHOWN = ["created_at", "type", "status", "amount", "currency", "description"]

#: Distinct keys that a stored row group has at most, for the size of its Bloom filter.
KEYS_PER_GROUP = 1_000_000


def store_for_enquiries(accounts: DataFrame, ledger: DataFrame, path: str) -> None:
    """Store accounts for lookups by number, and transactions for lookups by account.

    A transaction is stored once for its sender and once for its receiver, in the order of
    accounts; a busy account is spread over several files.
    """
    numbers = accounts.select("account_id", account_key("account_number").alias("number"))
    write_for_lookups(numbers, "number", f"{path}/numbers", KEYS_PER_GROUP)
    sides = current_transactions(ledger, ["from_account_id", "to_account_id", *SHOWN])
    sent, received = F.col("from_account_id"), F.col("to_account_id")
    entry = lambda account, side: F.struct(account.alias("account_id"), F.lit(side).alias("side"))
    entries = F.when(sent == received, F.array(entry(sent, "both"))).otherwise(F.array(entry(sent, "out"), entry(received, "in")))
    entries = sides.select("transaction_id", *SHOWN, F.inline(entries)).where("account_id IS NOT NULL")
    n = int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = entries.repartitionByRange(n, "account_id", "transaction_id").sortWithinPartitions("account_id")
    write_for_lookups(entries, "account_id", f"{path}/entries", KEYS_PER_GROUP)


def account_transactions(spark: SparkSession, path: str, number: str) -> DataFrame:
    """All transactions of the accounts that have ``number``, however it is spaced or cased."""
    wanted = "".join(number.split()).upper()
    accounts = spark.read.parquet(f"{path}/numbers").where(F.col("number") == wanted).select("account_id").distinct()
    known = [r.account_id for r in accounts.limit(1001).collect()]
    entries = spark.read.parquet(f"{path}/entries")
    # The usual few accounts are looked up by value, so that the scan skips all others.
    found = entries.where(F.col("account_id").isin(known)) if len(known) <= 1000 else entries.join(accounts, "account_id", "left_semi")
    return found.select("account_id", "transaction_id", "side", *SHOWN)
