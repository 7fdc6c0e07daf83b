"""Suspicious-activity detectors over completed transactions.

* large: one completed transaction above a KZT threshold;
* frequent: a customer with more than ``n`` completed debits in one clock hour,
  counted over all the customer's accounts;
* rapid: two completed debits from one account less than ``gap`` apart.

All thresholds are strict. The feed ``suspicious_activity`` is the bag union of
the three in one shape. Debits are first counted per (account, hour), so the
join to accounts sees one row per account-hour, not one per transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.scalar import hour_start, trim_lower
from ledgerframe.operators.bands import join_time_band
from ledgerframe.operators.versions import completed_transactions, versions_of_matches
from ledgerframe.session import cut_lineage

LARGE_THRESHOLD = "5000000.00"
FREQUENT_N = 10
RAPID_GAP_SECONDS = 60

# Alert labels and reasons of the combined feed.
REASON_LARGE = "large transaction (>5m KZT)"
REASON_FREQUENT = "high frequency (>10/hour)"
REASON_RAPID = "rapid sequential transfer (<1 min)"


ALERT_COLUMNS = ["from_account_id", "to_account_id", "amount_kzt", "created_at"]


def alert_transactions(ledger: DataFrame) -> DataFrame:
    """Completed transactions (latest versions) with the columns every detector needs.

    Detectors that run together share this one de-duplication.
    """
    return completed_transactions(ledger, ALERT_COLUMNS)


def large_from(txns: DataFrame, threshold: str = LARGE_THRESHOLD) -> DataFrame:
    return txns.where(F.col("amount_kzt") > F.lit(threshold).cast("decimal(14,2)")).select(
        "transaction_id", "created_at", "amount_kzt", "from_account_id", "to_account_id"
    )


def frequent_from(txns: DataFrame, accounts: DataFrame, n: int = FREQUENT_N) -> DataFrame:
    per_account_hour = txns.where(F.col("from_account_id").isNotNull()).groupBy(
        F.col("from_account_id").alias("account_id"), hour_start("created_at").alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_account_hour.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id", "hour_start")
        .agg(F.sum("n").cast("bigint").alias("transaction_count"))
        .where(F.col("transaction_count") > n)
    )


def rapid_from(txns: DataFrame, gap_seconds: int = RAPID_GAP_SECONDS) -> DataFrame:
    pairs = join_time_band(txns, "from_account_id", "transaction_id", "created_at", gap_seconds * 1_000_000)
    return pairs.select(
        F.col("a_transaction_id").alias("transaction_id"),
        F.col("b_transaction_id").alias("next_transaction_id"),
        "from_account_id",
        F.col("a_created_at").alias("created_at"),
    )


def flag_large(ledger: DataFrame, threshold: str = LARGE_THRESHOLD) -> DataFrame:
    large = (F.col("amount_kzt") > F.lit(threshold).cast("decimal(14,2)")) & (F.col("status") == "completed")
    return large_from(alert_transactions(versions_of_matches(ledger, large)), threshold)


def flag_frequent(ledger: DataFrame, accounts: DataFrame, n: int = FREQUENT_N) -> DataFrame:
    return frequent_from(alert_transactions(ledger), accounts, n)


def flag_rapid(ledger: DataFrame, gap_seconds: int = RAPID_GAP_SECONDS) -> DataFrame:
    return rapid_from(alert_transactions(ledger), gap_seconds)


def suspicious_activity(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """The three detectors as one feed: type, id, time, amount, reason, accounts.

    The de-duplicated transactions feed three detectors, so they are written
    once to the shared checkpoint folder instead of being recomputed per branch.
    """
    txns = cut_lineage(alert_transactions(ledger))
    large = large_from(txns).select(
        F.lit("large").alias("activity_type"), "transaction_id", "created_at", "amount_kzt",
        F.lit(REASON_LARGE).alias("reason"), "from_account_id", "to_account_id",
    )
    frequent = frequent_from(txns, accounts).select(
        F.lit("frequent").alias("activity_type"),
        F.lit(None).cast("bigint").alias("transaction_id"),
        F.col("hour_start").alias("created_at"),
        F.lit(None).cast("decimal(12,2)").alias("amount_kzt"),
        F.lit(REASON_FREQUENT).alias("reason"),
        F.lit(None).cast("bigint").alias("from_account_id"),
        F.lit(None).cast("bigint").alias("to_account_id"),
    )
    rapid = rapid_from(txns).select(
        F.lit("rapid").alias("activity_type"), "transaction_id", "created_at",
        F.lit(None).cast("decimal(12,2)").alias("amount_kzt"),
        F.lit(REASON_RAPID).alias("reason"), "from_account_id",
        F.lit(None).cast("bigint").alias("to_account_id"),
    )
    return large.unionByName(frequent).unionByName(rapid)


def flagged_customers(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers owning the sender of a large transaction or a frequent-debit hour."""
    txns = cut_lineage(alert_transactions(ledger))
    large_senders = (
        large_from(txns).select(F.col("from_account_id").alias("account_id"))
        .where(F.col("account_id").isNotNull()).distinct()
        .join(accounts.select("account_id", "customer_id"), "account_id")
        .select("customer_id")
    )
    frequent = frequent_from(txns, accounts).select("customer_id")
    return large_senders.union(frequent).distinct()


def freeze_flagged_holders(holders: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Next holders table: active customers with an alert become ``frozen``.

    Returns every holders column plus ``status_before`` and ``changed``.
    """
    flagged = flagged_customers(ledger, accounts).withColumn("_flagged", F.lit(True))
    marked = holders.join(flagged, "customer_id", "left")
    freeze = F.coalesce(F.col("_flagged"), F.lit(False)) & (trim_lower("status") == "active")
    status_after = F.when(freeze, F.lit("frozen")).otherwise(F.col("status"))
    return marked.select(
        *[F.col(c) for c in holders.columns if c != "status"],
        status_after.alias("status"),
        F.col("status").alias("status_before"),
        F.coalesce(freeze, F.lit(False)).alias("changed"),
    )

