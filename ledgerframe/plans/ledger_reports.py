"""Reports over the transaction ledger.

Every report counts each transaction once (its most recently recorded row) and,
unless stated, only transactions whose status is exactly ``completed``.

Scale notes: the ledger is the only large input. Each report first reduces it
with a map-side-combined aggregation keyed by account (or account and time
bucket) and only then joins the much smaller per-account result to accounts
and holders. A hot account that carries a large share of the ledger therefore
never meets the join as a skewed key: it arrives as one pre-aggregated row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.scalar import mean_money, hour_start, percent_of, trim_upper
from ledgerframe.operators.versions import completed_transactions, versions_of_matches

def zero_money():
    return F.lit(0).cast("decimal(22,2)")


def daily_transaction_report(ledger: DataFrame) -> DataFrame:
    """Per day, type and status: count, volume, mean, running total, growth.

    The running total and the previous volume are taken per type in date
    order; "previous" is the type's latest earlier day that has rows. The
    window runs over the already aggregated rows (days x types), which stay
    small however large the ledger grows.
    """
    txns = completed_transactions(ledger, ["created_at", "type", "status", "amount_kzt"])
    daily = (
        txns.groupBy(
            F.to_date("created_at").alias("transaction_date"),
            "type",
            "status",
        ).agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount_kzt").cast("decimal(22,2)").alias("total_volume_kzt"),
            mean_money("amount_kzt").cast("decimal(22,2)").alias("avg_amount_kzt"),
        )
    )
    by_type = Window.partitionBy("type").orderBy("transaction_date")
    running = by_type.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("total_volume_kzt").over(by_type)
    growth = F.when(
        F.col("previous_day_volume") > 0,
        F.round(
            (F.col("total_volume_kzt") - F.col("previous_day_volume"))
            / F.col("previous_day_volume") * F.lit(100),
            2,
        ),
    ).cast("decimal(38,2)")
    return (
        daily.withColumn("running_total_kzt", F.sum("total_volume_kzt").over(running).cast("decimal(32,2)"))
        .withColumn("previous_day_volume", prev.cast("decimal(22,2)"))
        .withColumn("day_over_day_growth_percent", growth)
        .select(
            "transaction_date", "type", "status", "transaction_count", "total_volume_kzt",
            "avg_amount_kzt", "running_total_kzt", "previous_day_volume",
            "day_over_day_growth_percent",
        )
        .orderBy(F.col("transaction_date").desc(), F.col("type").asc())
    )


def hourly_volume_by_currency(ledger: DataFrame) -> DataFrame:
    """Completed count and KZT volume per clock hour and normalised currency."""
    txns = completed_transactions(ledger, ["created_at", "currency", "amount_kzt"])
    return txns.groupBy(
        hour_start("created_at").alias("hour_start"),
        trim_upper("currency").alias("currency"),
    ).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount_kzt").cast("decimal(22,2)").alias("volume_kzt"),
    )


def transaction_legs(txns: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (transaction, side): the debit leg on from_account_id and the
    credit leg on to_account_id, as (account_id, is_debit, ...extra).

    Exploding both legs from one pass means the de-duplicated ledger is read
    once, where two separate aggregations would de-duplicate it twice.
    """
    extra = extra or []
    legs = F.array(
        F.struct(F.col("from_account_id").alias("account_id"), F.lit(True).alias("is_debit")),
        F.struct(F.col("to_account_id").alias("account_id"), F.lit(False).alias("is_debit")),
    )
    return (
        txns.select(*extra, F.explode(legs).alias("_leg"))
        .select("_leg.account_id", "_leg.is_debit", *extra)
        .where(F.col("account_id").isNotNull())
    )


def account_turnover(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per account: completed outgoing and incoming counts and KZT volumes."""
    txns = completed_transactions(ledger, ["from_account_id", "to_account_id", "amount_kzt"])
    debit, credit = F.col("is_debit"), ~F.col("is_debit")
    per_account = transaction_legs(txns, ["amount_kzt"]).groupBy("account_id").agg(
        F.count_if(debit).alias("debit_count"),
        F.sum(F.when(debit, F.col("amount_kzt"))).alias("debit_kzt"),
        F.count_if(credit).alias("credit_count"),
        F.sum(F.when(credit, F.col("amount_kzt"))).alias("credit_kzt"),
    )
    return (
        accounts.select("account_id")
        .join(per_account, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("debit_count", F.lit(0)).cast("bigint").alias("debit_count"),
            F.coalesce("debit_kzt", zero_money()).cast("decimal(22,2)").alias("debit_kzt"),
            F.coalesce("credit_count", F.lit(0)).cast("bigint").alias("credit_count"),
            F.coalesce("credit_kzt", zero_money()).cast("decimal(22,2)").alias("credit_kzt"),
        )
    )


def dormant_accounts(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Accounts that no ledger row names as sender or receiver, in any version."""
    used = transaction_legs(ledger.select("from_account_id", "to_account_id")).select("account_id").distinct()
    return accounts.join(used, "account_id", "left_anti").select(
        "account_id", "customer_id", "account_number"
    )


def holder_transfer_roles(holders: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Customers who sent, received or both, over completed transactions."""
    txns = completed_transactions(ledger, ["from_account_id", "to_account_id"])
    touched = transaction_legs(txns).groupBy("account_id").agg(
        F.bool_or("is_debit").alias("sent"), F.bool_or(~F.col("is_debit")).alias("received")
    )
    per_customer = (
        touched.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(F.bool_or("sent").alias("sent"), F.bool_or("received").alias("received"))
        .join(holders.select("customer_id"), "customer_id", "left_semi")
    )
    role = (
        F.when(F.col("sent") & F.col("received"), "both")
        .when(F.col("sent"), "sender_only")
        .otherwise("receiver_only")
    )
    return per_customer.select("customer_id", role.alias("role"))


def largest_transfer_per_customer(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each customer's largest completed outgoing transaction, ties to the lowest id."""
    txns = completed_transactions(ledger, ["from_account_id", "amount_kzt", "created_at"])
    # max over (amount, -id) picks the greatest amount and, among equal
    # amounts, the lowest id; taken per account first, then per customer.
    best = F.max(F.struct(
        F.col("amount_kzt"), (-F.col("transaction_id")).alias("neg_id"), F.col("created_at")
    )).alias("best")
    per_account = (
        txns.where(F.col("from_account_id").isNotNull() & F.col("amount_kzt").isNotNull())
        .groupBy(F.col("from_account_id").alias("account_id"))
        .agg(best)
    )
    per_customer = (
        per_account.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(F.max("best").alias("best"))
    )
    return per_customer.select(
        "customer_id",
        (-F.col("best.neg_id")).alias("transaction_id"),
        F.col("best.amount_kzt").alias("amount_kzt"),
        F.col("best.created_at").alias("created_at"),
    )


def customer_360(holders: DataFrame, accounts: DataFrame, ledger: DataFrame,
                 large_threshold: str = "5000000.00") -> DataFrame:
    """One overview row per customer: accounts, money in and out, alerts, last activity."""
    txns = completed_transactions(ledger, ["from_account_id", "to_account_id", "amount_kzt", "created_at"])
    large = F.col("amount_kzt") > F.lit(large_threshold).cast("decimal(12,2)")
    out, inn = F.col("is_debit"), ~F.col("is_debit")
    per_account = transaction_legs(txns, ["amount_kzt", "created_at"]).groupBy("account_id").agg(
        F.count_if(out).alias("out_count"),
        F.sum(F.when(out, F.col("amount_kzt"))).alias("out_kzt"),
        F.count_if(out & large).alias("large_out_count"),
        F.count_if(inn).alias("in_count"),
        F.sum(F.when(inn, F.col("amount_kzt"))).alias("in_kzt"),
        F.max("created_at").alias("last_activity"),
    )
    per_customer = (
        accounts.select("account_id", "customer_id", "is_active")
        .join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.count_if(F.col("is_active")).alias("active_account_count"),
            F.sum("out_count").alias("out_count"),
            F.sum("out_kzt").alias("out_kzt"),
            F.sum("in_count").alias("in_count"),
            F.sum("in_kzt").alias("in_kzt"),
            F.sum("large_out_count").alias("large_out_count"),
            F.max("last_activity").alias("last_activity_at"),
        )
    )
    return holders.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"),
        F.coalesce("active_account_count", F.lit(0)).cast("bigint").alias("active_account_count"),
        F.coalesce("out_count", F.lit(0)).cast("bigint").alias("out_count"),
        F.coalesce("out_kzt", zero_money()).cast("decimal(22,2)").alias("out_kzt"),
        F.coalesce("in_count", F.lit(0)).cast("bigint").alias("in_count"),
        F.coalesce("in_kzt", zero_money()).cast("decimal(22,2)").alias("in_kzt"),
        F.coalesce("large_out_count", F.lit(0)).cast("bigint").alias("large_out_count"),
        F.col("last_activity_at").cast(T.TimestampNTZType()).alias("last_activity_at"),
    )


def daily_outflow(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Completed outflow in KZT per (customer_id, day), over all the customer's accounts."""
    txns = completed_transactions(ledger, ["from_account_id", "amount_kzt", "created_at"])
    per_account_day = txns.where(F.col("from_account_id").isNotNull()).groupBy(
        F.col("from_account_id").alias("account_id"), F.to_date("created_at").alias("day")
    ).agg(F.sum("amount_kzt").alias("outflow"))
    return (
        per_account_day.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id", "day")
        .agg(F.sum("outflow").cast("decimal(22,2)").alias("outflow_kzt"))
    )


def daily_limit_usage(holders: DataFrame, accounts: DataFrame, ledger: DataFrame,
                      day: dt.date = dt.date(2026, 3, 15)) -> DataFrame:
    """For one day, each customer's completed outflow and its share of the daily limit."""
    is_on_day = (F.col("created_at") >= F.lit(day)) & (F.col("created_at") < F.lit(day + dt.timedelta(days=1)))
    near = versions_of_matches(ledger, is_on_day & (F.col("status") == "completed"))
    on_day = completed_transactions(near, ["from_account_id", "amount_kzt", "created_at"]).where(is_on_day)
    per_account = on_day.where(F.col("from_account_id").isNotNull()).groupBy(
        F.col("from_account_id").alias("account_id")
    ).agg(F.sum("amount_kzt").alias("outflow"))
    per_customer = (
        per_account.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("outflow").alias("outflow_kzt"))
    )
    outflow = F.coalesce("outflow_kzt", zero_money()).cast("decimal(22,2)")
    return (
        holders.select("customer_id", "daily_limit_kzt")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            outflow.alias("outflow_kzt"),
            "daily_limit_kzt",
            percent_of(outflow, "daily_limit_kzt").cast("decimal(38,2)").alias("usage_percent"),
        )
    )


def limit_breaches(holders: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Customer-days whose completed outflow exceeded the daily limit."""
    return (
        daily_outflow(accounts, ledger)
        .join(holders.select("customer_id", "daily_limit_kzt"), "customer_id")
        .where(F.col("daily_limit_kzt").isNotNull() & (F.col("outflow_kzt") > F.col("daily_limit_kzt")))
        .select(
            "customer_id", "day", "outflow_kzt", "daily_limit_kzt",
            percent_of("outflow_kzt", "daily_limit_kzt").cast("decimal(38,2)").alias("usage_percent"),
        )
    )


def approx_distinct_counterparties(ledger: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per sending account and day: exact transaction count, estimated distinct payees.

    Uses a mergeable HLL sketch, so partial sketches combine map-side and no
    per-group set of payees is ever held. With ``lg_config_k = 14`` the
    relative standard error is about 0.8%; small groups stay in the sketch's
    exact list mode.
    """
    txns = completed_transactions(ledger, ["from_account_id", "to_account_id", "created_at"])
    return (
        txns.where(F.col("from_account_id").isNotNull() & F.col("to_account_id").isNotNull())
        .groupBy("from_account_id", F.to_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("to_account_id", lg_config_k)).alias("counterparties_est"),
        )
        .select("from_account_id", "day", "transaction_count", F.col("counterparties_est").cast("bigint"))
    )


def approx_amount_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of KZT amounts per type and day."""
    txns = completed_transactions(ledger, ["type", "amount_kzt", "created_at"])
    q = F.percentile_approx("amount_kzt", [0.5, 0.95], accuracy)
    return (
        txns.groupBy("type", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "type", "day", "n",
            F.col("q")[0].cast("decimal(12,2)").alias("p50_kzt"),
            F.col("q")[1].cast("decimal(12,2)").alias("p95_kzt"),
        )
    )
