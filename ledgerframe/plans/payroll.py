"""Payroll: flatten salary lists, pay each batch, summarise the outcome.

A batch is a JSON array of ``{iin, amount, description}`` sent by an employer
account. Whole-batch checks come first and apply to every item; otherwise
each item is paid or fails alone.

====================== ======================================================
batch_in_progress      an earlier batch of the same company account exists
error7                 the company account number matches no account
malformed_batch        an amount is not a number or numeric text
err103                 the sum of all amounts exceeds the company balance
error8 (item)          no active account in the company's currency for the iin
invalid_amount (item)  the amount is not positive
====================== ======================================================

Items are exploded with their array position and joined to a payee
directory keyed by (iin, currency); nothing is collected per batch except the
list of failed items the summary reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.scalar import account_key, trim_upper
from ledgerframe.operators.ranking import value_ranks
from ledgerframe.plans.settlement import with_base_rate

DEFAULT_DESCRIPTION = "salary payment"


def payroll_items_flat(batches: DataFrame) -> DataFrame:
    """One row per payment item, with its 0-based position and the amount text as written.

    Parsing would write bare numbers anew (``100.50`` as ``100.5``), so amounts are
    quoted first. Elements are then split as JSON text and fields read from each.
    """
    quoted = F.regexp_replace("payments", r'"amount"\s*:\s*(-?[0-9][0-9.eE+-]*)', '"amount":"$1"')
    elements = batches.select(
        "batch_id", "company_account_number",
        F.posexplode(F.from_json(quoted, T.ArrayType(T.StringType()))).alias("position", "element"),
    )
    return elements.select(
        "batch_id",
        F.col("position").cast("int").alias("position"),
        "company_account_number",
        F.get_json_object("element", "$.iin").alias("iin"),
        F.get_json_object("element", "$.amount").alias("amount_text"),
        F.get_json_object("element", "$.description").alias("description"),
    )


def payee_directory(accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """Lowest active account per (holder iin, normalised currency)."""
    return (
        accounts.where(F.col("is_active") == F.lit(True))
        .join(holders.select("customer_id", "iin"), "customer_id")
        .groupBy("iin", trim_upper("currency").alias("currency"))
        .agg(F.min("account_id").alias("payee_account_id"))
    )


def company_directory(accounts: DataFrame) -> DataFrame:
    """Accounts keyed by normalised number (lowest account_id wins), active or not."""
    return (
        accounts.withColumn("number_key", account_key("account_number"))
        .groupBy("number_key")
        .agg(F.min(F.struct("account_id", "currency", "balance")).alias("a"))
        .select(
            "number_key",
            F.col("a.account_id").alias("company_account_id"),
            trim_upper("a.currency").alias("company_currency"),
            F.col("a.balance").alias("company_balance"),
        )
    )


def payroll_batch(batches: DataFrame, accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """One row per item: parsed amount, payee account and error code (NULL = paid).

    Also carries batch_id context columns used to post payments:
    ``company_account_id``, ``description``, ``submitted_at``.
    """
    keyed = batches.withColumn("number_key", account_key("company_account_number"))
    first = keyed.groupBy("number_key").agg(F.min(F.struct("submitted_at", "batch_id")).alias("_first"))
    batch_info = (
        keyed.join(first, "number_key", "left")
        .join(company_directory(accounts), "number_key", "left")
        .withColumn(
            "in_progress",
            F.struct("submitted_at", "batch_id") != F.col("_first"),
        )
    )
    items = payroll_items_flat(batches).drop("company_account_number")
    parsed = items.withColumn("amount", F.expr("try_cast(amount_text AS DECIMAL(15,2))"))
    per_batch = parsed.groupBy("batch_id").agg(
        F.bool_or(F.col("amount").isNull()).alias("malformed"),
        F.sum("amount").alias("total_amount"),
    )
    batch_code = (
        F.when(F.col("in_progress"), "batch_in_progress")
        .when(F.col("company_account_id").isNull(), "error7")
        .when(F.col("malformed"), "malformed_batch")
        .when(F.col("company_balance").isNotNull() & (F.col("total_amount") > F.col("company_balance")), "err103")
    )
    batch_level = batch_info.join(per_batch, "batch_id", "left").select(
        "batch_id", "submitted_at", "company_account_id", "company_currency", batch_code.alias("batch_error")
    )
    payees = payee_directory(accounts, holders)
    joined = parsed.join(batch_level, "batch_id").join(
        payees, (parsed["iin"] == payees["iin"]) & (F.col("company_currency") == payees["currency"]), "left"
    )
    code = (
        F.when(F.col("batch_error").isNotNull(), F.col("batch_error"))
        .when(F.col("payee_account_id").isNull(), "error8")
        .when(F.col("amount") <= 0, "invalid_amount")
    )
    return joined.select(
        "batch_id", "position", parsed["iin"].alias("iin"), "amount", "payee_account_id",
        code.alias("error_code"), "batch_error", "company_account_id", "company_currency",
        "description", "submitted_at",
    )


def payroll_summary(batches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per batch: counts, total requested, batch error and the failed items in input order."""
    item_failed = F.col("error_code").isNotNull() & F.col("batch_error").isNull()
    failure = F.when(item_failed, F.struct(
        F.col("position"), F.col("iin"), F.col("amount"), F.col("error_code").alias("error")
    ))
    per_batch = outcomes.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("total_payments"),
        F.count_if(F.col("error_code").isNull()).cast("int").alias("successful_payments"),
        F.count_if(F.col("error_code").isNotNull()).cast("int").alias("failed_payments"),
        F.when(F.count_if(F.col("amount").isNull()) > 0, F.lit(None))
        .otherwise(F.sum("amount")).cast("decimal(25,2)").alias("total_amount"),
        F.max("batch_error").alias("batch_error"),
        F.sort_array(F.collect_list(failure)).alias("_failed"),
    )
    details = F.to_json(
        F.transform("_failed", lambda x: F.struct(
            x["iin"].alias("iin"), x["amount"].alias("amount"), x["error"].alias("error")
        )),
        {"ignoreNullFields": "false"},
    )
    return batches.select("batch_id", "submitted_at", "company_account_number").join(per_batch, "batch_id", "left").select(
        "batch_id",
        F.to_date("submitted_at").alias("batch_date"),
        F.col("company_account_number").alias("company_account"),
        F.coalesce("total_payments", F.lit(0)).cast("int").alias("total_payments"),
        F.coalesce("successful_payments", F.lit(0)).cast("int").alias("successful_payments"),
        F.coalesce("failed_payments", F.lit(0)).cast("int").alias("failed_payments"),
        "total_amount",
        "batch_error",
        F.coalesce(details, F.lit("[]")).alias("failed_details"),
    )


def payroll_postings(outcomes: DataFrame, accounts: DataFrame, fx_rates: DataFrame,
                     max_id: int) -> tuple[DataFrame, DataFrame]:
    """(ledger rows, next accounts) for the paid items.

    Each paid item becomes a completed transfer from the company account to
    the payee, described by the item's description or a default. Transaction
    ids follow ``max_id`` densely in (batch_id, position) order, numbered by
    the distributed ranking rather than a single-partition window. ``amount_kzt`` is
    NULL only where no rate into KZT was valid.
    """
    paid = outcomes.where(F.col("error_code").isNull()).withColumn("_order", F.struct("batch_id", "position"))
    ranks = value_ranks(paid.select("_order"), "_order", descending=False)
    numbered = with_base_rate(paid.join(ranks, "_order"), fx_rates, "company_currency", "submitted_at")
    rows = numbered.select(
        (F.lit(max_id) + F.col("_rank")).cast("bigint").alias("transaction_id"),
        F.col("company_account_id").alias("from_account_id"),
        F.col("payee_account_id").alias("to_account_id"),
        F.col("amount").cast("decimal(12,2)").alias("amount"),
        F.col("company_currency").alias("currency"),
        F.col("base_rate").alias("exchange_rate"),
        F.round(F.col("amount") * F.col("base_rate"), 2).cast("decimal(12,2)").alias("amount_kzt"),
        F.lit("transfer").alias("type"),
        F.lit("completed").alias("status"),
        F.col("submitted_at").alias("created_at"),
        F.col("submitted_at").alias("completed_at"),
        F.coalesce(F.col("description"), F.lit(DEFAULT_DESCRIPTION)).alias("description"),
        F.col("submitted_at").alias("recorded_at"),
    )
    legs = paid.select(F.col("company_account_id").alias("account_id"), (-F.col("amount")).alias("delta")).unionByName(
        paid.select(F.col("payee_account_id").alias("account_id"), F.col("amount").alias("delta"))
    ).groupBy("account_id").agg(F.sum("delta").alias("_net"))
    next_accounts = accounts.join(legs, "account_id", "left").select(
        *[
            (F.col("balance") + F.coalesce(F.col("_net"), F.lit(0))).cast(accounts.schema["balance"].dataType).alias("balance")
            if c == "balance" else F.col(c)
            for c in accounts.columns
        ]
    )
    return rows, next_accounts
