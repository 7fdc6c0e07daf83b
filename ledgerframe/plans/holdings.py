"""Holdings, currency conversion and exchange-rate jobs.

Rate lookups go through ``ledgerframe.operators.asof``: a lookup at one fixed
instant uses ``rates_at`` (one row per currency pair, so a table small by
construction), and a lookup at each fact's own time uses the resolved,
disjoint rate segments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.scalar import percent_of, trim_upper
from ledgerframe.operators.asof import lookup_rate, rates_at, resolved_segments
from ledgerframe.operators.intervals import versions_in_force
from ledgerframe.operators.ranking import rank_desc, top_k_with_ties
from ledgerframe.operators.versions import completed_transactions, current_transactions, versions_of_matches

BASE_CURRENCY = "KZT"
# Account currencies the bank converts into KZT for holdings.
CONVERTED_CURRENCIES = ["USD", "EUR", "RUB"]
ACCOUNT_CURRENCIES = ["KZT", "USD", "EUR", "RUB"]
REPORT_TIME = dt.datetime(2026, 3, 15, 12, 0, 0)


def _rates_to_base(fx_rates: DataFrame, as_of: dt.datetime) -> DataFrame:
    return (
        rates_at(fx_rates, as_of)
        .where(F.col("to_currency") == BASE_CURRENCY)
        .select(F.col("from_currency").alias("_cur"), F.col("rate").alias("_rate"))
    )


def active_holdings(holders: DataFrame, accounts: DataFrame, fx_rates: DataFrame,
                    as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Active accounts of known customers with ``balance_kzt`` at ``as_of``.

    USD, EUR and RUB balances are converted at the rate valid at ``as_of``;
    KZT, other currencies and balances without a rate are taken as they are.
    """
    rates = _rates_to_base(fx_rates, as_of).where(F.col("_cur").isin(CONVERTED_CURRENCIES))
    acc = accounts.where(F.col("is_active") == F.lit(True)).withColumn("_cur", trim_upper("currency"))
    # One row per currency pair at most: small by construction.
    with_rate = acc.join(F.broadcast(rates), "_cur", "left")
    balance_kzt = F.when(F.col("_rate").isNotNull(), F.col("balance") * F.col("_rate")).otherwise(F.col("balance"))
    return with_rate.join(holders.select("customer_id"), "customer_id", "left_semi").withColumn(
        "balance_kzt", balance_kzt
    )


def customer_totals(holders: DataFrame, accounts: DataFrame, fx_rates: DataFrame,
                    as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Per customer with an active account: account count, KZT total and account list."""
    item = F.concat(
        F.col("account_number"), F.lit(" ("), F.col("currency"), F.lit(": "),
        F.col("balance").cast("string"), F.lit(")"),
    )
    items = F.collect_list(item)
    return active_holdings(holders, accounts, fx_rates, as_of).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.round(F.sum("balance_kzt"), 2).cast("decimal(38,2)").alias("total_balance_kzt"),
        # Items sorted, so the list is the same on every run.
        F.when(F.size(items) > 0, F.array_join(F.array_sort(items), ", ")).alias("account_details"),
    )


def customer_balance_summary(holders: DataFrame, accounts: DataFrame, fx_rates: DataFrame,
                             ledger: DataFrame, as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Per customer: active accounts, KZT holdings, account list, today's limit use, rank."""
    totals = customer_totals(holders, accounts, fx_rates, as_of)
    day = as_of.date()
    is_today = (F.col("created_at") >= F.lit(day)) & (F.col("created_at") < F.lit(day + dt.timedelta(days=1)))
    near = versions_of_matches(ledger, is_today & (F.col("status") == "completed"))
    txns = completed_transactions(near, ["from_account_id", "amount_kzt", "created_at"])
    today = txns.where(is_today & F.col("from_account_id").isNotNull())
    outflow = (
        today.groupBy(F.col("from_account_id").alias("account_id")).agg(F.sum("amount_kzt").alias("_o"))
        .join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id").agg(F.sum("_o").alias("_outflow"))
    )
    base = (
        totals.join(holders, "customer_id")
        .join(outflow, "customer_id", "left")
        .withColumn("_outflow", F.coalesce("_outflow", F.lit(0)).cast("decimal(22,2)"))
    )
    ranked = rank_desc(base, "total_balance_kzt", "balance_rank")
    return ranked.select(
        "customer_id", "full_name", "iin",
        F.col("status").alias("customer_status"),
        F.col("account_count").cast("bigint").alias("account_count"),
        "account_details",
        "total_balance_kzt",
        "daily_limit_kzt",
        percent_of("_outflow", "daily_limit_kzt").cast("decimal(38,2)").alias("limit_utilization_percent"),
        F.col("balance_rank").cast("int").alias("balance_rank"),
    )


def top_customers_by_balance(holders: DataFrame, accounts: DataFrame, fx_rates: DataFrame,
                             as_of: dt.datetime = REPORT_TIME, k: int = 5) -> DataFrame:
    """Customers ranked in the top ``k`` by KZT holdings, ties included."""
    totals = customer_totals(holders, accounts, fx_rates, as_of).select("customer_id", "total_balance_kzt")
    top = top_k_with_ties(totals, "total_balance_kzt", k, "balance_rank")
    return top.join(holders.select("customer_id", "full_name"), "customer_id").select(
        "customer_id", "full_name", "total_balance_kzt", F.col("balance_rank").cast("int")
    )


def currency_exposure(accounts: DataFrame, fx_rates: DataFrame,
                      as_of: dt.datetime = REPORT_TIME) -> DataFrame:
    """Active holdings per account currency, in that currency and in KZT."""
    per_currency = (
        accounts.where(F.col("is_active") == F.lit(True))
        .groupBy(trim_upper("currency").alias("currency"))
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.sum("balance").cast("decimal(22,2)").alias("total_balance"),
        )
    )
    rates = _rates_to_base(fx_rates, as_of)
    rate = F.when(F.col("currency") == BASE_CURRENCY, F.lit(1).cast("decimal(10,6)")).otherwise(F.col("_rate"))
    return (
        per_currency.join(F.broadcast(rates), per_currency["currency"] == rates["_cur"], "left")
        .withColumn("rate", rate.cast("decimal(10,6)"))
        .select(
            "currency", "account_count", "total_balance", "rate",
            F.round(F.col("total_balance") * F.col("rate"), 2).cast("decimal(33,2)").alias("total_balance_kzt"),
        )
    )


def convert_currency(ledger: DataFrame, fx_rates: DataFrame, target: str = "USD") -> DataFrame:
    """Each transaction's amount in ``target`` at the rate valid when it was created."""
    txns = current_transactions(ledger, ["currency", "amount", "created_at"])
    cur = trim_upper("currency")
    segments, small = resolved_segments(fx_rates)
    looked = lookup_rate(txns, segments, cur, F.lit(target), F.col("created_at"), broadcastable=small)
    rate = (
        F.when(cur.isNull(), F.lit(None))
        .when(cur == target, F.lit(1))
        .otherwise(F.col("fx_rate"))
        .cast("decimal(10,6)")
    )
    return looked.withColumn("rate", rate).select(
        "transaction_id", "currency", "amount", "rate",
        F.round(F.col("amount") * F.col("rate"), 2).cast("decimal(24,2)").alias("amount_converted"),
        F.col("rate").isNotNull().alias("has_rate"),
    )


def account_balance_history(accounts: DataFrame, ledger: DataFrame, fx_rates: DataFrame,
                            first_day: dt.date = dt.date(2026, 1, 1),
                            last_day: dt.date = dt.date(2026, 3, 31)) -> DataFrame:
    """End-of-day balance of every account on every day, counted back from the stored balance.

    Amounts are converted into the account's currency at the rate valid when the
    transaction was created. A day with an amount that cannot be converted has no
    ``net_change``, and no earlier day of that account has a balance. Movements are
    summed per account and day first, and only days with movements are sorted; the quiet
    days between them are filled in last.
    """
    txns = completed_transactions(
        ledger, ["from_account_id", "to_account_id", "amount", "amount_kzt", "currency", "created_at"]
    ).where(F.col("created_at") >= F.lit(first_day))
    paid = F.when(F.col("currency").isNull(), F.col("amount_kzt")).otherwise(F.col("amount"))
    sides = F.array(
        F.struct(F.col("from_account_id").alias("account_id"), (-paid).alias("paid")),
        F.struct(F.col("to_account_id").alias("account_id"), paid.alias("paid")),
    )
    legs = (
        txns.select(
            F.explode(sides).alias("side"), "created_at",
            F.coalesce(trim_upper("currency"), F.lit(BASE_CURRENCY)).alias("paid_in"),
        )
        .select("side.*", "created_at", "paid_in")
        # Looked up by hash, so that a busy account's movements need not be sorted.
        .join(accounts.select("account_id", trim_upper("currency").alias("held_in")).hint("shuffle_hash"), "account_id")
    )
    segments, small = resolved_segments(fx_rates)
    looked = lookup_rate(legs, segments, F.col("paid_in"), F.col("held_in"), F.col("created_at"), broadcastable=small)
    moved = F.when(F.col("paid_in") == F.col("held_in"), F.col("paid")).otherwise(
        F.round(F.col("paid") * F.col("fx_rate"), 2)
    ).cast("decimal(24,2)")
    # Days after the last reported one act together, as the day after it.
    day = F.least(F.to_date("created_at"), F.lit(last_day + dt.timedelta(days=1)))
    nets = looked.groupBy("account_id", day.alias("day")).agg(
        F.when(F.count_if(moved.isNull()) == 0, F.sum(moved)).cast("decimal(38,2)").alias("net")
    )
    # Each account also has an opening mark, the day before the first one reported.
    zero = F.lit(0).cast("decimal(38,2)")
    opening = accounts.select("account_id", F.lit(first_day - dt.timedelta(days=1)).alias("day"), zero.alias("net"))
    backwards = Window.partitionBy("account_id").orderBy(F.desc("day"))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    marks = nets.unionByName(opening).select(
        "account_id", F.col("day").alias("active"), "net",
        F.coalesce(F.sum("net").over(later), zero).alias("moved_later"),
        (F.count_if(F.col("net").isNull()).over(later) == 0).alias("known"),
        F.coalesce(F.lag("day").over(backwards), F.lit(last_day + dt.timedelta(days=1))).alias("until"),
    ).where(F.col("active") <= F.lit(last_day))
    # Until the next active day the balance stays as it is.
    days = F.sequence(F.col("active"), F.date_sub("until", 1), F.expr("INTERVAL 1 DAY"))
    history = accounts.select("account_id", "balance").join(marks, "account_id").withColumn("day", F.explode(days))
    return history.where(F.col("day") >= F.lit(first_day)).select(
        "account_id", "day",
        F.when(F.col("day") == F.col("active"), F.col("net")).otherwise(zero).alias("net_change"),
        F.when(F.col("known"), F.col("balance") - F.col("moved_later")).cast("decimal(38,2)").alias("balance"),
    )


def daily_rate_matrix(fx_rates: DataFrame, start: dt.date = dt.date(2026, 1, 1),
                      end: dt.date = dt.date(2026, 3, 31),
                      currencies: list[str] | None = None) -> DataFrame:
    """Rate at noon of every day for every pair of account currencies."""
    spark = fx_rates.sparkSession
    cur = currencies or ACCOUNT_CURRENCIES
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    pairs = F.array(*[
        F.struct(F.lit(a).alias("from_currency"), F.lit(b).alias("to_currency")) for a in cur for b in cur
    ])
    grid = days.select("day", F.explode(pairs).alias("p")).select("day", "p.*")
    noon = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.lit(12), F.lit(0), F.lit(0))
    segments, small = resolved_segments(fx_rates)
    looked = lookup_rate(grid, segments, F.col("from_currency"), F.col("to_currency"), noon, broadcastable=small)
    same = F.col("from_currency") == F.col("to_currency")
    return looked.select(
        "day", "from_currency", "to_currency",
        F.when(same, F.lit(1)).otherwise(F.col("fx_rate")).cast("decimal(10,6)").alias("rate"),
        F.when(same, F.lit(None)).otherwise(F.col("fx_rate_id")).cast("bigint").alias("rate_id"),
    )


def booked_rate_deviation(ledger: DataFrame, fx_rates: DataFrame, tolerance_pct: float = 2.0) -> DataFrame:
    """Foreign-currency transactions booked more than ``tolerance_pct`` off the published rate."""
    txns = current_transactions(ledger, ["currency", "exchange_rate", "created_at"]).withColumn(
        "currency", trim_upper("currency")
    ).where(F.col("currency").isNotNull() & (F.col("currency") != BASE_CURRENCY))
    segments, small = resolved_segments(fx_rates)
    looked = lookup_rate(txns, segments, F.col("currency"), F.lit(BASE_CURRENCY), F.col("created_at"),
                         broadcastable=small)
    deviation = (F.col("exchange_rate") - F.col("fx_rate")) / F.col("fx_rate") * F.lit(100)
    return looked.where(F.col("fx_rate").isNull() | (F.abs(deviation) > F.lit(tolerance_pct))).select(
        "transaction_id", "currency", "exchange_rate",
        F.col("fx_rate").alias("valid_rate"),
        F.round(deviation, 2).cast("decimal(38,2)").alias("deviation_pct"),
    )


def check_rate_overlaps(fx_rates: DataFrame) -> DataFrame:
    """Pairs of versions of one currency pair whose validity windows overlap.

    Two windows overlap exactly when the later-starting one starts inside the
    other. Each version is therefore listed once per calendar month its window
    covers, and versions meet only when one starts in a month the other covers,
    so candidate pairs are limited to versions that share a month instead of
    all pairs of a currency pair. Open windows run to the last month in which
    any version of the pair starts.
    """
    def month(c):
        return F.trunc(F.to_date(c), "month")

    pair = ["from_currency", "to_currency"]
    last_start = fx_rates.groupBy(*pair).agg(F.max(month("valid_from")).alias("_last"))
    covering = fx_rates.join(last_start, pair).select(
        *pair, F.col("rate_id").alias("a_id"), F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"),
        F.explode(F.sequence(
            month("valid_from"),
            F.greatest(month("valid_from"), F.coalesce(month("valid_to"), F.col("_last"))),
            F.expr("INTERVAL 1 MONTH"),
        )).alias("_m"),
    )
    starting = fx_rates.select(
        *pair, F.col("rate_id").alias("b_id"), F.col("valid_from").alias("b_from"),
        F.col("valid_to").alias("b_to"), month("valid_from").alias("_m"),
    )
    inside = (
        (F.col("b_from") >= F.col("a_from"))
        & (F.col("a_to").isNull() | (F.col("b_from") <= F.col("a_to")))
        & (F.col("a_id") != F.col("b_id"))
    )
    found = covering.join(starting, [*pair, "_m"]).where(inside)
    return found.select(
        F.least("a_id", "b_id").alias("rate_id_a"), F.greatest("a_id", "b_id").alias("rate_id_b"),
        *pair,
        F.greatest("a_from", "b_from").alias("overlap_start"),
        F.least("a_to", "b_to").alias("overlap_end"),
    ).distinct()


def rates_in_force(ledger: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each transaction with every rate to KZT in force when it was made, and its amount at that rate.

    Overlapping versions give a row each; a transaction without any gives one row with NULLs.
    """
    made = current_transactions(ledger, ["currency", "created_at", "amount"])
    rates = fx_rates.where(trim_upper("to_currency") == "KZT").select(
        trim_upper("from_currency").alias("code"), "rate_id", "rate", "valid_from", "valid_to"
    )
    facts = made.select("transaction_id", "created_at", trim_upper("currency").alias("code"))
    held = versions_in_force(facts, "transaction_id", rates, "code", "created_at").select("transaction_id", "rate_id", "rate")
    at_rate = F.round(F.col("amount") * F.col("rate"), 2).cast("decimal(24,2)")
    return made.join(held, "transaction_id", "left").select(
        "transaction_id", "rate_id", "currency", "created_at", "rate", at_rate.alias("amount_at_rate")
    )
