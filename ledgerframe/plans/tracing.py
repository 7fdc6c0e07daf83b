"""Who belongs together and where money went: customer links and trails of large funds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.scalar import strip_spaces, trim_lower
from ledgerframe.operators.graph import components
from ledgerframe.operators.prefix import prefix_aggregate
from ledgerframe.operators.versions import completed_transactions
from ledgerframe.session import cut_lineage

PHONE_DIGITS = 10
TRAIL_DAYS = 7
DAY_MICROS = 86_400_000_000


def customer_link_groups(holders: DataFrame) -> DataFrame:
    """Customers connected by a shared national id, email or phone, directly or through others.

    Phones agree in their last ten digits, so country prefixes don't matter. Everyone
    with a value is linked to the lowest customer id holding it, so a value shared by
    many customers costs one link each and no pairs.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    marks = F.array(
        F.struct(F.lit("iin").alias("kind"), strip_spaces("iin").alias("value")),
        F.struct(F.lit("email").alias("kind"), trim_lower("email").alias("value")),
        F.struct(
            F.lit("phone").alias("kind"),
            F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).alias("value"),
        ),
    )
    held = holders.select("customer_id", F.explode(marks).alias("mark")).select("customer_id", "mark.*").where("value <> ''")
    lowest = held.groupBy("kind", "value").agg(F.min("customer_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    grouped = components(held.join(lowest, ["kind", "value"]).select(F.col("customer_id").alias("a"), "b"))
    sizes = grouped.groupBy("root").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "root").select(
        F.col("id").alias("customer_id"), F.col("root").alias("group_id"), "group_size"
    )


def _earlier_sources(waiting: DataFrame, traced: DataFrame, span: int) -> DataFrame:
    """(transaction_id, source_id) of the waiting transactions that continue a trail.

    A transaction continues one when its sender received traced money at most ``span``
    microseconds before. Time is cut into blocks of that length: what a transaction
    looks back on is the start of its own block and the end of the block before, and
    both are running minima. So no transaction is paired with another, and an account
    with very many of them spans many tasks.
    """
    block = F.floor(F.col("at") / span)

    def part(account: str, block: Column, tail: bool, place: Column, order: int, *rest: Column) -> Column:
        return F.struct(
            F.col(account).alias("account"), block.alias("block"), F.lit(tail).alias("tail"),
            place.alias("place"), F.lit(order).alias("order"), *rest,
        )

    nobody = F.lit(None).cast("bigint")
    received = [F.lit(None).cast("bigint").alias("transaction_id"), (-F.col("source_id")).alias("source")]
    sent = [F.col("transaction_id").alias("transaction_id"), F.lit(None).cast("bigint").alias("source")]
    # Equal times: money received in the same instant is too late, money received
    # exactly ``span`` ago still counts.
    told = traced.select(F.explode(F.array(
        part("to_account_id", block, False, F.col("at"), 1, *received),
        part("to_account_id", block, True, -F.col("at"), 0, *received),
    )).alias("p"))
    asked = waiting.select(F.explode(F.array(
        part("from_account_id", block, False, F.col("at"), 0, *sent),
        part("from_account_id", block - 1, True, F.lit(span) - F.col("at"), 1, *sent),
    )).alias("p"))
    seen = prefix_aggregate(
        told.unionByName(asked).select("p.*"), ["account", "block", "tail"], ["place", "order"], "source", "found", fn="max"
    )
    return seen.where("transaction_id IS NOT NULL AND found IS NOT NULL").groupBy("transaction_id").agg(
        (-F.max("found")).alias("source_id")
    )


def trace_large_funds(ledger: DataFrame, threshold: str = "5000000", days: int = TRAIL_DAYS) -> DataFrame:
    """Completed transactions on the trail of one above ``threshold``, with the steps from it.

    Step 0 are the large transactions. Each further step adds the transactions sent from
    an account within ``days`` after it received money of the step before. ``source_id``
    is the lowest large transaction that reaches a row in that number of steps.
    """
    columns = ["from_account_id", "to_account_id", "amount_kzt", "created_at"]
    txns = completed_transactions(ledger, columns).withColumn(
        "at", F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), F.col("created_at"))
    )
    txns = cut_lineage(txns)
    large = F.coalesce(F.col("amount_kzt") > F.lit(threshold).cast("decimal(12,2)"), F.lit(False))
    newest = txns.where(large).withColumns({"step": F.lit(0), "source_id": F.col("transaction_id")})
    smaller = txns.where(~large & F.col("from_account_id").isNotNull())
    traced, step = newest, 0
    while True:
        step += 1
        carriers = newest.where("to_account_id IS NOT NULL")
        reached = carriers.select(F.col("to_account_id").alias("from_account_id")).distinct()
        waiting = smaller.join(reached, "from_account_id", "left_semi").join(
            traced.select("transaction_id"), "transaction_id", "left_anti"
        )
        found = _earlier_sources(waiting, carriers, days * DAY_MICROS)
        newest = cut_lineage(smaller.join(found, "transaction_id").withColumn("step", F.lit(step)))
        if newest.isEmpty():
            break
        traced = traced.unionByName(newest)
    return traced.select("transaction_id", "step", "source_id", *columns)
