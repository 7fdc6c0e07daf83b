"""Continuous forms of the ledger load and of the frequent and rapid alerts.

The ledger arrives as files, in any order and however late; a stopped job resumes from
its checkpoint. What a job has to know of earlier batches, it reads from the tables that
it wrote then, so nothing is ever forgotten by age and no memory grows with the feed.

The alerts run in two steps, joined by a folder of versions. The first follows each
transaction: a new version adds its debit and takes back the version's before. The second
counts per customer and hour, or pairs debits, from these changes alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerframe.functions.scalar import hour_start, ntz
from ledgerframe.operators.bands import join_time_band
from ledgerframe.operators.versions import latest_versions
from ledgerframe.plans.alerts import FREQUENT_N, RAPID_GAP_SECONDS
from ledgerframe.plans.ingest import TRANSACTION_COLUMNS, merge_transactions, split_feed
from ledgerframe.sources.tables import SCHEMAS

LEDGER_SCHEMA = SCHEMAS["ledger"]
DEBIT = "struct<account: long, made: timestamp_ntz>"
VERSION_SCHEMA = f"transaction_id long, recorded_at timestamp_ntz, debit {DEBIT}, before {DEBIT}, batch long"
PAIR_SCHEMA = "transaction_id long, next_transaction_id long, from_account_id long, created_at timestamp_ntz, change long"
COUNT_SCHEMA = "customer_id long, hour_start timestamp_ntz, transaction_count long, raised boolean, batch long"


def file_stream(
    spark: SparkSession, source: str, schema, files_per_trigger: int | None = None, base_path: str | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """The files under ``source`` (a folder or glob) as a stream.

    A batch ends at the given number of files or bytes. Each batch has a cost of its own,
    so many small files are better limited by bytes.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(source)


def write_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand all that is available now to ``write``, batch by batch; after a failure a batch comes again with its number."""
    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def put_batch(batch: DataFrame, folder: str, number: int) -> None:
    """Write a batch to its own part of ``folder``; a repeated batch replaces itself."""
    batch.write.mode("overwrite").parquet(f"{folder}/batch={number}")


def read_written(spark: SparkSession, folder: str, schema) -> DataFrame:
    """What a stream has written to ``folder``; nothing before its first batch."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ------------------------------------------------------------------- load


def load_transactions(stream: DataFrame, accounts: DataFrame, folder: str, checkpoint: str) -> None:
    """Set bad rows aside with the rule they break, and upsert the newest good version of each transaction.

    A batch adds its newest versions to the table's folder, and ``transactions`` lets the
    newest of all batches stand. The table itself tells what was loaded, so the stream
    remembers no transactions.
    """

    def load(batch: DataFrame, number: int) -> None:
        good, bad = split_feed(batch, accounts)
        put_batch(bad, f"{folder}/quarantine", number)
        put_batch(merge_transactions(None, good), f"{folder}/transactions", number)

    write_batches(stream, load, f"{checkpoint}/transactions")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions table as loaded so far."""
    return merge_transactions(None, read_written(spark, f"{folder}/transactions", LEDGER_SCHEMA))


# ----------------------------------------------------------------- alerts


def follow_debits(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Follow every transaction's newest version; returns the changes of completed debits as a stream.

    ``change`` is 1 for a debit that a version brings and -1 for the one it takes back. A
    batch stores its new versions, each beside the debit before, and looks up the versions
    of earlier batches there. So one large batch costs less than many small ones.
    """
    debit = (F.col("status") == "completed") & F.col("from_account_id").isNotNull()
    versions = stream.select(
        "transaction_id", "recorded_at",
        F.when(debit, F.struct(F.col("from_account_id").alias("account"), F.col("created_at").alias("made"))).alias("debit"),
    )

    def follow(batch: DataFrame, number: int) -> None:
        earlier = read_written(batch.sparkSession, f"{folder}/debits", VERSION_SCHEMA).where(F.col("batch") < number)
        known = latest_versions(earlier, columns=["debit"]).select("transaction_id", F.col("recorded_at").alias("known_at"), F.col("debit").alias("before"))
        newer = F.col("known_at").isNull() | (F.col("recorded_at") > F.col("known_at"))
        put_batch(latest_versions(batch).join(known, "transaction_id", "left").where(newer).drop("known_at"), f"{folder}/debits", number)

    write_batches(versions, follow, f"{checkpoint}/debits")
    return debit_changes(file_stream(stream.sparkSession, f"{folder}/debits", VERSION_SCHEMA))


def debit_changes(versions: DataFrame) -> DataFrame:
    """The debits that ``versions`` bring and take back."""
    change = lambda debit, n: F.struct(F.col(f"{debit}.account").alias("account"), F.col(f"{debit}.made").alias("made"), F.lit(n).alias("change"))
    moved = versions.where(~F.col("debit").eqNullSafe(F.col("before")))
    return moved.select("batch", "transaction_id", F.inline(F.array(change("debit", 1), change("before", -1)))).where("account IS NOT NULL")


def raise_frequent(stream: DataFrame, accounts: DataFrame, folder: str, checkpoint: str, n: int = FREQUENT_N) -> None:
    """Write an alert whenever a customer's debits of a clock hour change.

    ``raised`` tells whether there are more than ``n``; a later alert of the same hour
    replaces the earlier one.
    """
    debits = follow_debits(stream, folder, checkpoint)
    owners = accounts.select(F.col("account_id").alias("account"), "customer_id")
    counts = (
        debits.join(owners, "account")
        .select("customer_id", hour_start("made").alias("hour_start"), "change")
        .groupBy("customer_id", "hour_start")
        .agg(F.sum("change").alias("transaction_count"))
        .withColumn("raised", F.col("transaction_count") > n)
    )
    write_batches(counts, lambda batch, number: put_batch(batch, f"{folder}/alerts", number), f"{checkpoint}/alerts")


def frequent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that stand."""
    newest = latest_versions(
        read_written(spark, f"{folder}/alerts", COUNT_SCHEMA).withColumn("key", F.struct("customer_id", "hour_start")), "key", "batch"
    )
    return newest.where("raised").select("customer_id", "hour_start", "transaction_count")


def raise_rapid(stream: DataFrame, folder: str, checkpoint: str, gap_seconds: int = RAPID_GAP_SECONDS) -> None:
    """Write an alert for every pair of debits from one account less than ``gap_seconds`` apart.

    ``change`` is -1 when a new version of a debit takes its pair back. A pair changes by the
    product of its debits' changes, summed over all meetings with at least one new change.
    """

    def pair(batch: DataFrame, number: int) -> None:
        first, start, end = batch.agg(F.min("batch"), F.min("made"), F.max("made")).first()
        if first is None:
            return
        gap = dt.timedelta(seconds=gap_seconds)
        earlier = debit_changes(read_written(batch.sparkSession, f"{folder}/debits", VERSION_SCHEMA).where(F.col("batch") < first))
        near = earlier.where(F.col("made").between(ntz(start - gap), ntz(end + gap)))
        changes = batch.withColumn("new", F.lit(True)).unionByName(near.withColumn("new", F.lit(False)))
        debits = changes.select("account", "made", F.struct("transaction_id", "new", "change").alias("debit"))
        one, other = F.col("a_debit"), F.col("b_debit")
        met = join_time_band(debits, "account", "debit", "made", gap_seconds * 1_000_000).where(
            (one["transaction_id"] < other["transaction_id"]) & (one["new"] | other["new"])
        )
        pairs = met.groupBy(
            one["transaction_id"].alias("transaction_id"), other["transaction_id"].alias("next_transaction_id"),
            F.col("account").alias("from_account_id"), F.col("a_made").alias("created_at"),
        ).agg(F.sum(one["change"] * other["change"]).alias("change"))
        put_batch(pairs.where("change <> 0"), f"{folder}/alerts", number)

    write_batches(follow_debits(stream, folder, checkpoint), pair, f"{checkpoint}/alerts")


def rapid_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The pairs that stand."""
    pair = ["transaction_id", "next_transaction_id", "from_account_id", "created_at"]
    return read_written(spark, f"{folder}/alerts", PAIR_SCHEMA).groupBy(*pair).agg(F.sum("change").alias("n")).where("n > 0").select(*pair)
