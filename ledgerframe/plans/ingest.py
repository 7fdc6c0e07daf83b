"""Loading the raw transaction feed into the bank's transactions table.

Each delivered ledger row is validated; a row breaking a rule goes to the
quarantine with the first rule it breaks. Good rows are merged into the
transactions table by ``transaction_id``: the stored row is replaced only by a
good version with a greater ``recorded_at``. The merge is the latest-version
aggregation over (table rows + new rows), so merging the same rows again, in
any order or split into any batches, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.storage import materialize, read_current
from ledgerframe.operators.versions import dealt_by_key, latest_versions
from ledgerframe.plans.bank_quality import ingest_rules
from ledgerframe.sources.tables import SCHEMAS

TRANSACTION_COLUMNS = [f.name for f in SCHEMAS["ledger"].fields]


def split_feed(feed: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with ``rejected_rule``)."""
    checked = ingest_rules(feed, accounts)
    good = checked.where(F.col("rejected_rule").isNull()).select(*TRANSACTION_COLUMNS)
    bad = checked.where(F.col("rejected_rule").isNotNull())
    return good, bad


def merge_transactions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert by transaction_id keeping the version with the greatest recorded_at."""
    rows = incoming if current is None else current.select(*TRANSACTION_COLUMNS).unionByName(incoming)
    return latest_versions(dealt_by_key(rows), "transaction_id", "recorded_at").select(*TRANSACTION_COLUMNS)


def ingest_batch(spark: SparkSession, feed: DataFrame, accounts: DataFrame, table_dir: str,
                 quarantine_dir: str, has_current: bool) -> DataFrame:
    """Validate ``feed``, append its bad rows to the quarantine and merge its good rows.

    The quarantine holds each bad row once, however often it is delivered.
    The transactions table is versioned under ``table_dir``; the merge writes
    a complete new version and returns it.
    """
    good, bad = split_feed(feed, accounts)
    held = spark.read.schema(bad.schema).parquet(quarantine_dir) if has_current else None
    new = bad.distinct() if held is None else bad.subtract(held)
    new.write.mode("append").parquet(quarantine_dir)
    current = read_current(spark, table_dir) if has_current else None
    if current is not None:
        current = current.drop("version")
    materialize(merge_transactions(current, good), table_dir)
    return read_current(spark, table_dir).select(*TRANSACTION_COLUMNS)
