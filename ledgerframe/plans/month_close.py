"""Closing a month of the ledger: its days keep one final row per transaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import SparkSession

from ledgerframe.operators.storage import replace_partitions
from ledgerframe.operators.versions import current_transactions
from ledgerframe.session import store


def close_month(spark: SparkSession, ledger_dir: str, month: dt.date) -> None:
    """Replace the days of ``month`` in the ledger stored by ``created_date`` at ``ledger_dir``.

    Of the rows created in the month each transaction keeps the last recorded one. Only
    the month's folders are read and written; a day left without rows becomes empty.
    Closing a month again changes nothing.
    """
    first = month.replace(day=1)
    last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    rows = spark.read.parquet(ledger_dir).where(F.col("created_date").between(first, last))
    # The replacement is complete in a table of its own before any folder changes.
    final = store(current_transactions(rows, rows.columns).select(*rows.columns))
    replace_partitions(final, rows, "created_date", ledger_dir)
