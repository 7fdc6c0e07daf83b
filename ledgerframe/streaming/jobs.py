"""Streaming entry points taking ``(spark, base_dir)``.

Each job streams the table files of ``base_dir`` with an ``availableNow`` trigger
(process what has arrived, then stop), keeps its progress in a folder under the
session's shared checkpoint directory and its outputs under a fresh run folder, and
returns the job's final table. Calling the functions of ``ledger_streams`` and
``audit_stream`` again with the same folders resumes a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.session import checkpoint_root, new_run_dir
from ledgerframe.sources.tables import Tables
from ledgerframe.streaming import audit_stream, ledger_streams

BYTES_PER_TRIGGER = 512 << 20


def _arriving(spark: SparkSession, base_dir: str, name: str, schema, bytes_per_trigger: int | None = BYTES_PER_TRIGGER) -> DataFrame:
    """A table's files as a stream. Jobs that look up earlier batches in each batch set no limit."""
    glob = f"{base_dir.rstrip('/')}/{name}.parquet*"
    return ledger_streams.file_stream(spark, glob, schema, base_path=base_dir, bytes_per_trigger=bytes_per_trigger)


def _folders(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return run, f"{checkpoint_root(spark)}/{job}/{run.rsplit('/', 1)[-1]}"


def stream_ingest_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous ledger load; returns the transactions table after the stream is consumed."""
    run, checkpoint = _folders(spark, "stream_ingest_ledger")
    ledger = _arriving(spark, base_dir, "ledger", ledger_streams.LEDGER_SCHEMA)
    ledger_streams.load_transactions(ledger, Tables(spark, base_dir).accounts, run, checkpoint)
    return ledger_streams.transactions(spark, run)


def stream_frequent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous more-than-ten-debits-per-hour alerts; returns those that stand."""
    run, checkpoint = _folders(spark, "stream_frequent")
    ledger = _arriving(spark, base_dir, "ledger", ledger_streams.LEDGER_SCHEMA, None)
    ledger_streams.raise_frequent(ledger, Tables(spark, base_dir).accounts, run, checkpoint)
    return ledger_streams.frequent_alerts(spark, run)


def stream_rapid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous under-one-minute repeated-debit alerts; returns those that stand."""
    run, checkpoint = _folders(spark, "stream_rapid")
    ledger_streams.raise_rapid(_arriving(spark, base_dir, "ledger", ledger_streams.LEDGER_SCHEMA, None), run, checkpoint)
    return ledger_streams.rapid_alerts(spark, run)


def stream_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous audit records from the change log; returns every record appended."""
    run, checkpoint = _folders(spark, "stream_audit")
    log = _arriving(spark, base_dir, "change_log", audit_stream.LOG_SCHEMA, None)
    audit_stream.audit_accounts(log, Tables(spark, base_dir).accounts, run, checkpoint)
    return audit_stream.audit_records(spark, run)
