"""Nightly close: the day's batch jobs in dependency order, each reading the last one's output.

1. settle the transfer requests in order, write outcomes, post legs, audit failures;
2. pay the payroll batches against the accounts as left by settlement;
3. verify conservation of the settlement per currency (fails the run if broken);
4. refresh the daily report and the suspicious-activity feed over the ledger
   plus the day's new rows.

Every step writes under one run folder; the returned frame lists each output
with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import storage
from ledgerframe.plans import alerts, ledger_reports, payroll, settlement
from ledgerframe.plans.ingest import TRANSACTION_COLUMNS


def end_of_day_close(spark: SparkSession, requests: DataFrame, batches: DataFrame, accounts: DataFrame,
                     holders: DataFrame, fx_rates: DataFrame, ledger: DataFrame, run_dir: str) -> DataFrame:
    outputs: list[tuple[str, str]] = []

    paths = settlement.publish_settlement(
        spark, requests, accounts, holders, fx_rates, ledger, f"{run_dir}/settlement"
    )
    outputs += [(f"settlement.{k}", v) for k, v in paths.items()]
    settled_accounts = spark.read.parquet(paths["accounts"])
    outcomes = spark.read.parquet(paths["outcomes"])

    conservation = settlement.check_conservation(
        accounts,
        spark.read.parquet(paths["balances"]),
        outcomes,
    )
    cons_path = storage.write_table(conservation, f"{run_dir}/conservation")
    outputs.append(("conservation", cons_path))
    if spark.read.parquet(cons_path).where(~F.col("consistent")).limit(1).count():
        raise RuntimeError(f"settlement does not conserve money: see {cons_path}")

    pay_out = storage.write_table(
        payroll.payroll_batch(batches, settled_accounts, holders), f"{run_dir}/payroll/outcomes"
    )
    outputs.append(("payroll.outcomes", pay_out))
    max_id = spark.read.parquet(paths["ledger_additions"]).agg(F.max("transaction_id")).first()[0]
    if max_id is None:
        max_id = ledger.agg(F.max("transaction_id")).first()[0] or 0
    rows, next_accounts = payroll.payroll_postings(spark.read.parquet(pay_out), settled_accounts, fx_rates, max_id)
    outputs.append(("payroll.ledger_additions", storage.write_table(rows, f"{run_dir}/payroll/ledger_additions")))
    outputs.append(("accounts", storage.write_table(next_accounts, f"{run_dir}/accounts")))
    outputs.append(("payroll.summary", storage.materialize(
        payroll.payroll_summary(batches, spark.read.parquet(pay_out)), f"{run_dir}/payroll/summary"
    )))

    day_ledger = (
        ledger.select(*TRANSACTION_COLUMNS)
        .unionByName(spark.read.parquet(paths["ledger_additions"]).select(*TRANSACTION_COLUMNS))
        .unionByName(spark.read.parquet(f"{run_dir}/payroll/ledger_additions").select(*TRANSACTION_COLUMNS))
    )
    outputs.append(("daily_transaction_report", storage.materialize(
        ledger_reports.daily_transaction_report(day_ledger), f"{run_dir}/reports/daily_transaction_report"
    )))
    outputs.append(("suspicious_activity", storage.materialize(
        alerts.suspicious_activity(day_ledger, next_accounts), f"{run_dir}/reports/suspicious_activity"
    )))

    counted = [(step, path, spark.read.parquet(path).count()) for step, path in outputs]
    return spark.createDataFrame(counted, "step string, output string, row_count bigint")
