"""Entry points: one function per job, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the bank's tables as ``<name>.parquet``.
Each function reads what it needs, runs the job and returns the job's result
as a DataFrame. Jobs that publish tables write them under a fresh run folder
(see ``ledgerframe.session``) before returning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import json_index, loads
from ledgerframe.operators import schema as schema_ops
from ledgerframe.operators import storage
from ledgerframe.plans import (
    alerts,
    bank_quality,
    close,
    enquiry,
    entitlements,
    history,
    holdings,
    ingest,
    ledger_reports,
    month_close,
    orders,
    payroll,
    review,
    settlement,
    shop,
    staff,
    tracing,
    upkeep,
)
from ledgerframe.session import cut_lineage, new_run_dir, output_root, store
from ledgerframe.operators.versions import current_transactions
from ledgerframe.sources.tables import Tables

# ------------------------------------------------------------ ledger reports


def daily_transaction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count and volume of completed transactions by type, with running totals."""
    return ledger_reports.daily_transaction_report(Tables(spark, base_dir).ledger)


def hourly_volume_by_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed count and KZT volume per clock hour and currency."""
    return ledger_reports.hourly_volume_by_currency(Tables(spark, base_dir).ledger)


def account_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: completed debit and credit counts and KZT volumes."""
    t = Tables(spark, base_dir)
    return ledger_reports.account_turnover(t.accounts, t.ledger)


def dormant_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts never named by the ledger."""
    t = Tables(spark, base_dir)
    return ledger_reports.dormant_accounts(t.accounts, t.ledger)


def holder_transfer_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers classed as senders only, receivers only or both."""
    t = Tables(spark, base_dir)
    return ledger_reports.holder_transfer_roles(t.holders, t.accounts, t.ledger)


def largest_transfer_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's largest completed outgoing transaction."""
    t = Tables(spark, base_dir)
    return ledger_reports.largest_transfer_per_customer(t.accounts, t.ledger)


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    """One overview row per customer."""
    t = Tables(spark, base_dir)
    return ledger_reports.customer_360(t.holders, t.accounts, t.ledger)


def daily_limit_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's completed outflow on 2026-03-15 against the daily limit."""
    t = Tables(spark, base_dir)
    return ledger_reports.daily_limit_usage(t.holders, t.accounts, t.ledger)


def limit_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer-days whose outflow exceeded the daily limit."""
    t = Tables(spark, base_dir)
    return ledger_reports.limit_breaches(t.holders, t.accounts, t.ledger)


def approx_distinct_counterparties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct payees per sending account and day."""
    return ledger_reports.approx_distinct_counterparties(Tables(spark, base_dir).ledger)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of KZT amounts per type and day."""
    return ledger_reports.approx_amount_quantiles(Tables(spark, base_dir).ledger)


# -------------------------------------------------------------------- alerts


def flag_large(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed transactions above 5,000,000 KZT."""
    return alerts.flag_large(Tables(spark, base_dir).ledger)


def flag_frequent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with more than ten completed debits in one clock hour."""
    t = Tables(spark, base_dir)
    return alerts.flag_frequent(t.ledger, t.accounts)


def flag_rapid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of completed debits from one account less than a minute apart."""
    return alerts.flag_rapid(Tables(spark, base_dir).ledger)


def suspicious_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Large, frequent and rapid alerts as one feed."""
    t = Tables(spark, base_dir)
    return alerts.suspicious_activity(t.ledger, t.accounts)


# ------------------------------------------------------------------ holdings


def customer_balance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: active accounts, KZT holdings, account list, limit use, rank."""
    t = Tables(spark, base_dir)
    return holdings.customer_balance_summary(t.holders, t.accounts, t.fx_rates, t.ledger)


def top_customers_by_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five customers by KZT holdings, ties included."""
    t = Tables(spark, base_dir)
    return holdings.top_customers_by_balance(t.holders, t.accounts, t.fx_rates)


def currency_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active holdings per account currency, in that currency and in KZT."""
    t = Tables(spark, base_dir)
    return holdings.currency_exposure(t.accounts, t.fx_rates)


def convert_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction's amount in USD at the rate valid at its creation."""
    t = Tables(spark, base_dir)
    return holdings.convert_currency(t.ledger, t.fx_rates)


def daily_rate_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Noon rate of every day of the first quarter of 2026 for all currency pairs."""
    return holdings.daily_rate_matrix(Tables(spark, base_dir).fx_rates)


def booked_rate_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign-currency transactions booked more than 2% off the published rate."""
    t = Tables(spark, base_dir)
    return holdings.booked_rate_deviation(t.ledger, t.fx_rates)


def check_rate_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlapping validity windows between versions of one currency pair."""
    return holdings.check_rate_overlaps(Tables(spark, base_dir).fx_rates)


# ---------------------------------------------------------------- settlement


def _settlement_run(spark: SparkSession, base_dir: str) -> dict[str, str]:
    t = Tables(spark, base_dir)
    return settlement.publish_settlement(
        spark, t.transfer_requests, t.accounts, t.holders, t.fx_rates, t.ledger,
        new_run_dir(spark, "settlement"),
    )


def screen_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transfer request's first failing rule, judged alone."""
    t = Tables(spark, base_dir)
    return settlement.screen_transfers(t.transfer_requests, t.accounts, t.holders, t.fx_rates, t.ledger)


def settle_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle the request batch in order per sender; returns the written outcomes."""
    paths = _settlement_run(spark, base_dir)
    return spark.read.parquet(paths["outcomes"])


def post_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle and post; returns each account's balance before and after."""
    paths = _settlement_run(spark, base_dir)
    return spark.read.parquet(paths["balances"]).drop("currency")


def audit_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle and return the audit records written for rejected requests."""
    paths = _settlement_run(spark, base_dir)
    return spark.read.parquet(paths["audit_log"])


def check_conservation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle, post, and verify per currency that balance changes equal the legs."""
    t = Tables(spark, base_dir)
    paths = _settlement_run(spark, base_dir)
    outcomes = spark.read.parquet(paths["outcomes"])
    posted = spark.read.parquet(paths["balances"])
    return settlement.check_conservation(t.accounts, posted, outcomes)


# --------------------------------------------------------------------- staff


def employee_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee with department name, location and salary grade."""
    t = Tables(spark, base_dir)
    return staff.employee_details(t.staff, t.departments)


def dept_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headcount and salary statistics for every department."""
    t = Tables(spark, base_dir)
    return staff.dept_statistics(t.departments, t.staff)


def project_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each project with its department and team size."""
    t = Tables(spark, base_dir)
    return staff.project_overview(t.projects, t.departments, t.staff)


def dept_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored per-department summary; each call stores a full new version and reads it."""
    t = Tables(spark, base_dir)
    table_dir = new_run_dir(spark, "dept_summary")
    storage.materialize(staff.dept_summary(t.departments, t.staff, t.projects), table_dir)
    return storage.read_current(spark, table_dir)


def dept_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department: location, headcount, average salary, project count."""
    t = Tables(spark, base_dir)
    return staff.dept_dashboard(t.departments, t.staff, t.projects)


def high_budget_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects above 75,000, critical above 150,000."""
    t = Tables(spark, base_dir)
    return staff.high_budget_projects(t.projects, t.departments)


def employee_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average hours per assignment and salary rank within the department."""
    t = Tables(spark, base_dir)
    return staff.employee_workload(t.staff, t.assignments)


def project_effort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projects with more than 150 logged hours."""
    t = Tables(spark, base_dir)
    return staff.project_effort(t.projects, t.assignments)


def dept_pay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department: headcount, average pay, top earner, clamped extremes."""
    return staff.dept_pay_profile(Tables(spark, base_dir).staff)


def employee_manager(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee beside their direct manager's name."""
    return staff.employee_manager(Tables(spark, base_dir).staff)


def reporting_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top of each employee's management chain and its depth."""
    return staff.reporting_chain(Tables(spark, base_dir).staff)


def reconcile_staff_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmatched rows between staff and departments, labelled by side."""
    t = Tables(spark, base_dir)
    return staff.reconcile_staff_departments(t.staff, t.departments)


def staff_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed years of service at 2026-03-31."""
    return staff.staff_tenure(Tables(spark, base_dir).staff)


def apply_salary_raise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the next staff table with the raise applied; report each salary change."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "apply_salary_raise")
    staff_cols = t.staff.columns
    path = storage.write_table(staff.apply_salary_raise(t.staff), f"{run}/staff_with_changes")
    written = spark.read.parquet(path)
    storage.write_table(written.select(*staff_cols), f"{run}/staff")
    return written.select(
        "employee_id", "salary_before", F.col("salary").alias("salary_after"), "changed"
    )


def archive_inactive_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move Inactive employees to the archive table; returns the archived rows."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "archive_inactive_staff")
    moved, remaining = staff.archive_split(t.staff)
    storage.append_table(moved, f"{run}/staff_archive")
    storage.write_table(remaining, f"{run}/staff")
    return spark.read.parquet(f"{run}/staff_archive")


def delete_cascade_projects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete completed projects with their assignments; returns the deleted rows."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "delete_cascade_projects")
    next_projects, children, deleted = staff.delete_cascade(
        "projects", t.projects, "project_id", F.col("status") == "completed",
        [("assignments", t.assignments, "project_id", "assignment_id")],
    )
    storage.write_table(deleted, f"{run}/deleted")
    storage.write_table(next_projects, f"{run}/projects")
    storage.write_table(children["assignments"], f"{run}/assignments")
    return spark.read.parquet(f"{run}/deleted")


# ------------------------------------------------------------------- quality


def check_ledger_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule violation in the raw ledger, per rule and transaction."""
    t = Tables(spark, base_dir)
    return bank_quality.check_ledger_quality(t.ledger, t.accounts)


def check_unique_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """National ids and account numbers held more than once after normalisation."""
    t = Tables(spark, base_dir)
    return bank_quality.check_unique_identifiers(t.holders, t.accounts)


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dangling reference between the bank and staff tables."""
    t = Tables(spark, base_dir)
    return bank_quality.check_foreign_keys(
        t.accounts, t.holders, t.ledger, t.staff, t.departments, t.projects, t.assignments
    )


def check_type_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored values that would not fit the declared column types."""
    t = Tables(spark, base_dir)
    return bank_quality.check_type_bounds(t.holders, t.accounts, t.ledger)


def _quarantine_load(spark: SparkSession, name: str, validated: DataFrame, accepted_table: str) -> DataFrame:
    run = new_run_dir(spark, name)
    path = storage.write_table(validated, f"{run}/validated")
    checked = spark.read.parquet(path)
    storage.write_table(checked.where(F.col("rejected_rule").isNull()).drop("rejected_rule"),
                        f"{run}/{accepted_table}")
    storage.write_table(checked.where(F.col("rejected_rule").isNotNull()), f"{run}/quarantine")
    return spark.read.parquet(f"{run}/{accepted_table}").withColumn(
        "rejected_rule", F.lit(None).cast("string")
    ).unionByName(spark.read.parquet(f"{run}/quarantine"))


def load_holders_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine-mode load of customers: accepted rows and rejected rows with their rule."""
    t = Tables(spark, base_dir)
    return _quarantine_load(spark, "load_holders_validated", bank_quality.validate_holders(t.holders), "customers")


def load_accounts_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine-mode load of accounts against the account table's rules."""
    t = Tables(spark, base_dir)
    return _quarantine_load(
        spark, "load_accounts_validated", bank_quality.validate_accounts(t.accounts, t.holders), "accounts"
    )


def delete_restrict_holders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete unreferenced blocked customers; report every target and its blockers."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "delete_restrict_holders")
    report, next_holders = bank_quality.delete_restrict_holders(t.holders, t.accounts)
    storage.write_table(report, f"{run}/report")
    storage.write_table(next_holders, f"{run}/holders")
    return spark.read.parquet(f"{run}/report")


def normalize_holder_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned contact fields and a printable contact card per customer."""
    return bank_quality.normalize_holder_contacts(Tables(spark, base_dir).holders)


def freeze_flagged_holders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Freeze active customers with a large or high-frequency alert; writes the next holders table."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "freeze_flagged_holders")
    path = storage.write_table(alerts.freeze_flagged_holders(t.holders, t.accounts, t.ledger), f"{run}/changes")
    changes = spark.read.parquet(path)
    storage.write_table(changes.select(*t.holders.columns), f"{run}/holders")
    return changes.select("customer_id", "status_before", F.col("status").alias("status_after"), "changed")


# ------------------------------------------------------------------- history

AUDIT_TIME = dt.datetime(2026, 4, 1)


def committed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account changes that were committed and not undone by a savepoint rollback."""
    return history.committed_changes(Tables(spark, base_dir).change_log)


def snapshot_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accounts table as it stood at 2026-02-15 00:00."""
    t = Tables(spark, base_dir)
    return history.snapshot(t.accounts, history.committed_changes(t.change_log), dt.datetime(2026, 2, 15))


def snapshot_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts above 1,000,000 that appeared, vanished or changed between Feb 1 and Mar 1."""
    t = Tables(spark, base_dir)
    changes = history.committed_changes(t.change_log)
    return history.snapshot_drift(t.accounts, changes, dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1))


def audit_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit records between the stored accounts and the fully replayed change log."""
    t = Tables(spark, base_dir)
    after = store(history.snapshot(t.accounts, history.committed_changes(t.change_log)))
    records = history.audit_changes(t.accounts, after, "audit_job", AUDIT_TIME)
    path = storage.append_table(records, f"{new_run_dir(spark, 'audit_changes')}/audit_log")
    return spark.read.parquet(path)


# ------------------------------------------------------- entitlements, payroll


def effective_privileges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who can do what on which object after the whole grant log."""
    return entitlements.effective_privileges(Tables(spark, base_dir).catalog_events)


def payroll_items_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON salary lists flattened to one row per payment item."""
    return payroll.payroll_items_flat(Tables(spark, base_dir).payroll_batches)


PAYROLL_ITEM_COLUMNS = ["batch_id", "position", "iin", "amount", "payee_account_id", "error_code"]


def _payroll_run(spark: SparkSession, base_dir: str) -> str:
    """Pay every batch: write outcomes first, then ledger rows and the next accounts table."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "payroll")
    storage.write_table(payroll.payroll_batch(t.payroll_batches, t.accounts, t.holders), f"{run}/outcomes")
    outcomes = spark.read.parquet(f"{run}/outcomes")
    max_id = t.ledger.agg(F.max("transaction_id")).first()[0] or 0
    rows, next_accounts = payroll.payroll_postings(outcomes, t.accounts, t.fx_rates, max_id)
    storage.write_table(rows, f"{run}/ledger_additions")
    storage.write_table(next_accounts, f"{run}/accounts")
    return run


def payroll_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay each employer's salary list; one outcome row per item."""
    run = _payroll_run(spark, base_dir)
    return spark.read.parquet(f"{run}/outcomes").select(*PAYROLL_ITEM_COLUMNS)


def payroll_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: item counts, total requested and failed items; stored as a summary table."""
    t = Tables(spark, base_dir)
    run = _payroll_run(spark, base_dir)
    summary = payroll.payroll_summary(t.payroll_batches, spark.read.parquet(f"{run}/outcomes"))
    storage.materialize(summary, f"{run}/payroll_summary")
    return storage.read_current(spark, f"{run}/payroll_summary")


# ------------------------------------------------------------ storage layouts


def write_ledger_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger range-clustered by creation time, sorted within each file."""
    path = storage.write_sorted(Tables(spark, base_dir).ledger, "created_at",
                                f"{new_run_dir(spark, 'ledger_sorted')}/ledger")
    return spark.read.parquet(path)


def write_ledger_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger partitioned by calendar day of creation."""
    ledger = Tables(spark, base_dir).ledger
    path = storage.write_partitioned(ledger, "created_date", F.to_date("created_at"),
                                     f"{new_run_dir(spark, 'ledger_partitioned')}/ledger")
    return spark.read.parquet(path).select(*ledger.columns, F.col("created_date").cast("date"))


def write_ledger_bucketed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger as a catalog table bucketed by sending account into 64 buckets."""
    run = new_run_dir(spark, "ledger_bucketed")
    name = "ledger_bucketed_" + run.rsplit("-", 1)[-1]
    storage.write_bucketed(Tables(spark, base_dir).ledger, "from_account_id", 64, name, f"{run}/ledger")
    return spark.table(name)


def extract_completed_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """A narrow Parquet copy of completed transfers (each transaction once)."""
    cols = ["transaction_id", "from_account_id", "to_account_id", "amount_kzt", "created_at"]
    current = current_transactions(Tables(spark, base_dir).ledger, [*cols, "type", "status"])
    path = storage.write_extract(
        current, (F.col("type") == "transfer") & (F.col("status") == "completed"), cols,
        f"{new_run_dir(spark, 'completed_transfers')}/extract",
    )
    return spark.read.parquet(path)


def export_daily_report_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the daily transaction report as CSV with a header; returns the rows read back.

    The read-back is compared with the report and the job fails on any difference.
    """
    report = cut_lineage(ledger_reports.daily_transaction_report(Tables(spark, base_dir).ledger))
    path = storage.export_csv(report, f"{new_run_dir(spark, 'daily_report_csv')}/report")
    back = storage.read_csv(spark, path, report.schema)
    if back.exceptAll(report).limit(1).count() or report.exceptAll(back).limit(1).count():
        raise RuntimeError(f"CSV read-back of {path} differs from the report")
    return back


# --------------------------------------------------------------------- orders


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recompute order totals from lines; writes the next orders table."""
    t = Tables(spark, base_dir)
    next_orders = orders.order_totals(t.orders, t.lineitem)
    price = F.col("total_amount").cast(t.orders.schema["o_totalprice"].dataType)
    storage.write_table(
        next_orders.withColumn("o_totalprice", price).select(*t.orders.columns),
        f"{new_run_dir(spark, 'order_totals')}/orders",
    )
    return next_orders.select("o_orderkey", "total_amount", "recomputed")


def part_ordered_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: total quantity ordered and number of order lines."""
    t = Tables(spark, base_dir)
    return orders.part_ordered_quantity(t.part, t.lineitem)


# --------------------------------------------------------------------- ingest


def ingest_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the raw feed, quarantine bad rows and merge good rows by transaction_id."""
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "ingest_ledger")
    return ingest.ingest_batch(spark, t.ledger, t.accounts, f"{run}/transactions", f"{run}/quarantine",
                               has_current=False)


# ------------------------------------------------------ review, schema, close


def sample_ledger_for_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible stratified sample of completed transactions by type and day."""
    return review.sample_ledger_for_review(Tables(spark, base_dir).ledger)


def learn_suspicion_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts ranked by a suspicion score learned from transaction history."""
    t = Tables(spark, base_dir)
    return review.learn_suspicion_scores(t.ledger, t.accounts)


def migrate_table_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evolve the accounts table: add a backfilled column, drop one, widen one, set a default.

    Also turns holders' fixed-width ``iin`` into right-trimmed text. The new
    tables and the defaults spec are written under a fresh run folder; the
    migrated accounts table is returned.
    """
    t = Tables(spark, base_dir)
    run = new_run_dir(spark, "migrate_table_schema")
    accounts = t.accounts
    blocked = schema_ops.type_change_violations(accounts, "balance", "decimal(15,2)", "account_id")
    if blocked.limit(1).count():
        raise ValueError("balance values do not fit decimal(15,2)")
    migrated = schema_ops.add_column(accounts, "branch_code", "string", "HQ")
    migrated = schema_ops.drop_column(migrated, "closed_at")
    migrated = schema_ops.change_column_type(migrated, "balance", "decimal(15,2)")
    spec = schema_ops.TableSpec(migrated.schema).with_default("is_active", True).with_default("branch_code", "HQ")
    storage.write_table(migrated, f"{run}/accounts")
    storage.write_table(schema_ops.change_column_type(t.holders, "iin", "string", trim_padding=True), f"{run}/holders")
    schema_ops.save_defaults(spark, spec, f"{run}/accounts_defaults")
    return spark.read.parquet(f"{run}/accounts")


def end_of_day_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly run: settle, post, audit, pay payroll, verify, refresh reports; lists outputs."""
    t = Tables(spark, base_dir)
    return close.end_of_day_close(
        spark, t.transfer_requests, t.payroll_batches, t.accounts, t.holders, t.fx_rates, t.ledger,
        new_run_dir(spark, "end_of_day_close"),
    )


# --------------------------------------------------------------------- upkeep


def search_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred newest transactions of February 2026 that mention a payment."""
    ledger = Tables(spark, base_dir).ledger
    return upkeep.search_transactions(ledger, "payment", dt.date(2026, 2, 1), dt.date(2026, 2, 28), 100)


def set_budgets_from_pay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the next departments table with budgets derived from pay; report each budget."""
    t = Tables(spark, base_dir)
    changed = upkeep.set_budgets_from_pay(t.departments, t.staff)
    path = f"{new_run_dir(spark, 'set_budgets_from_pay')}/departments"
    storage.write_table(changed.select(*t.departments.columns), path)
    return changed.select("dept_id", "budget_before", F.col("budget").alias("budget_after"), "updated")


def remove_unstaffed_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the departments that have staff; return the deleted ones."""
    t = Tables(spark, base_dir)
    remaining, deleted = upkeep.split_unstaffed(t.departments, t.staff, t.projects)
    storage.write_table(remaining, f"{new_run_dir(spark, 'remove_unstaffed_departments')}/departments")
    return deleted


def check_composite_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs that keep assignments and order lines from having a two-column primary key."""
    t = Tables(spark, base_dir)
    return upkeep.composite_key_problems(t.assignments, "assignments", "employee_id", "project_id").unionByName(
        upkeep.composite_key_problems(t.lineitem, "lineitem", "l_orderkey", "l_linenumber")
    )


def employee_defaults(spark: SparkSession) -> str:
    """Where the employee table's defaults are stored; all loads of the output folder share them."""
    return f"{output_root(spark)}/employee_defaults"


def load_staff_with_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the staff extract into the employee table, completed from its stored defaults.

    The first load stores the defaults; ``schema.set_default`` changes them for later loads.
    """
    t = Tables(spark, base_dir)
    extract = staff.employee_extract(t.staff, t.departments)
    spec = schema_ops.TableSpec(extract.schema).with_default("department", "General").with_default("status", "Active")
    schema_ops.save_defaults(spark, spec, employee_defaults(spark))
    stored = schema_ops.stored_defaults(spark, employee_defaults(spark))
    path = f"{new_run_dir(spark, 'load_staff_with_defaults')}/employees"
    storage.write_table(schema_ops.fill_defaults(extract, stored), path)
    return spark.read.parquet(path)


# -------------------------------------------------------- tracing and histories


def account_balance_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """End-of-day balance of every account on every day of the first quarter of 2026."""
    t = Tables(spark, base_dir)
    return holdings.account_balance_history(t.accounts, t.ledger, t.fx_rates)


def account_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every account with the time span in which it was valid."""
    t = Tables(spark, base_dir)
    return history.account_versions(t.accounts, history.committed_changes(t.change_log))


def customer_link_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of customers who share a national id, email or phone."""
    return tracing.customer_link_groups(Tables(spark, base_dir).holders)


def settlement_chain_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected totals per sending customer, and refusals caused by earlier requests."""
    t = Tables(spark, base_dir)
    return settlement.settlement_chain_report(t.transfer_requests, t.accounts, t.holders, t.fx_rates, t.ledger)


def trace_large_funds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the money of transactions above five million tenge went on within days."""
    return tracing.trace_large_funds(Tables(spark, base_dir).ledger)


# ------------------------------------------------- stored tables and their lookups


def load_shop_all_or_nothing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load customers, products, orders and order lines together, or none; counts broken rules."""
    t = Tables(spark, base_dir)
    feeds = shop.shop_feeds(t.customer, t.part, t.orders, t.lineitem)
    return loads.load_together(spark, feeds, f"{new_run_dir(spark, 'load_shop')}/shop")


def close_ledger_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger by day and close February 2026 in it; returns the stored ledger."""
    ledger = Tables(spark, base_dir).ledger
    path = f"{new_run_dir(spark, 'close_ledger_month')}/ledger"
    storage.write_partitioned(ledger, "created_date", F.to_date("created_at"), path)
    month_close.close_month(spark, path, dt.date(2026, 2, 1))
    return spark.read.parquet(path).select(*ledger.columns, F.col("created_date").cast("date"))


def search_audit_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index the images of all committed account changes and answer three searches from the index."""
    changes = history.committed_changes(Tables(spark, base_dir).change_log)
    path = f"{new_run_dir(spark, 'search_audit_records')}/index"
    json_index.write_index(history.change_images(changes), "seq", "new_values", path)
    searches = {
        "inactive_usd": {"currency": "USD", "is_active": False},
        "no_balance": {"balance": None},
        "account_1": {"account_id": 1},
    }
    return json_index.search(spark, path, searches, "seq")


def rates_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rate version in force when a transaction was made; NULLs where there was none."""
    t = Tables(spark, base_dir)
    return holdings.rates_in_force(t.ledger, t.fx_rates)


def write_ledger_two_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger for filters on creation time and for filters on the sending account."""
    path = f"{new_run_dir(spark, 'ledger_two_keys')}/ledger"
    return spark.read.parquet(storage.write_two_keys(Tables(spark, base_dir).ledger, "created_at", "from_account_id", path))


def account_enquiry(spark: SparkSession, base_dir: str) -> DataFrame:
    """All transactions of one account number, from tables stored for such lookups."""
    t = Tables(spark, base_dir)
    path = new_run_dir(spark, "account_enquiry")
    enquiry.store_for_enquiries(t.accounts, t.ledger, path)
    return enquiry.account_transactions(spark, path, "kz67 6010 0000 0013 6405")
