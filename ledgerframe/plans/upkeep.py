"""Upkeep of the register and lookups that staff run by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.scalar import mean_money
from ledgerframe.operators.versions import current_transactions


def search_transactions(ledger: DataFrame, text: str, first_day: dt.date, last_day: dt.date, k: int) -> DataFrame:
    """The ``k`` newest transactions whose description holds ``text``, ignoring case.

    Only transactions with a row that matches can match as a whole, so the ledger is
    cut to these before its versions are compared.
    """
    match = F.contains(F.lower("description"), F.lit(text.lower())) & F.to_date("created_at").between(
        F.lit(first_day), F.lit(last_day)
    )
    columns = ["created_at", "type", "status", "amount_kzt", "from_account_id", "to_account_id", "description"]
    hits = ledger.where(match).select("transaction_id").distinct()
    current = current_transactions(ledger.join(hits, "transaction_id", "left_semi"), columns)
    newest = [F.col("created_at").desc(), F.col("transaction_id").desc()]
    return current.where(match).select("transaction_id", *columns).orderBy(*newest).limit(k)


def set_budgets_from_pay(departments: DataFrame, staff: DataFrame, factor: str = "1.20") -> DataFrame:
    """Departments with ``budget`` set to the average salary of their staff times ``factor``.

    Adds ``budget_before`` and ``updated``. Departments without staff keep their budget;
    one whose salaries are all NULL gets none.
    """
    pay = staff.where("dept_id IS NOT NULL").groupBy("dept_id").agg(
        mean_money("salary", times=factor).cast("decimal(12,2)").alias("_budget"), F.lit(True).alias("_staffed")
    )
    updated = F.coalesce("_staffed", F.lit(False))
    joined = departments.join(pay, "dept_id", "left").withColumn("budget_before", F.col("budget"))
    return joined.select(
        *[F.when(updated, F.col("_budget")).otherwise(F.col(c)).alias(c) if c == "budget" else F.col(c) for c in departments.columns],
        "budget_before",
        updated.alias("updated"),
    )


def split_unstaffed(departments: DataFrame, staff: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(remaining, deleted) departments; deleted ones have nobody on their staff.

    Staff without a department stop no deletion. Deleted rows carry
    ``orphaned_projects``, the number of projects left without a department.
    """
    staffed = staff.select("dept_id").where("dept_id IS NOT NULL").distinct()
    left_behind = projects.groupBy("dept_id").agg(F.count("*").alias("orphaned_projects"))
    deleted = departments.join(staffed, "dept_id", "left_anti").join(left_behind, "dept_id", "left")
    return (
        departments.join(staffed, "dept_id", "left_semi").select(*departments.columns),
        deleted.select(*departments.columns, F.coalesce("orphaned_projects", F.lit(0)).alias("orphaned_projects")),
    )


def composite_key_problems(table: DataFrame, name: str, first: str, second: str) -> DataFrame:
    """Value pairs that keep (``first``, ``second``) from being a primary key of ``table``."""
    pairs = table.groupBy(F.col(first).cast("bigint").alias("key_1"), F.col(second).cast("bigint").alias("key_2"))
    missing = F.col("key_1").isNull() | F.col("key_2").isNull()
    return pairs.agg(F.count("*").alias("row_count")).where(missing | (F.col("row_count") > 1)).select(
        F.lit(name).alias("table_name"), "key_1", "key_2",
        F.when(missing, "null").otherwise("repeated").alias("problem"), "row_count",
    )
