"""Declared schemas of the bank's raw extracts and a reader for them.

Tables are stored as Parquet, one folder (or file) per table under a base
folder. Reading with a declared schema keeps jobs stable when a file's
physical types drift, and lets the Parquet reader prune columns and push
filters down to row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(10, 6)
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "holders": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("iin", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("daily_limit_kzt", MONEY),
    ]),
    "accounts": T.StructType([
        T.StructField("account_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("balance", MONEY),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("opened_at", TS),
        T.StructField("closed_at", TS),
    ]),
    "ledger": T.StructType([
        T.StructField("transaction_id", T.LongType()),
        T.StructField("from_account_id", T.LongType()),
        T.StructField("to_account_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("exchange_rate", RATE),
        T.StructField("amount_kzt", MONEY),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("completed_at", TS),
        T.StructField("description", T.StringType()),
        T.StructField("recorded_at", TS),
    ]),
    "fx_rates": T.StructType([
        T.StructField("rate_id", T.LongType()),
        T.StructField("from_currency", T.StringType()),
        T.StructField("to_currency", T.StringType()),
        T.StructField("rate", RATE),
        T.StructField("valid_from", TS),
        T.StructField("valid_to", TS),
    ]),
    "transfer_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", TS),
        T.StructField("from_account_number", T.StringType()),
        T.StructField("to_account_number", T.StringType()),
        T.StructField("amount", T.DecimalType(15, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "payroll_batches": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("company_account_number", T.StringType()),
        T.StructField("submitted_at", TS),
        T.StructField("payments", T.StringType()),
    ]),
    "change_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("savepoint", T.StringType()),
        T.StructField("key", T.LongType()),
        T.StructField("after", T.StructType([
            T.StructField("balance", MONEY),
            T.StructField("is_active", T.BooleanType()),
            T.StructField("currency", T.StringType()),
        ])),
        T.StructField("logged_at", TS),
    ]),
    "departments": T.StructType([
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("budget", MONEY),
    ]),
    "staff": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("salary", T.DecimalType(10, 2)),
        T.StructField("hire_date", T.DateType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("status", T.StringType()),
    ]),
    "projects": T.StructType([
        T.StructField("project_id", T.LongType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("budget", MONEY),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]),
    "assignments": T.StructType([
        T.StructField("assignment_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("hours_worked", T.DecimalType(5, 1)),
        T.StructField("assignment_date", T.DateType()),
    ]),
    "catalog_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("grantee", T.StringType()),
        T.StructField("role_name", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("privilege", T.StringType()),
        T.StructField("logged_at", TS),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir``, with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one base folder: ``Tables(spark, d).ledger``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
