"""Quality checks, validated loads and cleaning for the bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.scalar import account_key, code_points, collapse_spaces, strip_spaces, trim_lower
from ledgerframe.operators.digests import row_digest
from ledgerframe.operators.quality import (
    check_foreign_key,
    duplicated_values,
    first_failure,
    flag_duplicates,
    flag_missing_reference,
    missing_references,
)

# Allowed values of the bank schema's check constraints.
TRANSACTION_TYPES = ["transfer", "deposit", "withdrawal"]
TRANSACTION_STATUSES = ["pending", "completed", "failed", "reversed"]
CUSTOMER_STATUSES = ["active", "blocked", "frozen"]
ACCOUNT_CURRENCIES = ["KZT", "USD", "EUR", "RUB"]

# Declared widths of the bank schema's text columns, and the decimal(10,2) bound.
TEXT_LIMITS = [
    ("holders", "iin", 12),
    ("holders", "full_name", 50),
    ("holders", "phone", 20),
    ("holders", "email", 30),
    ("accounts", "account_number", 34),
]
MONEY_LIMITS = [
    ("accounts", "balance"),
    ("ledger", "amount"),
    ("ledger", "amount_kzt"),
]
MONEY_BOUND = 100_000_000


def ledger_row_rules(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rows with one boolean column per row-level rule (True = broken)."""
    flagged = flag_missing_reference(ledger, "from_account_id", accounts, "account_id", "unknown_from")
    flagged = flag_missing_reference(flagged, "to_account_id", accounts, "account_id", "unknown_to")
    return flagged.select(
        *ledger.columns,
        (F.col("amount") <= 0).alias("amount_not_positive"),
        (~F.coalesce(F.col("type").isin(TRANSACTION_TYPES), F.lit(False))).alias("bad_type"),
        (~F.coalesce(F.col("status").isin(TRANSACTION_STATUSES), F.lit(False))).alias("bad_status"),
        "unknown_from", "unknown_to",
    )


ROW_RULES = ["amount_not_positive", "bad_type", "bad_status", "unknown_from", "unknown_to"]


def check_ledger_quality(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every rule violation in the raw ledger: one row per (rule, transaction_id)."""
    rows = ledger_row_rules(ledger, accounts)
    per_rule = rows.select(
        "transaction_id",
        F.explode(F.array(*[F.when(F.col(r), F.lit(r)) for r in ROW_RULES])).alias("rule"),
    ).where(F.col("rule").isNotNull())
    # Versions may differ only in recorded_at, status and completed_at; any other
    # difference means two conflicting rows, and shows in a digest of the rest.
    rest = [c for c in ledger.columns if c not in ("transaction_id", "recorded_at", "status", "completed_at")]
    one, two = row_digest(*rest)
    conflicts = (
        ledger.groupBy("transaction_id")
        .agg(((F.min(one) != F.max(one)) | (F.min(two) != F.max(two))).alias("_differ"))
        .where("_differ")
        .select("transaction_id", F.lit("conflicting_versions").alias("rule"))
    )
    return per_rule.unionByName(conflicts).select("rule", "transaction_id").distinct()


def check_unique_identifiers(holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """National ids and account numbers held more than once after normalisation."""
    iins = duplicated_values(holders, strip_spaces("iin")).select(
        F.lit("holders").alias("table_name"), F.lit("iin").alias("column_name"), "value", "n"
    )
    numbers = duplicated_values(accounts, account_key("account_number")).select(
        F.lit("accounts").alias("table_name"), F.lit("account_number").alias("column_name"), "value", "n"
    )
    return iins.unionByName(numbers)


def check_foreign_keys(accounts, holders, ledger, staff, departments, projects, assignments) -> DataFrame:
    """Every dangling reference between the bank and staff tables."""
    checks = [
        ("accounts.customer_id", accounts, "account_id", "customer_id", holders, "customer_id"),
        ("ledger.from_account_id", ledger, "transaction_id", "from_account_id", accounts, "account_id"),
        ("ledger.to_account_id", ledger, "transaction_id", "to_account_id", accounts, "account_id"),
        ("staff.dept_id", staff, "employee_id", "dept_id", departments, "dept_id"),
        ("staff.manager_id", staff, "employee_id", "manager_id", staff, "employee_id"),
        ("projects.dept_id", projects, "project_id", "dept_id", departments, "dept_id"),
        ("assignments.employee_id", assignments, "assignment_id", "employee_id", staff, "employee_id"),
        ("assignments.project_id", assignments, "assignment_id", "project_id", projects, "project_id"),
    ]
    out = None
    for args in checks:
        part = check_foreign_key(*args)
        out = part if out is None else out.unionByName(part)
    return out


def check_type_bounds(holders: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored values that would not fit the declared column types."""
    tables = {"holders": (holders, "customer_id"), "accounts": (accounts, "account_id"),
              "ledger": (ledger, "transaction_id")}
    misfits = {table: [] for table in tables}
    for table, column, width in TEXT_LIMITS:
        misfits[table].append((column, code_points(column) > width, F.col(column)))
    for table, column in MONEY_LIMITS:
        text = F.col(column).cast("decimal(38,2)").cast("string")
        misfits[table].append((column, F.abs(F.col(column)) >= MONEY_BOUND, text))
    parts = []
    for table, (df, key) in tables.items():
        found = [F.when(bad, F.struct(F.lit(c).alias("column_name"), v.alias("value"))) for c, bad, v in misfits[table]]
        parts.append(
            df.select(F.col(key).alias("row_id"), F.explode(F.array_compact(F.array(*found))).alias("found"))
            .select(F.lit(table).alias("table_name"), "found.column_name", "row_id", "found.value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Repeated ledger rows name one row: keep one value per key.
    return out.groupBy("table_name", "column_name", "row_id").agg(F.max("value").alias("value"))


def validate_holders(holders: DataFrame) -> DataFrame:
    """Holders rows plus ``rejected_rule``: iin_length, iin_duplicate, bad_status."""
    flagged = flag_duplicates(holders, F.col("iin"), "_dup")
    rule = first_failure([
        ("iin_length", F.char_length("iin") != 12),
        ("iin_duplicate", F.col("_dup")),
        ("bad_status", F.col("status").isNotNull() & ~F.col("status").isin(CUSTOMER_STATUSES)),
    ])
    return flagged.select(*holders.columns, rule.alias("rejected_rule"))


def validate_accounts(accounts: DataFrame, holders: DataFrame) -> DataFrame:
    """Accounts rows plus ``rejected_rule``: unknown_customer, number_duplicate, bad_currency."""
    unknown = missing_references(accounts, "customer_id", holders, "customer_id").select(
        F.col("missing").alias("_m"), F.lit(True).alias("_unknown")
    )
    flagged = flag_duplicates(accounts, F.col("account_number"), "_dup").join(
        unknown, F.col("customer_id") == F.col("_m"), "left"
    )
    rule = first_failure([
        ("unknown_customer", F.col("customer_id").isNull() | F.col("_unknown")),
        ("number_duplicate", F.col("_dup")),
        ("bad_currency", F.col("currency").isNotNull() & ~F.col("currency").isin(ACCOUNT_CURRENCIES)),
    ])
    return flagged.select(*accounts.columns, rule.alias("rejected_rule"))


def delete_restrict_holders(holders: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, next holders): blocked customers are deleted unless an account refers to them.

    Every target's blockers are counted before anything is deleted.
    """
    targets = holders.where(trim_lower("status") == "blocked").select("customer_id")
    refs = accounts.join(targets, "customer_id", "left_semi").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("blocking_accounts")
    )
    report = targets.join(refs, "customer_id", "left").select(
        "customer_id",
        F.coalesce("blocking_accounts", F.lit(0)).cast("bigint").alias("blocking_accounts"),
    ).withColumn("deleted", F.col("blocking_accounts") == 0)
    deleted = report.where(F.col("deleted")).select("customer_id")
    return report, holders.join(deleted, "customer_id", "left_anti")


def normalize_holder_contacts(holders: DataFrame) -> DataFrame:
    """Cleaned contact fields and a printable contact card for every customer."""
    name = collapse_spaces("full_name")
    email = F.lower(F.trim("email"))
    return holders.select(
        "customer_id",
        strip_spaces("iin").alias("iin_clean"),
        name.alias("name_clean"),
        email.alias("email_clean"),
        F.regexp_replace("phone", r"[^0-9]", "").alias("phone_digits"),
        code_points(name).cast("int").alias("name_length"),
        F.concat(F.coalesce(name, F.lit("")), F.lit(" <"), F.coalesce(email, F.lit("")), F.lit(">")).alias(
            "contact_card"
        ),
    )


def ingest_rules(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rows plus ``rejected_rule``, the first broken rule (NULL when good)."""
    rows = ledger_row_rules(ledger, accounts)
    return rows.select(*ledger.columns, first_failure([(r, F.col(r)) for r in ROW_RULES]).alias("rejected_rule"))
