"""Data-quality rules evaluated as Spark jobs.

Parquet tables enforce no CHECK, UNIQUE or FOREIGN KEY constraint, so rules are
evaluated over the data: checks return violations as rows, and validated loads
split a batch into accepted rows and quarantined rows tagged with the first
rule they break.

Uniqueness and reference checks aggregate first: distinct values are counted
(map-side combined) or anti-joined against the parent's keys, and only the
small set of offending values is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import store


def duplicated_values(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Values carried by more than one row, with their count ``n``; NULLs exempt."""
    return (
        df.select(value.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def flag_duplicates(df: DataFrame, value: Column, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's value is carried by another row too."""
    dups = duplicated_values(df, value, "_dup_value").select("_dup_value", F.lit(True).alias(flag))
    return df.join(dups, value == F.col("_dup_value"), "left").drop("_dup_value").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def missing_references(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-NULL ``fk`` values of ``child`` absent from ``parent.pk``, as ``missing``."""
    used = child.select(F.col(fk).alias("missing")).where(F.col("missing").isNotNull()).distinct()
    return used.join(parent.select(F.col(pk).alias("missing")), "missing", "left_anti")


def flag_missing_reference(child: DataFrame, fk: str, parent: DataFrame, pk: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``fk`` is not NULL and names no parent row.

    The few missing values are found and stored first. Their size is then known before the
    join back is planned, so the rows are not shuffled or sorted for it unless very many
    values are missing. A stream can't be read twice; its rows are looked up among the parents.
    """
    if child.isStreaming:
        known = parent.select(F.col(pk).alias("_known")).where("_known IS NOT NULL").distinct()
        missing = F.col(fk).isNotNull() & F.col("_known").isNull()
        return child.join(known, F.col(fk) == F.col("_known"), "left").withColumn(flag, missing).drop("_known")
    missing = store(missing_references(child, fk, parent, pk).select(F.col("missing").alias("_missing")))
    missing = missing.withColumn(flag, F.lit(True))
    return child.join(missing, F.col(fk) == F.col("_missing"), "left").drop("_missing").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def check_foreign_key(relation: str, child: DataFrame, child_id: str, fk: str,
                      parent: DataFrame, pk: str) -> DataFrame:
    """Dangling references as distinct (relation, child_id, missing_value); NULL passes."""
    missing = missing_references(child, fk, parent, pk)
    return (
        child.select(F.col(child_id).cast("bigint").alias("child_id"), F.col(fk).alias("missing"))
        .join(missing, "missing", "left_semi")
        .select(F.lit(relation).alias("relation"), "child_id",
                F.col("missing").cast("bigint").alias("missing_value"))
        .distinct()
    )


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is true (NULL counts as passing)."""
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out
