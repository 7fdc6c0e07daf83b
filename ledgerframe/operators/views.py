"""Named queries and writes through single-table views.

A view is a named DataFrame registered in the session catalog. Writing
through a view changes the base table, limited to the rows the view shows;
with a check option, rows the view would not show are rejected (a NULL
predicate rejects, unlike a CHECK constraint).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.changes import update_where


def view_define(name: str, query: DataFrame) -> DataFrame:
    """Create or replace a session view ``name``; returns the view as a DataFrame."""
    query.createOrReplaceTempView(name)
    return query.sparkSession.table(name)


def view_drop(spark: SparkSession, name: str) -> bool:
    """Drop a session view; False when it did not exist."""
    return spark.catalog.dropTempView(name)


def view_write_through(base: DataFrame, view_pred: Column, assignments: Mapping[str, Column],
                       pred: Column) -> DataFrame:
    """Next base table after ``UPDATE view SET ... WHERE pred``: only rows the view shows change."""
    return update_where(base, assignments, F.coalesce(view_pred, F.lit(False)) & F.coalesce(pred, F.lit(False)))


def view_check_option(rows: DataFrame, view_pred: Column) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) for an insert through a view with a check option."""
    ok = F.coalesce(view_pred, F.lit(False))
    return rows.where(ok), rows.where(~ok)
