"""Bulk table changes as transformations that return the table's next state.

Parquet tables have no UPDATE, DELETE or MERGE; each function here takes the
current table (and the change) and returns the next table, which the caller
writes to a new location. Predicates follow SQL: a NULL predicate neither
updates nor deletes a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.ranking import value_ranks
from ledgerframe.operators.schema import TableSpec, insert_defaults


def _true(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows (matched by column name)."""
    return table.unionByName(rows.select(*table.columns))


def insert_with_defaults(spec: TableSpec, table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows whose omitted columns take the spec's defaults; explicit NULLs stay."""
    return table.unionByName(insert_defaults(spec, rows).select(*table.columns))


def insert_serial(table: DataFrame, rows: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """Append rows with new surrogate keys above the table's current maximum, in ``order``.

    Ordinals come from the distributed ranking, not a single-partition window;
    ``order`` must identify each new row.
    """
    top = table.agg(F.max(id_col)).first()[0] or 0
    keyed = rows.withColumn("_ord", F.struct(*[F.col(c) for c in order]))
    ranks = value_ranks(keyed.select("_ord"), "_ord", descending=False)
    numbered = keyed.join(ranks, "_ord").withColumn(id_col, (F.lit(top) + F.col("_rank")).cast("bigint"))
    return insert_rows(table, numbered.drop("_ord", "_rank"))


def insert_if_absent(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append only rows whose key is not in the table yet (idempotent).

    Repeated incoming rows are appended once. Different rows for one new key are
    rejected, as one of them would otherwise be lost at random.
    """
    fresh = rows.select(*table.columns).join(table.select(*keys), list(keys), "left_anti").distinct()
    if fresh.dropna(subset=list(keys)).groupBy(*keys).count().where(F.col("count") > 1).limit(1).count():
        raise ValueError(f"different new rows share the key {', '.join(keys)}")
    return insert_rows(table, fresh)


def update_where(table: DataFrame, assignments: Mapping[str, Column], pred: Column) -> DataFrame:
    """Set columns from expressions over the old row where ``pred`` is true."""
    hit = _true(pred)
    return table.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in table.columns
    ])


def update_from(table: DataFrame, source: DataFrame, key: str, assignments: Mapping[str, str]) -> DataFrame:
    """Join update: rows with a matching ``source`` key take the source's columns.

    ``assignments`` maps table column to source column. Duplicate source keys
    are rejected, as a join update would otherwise pick a row at random.
    """
    if source.groupBy(key).count().where(F.col("count") > 1).limit(1).count():
        raise ValueError(f"source has repeated values of {key}")
    src = source.select(F.col(key).alias("_src_key"), F.lit(True).alias("_matched"),
                        *[F.col(s).alias(f"_src_{t}") for t, s in assignments.items()])
    joined = table.join(src, F.col(key) == F.col("_src_key"), "left")
    return joined.select(*[
        F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
        if c in assignments else F.col(c)
        for c in table.columns
    ])


def delete_where(table: DataFrame, pred: Column) -> DataFrame:
    """Remove rows where ``pred`` is true (NULL keeps the row)."""
    return table.where(~_true(pred))


def archive_rows(table: DataFrame, pred: Column) -> tuple[DataFrame, DataFrame]:
    """(remaining, moved): complementary null-safe split; each row lands once."""
    return table.where(~_true(pred)), table.where(_true(pred))


def change_returning(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows inserted, updated or deleted between two states, with old and new values.

    Returns (``key``, ``change``, ``old``, ``new``) where ``old`` and ``new`` are
    row structs; unchanged rows are not returned.
    """
    cols = [c for c in before.columns]
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("old"))
    a = after.select(F.col(key).alias("_k2"), F.struct(*cols).alias("new"))
    j = b.join(a, F.col("_k") == F.col("_k2"), "full")
    change = (
        F.when(F.col("old").isNull(), "INSERT")
        .when(F.col("new").isNull(), "DELETE")
        .when(~F.col("old").eqNullSafe(F.col("new")), "UPDATE")
    )
    return j.select(F.coalesce("_k", "_k2").alias(key), change.alias("change"), "old", "new").where(
        F.col("change").isNotNull()
    )
