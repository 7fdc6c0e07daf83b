"""Schema evolution and default values for stored tables.

Parquet tables cannot alter columns in place, so each operation returns the
table's next state, which the caller writes to a new location. Defaults live
in a small ``TableSpec`` that later loads consult: setting a default changes
nothing already stored.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class TableSpec:
    """Declared schema of a table plus per-column defaults for later loads."""

    schema: T.StructType
    defaults: dict[str, object] = field(default_factory=dict)

    def with_default(self, column: str, value) -> TableSpec:
        if column not in self.schema.fieldNames():
            raise KeyError(column)
        return TableSpec(self.schema, {**self.defaults, column: value})

    def without_column(self, column: str) -> TableSpec:
        fields = [f for f in self.schema.fields if f.name != column]
        return TableSpec(T.StructType(fields), {k: v for k, v in self.defaults.items() if k != column})


def add_column(df: DataFrame, name: str, dtype: T.DataType | str, default=None,
               if_not_exists: bool = False) -> DataFrame:
    """Add ``name`` backfilled with ``default`` (NULL when none)."""
    if name in df.columns:
        if if_not_exists:
            return df
        raise ValueError(f"column {name} exists")
    return df.withColumn(name, F.lit(default).cast(dtype))


def drop_column(df: DataFrame, name: str) -> DataFrame:
    if name not in df.columns:
        raise KeyError(name)
    return df.drop(name)


def change_column_type(df: DataFrame, name: str, dtype: T.DataType | str, trim_padding: bool = False) -> DataFrame:
    """Cast ``name`` to ``dtype``; ``trim_padding`` right-trims fixed-width text first.

    Values that do not fit become a failure: rows where the cast yields NULL for a
    non-NULL value are reported by ``type_change_violations`` before the change.
    """
    c = F.rtrim(F.col(name)) if trim_padding else F.col(name)
    return df.withColumn(name, c.cast(dtype))


def type_change_violations(df: DataFrame, name: str, dtype: T.DataType | str, key: str) -> DataFrame:
    """Rows whose ``name`` would not fit ``dtype`` (non-NULL value, NULL after try_cast)."""
    target = dtype if isinstance(dtype, str) else dtype.simpleString()
    return df.where(F.col(name).isNotNull() & F.expr(f"try_cast(`{name}` AS {target})").isNull()).select(
        key, F.col(name).cast("string").alias("value")
    )


def insert_defaults(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to ``spec``: absent columns take their default (else NULL);
    explicit NULLs stay NULL."""
    cols: list[Column] = []
    for f in spec.schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(spec.defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


DEFAULTS_SCHEMA = "column string, default_value string, set_at long"


def save_defaults(spark: SparkSession, spec: TableSpec, path: str) -> None:
    """Keep the defaults of ``spec`` beside the stored table, unless it has some already."""
    rows = [(column, str(value), 0) for column, value in spec.defaults.items()]
    spark.createDataFrame(rows, DEFAULTS_SCHEMA).write.mode("ignore").json(path)


def set_default(spark: SparkSession, path: str, column: str, value) -> None:
    """Change a stored default for later loads; None removes it."""
    row = [(column, None if value is None else str(value), time.time_ns())]
    spark.createDataFrame(row, DEFAULTS_SCHEMA).write.mode("append").json(path)


def stored_defaults(spark: SparkSession, path: str) -> DataFrame:
    """Each column's default as last set: ``column`` and ``default_value``."""
    changes = spark.read.schema(DEFAULTS_SCHEMA).json(path)
    newest = changes.groupBy("column").agg(F.max_by("default_value", "set_at").alias("default_value"))
    return newest.where("default_value IS NOT NULL")


def fill_defaults(rows: DataFrame, defaults: DataFrame) -> DataFrame:
    """``rows`` with each NULL replaced by its column's stored default, where it has one.

    ``defaults`` comes from ``stored_defaults``; it has at most one row per column.
    """
    stored = {r["column"]: r["default_value"] for r in defaults.collect()}
    return rows.select(*[
        F.coalesce(F.col(f.name), F.lit(stored[f.name]).cast(f.dataType)).alias(f.name) if f.name in stored else F.col(f.name)
        for f in rows.schema.fields
    ])
