"""Loading several tables as one unit: all of them, or none.

Every feed is read once and written to a staging folder. On the way Spark's observed
metrics count the rows that break each rule; references between the tables are checked
on the staged key columns. Only if nothing is broken does one new row in the store's
list of loads make the staged tables current, all at the same moment. Readers go by
that list, so a failed, refused or interrupted load changes nothing for them; what it
staged stays for inspection.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Reference:
    """``column`` has to hold a value of ``table``'s ``key``."""

    column: str
    table: str
    key: str


@dataclass(frozen=True)
class Feed:
    """Rows to load, with the conditions that each of them has to meet, by rule name."""

    rows: DataFrame
    rules: Mapping[str, Column] = field(default_factory=dict)
    references: Mapping[str, Reference] = field(default_factory=dict)


def _loads(spark: SparkSession, store: str) -> list[tuple[int, str]]:
    try:
        listed = spark.read.schema("number long, load string").json(f"{store}/loads")
        newest = listed.agg(F.max(F.struct("number", "load")).alias("last")).first()["last"]
    except AnalysisException:
        return []
    return [tuple(newest)] if newest else []


def stored_table(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """Table ``name`` as the last accepted load left it; None before the first one."""
    newest = _loads(spark, store)
    return spark.read.parquet(f"{store}/load-{newest[0][1]}/{name}") if newest else None


def _dangling(staged: Mapping[str, DataFrame], name: str, ref: Reference) -> int:
    """Rows of ``name`` whose reference finds nothing; NULL is no reference."""
    used = staged[name].groupBy(F.col(ref.column).alias("used")).count()
    known = staged[ref.table].select(F.col(ref.key).alias("known"))
    return used.join(known, F.col("used") == F.col("known"), "left_anti").agg(F.sum("count")).first()[0] or 0


def load_together(spark: SparkSession, feeds: Mapping[str, Feed], store: str) -> DataFrame:
    """Load all ``feeds`` into ``store`` unless any row breaks a rule.

    Returns one row per rule: ``table_name``, ``rule``, ``bad_rows`` and ``loaded``, which is
    the same in every row. A condition that is NULL for a row counts as broken.
    """
    load, staged, found = uuid.uuid4().hex, {}, []
    for name, feed in feeds.items():
        seen = Observation()
        counts = [F.count_if(~F.coalesce(met, F.lit(False))).alias(rule) for rule, met in feed.rules.items()]
        path = f"{store}/load-{load}/{name}"
        feed.rows.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).write.parquet(path)
        staged[name] = spark.read.schema(feed.rows.schema).parquet(path)
        found += [(name, rule, seen.get[rule]) for rule in feed.rules]
    for name, feed in feeds.items():
        found += [(name, rule, _dangling(staged, name, ref)) for rule, ref in feed.references.items()]
    accepted = not any(bad for _, _, bad in found)
    if accepted:
        number = max((n for n, _ in _loads(spark, store)), default=0) + 1
        spark.createDataFrame([(number, load)], "number long, load string").coalesce(1).write.mode("append").json(f"{store}/loads")
    return spark.createDataFrame([(*row, accepted) for row in found], "table_name string, rule string, bad_rows long, loaded boolean")
