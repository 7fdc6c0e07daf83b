"""Writing tables: next-state tables, appends, stored summaries, layouts and CSV.

Parquet folders cannot be updated in place, so every change produces the
table's next state at a new location. Stored summaries are versioned: a
refresh writes a complete new version and readers take the newest one, so a
refresh replaces the summary in full without deleting the old files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet folder (fails if the folder exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Append ``df`` to the Parquet folder at ``path`` (created when missing)."""
    df.write.mode("append").parquet(path)
    return path


def _version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"version={stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, table_dir: str) -> str:
    """Store ``df`` as a new complete version of the summary at ``table_dir``."""
    return write_table(df, f"{table_dir.rstrip('/')}/{_version_name()}")


def refresh(df: DataFrame, table_dir: str) -> str:
    """Recompute in full: a refresh is a new complete version."""
    return materialize(df, table_dir)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest stored version of the summary at ``table_dir``."""
    # Version folders are partitions of the summary; the newest is found from
    # the partition values alone and then read with partition pruning.
    versions = spark.read.parquet(table_dir)
    newest = versions.agg(F.max("version")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no stored version under {table_dir}")
    return spark.read.parquet(f"{table_dir.rstrip('/')}/version={newest}")


def write_sorted(df: DataFrame, key: str, path: str, files: int | None = None) -> str:
    """Range-cluster by ``key`` and sort each file, so range reads touch few files.

    Equal keys land in one range, so files' key ranges overlap at most at a
    shared boundary value, and Parquet min/max statistics prune row groups.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_table(df.repartitionByRange(n, F.col(key)).sortWithinPartitions(key), path)


def write_partitioned(df: DataFrame, column: str, expr, path: str) -> str:
    """Add a derived ``column`` and write one folder per value, for partition pruning."""
    out = df.withColumn(column, expr)
    # Rows of one value come together, so each folder gets few files; a value with very
    # many rows is split over several tasks.
    return write_table(out.hint("rebalance", column), path, partition_by=[column])


def replace_partitions(rows: DataFrame, replaced: DataFrame, column: str, path: str) -> None:
    """Put ``rows`` in place of ``replaced`` in the table partitioned by ``column`` at ``path``.

    Spark overwrites just the folders of the values that occur; all others keep their
    files. Values that only ``replaced`` has keep an empty folder. ``rows`` must not be read
    from ``path``.
    """
    left = rows.select(column).distinct()
    emptied = [r[0] for r in replaced.select(column).distinct().join(left, column, "left_anti").collect()]
    rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    for value in emptied:
        rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_bucketed(df: DataFrame, key: str, buckets: int, table: str, path: str) -> str:
    """Catalog table bucketed and sorted by ``key``: later joins on ``key`` skip the shuffle.

    Rows of one bucket are brought together first, so tasks do not each write a file
    for every bucket; a very large bucket is split over several tasks.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    (
        df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")
        .write.mode("errorifexists")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return table


def _slice_of(key: str, bounds: list, first: int = 0) -> Column:
    """How many of the ascending ``bounds`` lie at or below ``key``, by bisection."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    below = _slice_of(key, bounds[:middle], first)
    return F.when(F.col(key) < bounds[middle], below).otherwise(_slice_of(key, bounds[middle + 1 :], first + middle + 1))


def write_two_keys(df: DataFrame, one: str, two: str, path: str, slices: int = 16, rows_per_file: int = 4_000_000) -> str:
    """Store ``df`` so that range filters on either column alone read few files.

    Both columns are cut into slices with about the same number of rows, which makes a
    grid. A curve runs through its cells, turning round at each edge, and every file holds
    a stretch of it: neighbouring cells, so a small part of either column. Heavy cells are
    split over several files. There are ``slices`` squared files, more for large tables;
    NULLs have a slice of their own.
    """
    n = df.count()
    slices = min(256, max(slices, round((n / rows_per_file) ** 0.5)))
    shares = F.array(*[F.lit(k / slices) for k in range(1, slices)])
    bounds = df.select(*[F.percentile_approx(c, shares, F.lit(100 * slices)).alias(c) for c in (one, two)]).first()
    row, place = [F.when(F.col(c).isNull(), -1).otherwise(_slice_of(c, sorted(set(bounds[c] or [])))) for c in (one, two)]
    turned = F.when(row % 2 == 0, place).otherwise(slices - place)
    laid_out = df.repartitionByRange(slices**2, row, turned, F.xxhash64(one, two, *df.columns))
    return write_table(laid_out.sortWithinPartitions(one), path)


def write_for_lookups(df: DataFrame, key: str, path: str, keys: int) -> str:
    """Store ``df`` with a Bloom filter on ``key``: a lookup skips the row groups that can't hold it.

    ``keys`` is the number of distinct values that a row group has at most; the order of
    rows stays as it is.
    """
    options = {f"parquet.bloom.filter.enabled#{key}": "true", f"parquet.bloom.filter.expected.ndv#{key}": str(keys)}
    df.write.mode("errorifexists").options(**options).parquet(path)
    return path


def write_extract(df: DataFrame, pred, columns: list[str], path: str) -> str:
    """A narrow, filtered copy for fast repeated reads."""
    return write_table(df.where(pred).select(*columns), path)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, path: str) -> str:
    """CSV folder with a header; quotes doubled, spaces kept, NULL as an empty field."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written by ``export_csv`` back with a declared schema.

    An empty quoted field is the empty string, an empty unquoted one NULL. The reader
    would turn both into NULL, so it first gives quoted ones a marker.
    """
    marker = "\x01empty\x01"
    rows = spark.read.options(**{**CSV_OPTIONS, "emptyValue": marker}).schema(schema).csv(path)
    return rows.select(*[
        F.when(F.col(f.name) == marker, "").otherwise(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else F.col(f.name)
        for f in rows.schema.fields
    ])
