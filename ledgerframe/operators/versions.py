"""Keep one row per key: the version with the greatest version column.

The ledger is delivered with exact re-deliveries and with earlier ``pending``
versions of a transaction followed by its final version. Nearly every report
counts each transaction once, as the row with the greatest ``recorded_at``.

The job is one aggregation keyed by the entity id: a ``max`` over a struct
whose first field is the version column. It combines map-side, so a key with
many copies shrinks before the shuffle, and only the requested columns travel
(column pruning reaches the Parquet scan). Rows equal in key and version are
copies, so which copy wins does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import store


# Rows of one task when whole rows are compared, about 100 MB of them.
ROWS_PER_TASK = 200_000


def latest_versions(
    df: DataFrame,
    key: str = "transaction_id",
    version: str = "recorded_at",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    ``columns`` limits the carried columns (the key and version are always
    kept); leave it out to keep every column. Rows with a NULL key are dropped.
    """
    keep = [c for c in (columns or df.columns) if c not in (key, version)]
    packed = F.max(F.struct(F.col(version), *[F.col(c) for c in keep])).alias("_v")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(packed)
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in [version, *keep]])
    )


def dealt_by_key(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """``df`` dealt by ``key`` over as many partitions as its number of rows needs.

    Use it before ``latest_versions`` when wide rows are kept whole: they are sorted in
    each task, and this keeps a task's share the same however long the table is.
    """
    return df.repartition(max(1, -(-df.count() // ROWS_PER_TASK)), key)


def versions_of_matches(df: DataFrame, pred: Column, key: str = "transaction_id",
                        among: DataFrame | None = None) -> DataFrame:
    """All versions of the entities that have a version for which ``pred`` is true.

    Use it before ``latest_versions`` when only current rows with ``pred`` are
    wanted: the filter reaches the scan, and other entities are not shuffled when
    the matching keys are few enough to be broadcast. An older version may match
    where the current one does not, so apply ``pred`` to the result again.

    With ``among``, that version's values must also occur in this table, which holds some
    of the columns of ``df``. The keys found are then stored, so that Spark knows their
    real size when it decides whether to broadcast them.
    """
    matches = df.where(pred)
    if among is None:
        return df.join(matches.select(key), key, "left_semi")
    found = matches.join(among, among.columns, "left_semi").select(key)
    return df.join(store(found), key, "left_semi")


def current_transactions(ledger: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each ledger transaction once, as its most recently recorded row."""
    return latest_versions(ledger, "transaction_id", "recorded_at", columns)


def completed_transactions(ledger: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current versions whose status is exactly ``completed``."""
    cols = None if columns is None else list(dict.fromkeys([*columns, "status"]))
    cur = current_transactions(ledger, cols)
    out = cur.where(F.col("status") == "completed")
    if columns is not None:
        out = out.select("transaction_id", *[c for c in columns if c != "transaction_id"])
    return out
