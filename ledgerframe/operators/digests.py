"""Digests of rows, and the key ranges in which two states of a table differ.

Two large states that are mostly alike need not be joined row by row: each range of
keys is summed up to a few numbers on either side, tasks combine them before the
shuffle, and only rows of ranges whose sums differ go on to be compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Neighbouring keys that share a digest.
RANGE_KEYS = 256


def row_digest(*columns: str) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row.

    The hash function passes over NULLs, so which columns are NULL is hashed as well.
    """
    parts = [*map(F.col, columns), *[F.col(c).isNull() for c in columns]]
    return F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts)


def key_range(key: str, range_keys: int = RANGE_KEYS) -> Column:
    """The number of the range that an integer ``key`` lies in; NULL keys share one with -1."""
    return F.floor(F.coalesce(F.col(key), F.lit(-1)) / range_keys)


def changed_ranges(
    before: DataFrame, after: DataFrame, key: str, columns: Sequence[str], range_keys: int = RANGE_KEYS
) -> DataFrame:
    """Ranges of ``key``, as ``key_range``, whose rows differ between the two states.

    Rows count as often as they occur, so a repeated row doesn't hide another.
    """
    signed = None
    for state, sign in ((before, 1), (after, -1)):
        hashes = [(h.cast("decimal(20,0)") * sign).alias(n) for h, n in zip(row_digest(*columns), ("one", "two"))]
        part = state.select(key_range(key, range_keys).alias("key_range"), *hashes)
        signed = part if signed is None else signed.unionByName(part)
    return (
        signed.groupBy("key_range")
        .agg(F.sum("one").alias("one"), F.sum("two").alias("two"))
        .where("one <> 0 OR two <> 0")
        .select("key_range")
    )


def within(rows: DataFrame, ranges: DataFrame, key: str, range_keys: int = RANGE_KEYS) -> DataFrame:
    """The ``rows`` whose key lies in one of ``ranges``."""
    return rows.join(ranges, key_range(key, range_keys) == ranges["key_range"], "left_semi")
