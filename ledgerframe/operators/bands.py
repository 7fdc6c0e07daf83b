"""Band self-join: pairs of rows with the same key less than ``gap`` apart.

Joining on the key alone is quadratic for busy keys, and ``lag`` misses
non-adjacent pairs. Instead each row gets a time bucket as wide as the gap;
the earlier row of a pair joins the later row's own bucket or the bucket
before it, so the equi-join key is (key, bucket) and a hot key is spread over
its buckets. Every true pair meets exactly once, and the exact predicate is
applied after the equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, zone-independent."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", _epoch(), c)


def join_time_band(
    df: DataFrame,
    key: str,
    order_id: str,
    ts: str,
    gap_micros: int,
) -> DataFrame:
    """All pairs (a, b) with equal non-NULL ``key``, ``a.order_id < b.order_id`` and
    ``0 < b.ts - a.ts < gap``.

    Output columns: ``key``, ``a_<order_id>``, ``a_<ts>``, ``b_<order_id>``, ``b_<ts>``.
    """
    base = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        key, order_id, ts, epoch_micros(ts).alias("_us")
    )
    first = base.select(
        F.col(key), F.col(order_id).alias("a_id"), F.col(ts).alias("a_ts"),
        F.col("_us").alias("a_us"), F.floor(F.col("_us") / gap_micros).alias("_b"),
    )
    second = base.select(
        F.col(key), F.col(order_id).alias("b_id"), F.col(ts).alias("b_ts"),
        F.col("_us").alias("b_us"),
        F.explode(F.array(
            F.floor(F.col("_us") / gap_micros),
            F.floor(F.col("_us") / gap_micros) - 1,
        )).alias("_b"),
    )
    delta = F.col("b_us") - F.col("a_us")
    return (
        first.join(second, [key, "_b"])
        .where((F.col("a_id") < F.col("b_id")) & (delta > 0) & (delta < gap_micros))
        .select(
            key,
            F.col("a_id").alias(f"a_{order_id}"), F.col("a_ts").alias(f"a_{ts}"),
            F.col("b_id").alias(f"b_{order_id}"), F.col("b_ts").alias(f"b_{ts}"),
        )
    )
