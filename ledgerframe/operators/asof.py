"""Point-in-time lookups into a validity-interval dimension (exchange rates).

A rate row is valid from ``valid_from`` to ``valid_to`` inclusive (NULL
``valid_to`` is open-ended) and versions of one currency pair may overlap;
the valid row with the greatest ``valid_from``, then the greatest ``rate_id``,
wins.

Instead of joining every fact to every overlapping version and then picking a
winner per fact (which would shuffle the fact table by its id), the dimension
is first resolved into disjoint segments per pair, each carrying its winning
version. A fact then matches at most one segment, so the lookup is a single
left join with no follow-up aggregation. The segment table is derived from
the dimension alone and joined on (pair, month); its row count decides only
whether it is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.scalar import ntz, trim_upper
from ledgerframe.session import cut_lineage


# Broadcast limit for resolved segment tables, in rows.
SEGMENT_BROADCAST_ROWS = 200_000


def _month(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def normalized_rates(fx_rates: DataFrame) -> DataFrame:
    """Rates with currencies trimmed and upper-cased."""
    return fx_rates.select(
        "rate_id",
        trim_upper("from_currency").alias("from_currency"),
        trim_upper("to_currency").alias("to_currency"),
        "rate", "valid_from", "valid_to",
    )


def rate_segments(fx_rates: DataFrame) -> DataFrame:
    """Disjoint ``[seg_start, seg_end)`` segments per pair with their winning version.

    ``seg_end`` is NULL for the last, open-ended segment. Instants covered by
    no version have no segment.

    An open-ended version can win only until the next open-ended one starts, so it is
    cut there. Versions and segment starts then meet by month, not as all pairs of a
    currency pair.
    """
    pair = ["from_currency", "to_currency"]
    is_open = F.col("valid_to").isNull()
    following = Window.partitionBy(*pair, is_open).orderBy("valid_from", "rate_id")
    until = F.when(is_open, F.lead("valid_from").over(following)).otherwise(
        F.col("valid_to") + F.expr("INTERVAL '0.000001' SECOND")
    )
    rates = normalized_rates(fx_rates).withColumn("until", until).where(
        F.col("until").isNull() | (F.col("until") > F.col("valid_from"))
    )
    points = rates.select(*pair, F.explode(F.array("valid_from", "until")).alias("p")).where("p IS NOT NULL").distinct()
    w = Window.partitionBy(*pair).orderBy("p")
    segments = points.select(
        *pair, F.col("p").alias("seg_start"), F.lead("p").over(w).alias("seg_end"), _month(F.col("p")).alias("_m")
    )
    last = points.groupBy(*pair).agg(F.max("p").alias("_last"))
    months = F.sequence(_month(F.col("valid_from")), _month(F.coalesce("until", "_last")), F.expr("INTERVAL 1 MONTH"))
    by_month = rates.join(last, pair).withColumn("_m", F.explode(months))
    covering = segments.join(by_month, [*pair, "_m"]).where(
        (F.col("valid_from") <= F.col("seg_start")) & (F.col("until").isNull() | (F.col("until") > F.col("seg_start")))
    )
    winner = F.max(F.struct("valid_from", "rate_id", "rate")).alias("w")
    return covering.groupBy(*pair, "seg_start", "seg_end").agg(winner).select(
        *pair, "seg_start", "seg_end",
        F.col("w.rate_id").alias("rate_id"), F.col("w.rate").alias("rate"),
    )


def resolved_segments(fx_rates: DataFrame, max_broadcast_rows: int = SEGMENT_BROADCAST_ROWS
                      ) -> tuple[DataFrame, bool]:
    """Rate segments materialised once in the shared checkpoint folder, and whether
    they fit a broadcast. Jobs doing several lookups reuse both."""
    segments = cut_lineage(rate_segments(fx_rates))
    return segments, fits_broadcast(segments, max_broadcast_rows)


def rates_at(fx_rates: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """The winning rate of every pair at one instant: one row per pair."""
    t = ntz(at) if isinstance(at, dt.datetime) else at.cast("timestamp_ntz")
    rates = normalized_rates(fx_rates).where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") >= t))
    )
    winner = F.max(F.struct("valid_from", "rate_id", "rate")).alias("w")
    return rates.groupBy("from_currency", "to_currency").agg(winner).select(
        "from_currency", "to_currency",
        F.col("w.rate_id").alias("rate_id"), F.col("w.rate").alias("rate"),
    )


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_rate(
    facts: DataFrame,
    segments: DataFrame,
    from_col: Column,
    to_col: Column,
    at_col: Column,
    prefix: str = "fx",
    max_broadcast_rows: int = SEGMENT_BROADCAST_ROWS,
    broadcastable: bool | None = None,
) -> DataFrame:
    """Left-join each fact to the segment of pair (``from_col``, ``to_col``) holding ``at_col``.

    Adds ``<prefix>_rate`` and ``<prefix>_rate_id`` (NULL when no version is valid).
    ``broadcastable`` passes the outcome of an earlier ``fits_broadcast`` check
    on the same segments, so several lookups pay for one check.
    """
    if broadcastable is None:
        broadcastable = fits_broadcast(segments, max_broadcast_rows)
    f = facts.withColumns({
        f"_{prefix}_from": from_col, f"_{prefix}_to": to_col, f"_{prefix}_at": at_col,
    })
    s = segments.select(
        F.col("from_currency").alias(f"_{prefix}_sf"), F.col("to_currency").alias(f"_{prefix}_st"),
        F.col("seg_start").alias(f"_{prefix}_s0"), F.col("seg_end").alias(f"_{prefix}_s1"),
        F.col("rate").alias(f"{prefix}_rate"), F.col("rate_id").alias(f"{prefix}_rate_id"),
    )
    cond = (
        (F.col(f"_{prefix}_from") == F.col(f"_{prefix}_sf"))
        & (F.col(f"_{prefix}_to") == F.col(f"_{prefix}_st"))
        & (F.col(f"_{prefix}_at") >= F.col(f"_{prefix}_s0"))
        & (F.col(f"_{prefix}_s1").isNull() | (F.col(f"_{prefix}_at") < F.col(f"_{prefix}_s1")))
    )
    # Facts and segments meet by pair and month, so one pair is not one partition. A
    # fact after the last month with a rate change is looked up in that month, which
    # every open segment reaches.
    last = segments.agg(F.max(_month(F.greatest("seg_start", "seg_end")))).first()[0]
    last_month = F.lit(last).cast("date")
    months = F.sequence(
        _month(F.col(f"_{prefix}_s0")),
        F.coalesce(_month(F.col(f"_{prefix}_s1")), last_month),
        F.expr("INTERVAL 1 MONTH"),
    )
    s = s.withColumn(f"_{prefix}_m", F.explode(months))
    f = f.withColumn(f"_{prefix}_fm", F.least(_month(F.col(f"_{prefix}_at")), last_month))
    same_month = F.col(f"_{prefix}_fm") == F.col(f"_{prefix}_m")
    joined = f.join(F.broadcast(s) if broadcastable else s, cond & same_month, "left").drop(
        f"_{prefix}_fm", f"_{prefix}_m"
    )
    return joined.drop(
        f"_{prefix}_from", f"_{prefix}_to", f"_{prefix}_at",
        f"_{prefix}_sf", f"_{prefix}_st", f"_{prefix}_s0", f"_{prefix}_s1",
    )
