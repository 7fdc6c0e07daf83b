"""Relational building blocks with SQL's NULL rules made explicit.

Most relational steps are single DataFrame calls (``select``, ``where``,
``join``, ``groupBy``) and the jobs use those directly. The functions here
cover the cases where SQL semantics differ from the obvious DataFrame call:
NULL-aware ``NOT IN``, quantified comparisons, reconciliation of unmatched
rows, ``ON`` versus ``WHERE`` filters in outer joins, validity-interval and
as-of joins, distinct set operations and ordered string aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.asof import fits_broadcast
from ledgerframe.operators.intervals import versions_in_force
from ledgerframe.session import cut_lineage

# Largest dimension broadcast by the interval and as-of joins, in rows.
DIMENSION_BROADCAST_ROWS = 1_000_000


def join_reconcile(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   left_label: str = "left_only", right_label: str = "right_only") -> DataFrame:
    """Only the unmatched rows of both sides, labelled by side (matched pairs give nothing).

    A NULL key never matches, so such rows are reported as unmatched.
    """
    l_keys = right.select(F.col(right_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    r_keys = left.select(F.col(left_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    only_left = left.join(l_keys, F.col(left_key) == F.col("_k"), "left_anti").withColumn("side", F.lit(left_label))
    only_right = right.join(r_keys, F.col(right_key) == F.col("_k"), "left_anti").withColumn("side", F.lit(right_label))
    return only_left.unionByName(only_right, allowMissingColumns=True)


def join_filter_placement(left: DataFrame, right: DataFrame, on: Column, pred: Column,
                          how: str = "left", at: str = "on") -> DataFrame:
    """``at="on"``: the filter is part of the join condition (an outer join keeps the
    unmatched left rows); ``at="where"``: the filter runs after the join and drops them."""
    if at == "on":
        return left.join(right, on & pred, how)
    return left.join(right, on, how).where(pred)


def join_interval(facts: DataFrame, dim: DataFrame, key: str, at: str,
                  valid_from: str = "valid_from", valid_to: str = "valid_to",
                  max_broadcast_rows: int = DIMENSION_BROADCAST_ROWS, fact_id: str | None = None) -> DataFrame:
    """Left-join each fact to every dimension row of its key whose inclusive
    validity range holds ``at`` (NULL ``valid_to`` is open-ended).

    The dimension is broadcast only after a row-count check; beyond it facts and ranges
    meet in blocks of the axis. That needs a unique ``fact_id``; without one, facts are
    numbered and stored first.
    """
    if not fits_broadcast(dim, max_broadcast_rows):
        numbered = facts if fact_id else cut_lineage(facts.withColumn("_fact", F.monotonically_increasing_id()))
        held = versions_in_force(numbered, fact_id or "_fact", dim, key, at, valid_from, valid_to)
        return numbered.join(held.drop(key), fact_id or "_fact", "left").drop("_fact")
    d = dim.withColumnRenamed(key, "_dim_key")
    cond = (
        (F.col(key) == F.col("_dim_key"))
        & (F.col(at) >= F.col(valid_from))
        & (F.col(valid_to).isNull() | (F.col(at) <= F.col(valid_to)))
    )
    return facts.join(F.broadcast(d), cond, "left").drop("_dim_key")


def join_asof(facts: DataFrame, fact_id: str, dim: DataFrame, key: str, at: str, order: Sequence[str],
              valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Each fact with the single valid dimension row that is greatest by ``order``
    (for example latest ``valid_from``, then highest id); dimension columns NULL
    when none is valid."""
    dim_cols = [c for c in dim.columns if c != key]
    joined = join_interval(facts, dim, key, at, valid_from, valid_to)
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_d_{c}") for c in dim_cols]))
    picked = joined.groupBy(fact_id).agg(best.alias("_best")).select(
        fact_id, *[F.col(f"_best._d_{c}").alias(c) for c in dim_cols]
    )
    return facts.join(picked, fact_id, "left")


def subquery_not_in(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """``col NOT IN (SELECT sub_col ...)``: one NULL in the subquery empties the
    result, and a row whose ``col`` is NULL is never returned."""
    has_null = sub.where(F.col(sub_col).isNull()).limit(1).count() > 0
    if has_null:
        return df.limit(0)
    keys = sub.select(F.col(sub_col).alias("_sub")).distinct()
    return df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_sub"), "left_anti")


def subquery_any(df: DataFrame, col: str, sub: DataFrame, sub_col: str, op: str = ">") -> DataFrame:
    """``col op ANY (SELECT sub_col ...)`` for ``>``, ``>=``, ``<``, ``<=``; an empty
    subquery gives no rows. Reduces the subquery to one extreme value."""
    if op in (">", ">="):
        bound = sub.agg(F.min(sub_col)).first()[0]
    else:
        bound = sub.agg(F.max(sub_col)).first()[0]
    if bound is None:
        return df.limit(0)
    c, b = F.col(col), F.lit(bound)
    cond = {">": c > b, ">=": c >= b, "<": c < b, "<=": c <= b}[op]
    return df.where(cond)


def subquery_in_flag(df: DataFrame, col: str, sub: DataFrame, sub_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``col IN (SELECT sub_col ...)`` (a left join to distinct keys)."""
    keys = sub.select(F.col(sub_col).alias("_in_key")).where(F.col("_in_key").isNotNull()).distinct()
    return df.join(keys.withColumn(flag, F.lit(True)), F.col(col) == F.col("_in_key"), "left").drop(
        "_in_key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """``UNION``: bag union then duplicate removal."""
    return a.unionByName(b).distinct()


def set_union_all(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name, padding missing columns with NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """``INTERSECT``: distinct rows present in both."""
    return a.intersect(b)


def set_except(a: DataFrame, b: DataFrame) -> DataFrame:
    """``EXCEPT``: distinct rows of ``a`` absent from ``b``."""
    return a.subtract(b)


def top_one_per_group(df: DataFrame, key: str, order: Sequence[Column], tie: str) -> DataFrame:
    """Per ``key``, the row first by ``order`` (columns already directed so that
    greater is first), ties to the lowest ``tie``. One aggregation, no sort."""
    others = [c for c in df.columns if c != key]
    best = F.max(F.struct(*order, (-F.col(tie)).alias("_tie"), *[F.col(c).alias(f"_v_{c}") for c in others]))
    return df.groupBy(key).agg(best.alias("_b")).select(key, *[F.col(f"_b._v_{c}").alias(c) for c in others])


def agg_string(df: DataFrame, keys: Sequence[str], expr: Column, sep: str = ", ") -> DataFrame:
    """Join each group's non-NULL strings with ``sep`` in sorted order; NULL for none."""
    items = F.collect_list(expr)
    return df.groupBy(*keys).agg(F.when(F.size(items) > 0, F.array_join(F.array_sort(items), sep)).alias("joined"))


def agg_count_matches(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Parent rows with the number of child rows sharing ``key`` (0 when none)."""
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("matches"))
    return parent.join(counts, key, "left").withColumn("matches", F.coalesce("matches", F.lit(0)))
