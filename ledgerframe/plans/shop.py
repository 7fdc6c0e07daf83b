"""Rules of the shop's tables, for loading them as one unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.loads import Feed, Reference


def _at_least_zero(c: str) -> Column:
    return (F.col(c) >= 0) & ~F.isnan(F.col(c).cast("double"))


def _above_zero(c: str) -> Column:
    return (F.col(c) > 0) & ~F.isnan(F.col(c).cast("double"))


def shop_feeds(customer: DataFrame, part: DataFrame, orders: DataFrame, lineitem: DataFrame) -> dict[str, Feed]:
    """The four extracts with their rules; orders name customers, lines name orders and products."""
    return {
        "customer": Feed(customer, {"name_missing": F.col("c_name").isNotNull()}),
        "part": Feed(part, {"name_missing": F.col("p_name").isNotNull(), "bad_price": _at_least_zero("p_retailprice")}),
        "orders": Feed(
            orders,
            {
                "date_missing": F.col("o_orderdate").isNotNull(),
                "status_missing": F.col("o_orderstatus").isNotNull(),
                "bad_total": _at_least_zero("o_totalprice"),
            },
            {"unknown_customer": Reference("o_custkey", "customer", "c_custkey")},
        ),
        "lineitem": Feed(
            lineitem,
            {"bad_quantity": _above_zero("l_quantity"), "bad_price": _above_zero("l_extendedprice")},
            {
                "unknown_order": Reference("l_orderkey", "orders", "o_orderkey"),
                "unknown_product": Reference("l_partkey", "part", "p_partkey"),
            },
        ),
    }
