"""Column expressions shared by the corpus operators.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A column that a lambda reads from outside is evaluated again for every
    element when the optimiser inlines it; a lambda's own argument is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def strip(text: Column) -> Column:
    """``text`` without ASCII white space at both ends."""
    return F.trim(text, F.lit(SPACES))


def words(text: Column) -> Column:
    """The words of ``text``; NULL and blank texts have none."""
    bare = strip(F.coalesce(text, F.lit("")))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_CLASS + "+"))


def key128(*parts: Column) -> list[Column]:
    """Two independent 64-bit hashes of ``parts``, to be compared together."""
    return [F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts)]
