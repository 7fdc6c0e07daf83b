"""Column expressions shared by the jobs.

All helpers return ``Column`` objects built from ``pyspark.sql.functions``, so
they run inside the JVM under whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ----------------------------------------------------------------- numbers

def round_money(c: ColumnLike, scale: int = 2, precision: int | None = None) -> Column:
    """Round half away from zero to ``scale`` places (decimal ``round`` is HALF_UP).

    With ``precision`` the result is cast to ``decimal(precision, scale)``.
    """
    out = F.round(col(c), scale)
    if precision is not None:
        out = out.cast(T.DecimalType(precision, scale))
    return out


def mean_money(c: ColumnLike, times: str = "1", scale: int = 2) -> Column:
    """Aggregate: mean of the non-NULL values, times a factor, rounded once (``avg`` rounds before)."""
    return F.round(F.try_divide(F.sum(col(c)) * F.lit(times).cast("decimal(6,2)"), F.count(col(c))), scale)


def as_decimal(c: ColumnLike, precision: int, scale: int) -> Column:
    return col(c).cast(T.DecimalType(precision, scale))


def percent_of(part: ColumnLike, whole: ColumnLike, scale: int = 2) -> Column:
    """``part / whole * 100`` rounded; NULL when ``whole`` is NULL or zero."""
    ratio = F.try_divide(col(part) * F.lit(100), col(whole))
    return F.when(col(whole) != 0, F.round(ratio, scale))


def math_greatest_least(*cols: ColumnLike, greatest: bool = True) -> Column:
    """Row-wise extreme of several columns, skipping NULLs."""
    fn = F.greatest if greatest else F.least
    return fn(*[col(c) for c in cols])


# ------------------------------------------------------------------- text

def trim_upper(c: ColumnLike) -> Column:
    return F.upper(F.trim(col(c)))


def trim_lower(c: ColumnLike) -> Column:
    return F.lower(F.trim(col(c)))


def strip_spaces(c: ColumnLike) -> Column:
    """Remove every white-space character."""
    return F.regexp_replace(col(c), r"\s+", "")


def account_key(c: ColumnLike) -> Column:
    """Account number with white space removed and letters upper-cased."""
    return F.upper(strip_spaces(c))


def collapse_spaces(c: ColumnLike) -> Column:
    """Trim and turn inner runs of white space into one space."""
    return F.trim(F.regexp_replace(col(c), r"\s+", " "))


def full_name(first: ColumnLike, last: ColumnLike) -> Column:
    """``first || ' ' || last``: NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def code_points(c: ColumnLike) -> Column:
    """Length in Unicode code points (``length`` counts characters, not bytes)."""
    return F.char_length(col(c))


def money_text(c: ColumnLike) -> Column:
    """Decimal as plain text with two places (no exponent)."""
    return col(c).cast("decimal(38,2)").cast("string")


# ------------------------------------------------------------------ dates

def ntz(value) -> Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def hour_start(ts: ColumnLike) -> Column:
    """Zone-less timestamp truncated to the clock hour, computed from its fields so
    no session time zone is involved."""
    c = col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def date_elapsed_seconds(a: ColumnLike, b: ColumnLike) -> Column:
    """Fractional seconds from ``a`` to ``b``."""
    return F.timestamp_diff("MICROSECOND", col(a), col(b)) / F.lit(1_000_000)


def completed_years(start: ColumnLike, as_of: ColumnLike) -> Column:
    """Whole years from ``start`` to ``as_of``; an anniversary of 29 February falls
    on 1 March in common years, and negative when ``start`` is after ``as_of``."""
    return F.timestamp_diff("YEAR", col(start), col(as_of)).cast("int")


# ------------------------------------------------------------------- json

def json_from_row(*cols: ColumnLike) -> Column:
    """JSON object of the given columns, keeping NULL fields as ``null``."""
    return F.to_json(F.struct(*[col(c) for c in cols]), {"ignoreNullFields": "false"})


def json_build_object(**fields: ColumnLike) -> Column:
    """JSON object from keyword pairs; NULL values are kept."""
    return F.to_json(
        F.struct(*[col(v).alias(k) for k, v in fields.items()]),
        {"ignoreNullFields": "false"},
    )
