"""JSON documents stored as text: field access, arrays, containment and postings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_get_text(doc: Column, key: str) -> Column:
    """``doc ->> key``: the field's value as text (NULL when absent)."""
    return F.get_json_object(doc, f"$.{key}")


def json_explode(df: DataFrame, doc: str, element: str = "element", position: str = "position") -> DataFrame:
    """One row per element of a JSON array held in ``doc``, with its 0-based position.

    Elements stay raw JSON text, so numbers keep their written digits.
    """
    return df.select(
        *[c for c in df.columns if c != doc],
        F.posexplode(F.from_json(F.col(doc), T.ArrayType(T.StringType()))).alias(position, element),
    )


def json_collect(df: DataFrame, keys: Sequence[str], fields: Mapping[str, Column], order: Column,
                 name: str = "items") -> DataFrame:
    """Per group, a JSON array of objects built from ``fields``, in ``order``; ``[]`` when empty."""
    item = F.struct(order.alias("_o"), *[c.alias(k) for k, c in fields.items()])
    collected = F.sort_array(F.collect_list(item))
    as_json = F.to_json(
        F.transform(collected, lambda x: F.struct(*[x[k].alias(k) for k in fields])),
        {"ignoreNullFields": "false"},
    )
    return df.groupBy(*keys).agg(F.coalesce(as_json, F.lit("[]")).alias(name))


_VARIANT_TYPES = {bool: "boolean", int: "bigint", float: "double", str: "string"}


def json_contains(doc: Column, pairs: Mapping[str, object]) -> Column:
    """``doc @> pairs`` for a flat object: every key present with an equal value of the same JSON type."""
    v = F.try_parse_json(doc)
    out = F.lit(True)
    for key, value in pairs.items():
        typed = F.try_variant_get(v, f"$.{key}", _VARIANT_TYPES[type(value)])
        kind = F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))
        expected = {bool: "BOOLEAN", str: "STRING"}.get(type(value))
        same_type = (kind == F.lit(expected)) if expected else ~kind.isin("STRING", "BOOLEAN")
        out = out & F.coalesce(same_type & (typed == F.lit(value)), F.lit(False))
    return out


def json_postings(df: DataFrame, id_col: str, doc: str) -> DataFrame:
    """A (key, value, id) table for repeated containment searches over flat objects."""
    return df.select(
        F.col(id_col), F.explode(F.from_json(F.col(doc), T.MapType(T.StringType(), T.StringType()))).alias("key", "value")
    ).select("key", "value", id_col)
