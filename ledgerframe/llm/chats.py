"""Rendering of logged conversations, each once.

A chat service that logs the whole conversation after every turn leaves a snapshot
per turn, and every snapshot is a prefix of the next. Each turn gets a rolling hash
of all turns up to it. A conversation whose last hash is an inner hash of another
one is a snapshot of it and goes; of equal conversations the one with the smallest
id stays. The remaining conversations are rendered with a chat template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.columns import key128


@dataclass(frozen=True)
class Template:
    """Text around each turn; ``opening`` may hold ``{role}``."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    #: Beginning of the template's markers; inside a text it is broken by a zero-width space.
    marker: str = "<|"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """For every turn a hash of all turns so far, as (conv, place, h1, h2, is_last).

    Each turn is hashed together with its place, and the prefix is the running
    exclusive-or of these hashes, so a long conversation costs one step per turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.select("conv", "turn", *[h.alias(n) for h, n in zip(key128(role, F.lit("\0"), text), ("t1", "t2"))])
    order = Window.partitionBy("conv").orderBy("turn", "t1", "t2")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.repartition("conv").distinct().withColumn("place", F.row_number().over(order))
    h1, h2 = key128("place", "t1", "t2")
    return placed.select(
        "conv", "place", F.bit_xor(h1).over(so_far).alias("h1"), F.bit_xor(h2).over(so_far).alias("h2"),
        F.lead("place").over(order).isNull().alias("is_last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that no longer one contains from its beginning.

    ``turns`` holds ``conv``, ``turn``, ``role`` and ``text``. Returns ``conv`` and
    ``n_copies``, the number of conversations with exactly the same turns.
    """
    # A prefix that ends no conversation hides none, and one that goes on somewhere hides all.
    return (
        turn_prefixes(turns)
        .groupBy("place", "h1", "h2")
        .agg(
            F.min(F.when(F.col("is_last"), F.col("conv"))).alias("conv"),
            F.count_if("is_last").alias("n_copies"),
            F.bool_and("is_last").alias("is_whole"),
        )
        .where("is_whole")
        .select("conv", "n_copies")
    )


def render_conversations(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    template: Template = Template(),
) -> DataFrame:
    """One row per maximal conversation: id, ``n_turns``, ``n_copies`` and ``rendered``.

    A conversation is rendered into one row, so its turns have to fit in a row.

    * NULL roles and texts count as empty; empty turns are rendered as such.
    * Repeated rows of a turn count once; different texts of one turn follow each
      other in the order of role and text. NULL turns come first.
    * Rows with a NULL id belong to no conversation and are left out.
    * Template markers inside a text are broken up, so that a text can't open a turn.
    * An empty table gives an empty result; other columns are ignored.
    """
    turns = conversations.select(
        F.col(id_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
    ).where("conv IS NOT NULL")
    kept = maximal_conversations(turns)
    safe = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit(template.marker), F.lit(template.marker[0] + "​" + template.marker[1:]))
    before, after = template.opening.split("{role}")

    def turn_text(t: Column) -> Column:
        return F.concat(F.lit(before), safe(t["role"]), F.lit(after), safe(t["text"]), F.lit(template.closing))

    return (
        turns.join(kept, "conv")
        .groupBy("conv", "n_copies")
        .agg(F.sort_array(F.collect_set(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
        .select(
            F.col("conv").alias(id_col),
            F.size("turns").alias("n_turns"),
            "n_copies",
            F.array_join(F.transform("turns", turn_text), "").alias("rendered"),
        )
    )
