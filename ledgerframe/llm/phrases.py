"""Collocations: phrases of two or three words that occur together more than apart.

A phrase is cut into two parts where that costs it most; its score is a million times
the squared count of the phrase over the product of the parts' counts. Per language
the best phrases are returned.

Only pairs of words are counted throughout. Of longer phrases few can be among the
best, so they are grown best first. With ``f`` the count of a phrase, no phrase that
begins with the pair ``u v`` scores more than ``f(u v) / f(u)``, and neither does the
pair itself. So

1. the pairs with the highest bounds of each language form its frontier,
2. phrases of three words are counted where they hold a pair of the frontier, and
3. a language is settled once enough phrases survive that score no less than the
   frontier's lowest bound. Nothing outside the frontier can then reach them, ties
   included. Other languages widen their frontier and count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import cut_lineage, store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Characters that no phrase reaches across.
BREAKS = ".,;:!?\n\x0b\x0c\r"

#: Pairs in a language's first frontier for each phrase asked for, and its growth after that.
FIRST_FRONTIER = 8
GROWTH = 8

#: Bounds are counted in steps of this size to find where a frontier ends.
LEVEL = 1_000

#: Pairs of a frontier that are sent to every executor at most (a hash each). Beyond
#: that all phrases of the languages left are counted.
BROADCAST_ROWS = 2_000_000


def _tokens(text: Column) -> Column:
    """Words in lower case (A-Z only), with a line feed as a token wherever a phrase breaks."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + BREAKS, LOWER + "\n" * len(BREAKS))
    return F.split(F.replace(plain, F.lit("\n"), F.lit(" \n ")), "[ \t]+")


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """``lang`` and ``w0``, ``w1``, ... for every position that holds a word.

    What follows a break or the end of the text is NULL.
    """
    at = [F.get("t", F.col("i") + k) for k in range(size)]
    rows = texts.select("lang", "t", F.explode(F.sequence(F.lit(0), F.size("t") - 1)).alias("i"))
    rows = rows.select("lang", *[w.alias(f"w{k}") for k, w in enumerate(at)]).where("w0 <> '' AND w0 <> '\n'")
    for k in range(1, size):
        broken = (F.col(f"w{k}") == "") | (F.col(f"w{k}") == "\n") | F.col(f"w{k - 1}").isNull()
        rows = rows.withColumn(f"w{k}", F.when(~broken, F.col(f"w{k}")))
    return rows


def score(a: Column, left: Column, right: Column) -> Column:
    """``floor(1000000 * a * a / (left * right))``, computed in whole numbers of up to 38 digits."""
    wide = lambda c: c.cast("decimal(16,0)")
    product = F.lit(1_000_000).cast("decimal(7,0)") * (wide(a) * wide(a))
    return F.call_function("div", product, wide(left) * wide(right)).cast("long")


def count_pairs(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Pairs found ``least`` times or more, and the number of words of each language.

    Pairs come with their count ``f``, the counts ``f0`` and ``f1`` of their words, and
    the ``bound`` on the score of all phrases that begin with them.
    """
    counted = store(_windows(texts, 2).groupBy("lang", "w0", "w1").agg(F.count("*").alias("f")))
    single = cut_lineage(counted.groupBy("lang", "w0").agg(F.sum("f").alias("f0")))
    totals = single.groupBy("lang").agg(F.sum("f0").alias("n"))
    common = single.where(F.col("f0") >= least)
    pairs = (
        counted.where((F.col("f") >= least) & F.col("w1").isNotNull())
        .join(common, ["lang", "w0"])
        .join(common.select("lang", F.col("w0").alias("w1"), F.col("f0").alias("f1")), ["lang", "w1"])
        .select("lang", "w0", "w1", "f", "f0", "f1", score(F.col("f"), F.col("f"), F.col("f0")).alias("bound"))
    )
    return cut_lineage(pairs), totals


def _grown(texts: DataFrame, frontier: DataFrame, least: int) -> DataFrame:
    """Phrases of three words that hold a pair of the frontier, with their count ``a``.

    Pairs are looked up by hash. Equal hashes of other pairs only add phrases, whose
    counts are whole as well.
    """
    wanted = frontier.select(F.xxhash64("lang", "w0", "w1").alias("pair")).distinct()
    rows = _windows(texts, 3).where("w2 IS NOT NULL")
    if wanted.count() <= BROADCAST_ROWS:
        first, second = (F.broadcast(wanted.withColumnRenamed("pair", name)) for name in ("first", "second"))
        rows = (
            rows.join(first, F.xxhash64("lang", "w0", "w1") == F.col("first"), "left")
            .join(second, F.xxhash64("lang", "w1", "w2") == F.col("second"), "left")
            .where("first IS NOT NULL OR second IS NOT NULL")
        )
    return rows.groupBy("lang", "w0", "w1", "w2").agg(F.count("*").alias("a")).where(F.col("a") >= least)


def _judge(pairs: DataFrame, frontier: DataFrame, grown: DataFrame, hidden_share: float) -> DataFrame:
    """Surviving pairs of the frontier and grown phrases with ``a``, ``l``, ``r`` and ``score``."""
    head = pairs.select("lang", "w0", "w1", F.col("f").alias("f01"), "f0")
    tail = pairs.select("lang", F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("f").alias("f12"), F.col("f1").alias("f2"))
    a = F.col("a")
    cuts = [(F.col("f0"), F.col("f12")), (F.col("f01"), F.col("f2"))]
    cut = [F.struct(score(a, l, r).alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")) for k, (l, r) in enumerate(cuts)]
    long = cut_lineage(
        grown.join(head, ["lang", "w0", "w1"])
        .join(tail, ["lang", "w1", "w2"])
        .select("lang", "w0", "w1", "w2", "a", F.least(*cut).alias("cut"))
    )
    around = long.select("lang", "w0", "w1", "a").union(long.select("lang", "w1", "w2", "a"))
    around = around.groupBy("lang", "w0", "w1").agg(F.max("a").alias("longer"))
    hidden = F.coalesce(F.col("longer") >= F.col("f") * F.lit(hidden_share), F.lit(False))
    short = frontier.join(around, ["lang", "w0", "w1"], "left").where(~hidden).select(
        "lang", F.concat_ws(" ", "w0", "w1").alias("phrase"), F.col("f").alias("a"), F.col("f0").alias("l"), F.col("f1").alias("r"),
        score(F.col("f"), F.col("f0"), F.col("f1")).alias("score"),
    )
    return short.union(long.select("lang", F.concat_ws(" ", "w0", "w1", "w2"), "a", "cut.l", "cut.r", "cut.score"))


def mine_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    limit: int = 2000,
    least: int = 10,
    hidden_share: float = 0.5,
) -> DataFrame:
    """The ``limit`` best phrases of each language.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of
    the two parts it is cut into, the language's number of words ``n`` and ``score``.
    Phrases found under ``least`` times don't count, nor do pairs of which a longer
    phrase makes up ``hidden_share`` or more. Equal scores are ranked by count, then by
    phrase.

    * NULL texts are empty; a NULL language is ``und``.
    * Repeated rows count as often as they occur.
    * Languages with fewer phrases return all they have; an empty table returns none.
    * Other columns are ignored. A text's words have to fit in a row.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), _tokens(F.col(text_col)).alias("t"))
    pairs, totals = count_pairs(texts, least)
    from_best = Window.partitionBy("lang").orderBy(F.desc("level"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found, todo, size = [], pairs, FIRST_FRONTIER * limit
    while todo.limit(1).count():
        levels = todo.groupBy("lang", F.floor(F.col("bound") / LEVEL).alias("level")).agg(F.count("*").alias("pairs"))
        lowest = (
            levels.withColumn("above", F.sum("pairs").over(from_best))
            .groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("above") >= size, F.col("level"))), F.lit(0)) * LEVEL)
            .toDF("lang", "lowest")
        )
        lowest = cut_lineage(lowest)  # one row per language
        if lowest.count() <= BROADCAST_ROWS:
            lowest = F.broadcast(lowest)
        frontier = cut_lineage(todo.join(lowest, "lang").where("bound >= lowest"))
        open_texts = texts.join(lowest.select("lang"), "lang", "left_semi") if found else texts
        survivors = _judge(pairs, frontier, _grown(open_texts, frontier, least), hidden_share)
        survivors = survivors.join(lowest, "lang").where("score >= lowest")
        top = cut_lineage(survivors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit))
        settled = top.groupBy("lang", "lowest").count().where((F.col("count") == limit) | (F.col("lowest") == 0)).select("lang")
        settled = cut_lineage(settled.union(lowest.where("lowest = 0").select("lang")).distinct())
        found.append(top.join(settled, "lang", "left_semi"))
        todo = cut_lineage(todo.join(settled, "lang", "left_anti"))
        size *= GROWTH
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    if not found:
        empty = "lang string, rank int, phrase string, a long, l long, r long, n long, score long"
        return docs.sparkSession.createDataFrame([], empty)
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    return ranked.join(totals, "lang").select(columns)
