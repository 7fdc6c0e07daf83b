"""Quality rules whose cutoffs carry a statistical guarantee.

Four ratios describe a text: symbols per word, repeated lines per line, repeated
words per word, and mean word length. A rule rejects a document if any ratio lies
above its cutoff. RULES is a fixed sequence of such rules, each a little stricter
than the one before. For each stratum (a language, say), labelled good documents
tell how many of them every rule would reject. An exact binomial test shows whether
that share stays below ``max_false_rejects``. The rules are tested from the loosest
on, up to the first that fails, and the last one that passed holds.

As the sequence is fixed and ends at the first failure, a wrong rule is only chosen
if the first wrong one passes its test. The test level is therefore divided by the
number of strata alone, and all chosen rules hold together with probability
``1 - error``. With four strata, about 220 good labels are enough for a rule that
rejects none of them.

A stratum with too few labels to show anything gets no cutoff and loses nothing.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.columns import SPACE_CLASS, bind, strip, words
from ledgerframe.session import cut_lineage

WINDOW = 5

#: Cutoffs of each ratio, strictest first.
GRIDS = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.5, 1.0],
    "dup_line_share": [0.05, 0.1, 0.2, 0.3, 0.5],
    "repeat_word_share": [0.01, 0.02, 0.05, 0.1, 0.15],
    "mean_word_chars": [8.0, 9.0, 10.0, 12.0, 15.0, 20.0],
}


def _rules() -> list[dict[str, float]]:
    """Cutoffs of each rule, loosest rule first.

    Symbols and long words are rare in good texts, so their cutoffs are tightened
    first. Some repetition is common, so those cutoffs follow, in turns.
    """
    symbols, lines, repeats, chars = ([(ratio, cut) for cut in reversed(grid)] for ratio, grid in GRIDS.items())
    rules: list[dict[str, float]] = [{}]
    for ratio, cut in [*symbols, *chars, *(step for both in zip(lines, repeats, strict=True) for step in both)]:
        rules.append(rules[-1] | {ratio: cut})
    return rules[1:]


RULES = _rules()


def _repeat_words(w: Column) -> Column:
    """Words covered by five-word windows that occur at least twice in the text."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
    )

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = bind(
            ordered,
            lambda s: F.sort_array(
                F.transform(
                    F.filter(
                        s,
                        lambda e, k: F.coalesce(e["h"] == F.get(s, k - 1)["h"], F.lit(False))
                        | F.coalesce(e["h"] == F.get(s, k + 1)["h"], F.lit(False)),
                    ),
                    lambda e: e["i"],
                )
            ),
        )
        return bind(
            twice,
            lambda p: F.aggregate(
                F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
                F.lit(0),
                lambda a, x: a + x,
            ),
        )

    some = bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(w) <= WINDOW, F.lit(0)).otherwise(some)


def text_counts(text: Column) -> Column:
    """Struct of the counts the rules need; a NULL text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with a word, and those
    equal to an earlier one) and ``n_repeat_words``.
    """
    body = F.coalesce(text, F.lit(""))
    full_lines = F.filter(F.split(body, "\n"), lambda line: strip(line) != "")
    lines = bind(full_lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    by_words = bind(
        words(text), lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeated"))
    )
    return bind(
        F.struct(by_words.alias("w"), lines.alias("l")),
        lambda x: F.struct(
            x["w"]["n"].cast("long").alias("n_words"),
            F.length(F.regexp_replace(body, SPACE_CLASS + "+", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            x["l"]["n"].cast("long").alias("n_lines"),
            (x["l"]["n"] - x["l"]["distinct"]).cast("long").alias("n_dup_lines"),
            x["w"]["repeated"].cast("long").alias("n_repeat_words"),
        ),
    )


def _ratios() -> dict[str, Column]:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
        "mean_word_chars": share("word_chars", "n_words"),
    }


def binomial_tail(hits: Column, trials: Column, share: float) -> Column:
    """P(X <= hits) for a binomial X, summed exactly in logarithms.

    Returns 1 when ``hits`` reaches the mean, where no test can succeed.
    """
    odds = math.log(share / (1 - share))
    n = trials.cast("double")
    first = n * math.log1p(-share)

    def step(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        top = F.greatest(acc["total"], term)
        total = top + F.log(F.exp(acc["total"] - top) + F.exp(term - top))
        return F.struct(term.alias("term"), total.alias("total"))

    tail = F.aggregate(
        F.when(hits > 0, F.sequence(F.lit(1), hits)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("term"), first.alias("total")),
        step,
        lambda acc: F.exp(acc["total"]),
    )
    return F.when(hits < n * share, tail).otherwise(F.lit(1.0))


def _breaks(rule: dict[str, float]) -> Column:
    return reduce(or_, [F.col(ratio) > cut for ratio, cut in rule.items()])


def certified_cutoffs(good: DataFrame, max_false_rejects: float = 0.02, error: float = 0.05) -> DataFrame:
    """One row per stratum with the cutoffs of its strictest certified rule, or NULL.

    ``good`` holds ``stratum`` and the ratios of labelled good documents.
    """
    counts = good.groupBy("stratum").agg(
        F.count("*").alias("n"), *[F.count_if(_breaks(rule)).alias(f"hits_{i}") for i, rule in enumerate(RULES)]
    )
    level = F.lit(error) / counts.agg(F.count("*")).scalar()
    failed = [binomial_tail(F.col(f"hits_{i}"), F.col("n"), max_false_rejects) > level for i in range(len(RULES))]
    first_failed = F.array_position(F.array(*failed, F.lit(True)), True).cast("int")
    cutoffs = lambda ratio: F.array(*[F.lit(rule.get(ratio)).cast("double") for rule in RULES])
    return counts.select("stratum", first_failed.alias("k")).select(
        "stratum", *[F.get(cutoffs(ratio), F.col("k") - 2).alias(f"max_{ratio}") for ratio in GRIDS]
    )


def judge(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    max_false_rejects: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """Counts and verdict for every row of ``docs``.

    ``labels`` (id, ``quality`` 1 for good) serves as the holdout. Returns the id,
    ``text_hash`` (tells rows with the same id apart), the counts,
    ``base_failed`` (under ten words, or more than a fifth of them repeated) and
    ``kept``.

    * NULL and empty texts have no words, fail the base rule and are not kept.
    * Rows with a NULL stratum form a stratum; NULL ids are judged without labels.
    * Repeated rows are judged alike; an id labelled both good and bad counts as bad.
    * An empty table gives an empty result; without labels only the base rule rejects.
    """
    counted = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
        F.xxhash64(text_col).alias("text_hash"),
        text_counts(F.col(text_col)).alias("c"),
    ).select("id", "stratum", "text_hash", "c.*")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = cut_lineage(counted.withColumn("base_failed", base).withColumns(_ratios()))
    good = labels.groupBy(F.col(id_col).alias("id")).agg(F.min("quality").alias("q")).where("q = 1").select("id")
    holdout = counted.where(~F.col("base_failed")).join(good, "id", "left_semi")
    cutoffs = cut_lineage(certified_cutoffs(holdout, max_false_rejects, error))
    above = F.lit(False)
    for ratio in GRIDS:
        above = above | F.coalesce(F.col(ratio) > F.col(f"max_{ratio}"), F.lit(False))
    return counted.join(cutoffs, "stratum", "left").select(
        F.col("id").alias(id_col), "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", (~F.col("base_failed") & ~above).alias("kept"),
    )
