"""Search for short test items inside long documents.

An item counts as contained when a document holds at least ``threshold`` of its
five-word shingles. Jaccard similarity is near zero between a short item and a
long document, so documents are not sketched. Instead each item has a bottom-k
MinHash sketch, its k smallest shingle hashes, which is looked up among all
shingles of all documents.

Items are partitioned by size (powers of two of their shingle count), and each
partition has the sketch size that its largest item needs: a document that holds
the threshold share lacks at most ``n - ceil(threshold * n)`` shingles, so one more
sketch value than that always meets the document. No contained item is missed.
An item of one to four words is a single shingle of its own length.
Candidate pairs are then verified by counting shared shingles exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.columns import key128, words
from ledgerframe.session import cut_lineage

SHINGLE = 5

#: Rows of item hashes that are sent to every executor at most (about 40 bytes each).
BROADCAST_ROWS = 500_000


def _shingles(texts: DataFrame, sizes: list[int], *keep: str) -> DataFrame:
    """One row per run of words of ``body`` in each of the ``sizes``, as two hashes."""
    split = texts.withColumn("w", words(F.lower("body")))
    runs = []
    for size in sizes:
        w = [F.get("w", F.col("i") + k) for k in range(size)]
        runs.append(
            split.where(F.size("w") >= size)
            .select(*keep, "w", F.explode(F.sequence(F.lit(0), F.size("w") - size)).alias("i"))
            .select(*keep, *[h.alias(n) for h, n in zip(key128(*w), ("h1", "h2"))])
        )
    return reduce(DataFrame.union, runs)


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when its counted size allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _sketch_size(n: Column, threshold: float) -> Column:
    largest = F.pow(F.lit(2.0), F.floor(F.log2(n)) + 1) - 1
    return (largest - F.ceil(largest * threshold - 1e-9) + 1).cast("int")


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = 0.8,
) -> DataFrame:
    """Pairs of document and contained item, with ``containment`` from ``threshold`` to 1.

    Words are compared in lower case. Returns the document id, ``text_hash`` (tells
    rows with the same id apart), the item id, ``n_shared``, ``n_shingles`` of the
    item and ``containment``.

    * NULL, empty and blank texts and items match nothing.
    * Items of one to four words are found where they stand word for word.
    * Repeated document rows give one row per pair; rows of one item id are one item.
    * NULL ids are kept as ids of their own.
    * Empty tables give an empty result; extra columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("body"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("body"))
    length = F.least(F.size(words(F.col("body"))), F.lit(SHINGLE))
    lengths = sorted(r.size for r in items.select(length.alias("size")).where("size > 0").distinct().collect()) or [SHINGLE]
    known = reduce(DataFrame.union, [_shingles(items.where(length == size), [size], "item") for size in lengths]).distinct()
    sizes = known.groupBy("item").agg(F.count("*").alias("n"))
    known = cut_lineage(known.join(sizes, known["item"].eqNullSafe(sizes["item"])).drop(sizes["item"]))
    sketch = (
        known.groupBy("item", "n")
        .agg(F.sort_array(F.collect_list(F.struct("h1", "h2"))).alias("hashes"))
        .select("item", F.explode(F.slice("hashes", F.lit(1), _sketch_size(F.col("n"), threshold))).alias("h"))
        .select("h.h1", "h.h2", "item")
    )
    found = _shingles(texts, lengths, "doc", "text_hash").join(_small(cut_lineage(sketch)), ["h1", "h2"])
    pairs = found.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("item")).alias("items"))
    pairs = cut_lineage(pairs)

    same = texts["doc"].eqNullSafe(pairs["doc"]) & (texts["text_hash"] == pairs["text_hash"])
    suspects = texts.join(pairs, same).select(texts["doc"], texts["text_hash"], "body", "items")
    shared = (
        _shingles(suspects.dropDuplicates(["doc", "text_hash"]), lengths, "doc", "text_hash", "items")
        .join(_small(known), ["h1", "h2"])
        .where(F.array_contains("items", F.struct("item")))
        .groupBy("doc", "text_hash", "item", "n")
        .agg(F.count_distinct("h1", "h2").alias("n_shared"))
    )
    return shared.where(F.col("n_shared") >= F.ceil(F.col("n") * threshold - 1e-9)).select(
        F.col("doc").alias(id_col), "text_hash", F.col("item").alias(item_col), "n_shared",
        F.col("n").alias("n_shingles"), (F.col("n_shared") / F.col("n")).alias("containment"),
    )
