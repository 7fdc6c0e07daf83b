"""Similarity join of documents on five-word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets is at
least ``threshold``.

1. Every text gets the hash of its shingle set and a MinHash signature. Documents
   with equal sets are copies; from here on the one with the smallest id stands
   for them.
2. Documents that agree on four neighbouring MinHash values meet in a bucket. Pairs
   are compared value by value: after every 16 values a pair is dropped when the
   posterior probability that it reaches the threshold is below ``TOLERANCE``. What
   remains of a bucket leaves it as a spanning forest, not as pairs.
3. The forests of all buckets give clusters. Inside a cluster the exact similarity
   of all pairs is computed from the whole texts.

Large buckets and clusters are cut into blocks, and every pair of blocks is a unit
of work of its own, so no task holds a whole group and no row stands for a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.wordhash import Words, mix, word_blocks
from ledgerframe.operators.graph import components
from ledgerframe.session import cut_lineage

SHINGLE = 5
HASHES = 96
BAND = 4
STEP = 16
TOLERANCE = 1e-5
LAST_ID = (1 << 63) - 1

#: What a block of a bucket or of a cluster holds at most, on average.
BUCKET_ROWS = 2048
CLUSTER_ROWS = 512
CLUSTER_SHINGLES = 1_000_000

_factors = np.random.default_rng(11).integers(1, 1 << 63, (2, HASHES), dtype=np.uint64) | np.uint64(1)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block's texts, and where each text's begin.

    A text of one to four words has one shingle, made of all its words.
    """
    at, hashes = words.windows(SHINGLE)
    text = words.text_of(at)
    counts = np.diff(words.first)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            total = np.full(len(short), size, np.uint64)
            for k in range(size):
                total = mix(total ^ words.hashes[words.first[short] + k])
            text, hashes = np.concatenate([text, short]), np.concatenate([hashes, total])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[new], hashes[new]
    return hashes, np.searchsorted(text, np.arange(len(counts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, set_one, set_two, n_shingles, signature, bands) of every text."""
    for batch in batches:
        for words in word_blocks(batch.column(1)):
            hashes, first = shingle_sets(words)
            n = np.diff(first)
            full = np.flatnonzero(n)
            sums = np.zeros((2, len(n)), np.uint64)
            lowest = np.zeros((len(n), HASHES), np.uint64)
            if len(full):
                sums[0, full] = np.add.reduceat(mix(hashes), first[full])
                sums[1, full] = np.add.reduceat(mix(hashes ^ _factors[0, 0]), first[full])
                for k in range(HASHES):
                    lowest[full, k] = np.minimum.reduceat(hashes * _factors[0, k] + _factors[1, k], first[full])
            lowest = mix(lowest)
            bands = np.zeros((len(n), HASHES // BAND), np.uint64)
            for k in range(BAND):
                bands = mix(bands ^ lowest[:, k::BAND])
            bands = mix(bands + np.arange(HASHES // BAND, dtype=np.uint64))
            signature = (lowest & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.rows.start, len(n)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.array(n.astype(np.int32)),
                    pa.array([s.tobytes() for s in signature], pa.binary()),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.ravel().view(np.int64))
                    ),
                ],
                names=["id", "set_one", "set_two", "n_shingles", "signature", "bands"],
            )


def least_matches(threshold: float) -> dict[int, int]:
    """Matches needed among the first n values for a pair to stay, for n in steps.

    Signatures keep one byte of each value, so unequal values match once in 256.
    The prior over similarities is uniform.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    match = similarity + (1 - similarity) / 256
    needed = {}
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            weight = m * np.log(match) + (n - m) * np.log1p(-match)
            weight = np.exp(weight - weight.max())
            if weight[similarity >= threshold].sum() / weight.sum() >= TOLERANCE:
                needed[n] = m
                break
    return needed


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of each of their groups; rows arrive sorted by ``unit``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        units = table.column("unit").to_numpy()
        cut = int(np.searchsorted(units, units[-1])) if len(units) else 0
        if cut:
            yield table.slice(0, cut).combine_chunks()
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest.combine_chunks()


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    up = parent[at]
    while True:
        higher = parent[up]
        if np.array_equal(higher, up):
            return up
        up = higher


def _merge(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the trees of all given pairs."""
    while len(left):
        one, two = _roots(parent, left), _roots(parent, right)
        apart = one != two
        left, right, one, two = left[apart], right[apart], one[apart], two[apart]
        np.minimum.at(parent, np.maximum(one, two), np.minimum(one, two))


def _bucket_forests(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    needed = least_matches(threshold)

    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(a, b): links that hold together what survives in each bucket."""
        for table in _whole_groups(batches):
            unit, ids, n = (table.column(c).to_numpy() for c in ("unit", "id", "n_shingles"))
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
            parent = np.arange(len(unit))
            a = np.arange(len(unit))
            for lag in range(1, len(unit)):
                a = a[a + lag < len(unit)]
                a = a[unit[a] == unit[a + lag]]
                if len(a) == 0:
                    break
                left, right = a, a + lag
                fits = np.minimum(n[left], n[right]) >= threshold * np.maximum(n[left], n[right])
                left, right = left[fits], right[fits]
                open_pair = _roots(parent, left) != _roots(parent, right)  # others change nothing
                left, right = left[open_pair], right[open_pair]
                matches = np.zeros(len(left), np.int64)
                for end, least in needed.items():
                    part = slice(end - STEP, end)
                    matches += (signature[left, part] == signature[right, part]).sum(axis=1)
                    stay = matches >= least
                    left, right, matches = left[stay], right[stay], matches[stay]
                _merge(parent, left, right)
            root = _roots(parent, np.arange(len(unit)))
            linked = np.flatnonzero(root != np.arange(len(unit)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    return forests


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    row, column = row[common], column[common]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(64, (4 << 20) // len(sets))
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [begin, begin + width]))
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - begin)), np.float32)
        held[row[part], column[part] - begin] = 1
        shared += held @ held.T
    return shared


def _exact_links(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, near, n_links): links of each document within its unit, and one it hangs together with."""
        for table in _whole_groups(batches):
            ids, unit, block = (table.column(c).to_numpy() for c in ("id", "unit", "block"))
            inside = table.column("inside").to_pylist()
            sets: list[np.ndarray] = []
            for words in word_blocks(table.column("body").combine_chunks()):
                hashes, first = shingle_sets(words)
                sets += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
            edges = np.flatnonzero(np.append(True, unit[1:] != unit[:-1])).tolist() + [len(unit)]
            near, n_links = ids.copy(), np.zeros(len(ids), np.int64)
            for low, high in zip(edges, edges[1:]):
                shared = _shared_counts(sets[low:high])
                n = np.array([len(s) for s in sets[low:high]])
                similar = shared >= threshold * (n[:, None] + n[None, :] - shared) - 1e-6
                np.fill_diagonal(similar, False)
                if not inside[low]:  # links inside a block are counted where it meets itself
                    own = block[low:high]
                    similar &= own[:, None] != own[None, :]
                n_links[low:high] = similar.sum(axis=1)
                label = np.arange(high - low)
                while True:
                    lower = np.minimum(label, np.where(similar, label[None, :], high - low).min(axis=1))
                    if np.array_equal(lower, label):
                        break
                    label = lower
                near[low:high] = ids[low:high][label]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near), pa.array(n_links)], names=["id", "near", "n_links"])

    return links


def _in_blocks(rows: DataFrame, group: Column, blocks: Column) -> DataFrame:
    """Send every row to each unit in which its block meets a block of its group."""
    return (
        rows.withColumn("blocks", blocks.cast("long"))
        .withColumn("block", F.pmod(F.xxhash64(F.lit(5), "id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("unit", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("inside", F.col("block") == F.col("other"))
        .drop("blocks", "other")
    )


def _by_unit(rows: DataFrame) -> DataFrame:
    return rows.repartition("unit").sortWithinPartitions("unit")


def link_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8
) -> DataFrame:
    """Id, ``class_id``, ``n_links`` and ``n_copies`` of every row.

    ``class_id`` is the smallest id among all documents that links and copies connect.
    ``n_links`` counts the linked documents with other shingles, each set of copies
    once. ``n_copies`` counts the documents with the same shingles, itself included.

    * NULL, empty and blank texts have no shingles; each is a class of its own.
    * Repeated rows are copies of each other. Where rows share an id but not a text,
      their links add up.
    * Rows with a NULL id take part as one document after all others and get a NULL id.
    * An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")
    )
    described = cut_lineage(
        texts.mapInArrow(
            _signatures,
            "id long, set_one long, set_two long, n_shingles int, signature binary, bands array<long>",
        )
    )
    key = ["set_one", "set_two", "n_shingles"]
    copies = described.where("n_shingles > 0").groupBy(*key).agg(
        F.min("id").alias("first_id"), F.count("*").alias("n_copies"),
        F.min_by("signature", "id").alias("signature"), F.min_by("bands", "id").alias("bands"),
    )
    copies = cut_lineage(copies)

    banded = copies.select(F.col("first_id").alias("id"), F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    bucketed = banded.join(met, "band").join(copies.select(F.col("first_id").alias("id"), "n_shingles", "signature"), "id")
    bucketed = _in_blocks(bucketed, F.col("band"), F.ceil(F.col("size") / BUCKET_ROWS)).select("unit", "id", "n_shingles", "signature")
    forest = _by_unit(bucketed).mapInArrow(_bucket_forests(threshold), "a long, b long")

    clusters = components(forest)
    sizes = (
        clusters.join(copies.select(F.col("first_id").alias("id"), "n_shingles"), "id")
        .groupBy("root")
        .agg(F.greatest(F.count("*") / CLUSTER_ROWS, F.sum("n_shingles") / CLUSTER_SHINGLES).alias("load"))
    )
    members = clusters.join(sizes, "root")
    bodies = texts.join(members, "id").dropDuplicates(["id", "body"])
    spread = _in_blocks(bodies, F.col("root"), F.ceil("load")).select("unit", "block", "inside", "id", "body")
    exact = cut_lineage(_by_unit(spread).mapInArrow(_exact_links(threshold), "id long, near long, n_links long"))

    n_links = exact.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = components(exact.select(F.col("id").alias("a"), F.col("near").alias("b")))
    found = (
        copies.select(*key, "first_id", "n_copies")
        .join(n_links.withColumnRenamed("id", "first_id"), "first_id", "left")
        .join(classes.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(*key, "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "first_id").alias("class_id"))
    )
    visible = lambda c: F.when(F.col(c) != LAST_ID, F.col(c))
    return (
        described.select("id", *key)
        .join(found, key, "left")
        .withColumn("class_id", F.coalesce("class_id", "id"))
        .select(
            visible("id").alias(id_col), visible("class_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
        )
    )
