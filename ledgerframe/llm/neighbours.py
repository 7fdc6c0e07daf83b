"""Nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs, then a fast Hadamard transform, three times) turns a
vector's direction at random. The nearest of the signed axes is its bucket, so vectors
of similar direction share buckets more often than others. The number of axes grows
with the table, which keeps buckets small.

1. Equal vectors are one entry of the index with its smallest ids; more of them can't
   be among the nearest.
2. Every entry lies in one bucket of each of ``TABLES`` independently rotated tables.
   Every query visits the buckets whose axes are nearest to it over all tables.
3. Inside a bucket all distances to its queries are computed in double precision, and
   each query takes its nearest along. Large buckets are cut into blocks.

How many buckets a query visits is measured, not guessed: on a sample of at most about
``SAMPLE`` entries and ``TRIALS`` queries, so many that ``recall`` of the true neighbours
are found. The whole table holds nearer neighbours than its sample, which are found more
often. Where directions tell little, as with vectors of very different lengths, the
number grows up to all buckets, and the search becomes exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.llm.columns import key128
from ledgerframe.llm.vectors import is_finite, matrix
from ledgerframe.session import cut_lineage

TABLES = 2
TURNS = 3
SAMPLE = 10_000
TRIALS = 200

#: Entries of a bucket on average, and of a block at most on average.
BUCKET_ROWS = 4_096
BLOCK_ROWS = 65_536

#: Distances that a task holds at once.
PAIRS = 1 << 21


def _signs(axes: int) -> np.ndarray:
    return np.random.default_rng(axes).choice([-1.0, 1.0], (TABLES, TURNS, axes))


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of every row; the row length is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def closeness(vectors: np.ndarray, axes: int, table: int) -> np.ndarray:
    """How near each vector's direction is to the ``2 * axes`` signed axes of a table."""
    x = np.zeros((len(vectors), axes))
    x[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for signs in _signs(axes)[table]:
        x = _hadamard(x * signs)
    return np.concatenate([x, -x], axis=1)


def _pieces(n: int, width: int) -> Iterator[slice]:
    step = max(1, PAIRS // width)
    return (slice(k, k + step) for k in range(0, n, step))


def _buckets(width: int, axes: int, visits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(bucket, key, vector, ids, asks): each entry's buckets, or with ``visits`` those a query visits."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1), width)
            for part in _pieces(len(vectors), 2 * axes * TABLES):
                near = [closeness(vectors[part], axes, t) for t in range(TABLES)]
                if visits:
                    bucket = np.argsort(-np.concatenate(near, axis=1), axis=1, kind="stable")[:, :visits]
                else:
                    bucket = np.stack([n.argmax(axis=1) + 2 * axes * t for t, n in enumerate(near)], axis=1)
                row = np.repeat(np.arange(part.start, part.start + len(bucket)), bucket.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket.ravel().astype(np.int32)),
                        *[batch.column(c).take(pa.array(row)) for c in range(3)],
                        pa.array(np.full(len(row), bool(visits))),
                    ],
                    names=["bucket", "key", "vector", "ids", "asks"],
                )

    return assign


def nearest(queries: np.ndarray, entries: np.ndarray, k: int, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, entry and distance of every query's ``k`` nearest entries, equal ones by ``tie``.

    A fast estimate leaves out what is certainly farther than the k nearest; the
    distances of all others are computed from the differences.
    """
    length = (entries**2).sum(axis=1)
    own = (queries**2).sum(axis=1)[:, None]
    about = own + length[None, :] - 2 * (queries @ entries.T)
    if about.shape[1] > k:
        limit = np.partition(about, k - 1, axis=1)[:, k - 1 : k]
        row, at = np.nonzero(about <= limit + 1e-12 * (own + length.max()))
    else:
        row, at = np.nonzero(np.ones_like(about, bool))
    distance = np.empty(len(row))
    for part in _pieces(len(row), queries.shape[1]):
        distance[part] = np.sqrt(((queries[row[part]] - entries[at[part]]) ** 2).sum(axis=1))
    order = np.lexsort((tie[at], distance, row))
    row, at, distance = row[order], at[order], distance[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], at[place < k], distance[place < k]


def _search(width: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(key, ids, score): what each query finds in a block; a block's entries arrive before its queries."""
        unit, held, ids = None, [], []
        entries = first = None
        for batch in batches:
            units, asks = batch.column(0), batch.column(4)
            edges = np.flatnonzero(np.diff(units.to_numpy()) | np.diff(asks.to_numpy(zero_copy_only=False).astype(np.int8))) + 1
            for low, high in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
                if high == low:
                    continue
                if units[low].as_py() != unit:
                    unit, held, ids, entries = units[low].as_py(), [], [], None
                vectors = matrix(batch.column(2).slice(low, high - low), width)
                if not asks[low].as_py():
                    held.append(vectors)
                    ids.append(batch.column(3).slice(low, high - low))
                    continue
                if not held:
                    continue
                if entries is None:
                    entries, known = np.concatenate(held), pa.concat_arrays(ids)
                    first = known.flatten().to_numpy()[known.offsets.to_numpy()[:-1] - known.offsets[0].as_py()]
                for part in _pieces(len(vectors), len(entries)):
                    row, at, distance = nearest(vectors[part], entries, k, first)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(1).take(pa.array(row + low + part.start)), known.take(pa.array(at)), pa.array(distance)],
                        names=["key", "ids", "score"],
                    )

    return search


def visits_needed(sample: np.ndarray, axes: int, k: int, recall: float) -> int:
    """Buckets a query has to visit so that ``recall`` of its ``k`` nearest entries are found."""
    queries = np.arange(0, len(sample), max(1, len(sample) // TRIALS))
    found = [nearest(sample[[q]], sample, k + 1, np.arange(len(sample)))[1] for q in queries]
    asked = np.repeat(queries, [len(f) for f in found])
    near = np.concatenate(found)
    asked, near = asked[near != asked], near[near != asked]
    places = []
    for part in _pieces(len(near), 2 * axes * TABLES):
        score = [closeness(sample[asked[part]], axes, t) for t in range(TABLES)]
        own = [closeness(sample[near[part]], axes, t).argmax(axis=1) for t in range(TABLES)]
        best = np.max([s[np.arange(len(s)), o] for s, o in zip(score, own)], axis=0)
        places.append((np.concatenate(score, axis=1) > best[:, None]).sum(axis=1))
    if not len(near):
        return 1
    places = np.sort(np.concatenate(places))
    return int(places[min(len(places) - 1, int(np.ceil(recall * len(places))))]) + 1


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10, recall: float = 0.98
) -> DataFrame:
    """The ``k`` rows nearest to each row for which ``is_query`` holds, itself left out.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the Euclidean
    distance of the vectors as given. Equal distances are ranked by id.

    * Rows take no part whose id or vector is NULL, or whose vector is empty, zero or
      holds NULL or non-finite components.
    * Repeated rows count once. Rows that share an id but not a vector are searched each.
    * Shorter vectors count as filled up with zeros.
    * With fewer than ``k`` other rows all are returned; an empty table gives an empty
      result; other columns are ignored.
    """
    valid = is_finite(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()
    rows = vectors.where(valid).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = rows.select("id", "vector", "asks", F.struct(*key128(F.col("vector"))).alias("key"))
    queries = rows.where("asks").select("id", "key").distinct()
    smallest = Window.partitionBy("key").orderBy("id")
    entries = (
        rows.select("id", "key", "vector").withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
        .groupBy("key").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("id")).alias("ids"))
    )
    entries = cut_lineage(entries)
    n, width = entries.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    axes = 1 << max(int(np.ceil(np.log2(max(width, 2)))), int(np.log2(max(n // (2 * BUCKET_ROWS), 1))))
    part = F.pmod(F.xxhash64("ids"), F.lit(max(1, -(-n // SAMPLE)))) == 0
    sample = entries.where(part).select("vector").toArrow().column(0).combine_chunks()
    visits = visits_needed(matrix(sample, width), axes, k, recall) if len(sample) else 1

    kind = {c: entries.schema[c].dataType.simpleString() for c in ("key", "vector", "ids")}
    placed = f"bucket int, key {kind['key']}, vector {kind['vector']}, ids {kind['ids']}, asks boolean"
    stored = entries.select("key", "vector", "ids").mapInArrow(_buckets(width, axes, 0), placed)
    asked = entries.join(queries.select("key").distinct(), "key", "left_semi").select("key", "vector", "ids")
    asked = asked.mapInArrow(_buckets(width, axes, visits), placed)
    blocks = stored.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    unit = lambda block: (F.col("bucket").cast("long") * (1 << 31) + block).alias("unit")
    stored = stored.join(blocks, "bucket").select(unit(F.pmod(F.xxhash64("key"), F.col("blocks"))), "key", "vector", "ids", "asks")
    asked = asked.join(blocks, "bucket").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = asked.select(unit(F.col("block")), "key", "vector", "ids", "asks")
    found = (
        stored.union(asked).repartition("unit").sortWithinPartitions("unit", "asks")
        .mapInArrow(_search(width, k + 1), f"key {kind['key']}, ids {kind['ids']}, score double")
        .select("key", "score", F.explode("ids").alias("id"))
        .distinct()
    )
    best = Window.partitionBy("key").orderBy("score", "id")
    answers = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = answers.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("score", "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (
        queries.withColumnRenamed("id", "query_id").join(answers, "key")
        .select("query_id", F.posexplode(others).alias("place", "x"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("x")["id"].alias(id_col), F.col("x")["score"].alias("score"))
    )
