"""Compression of vectors into short codes (product quantisation) in whole numbers.

Vectors are scaled to integers and cut into equal parts. Each part position has a small
codebook, trained over all vectors; a vector's code names the nearest entry of each
part. All sums and distances are integers, so every run gives the same codes.

The nearest entry is found with a geometric access tree (GNAT) over the entries. A node
has a few split points; each remaining entry lies under the nearest of them, and the
node stores from every split point how near and how far the entries under each lie. A
vector's distances to the split points then rule out whole subtrees. Distances for this
are doubles, rounded so that a subtree is only left out if all of it is farther than
the best entry so far; which entry is nearest, and which of equally near ones comes
first, is decided in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.vectors import is_finite, matrix
from ledgerframe.session import cut_lineage

SPLITS = 4

#: Relative error allowed for each distance that is compared as a double.
SLACK = 1e-12

#: Largest integer component; squared distances of a part then fit in 64 bits.
LARGEST = 1 << 27


@dataclass
class Node:
    """Split points of a node, the subtrees under them and the range of distances to each."""

    entries: np.ndarray
    nearest: np.ndarray | None = None  # [split point, subtree], rounded down
    farthest: np.ndarray | None = None  # the same, rounded up
    under: list[Node | None] = field(default_factory=list)


def _distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``one`` to all rows of ``two``."""
    return ((one[:, None, :] - two[None, :, :]) ** 2).sum(axis=2)


def build_tree(codebook: np.ndarray, members: np.ndarray | None = None) -> Node:
    """The tree over the entries of ``codebook``; split points are chosen far apart."""
    members = np.arange(len(codebook)) if members is None else members
    if len(members) <= SPLITS:
        return Node(members)
    apart = _distances(codebook[members], codebook[members])
    chosen = [0]
    while len(chosen) < SPLITS:
        away = apart[:, chosen].min(axis=1)
        away[chosen] = -1
        chosen.append(int(away.argmax()))
    rest = np.setdiff1d(np.arange(len(members)), chosen)
    owner = apart[np.ix_(rest, chosen)].argmin(axis=1)
    shape = (SPLITS, SPLITS)
    node = Node(members[chosen], np.full(shape, np.inf), np.full(shape, -np.inf))
    for j in range(SPLITS):
        group = rest[owner == j]
        node.under.append(build_tree(codebook, members[group]) if len(group) else None)
        if len(group):
            away = np.sqrt(apart[np.ix_(chosen, group)].astype(np.float64))
            node.nearest[:, j] = away.min(axis=1) * (1 - SLACK)
            node.farthest[:, j] = away.max(axis=1) * (1 + SLACK)
    return node


def find_nearest(tree: Node, codebook: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, the lowest of equally near ones, and its squared distance."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    index = np.full(len(points), len(codebook))

    def visit(node: Node, rows: np.ndarray) -> None:
        away = _distances(points[rows], codebook[node.entries])
        for k, entry in enumerate(node.entries.tolist()):
            closer = (away[:, k] < best[rows]) | ((away[:, k] == best[rows]) & (entry < index[rows]))
            best[rows[closer]], index[rows[closer]] = away[closer, k], entry
        if not any(node.under):
            return
        reach = np.sqrt(away.astype(np.float64))
        low, high = reach * (1 - SLACK), reach * (1 + SLACK)
        for j, below in enumerate(node.under):
            if below is not None:
                limit = np.sqrt(best[rows].astype(np.float64))[:, None] * (1 + SLACK)
                out = (node.nearest[:, j] - high > limit) | (low - node.farthest[:, j] > limit)
                left = rows[~out.any(axis=1)]
                if len(left):
                    visit(below, left)

    visit(tree, np.arange(len(points)))
    return index, best


def _parts(vectors: pa.Array, width: int, parts: int, scale: int) -> np.ndarray:
    """Integer components by vector, part and position."""
    whole = np.floor(matrix(vectors, width) * scale)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // scale} can't be encoded")
    return whole.astype(np.int64).reshape(len(whole), parts, width // parts)


def _assigned(
    books: np.ndarray, trees: list[Node], vectors: pa.Array, scale: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every part position its components, nearest entries and squared distances."""
    whole = _parts(vectors, books.shape[0] * books.shape[2], len(books), scale)
    for p, (book, tree) in enumerate(zip(books, trees)):
        yield whole[:, p], *find_nearest(tree, book, whole[:, p])


def _sums(books: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    parts, size, length = books.shape
    trees = [build_tree(book) for book in books]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(slot, total): per task, the counts and component sums of all entries."""
        total = np.zeros((parts, size, length + 1), np.int64)
        for batch in batches:
            for p, (points, index, _) in enumerate(_assigned(books, trees, batch.column(0), scale)):
                np.add.at(total[p], index, np.column_stack([np.ones(len(points), np.int64), points]))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total.ravel()[slots])], names=["slot", "total"])

    return sums


def _encoded(books: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    trees = [build_tree(book) for book in books]
    digits = np.array([f"{k:02x}" for k in range(books.shape[1])])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, label, code, error) of every vector."""
        for batch in batches:
            code, error = np.full(batch.num_rows, ""), np.zeros(batch.num_rows, np.int64)
            for _, index, away in _assigned(books, trees, batch.column(0), scale):
                code, error = np.char.add(code, digits[index]), error + away
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array(code.tolist(), pa.string()), pa.array(error)], names=["id", "label", "code", "error"]
            )

    return encode


def train_codebooks(
    vectors: DataFrame, id_col: str, vector_col: str, parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096
) -> np.ndarray:
    """Codebooks by part, entry and position, trained over all rows of ``vectors``.

    They start as the parts of the rows with the ``size`` smallest ids. Only these rows
    and, in each round, one sum per codebook component come to the driver.
    """
    first = vectors.orderBy(F.asc_nulls_last(id_col), vector_col).limit(size).select(vector_col).toArrow().column(0).combine_chunks()
    longest = vectors.agg(F.max(F.size(vector_col))).first()[0] or 1
    width = -(-max(longest, 1) // parts) * parts
    books = _parts(first, width, parts, scale).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        partial = vectors.select(vector_col).mapInArrow(_sums(books, scale), "slot long, total long")
        total = np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64)
        for slot, value in partial.groupBy("slot").agg(F.sum("total")).collect():
            total.flat[slot] = value
        used = total[:, :, 0] > 0
        books[used] = total[used][:, 1:] // total[used][:, :1]
    return books


def encode_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096,
) -> DataFrame:
    """Id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` of every vector.

    ``code`` holds two hex digits per part, ``error`` the squared distance between the
    scaled vector and what its code stands for, ``label_error`` the sum of errors over
    all vectors with the same label, and ``codebooks_sha256`` a digest of the codebooks.

    * Rows are left out whose vector is NULL or holds NULL or non-finite components.
    * Shorter vectors are filled up with zeros to the longest, and all to a multiple of
      ``parts``. Components beyond ``LARGEST / scale`` raise an error.
    * Rows with a NULL label share one label; rows with a NULL id are kept.
    * Repeated rows count as often as they occur. With fewer rows than ``size`` the
      codebooks are as short; an empty table gives an empty result.
    """
    if not 1 <= size <= 256:
        raise ValueError("size has to lie between 1 and 256")
    rows = vectors.where(is_finite(F.col(vector_col))).select(
        F.col(vector_col).alias("vector"), F.col(id_col).alias("id"), F.col(label_col).alias("label")
    )
    books = train_codebooks(rows, "id", "vector", parts, size, rounds, scale)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    kind = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    coded = cut_lineage(rows.mapInArrow(_encoded(books, scale), f"id {kind['id']}, label {kind['label']}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
