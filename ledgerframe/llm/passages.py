"""Removal of passages that an earlier document holds already.

A window is 13 consecutive words of one document. Every word covered by a window
that also occurs in a document with a smaller id is removed.

Windows are not shuffled one by one. Each has a minimiser, the smallest hash among
its runs of four words, and consecutive windows that share theirs travel as one
packed string, which goes to the minimiser's bucket. Texts that repeat an earlier one
as a whole need no windows and are set aside first.

1. Minimisers alone are counted. Those of a single document can't hide a repeat,
   and all their windows stay where they are.
2. Stretches of text under the other minimisers are packed. Tasks combine equal
   strings before the shuffle, so a passage with many copies sends few rows. A
   minimiser with very many stretches, such as a common phrase, would fill its bucket
   without bound; its windows are packed one by one, each into a bucket of its own hash.
3. Inside a bucket all windows are sorted; equal ones give the smallest document id.
4. The ids go back to the stretches, and the stretches to their documents, where
   the covered words are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.columns import key128
from ledgerframe.llm.wordhash import Words, mix, word_blocks
from ledgerframe.session import cut_lineage

WINDOW = 13
RUN = 4

#: Stretches of a minimiser from which on its windows travel one by one.
CROWDED = 20_000

#: Packed stretches that a task combines at once.
COMBINED_ROWS = 100_000
LAST_ID = (1 << 63) - 1


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each stretch in a block."""
    at = words.positions(WINDOW)
    if len(at) == 0:
        return at, at, np.empty(0, np.uint64)
    starts, hashes = words.windows(RUN)
    smallest = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    smallest[starts] = hashes
    reach, goal = 1, WINDOW - RUN + 1
    while reach < goal:  # each entry is the minimum of ``reach`` runs
        step = min(reach, goal - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    smallest = smallest[at]
    new = np.ones(len(at), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (at[1:] != at[:-1] + 1)
    begin = np.flatnonzero(new)
    return at[begin], np.diff(np.append(begin, len(at))), smallest[begin]


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, minimiser) of every stretch."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for words in word_blocks(batch.column(1)):
            first, _, minimiser = _stretches(words)
            owner = ids[words.rows][words.text_of(first)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner, pa.int64()), pa.array(minimiser.view(np.int64))], names=["id", "minimiser"]
            )


def _marks(minimisers: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One number for each pair of minimiser and row."""
    return mix(minimisers ^ mix(rows.astype(np.uint64)))


def _listed(lists: pa.ListArray) -> np.ndarray:
    """The marks of all minimisers that a column lists."""
    return _marks(lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), pc.list_parent_indices(lists).to_numpy())


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text_hash, bucket, first, packed) of the stretches under shared minimisers."""
    for batch in batches:
        ids, tags = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        shared, crowded = _listed(batch.column(3)), _listed(batch.column(4))
        for words in word_blocks(batch.column(2)):
            first, windows, bucket = _stretches(words)
            mark = _marks(bucket, words.text_of(first) + words.rows.start)
            hit = np.isin(mark, shared)
            first, windows, bucket, mark = (x[hit] for x in (first, windows, bucket, mark))
            single = np.isin(mark, crowded)
            if single.any():
                times = np.where(single, windows, 1)
                step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                first, windows = np.repeat(first, times) + step, np.repeat(np.where(single, 1, windows), times)
                bucket, single = np.repeat(bucket, times), np.repeat(single, times)
                at, hashes = words.windows(WINDOW)
                bucket[single] = hashes[np.searchsorted(at, first[single])]
            text = words.text_of(first)
            row = text + words.rows.start
            spans = zip(words.starts[first].tolist(), words.ends[first + windows + WINDOW - 2].tolist())
            data = words.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[row], pa.int64()),
                    pa.array(tags[row], pa.int64()),
                    pa.array(bucket.view(np.int64)),
                    pa.array((first - words.first[text]).astype(np.int32)),
                    pa.array([b" ".join(data[a:b].split()) for a, b in spans], pa.binary()).cast(pa.string()),
                ],
                names=["id", "text_hash", "bucket", "first", "packed"],
            )


def _merged(table: pa.Table) -> pa.Table:
    """Each distinct string of a bucket once: its smallest ``id`` and how many ``times`` it occurs."""
    merged = table.group_by(["bucket", "packed"]).aggregate([("id", "min"), ("times", "sum")])
    return merged.rename_columns(["bucket", "packed", "id", "times"]).combine_chunks()


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packed stretches, combined before they are shuffled."""
    held, rows = [], 0
    for batch in _packed(batches):
        times = pa.array(np.ones(batch.num_rows, np.int64))
        held.append(pa.table({**{c: batch.column(c) for c in ("bucket", "packed", "id")}, "times": times}))
        rows += batch.num_rows
        if rows >= COMBINED_ROWS:
            yield from _merged(pa.concat_tables(held)).to_batches()
            held, rows = [], 0
    if rows:
        yield from _merged(pa.concat_tables(held)).to_batches()


def _count_windows(table: pa.Table) -> pa.RecordBatch:
    """For each packed string the smallest id that holds each of its windows in its bucket."""
    table = _merged(table)
    bucket, ids = (table.column(c).to_numpy() for c in ("bucket", "id"))
    row, one, two = [], [], []
    for words in word_blocks(table.column("packed").combine_chunks()):
        at, hashes = words.windows(WINDOW)
        row.append(words.text_of(at) + words.rows.start)
        one.append(hashes)
        two.append(words.windows(WINDOW, mix(words.hashes))[1])
    row, one, two = (np.concatenate(x) for x in (row, one, two))
    order = np.lexsort((ids[row], two, one, bucket[row]))  # a bucket's equal windows, smallest id first
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in (bucket[row][order], one[order], two[order]):
        new[1:] |= key[1:] != key[:-1]
    group_start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    holders = np.empty(len(order), np.int64)
    holders[order] = ids[row][order][group_start]
    offsets = np.searchsorted(row, np.arange(table.num_rows + 1)).astype(np.int32)
    found = pa.RecordBatch.from_arrays(
        [
            pa.array(bucket),
            table.column("packed").combine_chunks(),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(holders)),
        ],
        names=["bucket", "packed", "holders"],
    )
    # A string of one document that holds all its windows first costs nobody a word.
    costly = table.column("times").to_numpy() > 1
    costly[row[holders < ids[row]]] = True
    return found.filter(pa.array(costly))


def _first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the windows of whole buckets; rows arrive sorted by bucket."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column("bucket").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield _count_windows(table.slice(0, cut))
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield _count_windows(rest)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n_words, n_removed, kept): the words outside all repeated windows."""
    for batch in batches:
        windows, is_copy = batch.column(2), batch.column(3).to_numpy(zero_copy_only=False)
        window_start = windows.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        window_row = pc.list_parent_indices(windows).to_numpy()
        for words in word_blocks(batch.column(1)):
            n_texts = words.rows.stop - words.rows.start
            here = (window_row >= words.rows.start) & (window_row < words.rows.stop)
            begin = window_start[here] + words.first[window_row[here] - words.rows.start]
            size = len(words.hashes) + 1
            depth = np.bincount(begin, minlength=size) - np.bincount(begin + WINDOW, minlength=size)
            n_words = np.diff(words.first)
            whole = np.repeat(is_copy[words.rows] & (n_words >= WINDOW), n_words)
            kept = np.flatnonzero((np.cumsum(depth)[: size - 1] == 0) & ~whole)
            text = words.text_of(kept)
            # A kept word takes along the white space after it, unless it is its text's last.
            inner = np.zeros(len(kept), np.int64)
            inner[:-1] = text[1:] == text[:-1]
            starts, ends = words.starts[kept], words.ends[kept] + inner
            change = np.bincount(starts, minlength=len(words.data) + 1) - np.bincount(ends, minlength=len(words.data) + 1)
            blank = (words.data >= 9) & (words.data <= 13)
            out = np.where(blank, np.uint8(32), words.data)[np.cumsum(change)[:-1] > 0]
            lengths = np.bincount(text, weights=ends - starts, minlength=n_texts).astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.rows.start, n_texts),
                    pa.array(n_words),
                    pa.array(n_words - np.bincount(text, minlength=n_texts)),
                    pa.StringArray.from_buffers(n_texts, pa.py_buffer(offsets), pa.py_buffer(out)),
                ],
                names=["id", "n_words", "n_removed", "kept"],
            )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowded: int = CROWDED
) -> DataFrame:
    """Id, ``n_words``, ``n_removed`` and ``kept`` (the remaining words, one space apart).

    Windows are judged on the texts as given, not on what is left of them. ``crowded``
    bounds what is sorted together; it changes no result.

    * NULL, empty and blank texts have no words; texts under 13 words lose none.
    * Rows that share an id count as one document; every row is returned.
    * Rows with a NULL id count as one document after all others.
    * An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")
    )
    copies = (
        texts.select("id", *[h.alias(n) for h, n in zip(key128(F.col("body")), ("h1", "h2"))])
        .groupBy("h1", "h2")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id")
        .select("h1", "h2", "first_id")
    )
    copied = (
        texts.select("id", *[h.alias(n) for h, n in zip(key128(F.col("body")), ("h1", "h2"))])
        .join(copies, ["h1", "h2"])
        .where("id > first_id")
        .groupBy("id")
        .agg(F.collect_set("h1").alias("copied"))
    )
    copied = cut_lineage(copied)
    is_copy = F.coalesce(F.array_contains("copied", F.xxhash64("body")), F.lit(False))
    texts = texts.join(copied.hint("shuffle_hash"), "id", "left").select("id", "body", is_copy.alias("is_copy"))
    fresh = texts.where("NOT is_copy").select("id", "body")

    minimisers = fresh.mapInArrow(_minimisers, "id long, minimiser long")
    shared = (
        minimisers.groupBy("minimiser")
        .agg(F.min("id").alias("lowest"), F.max("id").alias("highest"), F.count("*").alias("stretches"))
        .where("lowest < highest")
        .select("minimiser", F.when(F.col("stretches") > crowded, F.col("minimiser")).alias("crowded"))
    )
    by_text = (
        minimisers.join(shared, "minimiser")
        .groupBy("id")
        .agg(F.collect_set("minimiser").alias("shared"), F.collect_set("crowded").alias("crowded"))
    )
    suspects = fresh.join(by_text.hint("shuffle_hash"), "id").select(
        "id", F.xxhash64("body").alias("text_hash"), "body", "shared", "crowded"
    )
    holders = (
        suspects.mapInArrow(_distinct, "bucket long, packed string, id long, times long")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_first_holders, "bucket long, packed string, holders array<long>")
        .select("bucket", F.xxhash64("packed").alias("packed_hash"), "holders")
    )
    stretches = suspects.mapInArrow(
        _packed, "id long, text_hash long, bucket long, first int, packed string"
    ).select("id", "text_hash", "bucket", F.xxhash64("packed").alias("packed_hash"), "first")
    repeated = F.filter(
        F.transform("holders", lambda holder, k: F.when(holder < F.col("id"), F.col("first") + k)), lambda at: at.isNotNull()
    )
    covered = (
        stretches.join(holders, ["bucket", "packed_hash"])
        .select("id", "text_hash", repeated.alias("windows"))
        .where(F.size("windows") > 0)
        .groupBy("id")
        .agg(F.collect_list(F.struct("text_hash", "windows")).alias("found"))
    )
    own = F.filter("found", lambda x: x["text_hash"] == F.xxhash64("body"))
    windows = F.coalesce(F.flatten(F.transform(own, lambda x: x["windows"])), F.array().cast("array<int>"))
    return (
        texts.join(covered.hint("shuffle_hash"), "id", "left")
        .select("id", "body", windows.alias("windows"), "is_copy")
        .mapInArrow(_cut_out, "id long, n_words long, n_removed long, kept string")
        .select(F.when(F.col("id") != LAST_ID, F.col("id")).alias(id_col), "n_words", "n_removed", "kept")
    )
