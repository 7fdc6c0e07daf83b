"""Removal of lines that other documents hold already.

Documents arrive in batches of ascending id. The keys of all lines seen so far
lie in sorted runs on several levels; a batch is merged against the runs, lines
whose keys are there already go, and the batch's new keys become a run of their
own. When a level holds ``FANOUT`` runs they are merged into one run of the next
level, so a batch meets a number of runs that grows with the logarithm of the
number of batches.

A line's key is the line without ASCII white space at both ends and with A-Z in
lower case. Keys shorter than ``min_chars`` code points are never removed.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.columns import key128, strip
from ledgerframe.session import checkpoint_root, cut_lineage

FANOUT = 2
LAST_ID = (1 << 63) - 1


def _line_key(bare: Column) -> Column:
    ascii_only = F.octet_length(bare) == F.length(bare)
    lowered = F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(ascii_only, F.lower(bare)).otherwise(lowered)


class LineRuns:
    """Levelled sorted runs of line keys in a folder of shared storage.

    Runs that a merge has replaced stay in the folder, so a reader that began
    before the merge can still finish.
    """

    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder
        self.levels: list[list[str]] = []

    def seen(self) -> DataFrame | None:
        """All keys of all runs; every key lies in exactly one run."""
        paths = [p for level in self.levels for p in level]
        if not paths:
            return None
        return self.spark.read.schema("h1 long, h2 long, is_new boolean").parquet(*paths).where("is_new").select("h1", "h2")

    def add(self, keys: DataFrame) -> DataFrame:
        """Merge a batch's keys (h1, h2, first_id, last_id) into the runs.

        Returns the keys that cost lines in this batch: ``keeper`` is the id of
        the document that keeps them, NULL when an earlier batch does.
        """
        seen = self.seen()
        if seen is None:
            marked = keys.withColumn("is_new", F.lit(True))
        else:
            known = seen.withColumn("known", F.lit(True))
            marked = keys.join(known, ["h1", "h2"], "left").withColumn("is_new", F.col("known").isNull()).drop("known")
        run = self._write(marked)
        self._push(run, 0)
        return (
            self.spark.read.parquet(run)
            .where(~F.col("is_new") | (F.col("first_id") < F.col("last_id")))
            .select("h1", "h2", F.when(F.col("is_new"), F.col("first_id")).alias("keeper"))
        )

    def _write(self, keys: DataFrame) -> str:
        path = f"{self.folder}/run-{uuid.uuid4().hex[:12]}"
        keys.sortWithinPartitions("h1", "h2").write.parquet(path)
        return path

    def _push(self, run: str, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) < FANOUT:
            return
        rows = self.spark.read.schema("h1 long, h2 long, is_new boolean").parquet(*self.levels[level]).where("is_new")
        merged = self._write(rows.repartition("h1", "h2"))
        self.levels[level] = []
        self._push(merged, level + 1)


def _cuts(docs: DataFrame, id_col: str, batches: int) -> list[int]:
    """Ids that split ``docs`` into about equal batches."""
    shares = [k / batches for k in range(1, batches)]
    found = docs.agg(F.percentile_approx(F.col(id_col), shares, 1000)).first()[0]
    return sorted(set(found or []))


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the sorted positions ``gone``, joined again."""
    start = lambda k: F.coalesce(F.get(gone, k - 1) + 1, F.lit(0))
    end = lambda k: F.coalesce(F.get(gone, k), F.size(lines))
    pieces = F.transform(
        F.sequence(F.lit(0), F.size(gone)), lambda k: F.slice(lines, start(k) + 1, end(k) - start(k))
    )
    return F.array_join(F.flatten(pieces), "\n")


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, batches: int = 4
) -> DataFrame:
    """``docs`` with repeated lines removed, plus ``n_lines`` and ``n_dropped``.

    A key found in at least two documents keeps its lines only in the document
    with the smallest id. Repeats within that document stay. ``n_lines`` counts
    the lines before removal.

    * A NULL or empty text is one empty line and comes back as an empty text.
    * Rows that share an id count as one document; every row is returned.
    * Rows with a NULL id count as one document after all others.
    * Columns named ``n_lines`` or ``n_dropped`` are replaced; others pass through.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, f"{checkpoint_root(spark)}/line-runs-{uuid.uuid4().hex[:12]}")
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id")
    body = F.coalesce(F.col(text_col), F.lit("")).alias("body")
    edges = [None, *_cuts(docs, id_col, batches), None]
    gone = None
    for low, high in zip(edges, edges[1:]):
        batch = docs if low is None else docs.where((F.col(id_col) > low) | F.col(id_col).isNull())
        batch = batch if high is None else batch.where(F.col(id_col) <= high)
        lines = (
            batch.select(doc_id, body)
            .select("id", F.xxhash64("body").alias("body_hash"), F.posexplode(F.split("body", "\n")).alias("at", "line"))
            .where(F.length(strip(F.col("line"))) >= min_chars)
            .select(
                "id", "body_hash", "at",
                *[h.alias(n) for h, n in zip(key128(_line_key(strip(F.col("line")))), ("h1", "h2"))],
            )
        )
        lines = cut_lineage(lines)
        keys = lines.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        costly = runs.add(keys)
        lost = lines.join(costly, ["h1", "h2"]).where(F.col("keeper").isNull() | (F.col("keeper") != F.col("id")))
        lost = lost.select("id", "body_hash", "at")
        gone = lost if gone is None else gone.unionByName(lost)
    gone = gone.groupBy("id", "body_hash").agg(F.sort_array(F.collect_set("at")).alias("gone"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")]).alias("row"), doc_id, body
    )
    joined = rows.withColumn("body_hash", F.xxhash64("body")).join(gone, ["id", "body_hash"], "left")
    lines = F.split("body", "\n")
    kept = F.when(F.col("gone").isNull(), F.col("body")).otherwise(_without(lines, F.col("gone")))
    return joined.select(
        F.col("row").withField(f"`{text_col}`", kept).alias("row"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select("row.*", "n_lines", "n_dropped")
