"""Preparation of the documents table for training, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is
written and read again before the next stage. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import contamination, jobs, line_dedup, quality_rules, similarity
from ledgerframe.session import checkpoint_root


#: Ids of documents lie below this number.
SPARE_IDS = 1 << 62


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id and text (by its hash) ``gone`` names."""
    same = docs["doc_id"].eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["text_hash"])
    return docs.join(gone, same, "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    rejected = quality_rules.judge(docs, labels).where("NOT kept").select("doc_id", "text_hash").distinct()
    return _without(docs, rejected)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds; documents left without text go."""
    kept = line_dedup.dedup_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return kept.select(*docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _with_nodes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_node``, a number for each pair of id and text, and ``_shared``.

    The node is the id itself wherever a single row has it. Rows that share an id, or
    have none, are told apart by a hash beyond all ids.
    """
    ids = docs.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id")
    marked = docs.join(ids, docs["doc_id"] == ids["_id"], "left")
    shared = F.col("_id").isNotNull() | F.col("doc_id").isNull()
    spare = F.lit(SPARE_IDS) + F.pmod(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))), F.lit(SPARE_IDS - 1))
    return marked.withColumn("_shared", shared).withColumn("_node", F.when(shared, spare).otherwise(F.col("doc_id"))).drop("_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, if ids are unique.

    Rows that share an id are judged by their own texts; of repeated rows one stays.
    """
    marked = _with_nodes(docs)
    linked = similarity.link_documents(marked.select("_node", "text"), "_node")
    gone = linked.where("_node <> class_id").select(F.col("_node").alias("_gone")).distinct()
    once = marked.where("NOT _shared").union(marked.where("_shared").dropDuplicates(["_node"]))
    return once.join(gone, once["_node"] == gone["_gone"], "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _without(docs, contamination.find_items(docs, items).select("doc_id", "text_hash").distinct())


def encode_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding restores its text."""
    return jobs.encode_texts(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("similarity join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is a table in shared storage."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
