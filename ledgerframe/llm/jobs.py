"""Corpus jobs over the tables of a folder, each taking ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import (
    chats,
    codes,
    contamination,
    line_dedup,
    neighbours,
    passages,
    phrases,
    pieces,
    quality_rules,
    secrets,
    similarity,
    token_counts,
    warc,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def dedup_document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and a digest of each document after lines held elsewhere are gone."""
    kept = line_dedup.dedup_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judge_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts and the quality verdict of each document."""
    docs, labels = (_table(spark, base_dir, t) for t in ("documents", "labels"))
    return quality_rules.judge(docs, labels).drop("text_hash")


def find_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    docs, items = (_table(spark, base_dir, t) for t in ("documents", "benchmark"))
    return contamination.find_items(docs, items).drop("text_hash")


def count_document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of each document; the tokenizer folder defaults to TOKENIZER_DIR."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), model)


def remove_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and a digest of each document after passages held earlier are gone."""
    left = passages.remove_repeated_passages(_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def render_logged_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each conversation in its longest logged form, rendered for training."""
    return chats.render_conversations(_table(spark, base_dir, "conversations"))


def link_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return similarity.link_documents(_table(spark, base_dir, "documents"))


def archive_web_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page as its record in a web archive describes it, after a round trip."""
    return warc.archive_pages(_table(spark, base_dir, "pages"))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document of ``docs``, and whether decoding restores its text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs.select("doc_id", "text"), model), model)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), restored.alias("restored"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding restores its text."""
    return encode_texts(_table(spark, base_dir, "documents"))


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def mine_document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best collocations of each language in the documents."""
    return phrases.mine_phrases(_table(spark, base_dir, "documents"))


def compress_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """A short code of each vector, and the error that comes with it."""
    return codes.encode_vectors(_table(spark, base_dir, "embeddings"))


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate secret in the documents with the forest's verdict."""
    return secrets.scan(_table(spark, base_dir, "documents"))
