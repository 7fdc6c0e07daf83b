"""Search of JSON objects by the fields and values they hold, through an inverted index.

The index has one row per field of each document: a term, which spells out the field
and its value, and the document's columns. It is stored in the order of terms, so a
search reads the lists of its own terms and skips the rest by the files' statistics.
Lists are read from the rarest term on. Only that one is read with all its columns; the
others just confirm the documents found so far.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.storage import write_table


def _terms(doc: Column) -> Column:
    """Terms of a JSON object: field and value, numbers written alike when equal."""

    def term(entry: Column) -> Column:
        value = entry["value"]
        exact = F.try_variant_get(value, "$", "decimal(38,18)").cast("string")
        plain = F.regexp_replace(F.regexp_replace(exact, r"(\.\d*?)0+$", "$1"), r"\.$", "")
        number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        text = F.when(number, F.coalesce(plain, F.to_json(value))).otherwise(F.to_json(value))
        return F.concat(F.to_json(F.array(entry["key"])), text)

    fields = F.map_entries(F.try_parse_json(doc).cast("map<string,variant>"))
    return F.transform(fields, term)


def write_index(docs: DataFrame, id_col: str, doc_col: str, path: str, files: int | None = None) -> None:
    """Store the index of ``docs`` at ``path``; ``id_col`` is unique. NULL documents have no terms.

    A term that very many documents hold is spread over several files.
    """
    rows = docs.select(F.explode(_terms(F.col(doc_col))).alias("term"), *docs.columns)
    n = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    write_table(rows.repartitionByRange(n, "term", id_col).sortWithinPartitions("term", id_col), f"{path}/lists")
    write_table(rows.groupBy("term").agg(F.count("*").alias("n")).sort("term"), f"{path}/sizes")


def search(spark: SparkSession, path: str, searches: Mapping[str, Mapping[str, object]], id_col: str) -> DataFrame:
    """``search`` and the documents that hold every field of it with an equal value of the same type.

    An empty search finds nothing.
    """
    asked = spark.createDataFrame([(name, json.dumps(fields)) for name, fields in searches.items()], "search string, doc string")
    wanted = {r.search: list(r.terms) for r in asked.select("search", _terms(F.col("doc")).alias("terms")).collect()}
    every = sorted({t for terms in wanted.values() for t in terms})
    sizes = {r.term: r.n for r in spark.read.parquet(f"{path}/sizes").where(F.col("term").isin(every)).collect()}
    lists = spark.read.parquet(f"{path}/lists")
    found = lists.limit(0).withColumn("search", F.lit(""))
    for name, terms in wanted.items():
        if not terms or any(t not in sizes for t in terms):
            continue  # a field or value that no document has
        rarest, *others = sorted(terms, key=sizes.__getitem__)
        hits = lists.where(F.col("term") == rarest)
        for term in others:
            hits = hits.join(lists.where(F.col("term") == term).select(id_col), id_col, "left_semi")
        found = found.unionByName(hits.withColumn("search", F.lit(name)))
    return found.select("search", *[c for c in lists.columns if c != "term"])
