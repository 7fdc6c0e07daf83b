"""Each stage of the document preparation, on small tables made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(words))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def _kept(df) -> list[tuple]:
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))


def test_one_document_of_each_group_stays(spark):
    one, two, three = _prose(1), _prose(2), _prose(3)
    near = one + " end"
    rows = [(4, one), (5, one), (5, two), (5, two), (6, near), (7, three), (7, three), (None, three + " x"), (None, _prose(4))]
    rows += [(None, _prose(4)), (8, None), (9, ""), (10, _prose(5))]
    kept = _kept(corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, rows), ""))
    texts = [t for _, t in kept]
    assert len([t for t in texts if t in (one, near)]) == 1
    assert texts.count(two) == texts.count(_prose(4)) == texts.count(_prose(5)) == 1
    assert len([t for t in texts if t in (three, three + " x")]) == 1
    assert (8, None) in kept and (9, "") in kept and (10, _prose(5)) in kept
    unique = [(3, one), (1, near), (2, two), (9, one)]
    assert _kept(corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, unique), "")) == [(1, near), (2, two)]


def test_repeated_lines_go(spark):
    rows = [(1, "a line that is common\nfirst"), (2, "second\nA line that is common"), (3, "a line that is common"), (4, None)]
    assert _kept(corpus_pipeline.drop_repeated_lines(spark, _docs(spark, rows), "")) == [(1, rows[0][1]), (2, "second"), (4, "")]


@pytest.fixture(scope="module")
def folder(spark, scratch):
    base = os.path.join(scratch, "pipeline")
    item = " ".join(_prose(9).split()[10:40])
    rows = [(i, _prose(100 + i)) for i in range(300)] + [(900, _prose(7) + " " + item + " " + _prose(8)), (901, "too short"), (902, None)]
    rows += [(903, rows[3][1]), (3, rows[3][1])]
    _docs(spark, rows).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_poor_documents_and_benchmark_items_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {i for i, _ in _kept(corpus_pipeline.keep_good_documents(spark, docs, folder))}
    assert good == {*range(300), 900, 903}
    clean = {i for i, _ in _kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder))}
    assert clean == {*range(300), 901, 902, 903}


def test_all_stages_in_order(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    assert all(r.restored and r.n_tokens == len(r.token_ids) > 0 for r in rows)
