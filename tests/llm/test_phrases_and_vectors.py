"""Phrase mining, neighbour search and vector codes against brute-force versions.

All texts and vectors are made up for the tests, with NULLs, ties, repeated rows and
columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import codes, neighbours, phrases


def _talk(seed: int) -> list[tuple[str | None, str | None]]:
    draw = random.Random(seed)
    common = ["of", "the", "and", "Über", "new", "york", "|", "a\tb"]
    rows: list[tuple[str | None, str | None]] = [(None, "en"), ("", "en"), (" . , \n", None), ("word", "few")]
    for i in range(300):
        words = [draw.choice(common) if draw.random() < 0.6 else f"W{draw.randrange(40)}" for _ in range(draw.randint(1, 60))]
        for k in range(0, len(words), 7):
            words[k] = draw.choice(["New York City", "of the", "in spite of", "stop.", "end;\x0b"])
        rows.append((draw.choice([" ", "  "]).join(words), draw.choice(["en", "de", None])))
    return rows + rows[10:40] + [("x " * 30_000, "long")]


def _best_phrases(rows, limit: int, least: int = 10) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = defaultdict(lambda: {1: Counter(), 2: Counter(), 3: Counter()})
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            w = re.findall("[^ \t]+", piece)
            for k, seen in found[lang or "und"].items():
                seen.update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    want = []
    for lang, f in found.items():
        scored = []
        for p, a in [*f[2].items(), *f[3].items()]:
            inside = [b for t, b in f[3].items() if b >= least and len(p) == 2 and p in (t[:2], t[1:])]
            if a >= least and not any(2 * b >= a for b in inside):
                cuts = [(f[k][p[:k]], f[len(p) - k][p[k:]]) for k in range(1, len(p))]
                score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:limit], 1):
            want.append((lang, rank, phrase.decode(), -a, l, r, sum(f[1].values()), -score))
    return sorted(want)


@pytest.mark.parametrize(("limit", "first", "growth"), [(2000, 8, 8), (15, 1, 2), (40, 1, 2)])
def test_best_phrases_of_each_language(spark, monkeypatch, limit, first, growth):
    monkeypatch.setattr(phrases, "FIRST_FRONTIER", first)
    monkeypatch.setattr(phrases, "GROWTH", growth)
    rows = _talk(4)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, w0 string, f long").repartition(3)
    assert sorted(map(tuple, phrases.mine_phrases(docs, limit=limit).collect())) == _best_phrases(rows, limit)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [(3 * 10**12 + 1, 7 * 10**12, 5 * 10**12 + 3), (10, 10, 10), (10, 31, 37)]
    got = spark.createDataFrame(cases, "a long, l long, r long").select("a", phrases.score(F.col("a"), F.col("l"), F.col("r")).alias("s"))
    assert [r.s for r in got.collect()] == [10**6 * a * a // (l * r) for a, l, r in cases]


def _vectors(spark, n: int, width: int = 24):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(n, width)).astype(np.float32)
    x[50:80] = x[7]  # equal vectors, more than are asked for
    x[90:120] = x[8] + draw.normal(size=(30, width)).astype(np.float32) / 100
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * width, [None] * width, [float("nan")] + [1.0] * (width - 1), [float("inf")] * width, [1.0, 2.0]]
    rows += [(1000 + 100 * k, v, 7, "x") for k, v in enumerate(odd)] + [rows[3], (None, x[0].tolist(), 1, "x")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label long, key string").repartition(4)


def _usable(df, width: int = 24):
    rows = [(r.vec_id, r.label, r.embedding) for r in df.collect() if r.embedding is not None and None not in r.embedding]
    rows = [(i, label, np.array(v + [0.0] * (width - len(v)))) for i, label, v in rows]
    return sorted((r for r in rows if np.isfinite(r[2]).all()), key=lambda r: (r[0] is None, r[0]))


@pytest.mark.parametrize("block", [neighbours.BLOCK_ROWS, 5])
def test_neighbours_are_nearly_all_found(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    df = _vectors(spark, 600)
    found = defaultdict(dict)
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0).collect():
        found[r.query_id][r["rank"]] = (r.score, r.vec_id)
    known = {i: v for i, _, v in _usable(df) if i is not None and v.any()}
    assert set(found) == {i for i in known if i % 10 == 0} and 1600 in found
    hits = 0
    for query, near in found.items():
        away = sorted((float(np.sqrt(((v - known[query]) ** 2).sum())), i) for i, v in known.items() if i != query)
        assert sorted(near) == list(range(1, 11))
        got = [near[k] for k in range(1, 11)]
        assert got == sorted(got) and query not in {i for _, i in got}
        exact = {i: d for d, i in away}
        assert all(d == pytest.approx(exact[i], abs=1e-12) for d, i in got)
        hits += len({i for _, i in got} & {i for _, i in away[:10]})
        if query in range(50, 80):
            assert [i for _, i in got] == [i for i in [7, *range(50, 80)] if i != query][:10]
    assert hits >= 0.9 * 10 * len(found)


def test_few_or_no_vectors(spark):
    df = _vectors(spark, 200)
    few = neighbours.nearest_neighbours(df.where("vec_id < 4").distinct(), F.col("vec_id") == 2).collect()
    assert sorted((r["rank"], r.query_id) for r in few) == [(1, 2), (2, 2), (3, 2)]
    assert neighbours.nearest_neighbours(df.limit(0), F.col("vec_id") == 2).count() == 0
    assert codes.encode_vectors(df.limit(0)).count() == 0


def test_codes_match_plain_training(spark):
    df = _vectors(spark, 400)
    rows = _usable(df)
    x = np.floor(4096 * np.stack([v for _, _, v in rows])).astype(np.int64).reshape(len(rows), 8, 3)
    books = x[:16].transpose(1, 0, 2).copy()
    away = lambda: ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
    for _ in range(6):
        chosen = away().argmin(axis=2)
        for p in range(8):
            for k in range(16):
                if (chosen[:, p] == k).any():
                    members = x[chosen[:, p] == k, p]
                    books[p, k] = members.sum(axis=0) // len(members)
    chosen, errors = away().argmin(axis=2), away().min(axis=2).sum(axis=1).tolist()
    by_label = Counter()
    for (_, label, _), error in zip(rows, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = Counter((i, "".join(f"{c:02x}" for c in chosen[k]), errors[k], by_label[label], digest) for k, (i, label, _) in enumerate(rows))
    assert Counter(map(tuple, codes.encode_vectors(df).collect())) == want


def test_tree_finds_the_first_of_the_nearest_entries():
    draw = np.random.default_rng(2)
    for size in (1, 4, 5, 40, 200):
        book, points = draw.integers(-3, 4, (size, 4)), draw.integers(-4, 5, (3000, 4))  # many ties and repeated entries
        index, away = codes.find_nearest(codes.build_tree(book), book, points)
        exact = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        assert (index == exact.argmin(axis=1)).all() and (away == exact.min(axis=1)).all()
