"""Operators against brute-force versions on small rows built here (ties, NULLs, cycles)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerframe.operators.asof import lookup_rate, rate_segments, rates_at
from ledgerframe.operators.bands import join_time_band
from ledgerframe.operators.graph import chain_roots, components, reachable
from ledgerframe.operators.versions import latest_versions, versions_of_matches

T0 = dt.datetime(2026, 1, 1)


def test_time_band_matches_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        ts = T0 + dt.timedelta(microseconds=rng.randint(0, 600_000_000))
        rows.append((i, rng.choice([1, 2, None]), ts))
    # equal timestamps and a gap of exactly 60 seconds
    rows += [(1000, 1, T0), (1001, 1, T0), (1002, 1, T0 + dt.timedelta(seconds=60))]
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz")
    gap = 60_000_000
    got = {(r.a_id, r.b_id) for r in join_time_band(df, "k", "id", "ts", gap).collect()}
    want = set()
    for a in rows:
        for b in rows:
            if a[1] is not None and a[1] == b[1] and a[0] < b[0]:
                d = (b[2] - a[2]) / dt.timedelta(microseconds=1)
                if 0 < d < gap:
                    want.add((a[0], b[0]))
    assert got == want


def test_rate_lookup_picks_latest_valid_version(spark):
    rng = random.Random(11)
    rates = []
    for rid in range(1, 40):
        start = T0 + dt.timedelta(hours=rng.randint(0, 200))
        end = None if rng.random() < 0.2 else start + dt.timedelta(hours=rng.randint(0, 50))
        rates.append((rid, rng.choice(["USD", " usd", "EUR"]), "KZT", Decimal(rng.randint(1, 999)) / 10, start, end))
    rdf = spark.createDataFrame(
        rates, "rate_id long, from_currency string, to_currency string, rate decimal(10,6), "
        "valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    facts = [(i, rng.choice(["USD", "EUR", "RUB"]), T0 + dt.timedelta(minutes=rng.randint(0, 300 * 60)))
             for i in range(200)]
    fdf = spark.createDataFrame(facts, "id long, cur string, t timestamp_ntz")
    got = {r.id: r.fx_rate_id for r in lookup_rate(
        fdf, rate_segments(rdf), F.col("cur"), F.lit("KZT"), F.col("t")).collect()}
    for i, cur, t in facts:
        valid = [(vf, rid) for rid, a, _, _, vf, vt in rates
                 if a.strip().upper() == cur and vf <= t and (vt is None or t <= vt)]
        assert got[i] == (max(valid)[1] if valid else None)
    at = T0 + dt.timedelta(hours=100)
    fixed = {r.from_currency: r.rate_id for r in rates_at(rdf, at).collect()}
    for cur in ["USD", "EUR"]:
        valid = [(vf, rid) for rid, a, _, _, vf, vt in rates
                 if a.strip().upper() == cur and vf <= at and (vt is None or at <= vt)]
        assert fixed.get(cur) == (max(valid)[1] if valid else None)


def test_latest_versions_keeps_greatest_version(spark):
    rows = [(1, T0, "pending"), (1, T0 + dt.timedelta(hours=1), "completed"),
            (1, T0 + dt.timedelta(hours=1), "completed"), (2, T0, "failed"), (None, T0, "odd")]
    df = spark.createDataFrame(rows, "transaction_id long, recorded_at timestamp_ntz, status string")
    got = sorted((r.transaction_id, r.status) for r in latest_versions(df).collect())
    assert got == [(1, "completed"), (2, "failed")]


def test_filter_before_latest_versions_keeps_later_versions(spark):
    rows = [(1, 1, 90), (1, 2, 5), (2, 1, 5), (2, 2, 90), (3, 1, 5), (None, 1, 90), (4, 1, None)]
    df = spark.createDataFrame(rows, "transaction_id int, recorded_at int, amount int")
    near = versions_of_matches(df, F.col("amount") > 50)
    assert {r.transaction_id for r in near.collect()} == {1, 2}
    got = latest_versions(near).where("amount > 50").collect()
    assert [(r.transaction_id, r.recorded_at) for r in got] == [(2, 2)]


def test_matches_can_be_limited_to_the_values_of_a_table(spark):
    rows = [(1, 1, "a", 9), (1, 2, "b", 9), (2, 1, "b", 9), (3, 1, None, 9), (4, 1, "a", 0), (None, 1, "a", 9)]
    df = spark.createDataFrame(rows, "transaction_id int, recorded_at int, code string, amount int")
    wanted = spark.createDataFrame([("a",), ("a",), (None,)], "code string")
    near = versions_of_matches(df, F.col("amount") > 5, among=wanted)
    assert sorted(tuple(r) for r in near.select(*df.columns).collect()) == [(1, 1, "a", 9), (1, 2, "b", 9)]


def test_chain_roots_with_cycles_and_dangling(spark):
    edges = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10)]
    df = spark.createDataFrame(edges, "node long, parent long")
    got = {r.node: (r.root_id, r.depth) for r in chain_roots(df).collect()}
    assert got == {
        1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (5, 1),
        7: (None, None), 8: (None, None), 9: (None, None), 10: (None, None),
    }


def test_reachable_with_cycle(spark):
    df = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("d", "a")], "src string, dst string")
    got = {(r.src, r.dst) for r in reachable(df).collect()}
    cyc = {(x, y) for x in "abc" for y in "abc"}
    assert got == cyc | {("d", "a"), ("d", "b"), ("d", "c")}


def test_rate_lookup_without_broadcast_matches(spark):
    rng = random.Random(23)
    rates = []
    for rid in range(1, 30):
        start = T0 + dt.timedelta(days=rng.randint(0, 80))
        end = None if rng.random() < 0.3 else start + dt.timedelta(days=rng.randint(0, 40))
        rates.append((rid, rng.choice(["USD", "EUR"]), "KZT", Decimal(rng.randint(1, 999)) / 10, start, end))
    rdf = spark.createDataFrame(
        rates, "rate_id long, from_currency string, to_currency string, rate decimal(10,6), "
        "valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    facts = spark.createDataFrame(
        [(i, rng.choice(["USD", "EUR", "RUB"]), T0 + dt.timedelta(hours=rng.randint(0, 150 * 24))) for i in range(300)],
        "id long, cur string, t timestamp_ntz",
    )
    segs = rate_segments(rdf)
    args = (facts, segs, F.col("cur"), F.lit("KZT"), F.col("t"))
    shuffled = {r.id: r.fx_rate_id for r in lookup_rate(*args, broadcastable=False).collect()}
    broadcast = {r.id: r.fx_rate_id for r in lookup_rate(*args, broadcastable=True).collect()}
    assert shuffled == broadcast and any(v is not None for v in shuffled.values())


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_rates_where_many_versions_stay_open(spark):
    rng = random.Random(5)
    hour = dt.timedelta(hours=1)
    rates = []
    for i in range(60):
        start = T0 + rng.randrange(2000) * hour
        end = None if i % 2 else start + rng.randrange(-20, 1500) * hour
        rates.append((i, "USD", "KZT", Decimal(i + 1), start, end))
    facts = [(k, T0 + k * 7 * hour) for k in range(400)]
    rdf = spark.createDataFrame(
        rates, "rate_id long, from_currency string, to_currency string, rate decimal(10,6), "
               "valid_from timestamp_ntz, valid_to timestamp_ntz")
    fdf = spark.createDataFrame(facts, "id long, t timestamp_ntz")
    got = lookup_rate(fdf, rate_segments(rdf), F.lit("USD"), F.lit("KZT"), F.col("t")).collect()
    for r in got:
        valid = [(v[4], v[0]) for v in rates if v[4] <= r.t and (v[5] is None or v[5] >= r.t)]
        assert r.fx_rate_id == (max(valid)[1] if valid else None)
    assert len(got) == len(facts)


def test_closure_of_a_long_chain_with_a_cycle_takes_few_rounds(spark, monkeypatch):
    from ledgerframe.operators import graph

    cuts, cut = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: cuts.append(1) or cut(df))
    edges = [(i, i + 1) for i in range(40)] + [(40, 30), (7, 7)]
    got = {(r.src, r.dst) for r in graph.reachable(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {(i, j) for i in range(41) for j in range(41) if i < j or (i >= 30 and j >= 30) or i == j == 7}
    assert len(cuts) <= 8


def test_rows_are_not_sorted_to_mark_a_few_missing_references(spark):
    from ledgerframe.operators.quality import flag_missing_reference

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "100k")
    try:
        child, parent = spark.range(100_000).withColumnRenamed("id", "fk"), spark.range(1, 99_999)
        marked = flag_missing_reference(child, "fk", parent, "id", "unknown")
        assert "SortMergeJoin" not in marked._jdf.queryExecution().sparkPlan().toString()
        assert sorted(r.fk for r in marked.where("unknown").collect()) == [0, 99_999]
    finally:
        spark.conf.set(limit, before)
