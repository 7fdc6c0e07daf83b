"""Relational operators, bulk changes, views and JSON helpers on small rows built here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerframe.functions import json_ops
from ledgerframe.operators import changes, relational, views
from ledgerframe.operators.schema import TableSpec, add_column, change_column_type, drop_column, type_change_violations

T0 = dt.datetime(2026, 1, 1)


def _emp(spark):
    rows = [(1, "A", 10, 100), (2, "B", 10, 200), (3, "C", None, 50), (4, "D", 20, None), (5, "E", 99, 70)]
    return spark.createDataFrame(rows, "id long, name string, dept int, salary int")


def _dept(spark):
    return spark.createDataFrame([(10, "X"), (20, "Y"), (30, "Z")], "dept_id int, dname string")


def test_not_in_any_and_reconcile(spark):
    emp, dept = _emp(spark), _dept(spark)
    got = {r.id for r in relational.subquery_not_in(emp, "dept", dept, "dept_id").collect()}
    assert got == {5}                                     # NULL dept never returned
    with_null = dept.unionByName(spark.createDataFrame([(None, "N")], "dept_id int, dname string"))
    assert relational.subquery_not_in(emp, "dept", with_null, "dept_id").count() == 0
    assert {r.id for r in relational.subquery_any(emp, "salary", emp.where("dept = 10"), "salary").collect()} == {2}
    assert relational.subquery_any(emp, "salary", emp.where("dept = 77"), "salary").count() == 0
    rec = {(r.side, r.id, r.dept_id) for r in relational.join_reconcile(emp, dept, "dept", "dept_id").select(
        "side", "id", "dept_id").collect()}
    assert rec == {("left_only", 3, None), ("left_only", 5, None), ("right_only", None, 30)}


def test_filter_placement_in_outer_join(spark):
    emp, dept = _emp(spark), _dept(spark)
    on = F.col("dept") == F.col("dept_id")
    kept = relational.join_filter_placement(emp, dept, on, F.col("dname") == "X", at="on")
    dropped = relational.join_filter_placement(emp, dept, on, F.col("dname") == "X", at="where")
    assert kept.count() == 5 and dropped.count() == 2


def test_interval_and_asof_joins(spark):
    dim = spark.createDataFrame([
        ("USD", 1, 2.0, T0, None), ("USD", 2, 3.0, T0 + dt.timedelta(days=5), T0 + dt.timedelta(days=9)),
        ("EUR", 3, 4.0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)),
    ], "cur string, rid int, rate double, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame([
        (1, "USD", T0 + dt.timedelta(days=6)), (2, "USD", T0 + dt.timedelta(days=10)),
        (3, "EUR", T0), (4, "RUB", T0),
    ], "fid long, cur string, t timestamp_ntz")
    inter = relational.join_interval(facts, dim, "cur", "t")
    assert sorted((r.fid, r.rid) for r in inter.collect() if r.rid is not None) == [(1, 1), (1, 2), (2, 1)]
    asof = {r.fid: r.rid for r in relational.join_asof(facts, "fid", dim, "cur", "t", ["valid_from", "rid"]).collect()}
    assert asof == {1: 2, 2: 1, 3: None, 4: None}


def test_sets_top_one_and_string_agg(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(2,), (3,), (None,)], "v int")
    assert sorted(r.v for r in relational.set_union(a, b).collect() if r.v is not None) == [1, 2, 3]
    assert relational.set_union_all(a, b).count() == 7
    assert {r.v for r in relational.set_intersect(a, b).collect()} == {2, None}
    assert {r.v for r in relational.set_except(a, b).collect()} == {1}
    emp = _emp(spark)
    top = {r.dept: r.id for r in relational.top_one_per_group(emp, "dept", [F.col("salary")], "id").collect()}
    assert top[10] == 2 and top[20] == 4
    joined = {r.dept: r.joined for r in relational.agg_string(emp, ["dept"], F.col("name")).collect()}
    assert joined[10] == "A, B"
    counts = {r.dept_id: r.matches for r in relational.agg_count_matches(_dept(spark), emp.withColumnRenamed(
        "dept", "dept_id"), "dept_id").collect()}
    assert counts == {10: 2, 20: 1, 30: 0}


def test_bulk_changes(spark):
    emp = _emp(spark)
    raised = {r.id: r.salary for r in changes.update_where(
        emp, {"salary": F.col("salary") + 1}, F.col("dept") == 10).collect()}
    assert raised == {1: 101, 2: 201, 3: 50, 4: None, 5: 70}
    assert {r.id for r in changes.delete_where(emp, F.col("salary") > 60).collect()} == {3, 4}
    rest, moved = changes.archive_rows(emp, F.col("salary") > 60)
    assert rest.count() + moved.count() == emp.count()
    new = spark.createDataFrame([(None, "F", 10, 1), (None, "G", 20, 2)], "id long, name string, dept int, salary int")
    serial = changes.insert_serial(emp, new, "id", ["name"])
    assert sorted(r.id for r in serial.collect()) == [1, 2, 3, 4, 5, 6, 7]
    again = changes.insert_if_absent(emp, emp.where("id <= 2").unionByName(
        spark.createDataFrame([(9, "Z", 1, 1)], emp.schema)), ["id"])
    assert again.count() == 6 and changes.insert_if_absent(again, again, ["id"]).count() == 6
    clash = spark.createDataFrame([(9, "Z", 1, 1), (9, "Y", 1, 1)], emp.schema)
    with pytest.raises(ValueError, match="share the key"):
        changes.insert_if_absent(emp, clash, ["id"])
    src = spark.createDataFrame([(1, 555)], "id long, new_salary int")
    upd = {r.id: r.salary for r in changes.update_from(emp, src, "id", {"salary": "new_salary"}).collect()}
    assert upd[1] == 555 and upd[2] == 200
    diff = {(r.id, r.change) for r in changes.change_returning(emp, changes.update_where(
        emp, {"salary": F.lit(0)}, F.col("id") == 1).where("id != 5"), "id").collect()}
    assert diff == {(1, "UPDATE"), (5, "DELETE")}
    spec = TableSpec(emp.schema).with_default("salary", 42)
    with_def = changes.insert_with_defaults(spec, emp, spark.createDataFrame([(8, "H")], "id long, name string"))
    assert with_def.where("id = 8").first().salary == 42


def test_views_and_schema_changes(spark):
    emp = _emp(spark)
    v = views.view_define("tmp_dept10", emp.where("dept = 10"))
    assert v.count() == 2 and views.view_drop(spark, "tmp_dept10")
    base = views.view_write_through(emp, F.col("dept") == 10, {"salary": F.lit(1)}, F.col("salary") > 150)
    assert {r.id: r.salary for r in base.collect()}[2] == 1
    ok, bad = views.view_check_option(emp, F.col("dept") == 10)
    assert ok.count() == 2 and bad.count() == 3
    migrated = change_column_type(drop_column(add_column(emp, "grade", "string", "std"), "name"), "salary", "bigint")
    assert migrated.columns == ["id", "dept", "salary", "grade"] and dict(migrated.dtypes)["salary"] == "bigint"
    assert type_change_violations(emp.withColumn("s", F.lit("12a")), "s", "int", "id").count() == 5


def test_json_helpers(spark):
    docs = spark.createDataFrame([
        (1, '{"a": 1, "b": "x", "c": true}'), (2, '{"a": "1", "b": "x"}'), (3, "not json"),
    ], "id long, doc string")
    hit = {r.id for r in docs.where(json_ops.json_contains(F.col("doc"), {"a": 1, "b": "x"})).collect()}
    assert hit == {1}
    assert docs.select(json_ops.json_get_text(F.col("doc"), "b")).first()[0] == "x"
    post = {(r.key, r.value, r.id) for r in json_ops.json_postings(docs.where("id = 2"), "id", "doc").collect()}
    assert post == {("a", "1", 2), ("b", "x", 2)}
    arr = spark.createDataFrame([(1, '[{"v": 10}, {"v": 20}]')], "id long, doc string")
    assert [r.position for r in json_ops.json_explode(arr, "doc").collect()] == [0, 1]
    items = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 1, None)], "g long, pos int, s string")
    out = {r.g: json.loads(r.items) for r in json_ops.json_collect(
        items, ["g"], {"s": F.col("s")}, F.col("pos")).collect()}
    assert out == {1: [{"s": "a"}, {"s": "b"}], 2: [{"s": None}]}


def test_interval_join_without_broadcast_matches(spark):
    dim = spark.createDataFrame([
        ("USD", 1, T0, None), ("USD", 2, T0 + dt.timedelta(days=5), T0 + dt.timedelta(days=9)),
        ("EUR", 3, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)),
    ], "cur string, rid int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    facts = spark.createDataFrame(
        [(i, ["USD", "EUR", "RUB"][i % 3], T0 + dt.timedelta(hours=7 * i)) for i in range(60)],
        "fid long, cur string, t timestamp_ntz",
    )
    small = {(r.fid, r.rid) for r in relational.join_interval(facts, dim, "cur", "t").collect()}
    large = {(r.fid, r.rid) for r in relational.join_interval(facts, dim, "cur", "t", max_broadcast_rows=0).collect()}
    assert small == large and any(rid is not None for _, rid in small)
