"""Generic operators on small rows built here, with repeated keys and nulls."""

from __future__ import annotations

from pyspark.sql import functions as F

from flatloom.operators import nested


def test_unnest_inner_and_outer(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, None)], "id int, xs array<string>")
    assert nested.unnest(df, "xs", "x", "i").count() == 2
    assert nested.unnest(df, "xs", "x", outer=True).count() == 4


def test_auto_flatten_never_crosses_sibling_arrays(spark):
    df = spark.createDataFrame(
        [("t", [1, 2, 3], [{"a": "x", "b": [10, 20]}, {"a": None, "b": None}], {"c": "s"})],
        "id string, xs array<int>, ys array<struct<a:string,b:array<int>>>, z struct<c:string>")
    rows = {(r["path"], r["position"], r["value"]) for r in nested.auto_flatten(df, ["id"]).collect()}
    assert ("z/c", "", "s") in rows
    assert {r for r in rows if r[0] == "xs/[]"} == {("xs/[]", "0", "1"), ("xs/[]", "1", "2"), ("xs/[]", "2", "3")}
    assert {r for r in rows if r[0] == "ys/[]/b/[]"} == {("ys/[]/b/[]", "0/0", "10"), ("ys/[]/b/[]", "0/1", "20")}
    assert len(rows) == 1 + 3 + 2 + 2


def test_rename_prefix_and_strip(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, c int")
    renamed = nested.rename_dotted(df)
    assert renamed.columns == ["a-b", "c"]
    assert nested.strip_prefix(nested.prefix_columns(renamed, "f_", ["c"]), "f_").columns == ["a-b", "c"]


def test_preview_rows_orders_nulls_first(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",)], "k string")
    assert [r[0] for r in nested.preview_rows(df, 2, ["k"]).collect()] == [None, "a"]


def test_lift_and_null_filter(spark):
    df = spark.createDataFrame([({"x": 1, "y": None},), (None,)], "s struct<x:int,y:int>")
    lifted = nested.lift_struct_fields(df, "s", ["x", "y"], "s_")
    assert [r["s_x"] for r in nested.null_filter(lifted, "s_x", keep_null=False).collect()] == [1]
    assert nested.null_filter(lifted, F.col("s_y"), keep_null=True).count() == 2
