"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flatloom.functions import columns as C
from flatloom.sources.captures import body_decode


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_first_element_is_null_for_null_and_empty(spark):
    got = _one(spark, C.first_element("a"), [(["x", "y"],), ([],), (None,)], "a array<string>")
    assert got == ["x", None, None]


def test_segment_ref_accepts_digits_only(spark):
    got = _one(spark, C.segment_ref("s"), [("0",), ("12",), ("1.5",), ("x",), (None,), (" 1",)], "s string")
    assert got == [0, 12, None, None, None, None]


def test_kvp_value_prefers_the_number(spark):
    got = _one(spark, C.kvp_value("n", "s"), [("500", "a"), (None, "b"), (None, None)], "n string, s string")
    assert got == ["500", "b", None]


def test_seat_type_code_and_short_ids(spark):
    got = _one(spark, C.seat_type_code("p"), [("012STW",), ("12",), (None,)], "p string")
    assert got == ["STW", "", None]


def test_annotation_label(spark):
    names = [("__rule_ptable_row_1GL",), ("rfisc",), ("BE 7Day",), ("_rule_ptable_row_2AB",)]
    assert _one(spark, C.annotation_label("n"), names, "n string") == ["1GL", "rfisc", "BE 7Day", "_rule_ptable_row_2AB"]
    kept = _one(spark, C.is_kept_annotation("n"), names + [("__rule_ptable_id_1GL",)], "n string")
    assert kept == [True, True, True, False, False]


def test_valid_price(spark):
    texts = [("12",), ("12.5",), ("12.50",), ("12.",), ("12.345",), ("",), ("1,00",), ("-1",), (None,)]
    assert _one(spark, C.valid_price("p"), texts, "p string") == [True, True, True, True, False, False, False, False, None]


def test_array_helpers(spark):
    df = spark.createDataFrame([([1, 0, 1], [["a"], None, ["b", "c"]])], "f array<int>, v array<array<string>>")
    row = df.select(C.array_length("f"), C.array_sum("f"), C.array_flatten("v")).first()
    assert tuple(row) == (3, 2, ["a", "b", "c"])


def test_capture_day_from_path(spark):
    paths = [("offers/3/2026/06/11/120500.avro",), ("offers/1/2026/06/04/152500",), ("nodate",)]
    assert _one(spark, C.capture_day("p"), paths, "p string") == [dt.date(2026, 6, 11), dt.date(2026, 6, 4), None]


def test_body_decode_replaces_each_maximal_invalid_sequence(spark):
    # Made up for the test: bodies with a truncated multi-byte character and stray continuation bytes.
    bodies = [b'{"a":"caf\xc3\xa9"}', b'{"a":"\xe2\x82"}', b"\x80\x80ok", b"", None]
    rows = body_decode(spark.createDataFrame([(b,) for b in bodies], "body binary")).collect()
    want = [None if b is None else b.decode("utf-8", "replace") for b in bodies]
    assert [r["body_text"] for r in rows] == want
    assert [r["body_bytes"] for r in rows] == [None if b is None else len(b) for b in bodies]


def test_utc_date_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 6, 1, 23, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(C.utc_date(F.col("t"))).first()[0] == dt.date(2026, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
