"""Comparing wide tables, schemas of mixed fields and clashing attribute keys, on rows made up for the tests."""

from __future__ import annotations

import json
from collections import Counter

from conftest import tables_dir
from flatloom import jobs
from flatloom.plans.comparison import compare_tables
from flatloom.plans.legs import ROW_KEY
from flatloom.plans.options import key_column_names
from flatloom.session import work_path

WIDE = "k string, i int, a string, `b.c` array<string>, d double"


def test_differences_name_each_value(spark):
    left = [("x", 1, "same", ["1"], 1.0), ("x", 2, None, [], None), (None, 3, "A", ["1", "2"], 0.5), ("gone", 1, "", None, 0.0)]
    right = [("x", 1, "same", ["1"], 1.0), ("x", 2, None, None, 2.0), (None, 3, "a", ["2", "1"], 0.5), ("new", 1, "", None, 0.0),
             ("new", 2, "", None, 0.0)]
    path = work_path(spark, "differences")
    found = compare_tables(spark.createDataFrame(left, WIDE), spark.createDataFrame(right, WIDE), ["k", "i"], path)
    assert sorted(map(tuple, found.collect())) == [("a", 2, 1, 1, 2), ("b.c", 1, 2, 1, 2), ("d", 2, 1, 1, 2)]
    assert Counter(map(tuple, spark.read.parquet(path).collect())) == Counter([
        (None, 3, "a", "A", "a"), ("x", 2, "b.c", "[]", None), (None, 3, "b.c", '["1","2"]', '["2","1"]'), ("x", 2, "d", None, "2.0")])


def test_scopes_differ_as_a_plain_comparison_says(spark):
    folder = tables_dir("odd")
    found = {r[0]: tuple(r)[1:] for r in jobs.compare_flat_offers(spark, folder).collect()}
    from flatloom.plans.offers import flatten_offers
    from flatloom.plans.options import FlattenOptions

    codes, key = jobs.seat_codes(spark, folder), [*ROW_KEY, "os_id"]
    tables = [{tuple(r[k] for k in key): r for r in flatten_offers(
        jobs.chosen_messages(spark, folder), codes, FlattenOptions(keep_position=True, match=m)).collect()} for m in ("any", "all")]
    both = tables[0].keys() & tables[1].keys()
    for column in jobs.flatten_offers(spark, folder).columns[4:]:
        same = sum(tables[0][k][column] == tables[1][k][column] for k in both)
        assert found.pop(column) == (same, len(both) - same, len(tables[0]) - len(both), len(tables[1]) - len(both))
    assert not found


def captured(spark, *messages):
    rows = [(i, json.dumps(m).replace('"@', "").replace('@"', "").encode(), "ok", None) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, "event_id bigint, body binary, status string, capture_day date")


def test_keys_that_share_a_name_keep_columns_of_their_own():
    keys = ("a.b", "a_b", "A_B", "c", "a_b_2")
    names = key_column_names(keys)
    assert names[0] == "osm_a_b" and names[3] == "osm_c" and len({n.lower() for n in names}) == 5
