"""The versioned flat table, checked against flattening all captures up to each version."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from flatloom import jobs
from flatloom.functions.columns import capture_day
from flatloom.plans.messages import choose_captured_messages
from flatloom.plans.offers import flatten_offers
from flatloom.plans.versions import OfferVersions
from flatloom.session import work_path


def day():
    return capture_day("capture_path")


def rows_of(frame) -> Counter:
    return Counter(map(str, frame.collect()))


@pytest.fixture(scope="module")
def captures(spark):
    """Captures in which every third message returns on the last day with another body, sometimes without pricings."""
    rows = jobs.captures(spark, tables_dir("sf0.001"))
    last = rows.agg(F.max(day())).first()[0]
    text = F.col("body").cast("string")
    changed = F.when(F.col("event_id") % 2 == 0, F.regexp_replace(text, '"response.pricings"', '"response.none"')).otherwise(
        F.regexp_replace(text, '"request.criteria.salesCity"', '"city"'))
    again = rows.filter(F.col("event_id") % 3 == 0).withColumns({
        "body": F.concat(F.lit(" "), changed).cast("binary"), "event_id": F.col("event_id") + 10**12,
        "capture_path": F.lit(f"offers/0/{last:%Y/%m/%d}/235959.avro")})
    return rows.unionByName(again).checkpoint()


def flattened(captures, codes, until):
    return flatten_offers(choose_captured_messages(captures.filter(day() <= F.lit(until))), codes)


def test_every_version_equals_flattening_the_captures_so_far(spark, captures):
    codes = jobs.seat_codes(spark, tables_dir("sf0.001"))
    table = OfferVersions(spark, work_path(spark, "versions"), codes)
    days = sorted(r[0] for r in captures.select(day()).distinct().collect())
    assert table.read().count() == 0
    assert table.merge(captures.filter(day() < F.lit(days[-1])), day()) == list(range(1, len(days)))
    before = rows_of(table.read())
    assert before == rows_of(flattened(captures, codes, days[-2]))

    # A merge that has written its data but not its manifest shows nothing.
    publish, table._publish = table._publish, lambda *_: None
    table.merge(captures, day())
    assert rows_of(table.read()) == before and len(table.versions()) == len(days) - 1
    table._publish = publish

    assert table.merge(captures, day()) == [len(days)] and table.merge(captures, day()) == []
    states = {0: {}}
    for version in (1, len(days) - 1, len(days)):
        found = table.read(version)
        assert rows_of(found) == rows_of(flattened(captures, codes, days[version - 1]))
        states[version] = {t: sorted(map(str, rows)) for t, rows in found.groupBy("transactionId").agg(
            F.collect_list(F.struct(*found.columns))).collect()}
    history = {r.version: r for r in table.history().collect()}
    assert set(history) == set(range(1, len(days) + 1))
    for version, earlier in ((1, 0), (len(days), len(days) - 1)):
        old, new, r = states[earlier], states[version], history[version]
        assert r.transactions == len(new) and r.flat_rows == table.read(version).count()
        assert r.new_transactions == len(new.keys() - old.keys()) and r.dropped_transactions == len(old.keys() - new.keys())
        assert r.changed_transactions == sum(old[t] != new[t] for t in old.keys() & new.keys())
    assert history[len(days)].changed_transactions and history[len(days)].dropped_transactions

    table.go_back(len(days) - 1)
    assert rows_of(table.read()) == before
    with pytest.raises(ValueError):
        table.read(len(days))
    assert table.merge(captures, day()) == [len(days)]
    assert table.read().count() == history[len(days)].flat_rows


def test_two_merges_cannot_publish_the_same_manifest(spark):
    table = OfferVersions(spark, work_path(spark, "versions"), ["AAA"])
    table._publish(1, {"versions": [], "schema": None})
    with pytest.raises(RuntimeError):
        table._publish(1, {"versions": [], "schema": None})


def test_chosen_bodies_are_stored_in_small_row_groups(spark):
    """A reader holds up to a row group of bodies in memory. The messages are made up and hard to compress."""
    noise = F.transform(F.sequence(F.lit(1), F.lit(600)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256))
    body = F.to_json(F.struct(F.col("id").cast("string").alias("request.transactionId"), F.array_join(noise, "").alias("noise")))
    captures = spark.range(0, 300, 1, 1).select(
        F.col("id").alias("event_id"), F.lit("offers/0/2026/06/01/000000.avro").alias("capture_path"), body.cast("binary").alias("body"))
    root = work_path(spark, "versions")
    OfferVersions(spark, root, jobs.seat_codes(spark, tables_dir("sf0.001"))).merge(captures, F.lit(1))
    files = [pq.ParquetFile(f).metadata for f in Path(root.removeprefix("file:")).glob("choices/**/*.parquet")]
    groups = [f.row_group(i) for f in files for i in range(f.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 300
    assert max(g.total_byte_size for g in groups) < 8 << 20
