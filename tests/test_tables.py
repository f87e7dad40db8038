"""Capture files, the stored flat table and its maintenance, each round trip in a fresh folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from flatloom import jobs
from flatloom.functions.columns import capture_day
from flatloom.plans import tables
from flatloom.plans.messages import choose_messages
from flatloom.sources.captures import AVRO_FORMAT, avro_capture_scan, dated_globs, messages


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_avro_capture_files_read_recursively_with_and_without_extension(spark):
    captured = jobs.captures(spark, tables_dir("sf0.001")).withColumn("d", capture_day("capture_path"))
    root = _scratch()
    days = sorted(r["d"] for r in captured.select("d").distinct().collect())
    for day in days:
        folder = f"{root}/0/{day:%Y/%m/%d}"
        captured.filter(F.col("d") == F.lit(day)).drop("d").write.format(AVRO_FORMAT).save(folder)
    first = f"{root}/0/{days[0]:%Y/%m/%d}"
    avro = [n for n in os.listdir(first) if n.endswith(".avro")][0]
    os.rename(os.path.join(first, avro), os.path.join(first, avro[:-len(".avro")]))
    back = avro_capture_scan(spark, root)
    assert back.count() == captured.count()
    assert sorted(r["event_id"] for r in back.collect()) == sorted(r["event_id"] for r in captured.collect())
    some = avro_capture_scan(spark, dated_globs(root, days[:2]))
    assert some.count() == captured.filter(F.col("d").isin(days[:2])).count()


def _flat(spark, folder="sf0.001"):
    codes = jobs.seat_codes(spark, tables_dir(folder))
    return jobs.flat_rows_by_day(jobs.chosen_messages(spark, tables_dir(folder)), codes), codes


def test_write_refuses_an_existing_table_and_rewrites_without_duplicates(spark):
    flat, codes = _flat(spark)
    path = f"{_scratch()}/flat"
    tables.write_flat_table(spark, flat, path, codes)
    with pytest.raises(FileExistsError):
        tables.write_flat_table(spark, flat, path, codes)
    tables.write_flat_table(spark, flat, path, codes, overwrite=True)
    assert spark.read.parquet(path).count() == flat.count()


def test_write_validates_columns(spark):
    flat, codes = _flat(spark)
    with pytest.raises(ValueError):
        tables.write_flat_table(spark, flat.drop("catalog_tables"), f"{_scratch()}/flat", codes)


def test_reprocess_replaces_one_day_only(spark):
    flat, codes = _flat(spark)
    path = f"{_scratch()}/flat"
    tables.write_flat_table(spark, flat, path, codes)
    before = {r["capture_day"]: r["count"] for r in spark.read.parquet(path).groupBy("capture_day").count().collect()}
    day = sorted(before)[0]
    tables.reprocess_day(spark, flat, path, day, codes)
    tables.reprocess_day(spark, flat, path, day, codes)
    after = {r["capture_day"]: r["count"] for r in spark.read.parquet(path).groupBy("capture_day").count().collect()}
    assert after == before
    tables.reprocess_day(spark, flat.filter(F.col("capture_day") != F.lit(day)), path, day, codes)
    left = {r["capture_day"]: r["count"] for r in spark.read.parquet(path).groupBy("capture_day").count().collect()}
    assert left == {d: n for d, n in before.items() if d != day}


def test_merge_equals_a_full_rebuild_and_is_idempotent(spark):
    captured = jobs.captures(spark, tables_dir("sf0.01"))
    codes = jobs.seat_codes(spark, tables_dir("sf0.01"))
    cut = captured.select(F.percentile(F.unix_micros("landed_at"), 0.5)).first()[0]
    early = captured.filter(F.unix_micros("landed_at") <= cut)
    late = captured.filter(F.unix_micros("landed_at") > cut)
    path = f"{_scratch()}/flat"
    tables.write_flat_table(spark, jobs.flat_rows_by_day(choose_messages(messages(early)), codes), path, codes)
    arrived = messages(late).filter(F.col("transactionId").isNotNull()).select("transactionId").distinct()
    both = messages(early).join(arrived, "transactionId", "left_semi").unionByName(messages(late))
    new_rows = jobs.flat_rows_by_day(choose_messages(both), codes)
    tables.merge_transactions(spark, path, new_rows, arrived, codes)
    once = sorted(map(str, spark.read.parquet(path).select("transactionId", "passengerId", "seg_idx",
                                                          "resp_pricing_pricingId", "capture_day").collect()))
    tables.merge_transactions(spark, path, new_rows, arrived, codes)
    twice = sorted(map(str, spark.read.parquet(path).select("transactionId", "passengerId", "seg_idx",
                                                           "resp_pricing_pricingId", "capture_day").collect()))
    full = jobs.flat_rows_by_day(jobs.chosen_messages(spark, tables_dir("sf0.01")), codes)
    expected = sorted(map(str, full.select("transactionId", "passengerId", "seg_idx", "resp_pricing_pricingId",
                                           "capture_day").collect()))
    assert once == twice == expected


def test_date_range_reads_only_the_range(spark):
    df = jobs.flatten_offers_date_range(spark, tables_dir("sf0.01"))
    days = sorted({capture_day_of for capture_day_of in
                   [r["d"] for r in jobs.captures(spark, tables_dir("sf0.01"))
                    .select(capture_day("capture_path").alias("d")).distinct().collect()]})
    first, last = days[1], days[2]
    ranged = jobs.captures(spark, tables_dir("sf0.01")).filter(
        capture_day("capture_path").between(F.lit(first), F.lit(last)))
    expected = jobs.offers.flatten_offers(choose_messages(messages(ranged)), jobs.seat_codes(spark, tables_dir("sf0.01")))
    assert sorted(map(str, df.collect())) == sorted(map(str, expected.collect()))
    assert isinstance(first, dt.date)


def test_write_publishes_stage_counts_beside_the_table(spark):
    from flatloom.plans.tables import stage_counts_path
    df = jobs.write_flat_offers(spark, tables_dir("sf0.001"))
    path = df.inputFiles()[0].split("/capture_day=")[0]
    counts = {r["stage"]: r["row_count"] for r in spark.read.parquet(stage_counts_path(path)).collect()}
    assert counts["flatten_offers"] == df.count()
    assert "stage" not in df.columns


def test_empty_partitions_clears_only_the_named_days(spark):
    path = f"{_scratch()}/t"
    df = spark.createDataFrame([(1, ["a"], dt.date(2026, 6, 1)), (2, None, dt.date(2026, 6, 2))],
                               "x int, `osm_BE 7Day` array<string>, capture_day date")
    df.write.partitionBy("capture_day").parquet(path)
    tables.empty_partitions(spark, path, df.schema, [dt.date(2026, 6, 2)])
    assert [r["x"] for r in spark.read.parquet(path).collect()] == [1]
