"""Streaming pipelines: results must not depend on batch sizes or restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import tables_dir
from flatloom import jobs
from flatloom.plans.messages import first_arrivals
from flatloom.sources.captures import classify_bodies, explode_messages
from flatloom.streaming import pipelines


def _land(spark, df, order, folder, chunks):
    """Writes ``df`` as ``chunks`` files in ``order`` with rising file times."""
    ranked = df.withColumn("_k", F.ntile(chunks).over(Window.orderBy(order, "event_id")))
    for i in range(1, chunks + 1):
        out = f"{folder}/chunk={i:04d}"
        ranked.filter(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (1_700_000_000 + i, 1_700_000_000 + i))


def _run_first_arrival(spark, captured, chunks, stops):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staging, landing = f"{root}/staging", f"{root}/landing"
    _land(spark, captured, "landed_at", staging, chunks)
    os.makedirs(landing)
    names = sorted(os.listdir(staging))
    pipe = pipelines.FirstArrivalPipeline(f"{root}/out")
    step = max(1, len(names) // stops)
    for start in range(0, len(names), step):
        for n in names[start:start + step]:
            os.rename(os.path.join(staging, n), os.path.join(landing, n))
        schema = T.StructType(list(captured.schema.fields) + [T.StructField("chunk", T.IntegerType())])
        stream = pipelines.capture_stream(spark, landing, schema, max_files_per_trigger=1).drop("chunk")
        pipelines.run_available(pipe.start(stream, f"{root}/checkpoint"))
    return pipe


def test_first_arrival_ingest_is_independent_of_batches_and_restarts(spark):
    captured = jobs.captures(spark, tables_dir("sf0.01"))
    expected = first_arrivals(explode_messages(classify_bodies(captured))).select("transactionId", "event_id")
    want = sorted(map(tuple, expected.collect()))
    for chunks, stops in ((2, 1), (5, 3)):
        pipe = _run_first_arrival(spark, jobs.captures(spark, tables_dir("sf0.01")), chunks, stops)
        got = sorted(map(tuple, pipe.stored_messages(spark).select("transactionId", "event_id").collect()))
        assert got == want
        quarantined = pipe.quarantine.rows(spark)
        assert quarantined.count() == quarantined.select("event_id").distinct().count()


def test_hourly_counts_keep_events_that_land_late(spark, tmp_path):
    """The newer half lands first, then the older half, then copies of all events."""
    captures = spark.read.parquet(f"{tables_dir('sf0.001')}/captures.parquet")
    middle = captures.select(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    newer = F.unix_micros("landed_at") > middle
    sink = pipelines.UpdatedWindowsSink(f"{tmp_path}/out", ["window_start", "merchandising_pos"])
    for part in (captures.filter(newer), captures.filter(~newer), captures):
        part.write.mode("append").parquet(f"{tmp_path}/landing")
        stream = pipelines.capture_stream(spark, f"{tmp_path}/landing", captures.schema, 1000)
        pipelines.run_available(pipelines.start_hourly_offer_counts(stream, sink, f"{tmp_path}/checkpoint"))
    events = classify_bodies(captures).filter("status = 'ok'").select("event_id").distinct().count()
    assert sink.latest(spark).agg(F.sum("events")).first()[0] == events


def test_a_batch_writes_one_file_per_bucket_of_transactions(spark, tmp_path):
    pipe = pipelines.FirstArrivalPipeline(str(tmp_path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with more messages than fit one task
    try:
        pipe.process(jobs.captures(spark, tables_dir("sf0.01")), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    buckets = list((tmp_path / "messages").glob("batch_id=0/txn_bucket=*"))
    assert len(buckets) > 1
    assert all(len(list(b.glob("*.parquet"))) == 1 for b in buckets)


def test_tables_are_derived_from_stored_messages_and_copies_count_once(spark, tmp_path):
    plans = []

    def ids(new):
        plans.append(new._jdf.queryExecution().executedPlan().toString())
        return new.select("transactionId", "event_id", "segments")

    body = b'{"request.transactionId": "T1", "request.criteria.segments": [{"flight": "F1"}]}'
    at = datetime(2026, 6, 1)
    rows = [(e, 0, e, at, at, "offers/0/2026/06/01/1.avro", "C", body) for e in (2, 1, 1)]
    schema = ("event_id long, hub_partition int, sequence_number long, enqueued_at timestamp, landed_at timestamp, "
              "capture_path string, partition_key string, body binary")
    pipe = pipelines.FirstArrivalPipeline(str(tmp_path), {"ids": ids})
    for batch_id in (0, 1):  # the second batch brings nothing new
        pipe.process(spark.createDataFrame(rows, schema), batch_id)
    assert [(r.transactionId, r.event_id, r.segments[0].flight) for r in pipe.table(spark, "ids").collect()] == [("T1", 1, "F1")]
    assert len(plans) == 2 and not any("InMemoryTableScan" in p for p in plans)  # messages are not held in a cache
