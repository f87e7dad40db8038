"""Streaming jobs over capture files as they land.

Captures are read with ``readStream`` from a landing folder, in landing order.
Every job checkpoints its progress in a folder of its own, resumes from it after
a stop, and writes through exactly-once batch tables (see ``tables``).

First arrival wins: per transaction id, the message of the event with the
smallest ``(landed_at, hub_partition, sequence_number)`` is kept, and every
later event of that transaction, however late, is ignored. Within a batch the
winner is chosen by a partial aggregate; across batches, transactions already
stored are removed by an anti-join with the stored ids of earlier batches,
reading only the transaction-id buckets present in the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flatloom.plans.captures_reports import quarantine_rows
from flatloom.plans.messages import first_arrivals, parse_chosen
from flatloom.sources.captures import STATUS_OK, classify_bodies, explode_messages
from flatloom.sources.message_schema import KEY_SCHEMA, body_schema_of
from flatloom.streaming.tables import BatchTable


# Stored messages are partitioned by a hash bucket of the transaction id, so the
# duplicate check of a batch lists only the buckets its transactions fall in.
BUCKET_COLUMN = "txn_bucket"
TRANSACTION_BUCKETS = 256


def transaction_bucket(txid: Column) -> Column:
    return F.pmod(F.xxhash64(txid), F.lit(TRANSACTION_BUCKETS)).cast("int")


def capture_stream(spark: SparkSession, landing: str, schema: T.StructType,
                   max_files_per_trigger: int = 1) -> DataFrame:
    """Capture events as a stream of Parquet files landing in ``landing``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def run_available(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` run to finish and surfaces its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _write_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class FirstArrivalPipeline:
    """Stores each transaction's first-arriving message once and derives tables from it.

    ``outputs`` maps a table name to a function of the newly stored messages
    (one per new transaction id) returning that table's new rows.
    """

    def __init__(self, root: str, outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.root = root.rstrip("/")
        self.messages = BatchTable(f"{self.root}/messages")
        self.quarantine = BatchTable(f"{self.root}/quarantine")
        self.outputs = {name: (BatchTable(f"{self.root}/{name}"), fn) for name, fn in (outputs or {}).items()}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The cache holds transaction ids and bad bodies. Good bodies and their messages would soon outgrow it.
        raw = F.when(F.col("status") != STATUS_OK, F.col("body"))
        classified = classify_bodies(batch, schema=KEY_SCHEMA).withColumn("body", raw).persist()
        try:
            self._quarantine(spark, classified, batch_id)
            msgs = explode_messages(classified, keep_body=False)
            new = first_arrivals(msgs).withColumn(BUCKET_COLUMN, transaction_bucket(F.col("transactionId")))
            stored = self.messages.read(spark, before=batch_id)
            if stored is not None:
                buckets = [r[0] for r in new.select(BUCKET_COLUMN).distinct().collect()]
                seen = stored.filter(F.col(BUCKET_COLUMN).isin(buckets)).select(BUCKET_COLUMN, "transactionId")
                new = new.join(seen, [BUCKET_COLUMN, "transactionId"], "left_anti")
            # A bucket's messages are written by one task, into one file; else nearly every message gets a file of its own.
            with_body = self._with_bodies(new, batch).repartition(BUCKET_COLUMN)
            parsed = parse_chosen(with_body).withColumn(BUCKET_COLUMN, transaction_bucket(F.col("transactionId")))
            self.messages.write(parsed, batch_id, partition_by=[BUCKET_COLUMN])
        finally:
            classified.unpersist()
        for table, fn in self.outputs.values():
            table.write(fn(self.messages.read_batch(spark, batch_id, parsed.schema).drop(BUCKET_COLUMN)), batch_id)

    @staticmethod
    def _with_bodies(new: DataFrame, batch: DataFrame) -> DataFrame:
        """Adds the body of each event. Copies of an event fold before they are shuffled."""
        event = F.struct("landed_at", "hub_partition", "sequence_number", "event_id").alias("_event")
        bodies = batch.select(event, "body").groupBy("_event").agg(F.min("body").alias("body"))
        return new.select("*", event).join(bodies, "_event").drop("_event")

    def _quarantine(self, spark: SparkSession, classified: DataFrame, batch_id: int) -> None:
        bad = quarantine_rows(classified)
        seen = self.quarantine.read(spark, before=batch_id)
        if seen is not None:
            bad = bad.join(seen.select("event_id"), "event_id", "left_anti")
        self.quarantine.write(bad, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _write_stream(stream, self.process, checkpoint, available_now)

    def stored_messages(self, spark: SparkSession) -> DataFrame | None:
        rows = self.messages.rows(spark)
        return None if rows is None else rows.drop(BUCKET_COLUMN)

    def table(self, spark: SparkSession, name: str) -> DataFrame | None:
        return self.outputs[name][0].rows(spark)


class QuarantinePipeline:
    """Diverts bad bodies (with raw bytes) to a quarantine table; good events flow on."""

    def __init__(self, root: str):
        self.quarantine = BatchTable(f"{root.rstrip('/')}/quarantine")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bad = quarantine_rows(classify_bodies(batch))
        seen = self.quarantine.read(spark, before=batch_id)
        if seen is not None:
            bad = bad.join(seen.select("event_id"), "event_id", "left_anti")
        self.quarantine.write(bad, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _write_stream(stream, self.process, checkpoint, available_now)


def hourly_offer_counts(stream: DataFrame) -> DataFrame:
    """Distinct ok events per enqueue hour and point of sale, as a stateful streaming aggregate.

    The ids of all events and the counts of all hours stay in the state, so an
    event still updates its hour, and a copy is still recognised, however late.
    """
    classified = classify_bodies(stream, schema=body_schema_of(["merchandisingPos"]))
    ok = classified.filter(F.col("status") == STATUS_OK).select(
        "event_id", "enqueued_at",
        F.get(F.col("_msgs"), 0).getField("request.criteria.merchandisingPos").alias("merchandising_pos"),
    )
    unique = ok.dropDuplicates(["event_id"])
    return unique.groupBy(F.window("enqueued_at", "1 hour").alias("w"), "merchandising_pos").agg(
        F.count("*").alias("events")
    ).select(F.col("w.start").alias("window_start"), "merchandising_pos", "events")


class UpdatedWindowsSink:
    """Merges updated window rows into a keyed table; each batch stores the whole merged table once."""

    def __init__(self, path: str, keys: list[str]):
        self.table = BatchTable(path)
        self.keys = keys

    def process(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        previous = self.table.read(spark, before=batch_id)
        merged = updates
        if previous is not None:
            last = previous.agg(F.max("batch_id")).first()[0]
            current = previous.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")
            keys = updates.select(*[F.col(k).alias(f"_new_{k}") for k in self.keys])
            same = [current[k].eqNullSafe(keys[f"_new_{k}"]) for k in self.keys]
            merged = current.join(keys, same, "left_anti").unionByName(updates)
        self.table.write(merged, batch_id)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        df = self.table.read(spark)
        if df is None:
            return None
        last = df.agg(F.max("batch_id")).first()[0]
        return df.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


def start_hourly_offer_counts(stream: DataFrame, sink: UpdatedWindowsSink, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    writer = (hourly_offer_counts(stream).writeStream.outputMode("update")
              .foreachBatch(sink.process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class LateEventPipeline:
    """Separates events that arrive well behind the stream's event-time progress.

    An event's progress is the largest ``enqueued_at`` among events that landed
    strictly earlier; it is late when enqueued more than ``lag`` before that. The
    running progress is the only state: a one-row table per batch.
    """

    def __init__(self, root: str, lag_seconds: int = 2 * 3600):
        self.root = root.rstrip("/")
        self.late = BatchTable(f"{self.root}/late")
        self.progress = BatchTable(f"{self.root}/progress")
        self.lag_us = lag_seconds * 1_000_000

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.select("event_id", "enqueued_at", "landed_at").dropDuplicates(["event_id"])
        state = self.progress.read(spark, before=batch_id)
        prev_landed, prev_max, prev_below = None, None, None
        if state is not None:
            last = state.agg(F.max("batch_id")).first()[0]
            row = state.filter(F.col("batch_id") == F.lit(last)).first()
            prev_landed, prev_max, prev_below = row["max_landed"], row["max_enqueued"], row["max_enqueued_below"]
        progress = self._progress(events, prev_landed, prev_max, prev_below)
        joined = events.join(progress, "landed_at")
        lag = F.unix_micros("progress") - F.unix_micros("enqueued_at")
        late = joined.filter(lag > F.lit(self.lag_us)).select(
            "event_id", "enqueued_at", "landed_at", F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds")
        )
        seen = self.late.read(spark, before=batch_id)
        if seen is not None:
            late = late.join(seen.select("event_id"), "event_id", "left_anti")
        self.late.write(late, batch_id)
        self.progress.write(self._next_state(spark, events, prev_landed, prev_max, prev_below), batch_id)

    @staticmethod
    def _progress(events: DataFrame, prev_landed, prev_max, prev_below) -> DataFrame:
        """Per landing time: the largest enqueue time among events that landed strictly earlier.

        A prefix maximum in two levels: per-minute buckets (a small table) and,
        within each bucket, a window partitioned by the bucket, so no task holds
        the whole batch.
        """
        bucket = F.floor(F.unix_micros("landed_at") / F.lit(60_000_000))
        per_landing = events.groupBy("landed_at").agg(F.max("enqueued_at").alias("_m")).withColumn("_bucket", bucket)
        earlier_rows = Window.unboundedPreceding, -1
        per_bucket = per_landing.groupBy("_bucket").agg(F.max("_m").alias("_bm")).withColumn(
            "_before", F.max("_bm").over(Window.orderBy("_bucket").rowsBetween(*earlier_rows))
        )
        within = per_landing.withColumn(
            "_in", F.max("_m").over(Window.partitionBy("_bucket").orderBy("landed_at").rowsBetween(*earlier_rows))
        ).join(per_bucket.select("_bucket", "_before"), "_bucket")
        carried = F.lit(None).cast("timestamp")
        if prev_landed is not None:
            carried = F.when(F.col("landed_at") > F.lit(prev_landed), F.lit(prev_max)).otherwise(F.lit(prev_below))
        return within.select("landed_at", F.greatest("_in", "_before", carried).alias("progress"))

    @staticmethod
    def _next_state(spark, events, prev_landed, prev_max, prev_below) -> DataFrame:
        top = events.agg(F.max("landed_at").alias("l")).first()["l"]
        if top is None:
            return spark.createDataFrame([(prev_landed, prev_max, prev_below)],
                                         "max_landed timestamp, max_enqueued timestamp, max_enqueued_below timestamp")
        agg = events.agg(
            F.max("enqueued_at").alias("max_enqueued"),
            F.max(F.when(F.col("landed_at") < F.lit(top), F.col("enqueued_at"))).alias("below"),
        ).first()
        max_enqueued = max(x for x in (agg["max_enqueued"], prev_max) if x is not None)
        below_parts = [agg["below"]]
        if prev_landed is not None:
            below_parts.append(prev_max if prev_landed < top else prev_below)
        below = max((x for x in below_parts if x is not None), default=None)
        return spark.createDataFrame([(top, max_enqueued, below)],
                                     "max_landed timestamp, max_enqueued timestamp, max_enqueued_below timestamp")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return _write_stream(stream, self.process, checkpoint, available_now)


def offer_events(stream: DataFrame) -> DataFrame:
    """Events whose parsable body holds a transaction id: (transaction, event, enqueue time)."""
    classified = classify_bodies(stream, schema=KEY_SCHEMA)
    ok = classified.filter(F.col("status") == STATUS_OK).select(
        "event_id", "enqueued_at", F.explode("_msgs").alias("_m")
    )
    return ok.select(
        F.col("_m").getField("request.transactionId").alias("offer_transaction_id"),
        F.col("event_id").alias("offer_event_id"), F.col("enqueued_at").alias("offer_enqueued_at"),
    ).filter(F.col("offer_transaction_id").isNotNull())


def selection_offer_pairs(selections: DataFrame, offers: DataFrame, window: str = "3 days",
                          offer_delay: str | None = None, selection_delay: str | None = None) -> DataFrame:
    """Stream-stream join of sales with the offers seen up to ``window`` before them.

    No pair is lost, however late either row arrives, because the state keeps all
    rows. Setting both delays bounds the state, at the price of rows later than that.
    """
    sales, seen = selections.select("selection_id", "transaction_id", "selected_at"), offers
    if offer_delay and selection_delay:
        sales = sales.withWatermark("selected_at", selection_delay)
        seen = seen.withWatermark("offer_enqueued_at", offer_delay)
    cond = (
        (F.col("transaction_id") == F.col("offer_transaction_id"))
        & (F.col("offer_enqueued_at") <= F.col("selected_at"))
        & (F.col("offer_enqueued_at") >= F.col("selected_at") - F.expr(f"INTERVAL {window}"))
    )
    return sales.join(seen, cond, "inner").select(
        "selection_id", "transaction_id", "selected_at", "offer_event_id", "offer_enqueued_at"
    )


def best_offer_per_selection(selections: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Per distinct sale, its latest matching offer (ties: smallest event id), or nulls."""
    sales = selections.select("selection_id", "transaction_id", "selected_at").dropDuplicates(["selection_id"])
    if pairs is None:
        return sales.withColumns({"offer_event_id": F.lit(None).cast("bigint"),
                                  "offer_enqueued_at": F.lit(None).cast("timestamp")})
    order = F.struct(F.col("offer_enqueued_at"), -F.col("offer_event_id"))
    best = pairs.groupBy("selection_id").agg(
        F.max_by(F.struct("offer_event_id", "offer_enqueued_at"), order).alias("_b")
    )
    return sales.join(best, "selection_id", "left").select(
        "selection_id", "transaction_id", "selected_at",
        F.col("_b.offer_event_id").alias("offer_event_id"), F.col("_b.offer_enqueued_at").alias("offer_enqueued_at"),
    )
