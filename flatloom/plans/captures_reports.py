"""Feed-health reports over capture events.

These read only event columns and the body's status, so the wide message
columns never reach a shuffle: events are reduced to a few small columns
map-side, exact copies (rows equal in ``event_id``) are folded by a shuffle of
those small columns, and the daily groupings aggregate partially before their
exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatloom.functions.columns import utc_date
from flatloom.sources.captures import STATUS_OK, body_decode, body_text

HOUR_US = 3600 * 1_000_000
DAY_US = 24 * HOUR_US


def lateness_us() -> Column:
    """Microseconds between enqueueing and the capture file landing."""
    return F.unix_micros("landed_at") - F.unix_micros("enqueued_at")


def enqueued_day() -> Column:
    """The UTC date an event was enqueued."""
    return utc_date("enqueued_at")


def distinct_events(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per event id over a narrow projection; copies are exact, so any row will do."""
    return df.select("event_id", *[c for c in cols if c != "event_id"]).dropDuplicates(["event_id"])


def late_capture_report(classified: DataFrame) -> DataFrame:
    """Per enqueue day: events, how many landed an hour or a day late, and the worst delay."""
    events = distinct_events(classified, ["enqueued_at", "landed_at", "capture_day"])
    late = lateness_us()
    return events.groupBy(enqueued_day().alias("enqueued_day")).agg(
        F.count("*").alias("events"),
        F.count_if(late >= HOUR_US).alias("late_1h"),
        F.count_if(late >= DAY_US).alias("late_1d"),
        F.count_if(F.col("capture_day") > enqueued_day()).alias("landed_later_day"),
        F.max(F.floor(late / F.lit(1_000_000))).cast("bigint").alias("max_lateness_seconds"),
    )


def _transaction_ids(msgs: Column) -> Column:
    return F.filter(F.transform(msgs, lambda m: m.getField("request.transactionId")), lambda t: t.isNotNull())


def capture_volume_daily(classified: DataFrame) -> DataFrame:
    """Per capture day and bus partition: rows, events, bad bodies, transactions and late events."""
    narrow = classified.select(
        "event_id", "capture_day", "hub_partition",
        (F.col("status") != STATUS_OK).alias("_bad"),
        (lateness_us() >= HOUR_US).alias("_late"),
        _transaction_ids(F.col("_msgs")).alias("_txids"),
    )
    keys = ["capture_day", "hub_partition"]
    per_event = narrow.groupBy(*keys, "event_id").agg(
        F.count("*").alias("_rows"), F.max("_bad").alias("_bad"), F.max("_late").alias("_late"),
        F.first("_txids").alias("_txids"),
    )
    events = per_event.groupBy(*keys).agg(
        F.sum("_rows").alias("rows"),
        F.count("*").alias("events"),
        F.count_if("_bad").alias("bad"),
        F.count_if("_late").alias("late"),
    )
    transactions = (
        per_event.select(*keys, F.explode("_txids").alias("_t"))
        .groupBy(*keys).agg(F.count_distinct("_t").alias("transactions"))
    )
    return events.join(transactions, keys, "left").select(
        *keys, "rows", "events", "bad", F.coalesce("transactions", F.lit(0)).alias("transactions"), "late",
    )


def approx_distinct_transactions_daily(classified: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per enqueue day, an estimate of distinct transactions (an HLL sketch) and the exact message count."""
    ok = classified.filter(F.col("status") == STATUS_OK).select(
        "event_id", "enqueued_at", F.posexplode("_msgs").alias("_pos", "_m")
    )
    msgs = ok.select(
        "event_id", "_pos", enqueued_day().alias("enqueued_day"),
        F.col("_m").getField("request.transactionId").alias("_t"),
    ).filter(F.col("_t").isNotNull()).dropDuplicates(["event_id", "_pos"])
    return msgs.groupBy("enqueued_day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_t", lg_config_k)).alias("distinct_transactions"),
        F.count("*").alias("messages"),
    )


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Bad bodies, one per event id, with the reason and the raw bytes for repair or replay."""
    bad = classified.filter(F.col("status") != STATUS_OK).select(
        "event_id", "capture_path", "enqueued_at", F.col("status").alias("reason"), "body_bytes", "body",
        "capture_day",
    )
    return bad.dropDuplicates(["event_id"])


def ingest_status(classified: DataFrame) -> DataFrame:
    """One row per event id: its status, message count and first transaction id."""
    rows = classified.select(
        "event_id", "hub_partition", "sequence_number", "capture_day", "status",
        F.coalesce(F.size("_msgs"), F.lit(0)).cast("int").alias("message_count"),
        F.get(F.col("_msgs"), 0).getField("request.transactionId").alias("transaction_id"),
    )
    return rows.dropDuplicates(["event_id"])


def body_to_text(captures: DataFrame) -> DataFrame:
    """Each body decoded from UTF-8, with invalid sequences replaced, and its byte length."""
    return body_decode(captures).select("event_id", "body_text", "body_bytes")


# DuckDB statement of the rules above, over the capture table registered as a view named ``captures``.
# Messages: ok bodies are valid UTF-8 JSON holding an object or an array of only objects.
CAPTURE_MESSAGES_SQL = r"""
WITH bodies AS (
  SELECT event_id, try(decode(body)) AS txt FROM captures WHERE body IS NOT NULL AND octet_length(body) > 0
), parsed AS (
  SELECT event_id, txt::JSON AS j FROM bodies WHERE txt IS NOT NULL AND json_valid(txt)
), ok AS (
  SELECT event_id, j FROM parsed
  WHERE json_type(j) = 'OBJECT'
     OR (json_type(j) = 'ARRAY'
         AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true))
)
SELECT DISTINCT event_id,
       CASE WHEN json_type(j) = 'OBJECT' THEN [j] ELSE json_extract(j, '$[*]') END AS msgs
FROM ok
"""

LATE_CAPTURE_REPORT_SQL = r"""
WITH e AS (SELECT DISTINCT event_id, enqueued_at, landed_at, capture_path FROM captures),
d AS (
  SELECT *, CAST(timezone('UTC', enqueued_at) AS DATE) AS day,
         epoch_us(landed_at) - epoch_us(enqueued_at) AS late_us,
         CAST(strptime(regexp_extract(capture_path, '([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS cday
  FROM e
)
SELECT day AS enqueued_day, count(*) AS events,
       count(*) FILTER (WHERE late_us >= 3600000000) AS late_1h,
       count(*) FILTER (WHERE late_us >= 86400000000) AS late_1d,
       count(*) FILTER (WHERE cday > day) AS landed_later_day,
       max(CAST(floor(late_us / 1000000) AS BIGINT)) AS max_lateness_seconds
FROM d GROUP BY day
"""

QUARANTINE_BAD_BODIES_SQL = r"""
WITH e AS (SELECT DISTINCT event_id, capture_path, enqueued_at, body FROM captures),
ok AS (""" + CAPTURE_MESSAGES_SQL + r""")
SELECT e.event_id, e.capture_path, e.enqueued_at,
       CASE WHEN e.body IS NULL OR octet_length(e.body) = 0 THEN 'missing' ELSE 'corrupt' END AS reason,
       CAST(octet_length(e.body) AS INTEGER) AS body_bytes
FROM e WHERE e.event_id NOT IN (SELECT event_id FROM ok)
"""

CAPTURE_VOLUME_DAILY_SQL = r"""
WITH ok AS (""" + CAPTURE_MESSAGES_SQL + r"""),
rows_ AS (
  SELECT c.event_id, c.hub_partition, c.enqueued_at, c.landed_at,
         CAST(strptime(regexp_extract(c.capture_path, '([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), '%Y/%m/%d') AS DATE) AS capture_day,
         ok.event_id IS NULL AS bad
  FROM captures c LEFT JOIN ok ON ok.event_id = c.event_id
), txns AS (
  SELECT DISTINCT r.capture_day, r.hub_partition, json_extract_string(m.msg, '$."request.transactionId"') AS t
  FROM (SELECT DISTINCT capture_day, hub_partition, event_id FROM rows_) r
  JOIN (SELECT event_id, unnest(msgs) AS msg FROM ok) m ON m.event_id = r.event_id
)
SELECT r.capture_day, r.hub_partition, count(*) AS rows, count(DISTINCT r.event_id) AS events,
       count(DISTINCT r.event_id) FILTER (WHERE r.bad) AS bad,
       (SELECT count(DISTINCT t) FROM txns x
         WHERE x.capture_day = r.capture_day AND x.hub_partition = r.hub_partition AND t IS NOT NULL) AS transactions,
       count(DISTINCT r.event_id) FILTER (WHERE epoch_us(r.landed_at) - epoch_us(r.enqueued_at) >= 3600000000) AS late
FROM rows_ r GROUP BY r.capture_day, r.hub_partition
"""


#: The transaction id of a body as JSON text: its first occurrence as a complete string, whatever else is damaged.
_TRANSACTION_TEXT = (r'"request\.transactionId"\s*:\s*("(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")')


def damaged_transactions(classified: DataFrame, selections: DataFrame) -> DataFrame:
    """Transactions of damaged captures: whether an intact capture still covers them, and the sales that refer to them.

    Damaged events whose transaction can't be told share one row with a null id.
    """
    text = F.regexp_extract(body_text("body"), _TRANSACTION_TEXT, 1)
    found = F.get(F.from_json(F.concat(F.lit("["), F.when(text != "", text), F.lit("]")), "array<string>"), 0)
    damaged = distinct_events(classified.filter(F.col("status") != STATUS_OK).withColumn("transaction_id", found), ["transaction_id"])
    damaged = damaged.groupBy("transaction_id").agg(F.count("*").alias("damaged_events"))
    intact = classified.select("event_id", F.explode(_transaction_ids(F.col("_msgs"))).alias("_t")).groupBy("_t").agg(
        F.count_distinct("event_id").alias("intact_events"))
    sold = selections.groupBy(F.col("transaction_id").alias("_s")).agg(F.count_distinct("selection_id").alias("selections"))
    known = F.col("transaction_id").isNotNull()
    counted = lambda c: F.when(known, F.coalesce(c, F.lit(0))).cast("bigint")
    return (damaged.join(intact, F.col("transaction_id") == F.col("_t"), "left")
            .join(sold, F.col("transaction_id") == F.col("_s"), "left")
            .select("transaction_id", "damaged_events", counted("intact_events").alias("intact_events"),
                    F.when(known, F.col("intact_events").isNull()).alias("lost"), counted("selections").alias("selections")))
