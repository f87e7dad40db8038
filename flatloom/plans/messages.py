"""Choosing one message per transaction.

A transaction can arrive many times: a capture file landing twice, a redelivery
under a new event, or a resend with a different response. Every flat table is
built from one message per non-null transaction id: the one whose body bytes are
bytewise smallest, ties going to the smallest event id and then to the first
position within the body.

The choice is one hash-partitioned aggregation on the transaction id with a
map-side partial step, so even a transaction repeated millions of times is folded
before the shuffle. Its output stays partitioned by the transaction id, and every
later grouping in the flattening jobs includes that id, so no further shuffle is
needed downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatloom.operators.nested import compute_once
from flatloom.sources.captures import (
    EVENT_COLUMNS, STATUS_OK, body_text, classify_bodies, message_columns, parse_messages,
)
from flatloom.sources.message_schema import BODY_SCHEMA, KEY_SCHEMA, body_schema_of


def choose_messages(msgs: DataFrame) -> DataFrame:
    """One row per non-null ``transactionId``: the message of the bytewise smallest body.

    ``msgs`` must carry ``body``, ``event_id`` and ``msg_pos``; the result drops ``body``.
    """
    keyed = msgs.filter(F.col("transactionId").isNotNull())
    value_cols = [c for c in keyed.columns if c != "body"]
    order = F.struct(F.col("body"), F.col("event_id"), F.col("msg_pos"))
    return (
        keyed.groupBy("transactionId")
        .agg(F.min_by(F.struct(*value_cols), order).alias("_chosen"))
        .select("_chosen.*")
    )


def smallest_bodies(captures: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per transaction id, and value of the columns ``by``, the bytewise smallest body with its event columns.

    Only the transaction ids are parsed. Bodies fold before they are shuffled.
    """
    by = by or []
    keys = classify_bodies(captures, schema=KEY_SCHEMA).filter(F.col("status") == STATUS_OK)
    event_cols = [c for c in EVENT_COLUMNS + ["capture_day", "body_bytes"] if c in keys.columns]
    per_message = keys.select(*by, *event_cols, "body", F.posexplode("_msgs").alias("msg_pos", "_k")).select(
        *by, *event_cols, "body", "msg_pos", F.col("_k").getField("request.transactionId").alias("transactionId"),
    ).filter(F.col("transactionId").isNotNull())
    smallest = F.min(F.struct("body", "event_id", "msg_pos", *[c for c in event_cols if c != "event_id"]))
    return per_message.groupBy("transactionId", *by).agg(smallest.alias("_c")).select("transactionId", *by, "_c.*")


def choose_captured_messages(captures: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One message per non-null transaction id, chosen from raw captures.

    ``columns`` names the message columns that the caller reads, beside the transaction id; the parser skips all
    others, of which the seat maps take most of a body. By default all are parsed.

    A first pass reads only each message's transaction id (which also decides
    the body's status), the exchange carries just the raw body and event columns
    to one task per transaction, and only the chosen body is parsed in full. The
    result has the same columns as ``choose_messages(messages(captures))``.
    """
    return parse_chosen(smallest_bodies(captures), columns)


def parse_chosen(chosen: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The message at ``msg_pos`` of each body, with its event columns; parses only ``columns`` if any are named."""
    event_cols = [c for c in EVENT_COLUMNS + ["capture_day", "body_bytes"] if c in chosen.columns]
    schema = BODY_SCHEMA if columns is None else body_schema_of(columns)
    parsed = compute_once(chosen, {"_m": F.get(parse_messages(body_text("body"), schema), F.col("msg_pos"))})
    values = message_columns(F.col("_m"), schema.elementType.fieldNames()[1:])
    return parsed.select(*event_cols, "msg_pos", "transactionId", *values)


def first_arrivals(msgs: DataFrame) -> DataFrame:
    """One row per non-null ``transactionId``: the message that arrived first.

    First means the smallest ``(landed_at, hub_partition, sequence_number)``; within a
    body the first element wins.
    """
    keyed = msgs.filter(F.col("transactionId").isNotNull())
    value_cols = [c for c in keyed.columns if c != "body"]
    order = F.struct("landed_at", "hub_partition", "sequence_number", "event_id", "msg_pos")
    return (
        keyed.groupBy("transactionId")
        .agg(F.min_by(F.struct(*value_cols), order).alias("_chosen"))
        .select("_chosen.*")
    )


def dedupe_report(msgs: DataFrame) -> DataFrame:
    """How often each transaction arrived and which event was chosen.

    ``bodies`` counts distinct body byte strings through a SHA-256 digest, so the
    distinct step shuffles 32 bytes per message instead of the body.
    """
    keyed = msgs.filter(F.col("transactionId").isNotNull())
    chosen = keyed.groupBy("transactionId").agg(
        F.min_by("event_id", F.struct(F.col("body"), F.col("event_id"))).alias("chosen_event_id")
    )
    stats = (
        keyed.select("transactionId", "event_id", "enqueued_at", F.sha2(F.col("body"), 256).alias("_digest"))
        .groupBy("transactionId")
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.count_distinct("_digest").alias("bodies"),
            F.min("enqueued_at").alias("first_enqueued_at"),
            F.max("enqueued_at").alias("last_enqueued_at"),
        )
    )
    return chosen.join(stats, "transactionId").select(
        F.col("transactionId").alias("transaction_id"),
        "chosen_event_id", "events", "bodies", "first_enqueued_at", "last_enqueued_at",
    )
