"""Attribute numbers keep their spelling, and text keys of another JSON kind read as null, on every way to a message."""

from __future__ import annotations

import json
from datetime import datetime

from flatloom import jobs
from flatloom.plans.legs import request_attribute_values
from flatloom.plans.messages import choose_captured_messages, first_arrivals
from flatloom.sources.captures import messages, read_capture_table

# Messages made up for the test; the numbers are placed as text, since a JSON writer would respell them.
REQUEST = {"request.criteria.passengers": [{"id": "P1", "ptcs": ["ADT"]}],
           "request.criteria.segments": [{"flight": "1", "seatMaps": [{"flight": "1"}]}]}


def body(transaction: str, *numbers: str, **more) -> bytes:
    matches = [{"key": "k", "value.numberValue": f"@{n}@", "references": [{"isJourney": True}]} for n in numbers]
    message = {"request.transactionId": "T", **REQUEST, "request.criteria.optionalServiceMatches": matches, **more}
    text = json.dumps(message).replace('"@', "").replace('@"', "").replace('"request.transactionId": "T"',
                                                                           f'"request.transactionId" : {transaction}')
    return text.encode()


def write(spark, path, bodies):
    at = datetime(2026, 6, 1)
    rows = [(i, 0, i, at, at, "offers/0/2026/06/01/1.avro", None, b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, "event_id bigint, hub_partition int, sequence_number bigint, enqueued_at timestamp, "
                                "landed_at timestamp, capture_path string, partition_key string, body binary"
                          ).write.parquet(f"{path}/captures.parquet")
    return str(path)


def test_numbers_are_kept_as_written_everywhere(spark, tmp_path):
    numbers = ["1.50", "12345678.90", "500", "-0.730", "1e3", "0.1E-2"]
    quoted = {"note": 'a "value.numberValue": 7 and \\'}
    folder = write(spark, tmp_path, [body('"A"', *numbers, **quoted)])
    captures = read_capture_table(spark, f"{folder}/captures.parquet")
    assert jobs.request_attribute_values(spark, folder).first()["attr_values"] == numbers
    for found in (choose_captured_messages(captures), first_arrivals(messages(captures)), messages(captures)):
        assert request_attribute_values(found).first()["attr_values"] == numbers


def test_text_keys_of_another_kind_read_as_null(spark, tmp_path):
    kinds = {"request.criteria.salesCity": 7, "request.criteria.displayCurrency": ["EUR"], "request.criteria.merchandisingPos": "DE"}
    ids = ["123", '{"a": 1}', "[]", "true", "null", '"123"']
    folder = write(spark, tmp_path, [body(i, "1", **kinds) for i in ids])
    found = messages(read_capture_table(spark, f"{folder}/captures.parquet")).collect()
    assert sorted(str(r.transactionId) for r in found) == ["123"] + ["None"] * 5
    assert {(r.salesCity, r.displayCurrency, r.merchandisingPos) for r in found} == {(None, None, "DE")}
    assert [r.transaction_id for r in jobs.dedupe_messages(spark, folder).collect()] == ["123"]
    assert {r.status for r in jobs.ingest_captures(spark, folder).collect()} == {"ok"}
