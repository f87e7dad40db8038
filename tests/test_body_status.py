"""Body status and number text of bodies written by hand, some deliberately corrupted for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from flatloom.sources.captures import classify_bodies

ONE = '{"request.transactionId": "t1"}'


@pytest.mark.parametrize("body, status", [
    (ONE, "ok"), (f" {ONE}\n", "ok"), (f"[{ONE}, {ONE}]", "ok"), ("", "missing"), (None, "missing"),
    (f"{ONE} trailing", "corrupt"), (f"{ONE}{ONE}", "corrupt"), (f"{ONE},{ONE}", "corrupt"), (f"[{ONE}, null]", "corrupt"),
    ("{'request.transactionId': 't1'}", "corrupt"), (ONE[:-3], "corrupt"), ("[1]", "corrupt"), ("null", "corrupt"),
])
def test_status(spark, body, status):
    now = dt.datetime(2026, 6, 1)
    row = (1, now, "offers/0/2026/06/01/000000.avro", None if body is None else body.encode())
    captures = spark.createDataFrame([row], "event_id bigint, landed_at timestamp, capture_path string, body binary")
    assert classify_bodies(captures).first().status == status


def test_attribute_numbers_keep_their_text(spark):
    match = '{"key": "k", "value.numberValue": 1.50, "references": []}'
    body = '{"request.criteria.optionalServiceMatches": [%s, %s]}' % (match, match.replace("1.50", "12345678.90"))
    captures = spark.createDataFrame([("offers/0/2026/06/01/000000.avro", body.encode())], "capture_path string, body binary")
    message = classify_bodies(captures).first()["_msgs"][0]
    values = [m["value.numberValue"] for m in message["request.criteria.optionalServiceMatches"]]
    assert values == ["1.50", "12345678.90"]
