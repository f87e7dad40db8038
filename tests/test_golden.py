"""One hand-written message, its expected tables, and one-change variants for each edge case."""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest

from flatloom.plans import legs, message_reports, offers, seats
from flatloom.plans.messages import choose_messages
from flatloom.plans.options import FlattenOptions
from flatloom.sources.captures import messages

CODES = ["MAW", "PPP"]
OPTIONS = FlattenOptions(keys=("miles", "promo", "tier", "trip"))

# Made up for the test: an invented seat-offer message with two passengers and two segments.
GOLDEN = {
    "request.transactionId": "T1",
    "request.criteria.accountCodes": ["ACME", "ALT"],
    "request.criteria.displayCurrency": "USD",
    "request.criteria.merchandisingPos": "US",
    "request.criteria.salesCity": "AAA",
    "request.criteria.passengers": [{"id": "P0", "ptcs": ["ADT"]}, {"id": "P1", "ptcs": ["CHD"]}],
    "request.criteria.segments": [
        {"originAirport": "AAA", "destinationAirport": "BBB", "seatMaps": [{"aircraftEquipmentId": "E1"}]},
        {"originAirport": "BBB", "destinationAirport": "CCC", "seatMaps": [{"aircraftEquipmentId": "E2"}]},
    ],
    "request.criteria.optionalServiceMatches": [
        {"key": "trip", "value.stringValue": "RT", "references": [{"isJourney": True}]},
        {"key": "tier", "value.stringValue": "GOLD", "references": [{"paxReference": "P0"}]},
        {"key": "miles", "value.numberValue": 500, "references": [{"tripSegmentReference": "0"}]},
        {"key": "miles", "value.numberValue": 900, "references": [{"tripSegmentReference": "1"}]},
        {"key": "promo", "value.stringValue": "X", "references": [{"paxReference": "P1", "tripSegmentReference": "1"}]},
    ],
    "response.segments": [
        {"seatMaps": [{"seatRows": [{"id": "8", "seats": [
            {"seatId": "A", "features": [{"description": "WINDOW"}, {"description": "SEAT_AVAILABLE"}],
             "pricingReferences": [{"pricingId": "001MAW"}]},
            {"seatId": "B", "features": [{"description": "SEAT_OCCUPIED"}], "pricingReferences": [{"pricingId": "001MAW"}]},
            {"seatId": "C", "features": [{"description": "SEAT_AVAILABLE"}]},
        ]}]}]},
        {"seatMaps": [{"seatRows": [{"id": "9", "seats": [
            {"seatId": "A", "features": [{"description": "SEAT_AVAILABLE"}], "pricingReferences": [{"pricingId": "002PPP"}]},
            {"seatId": "B", "features": [{"description": "SEAT_BLOCKED"}], "pricingReferences": [{"pricingId": "002PPP"}]},
        ]}]}]},
    ],
    "response.pricings": [
        {"pricingId": "001MAW", "optionalServices": [{"price": "25.00", "taxes": [{"code": "TX", "displayPrice": "1.88"}],
                                                      "annotations": [
            {"name": "__rule_ptable_row_1GL", "values": ["4"]},
            {"name": "__rule_ptable_id_1GL", "values": ["77"]},
            {"name": "rfisc", "values": ["0B5"]},
        ]}]},
        {"pricingId": "002PPP", "optionalServices": [{"price": "40.00", "annotations": [
            {"name": "__rule_ptable_row_2AB", "values": ["9"]}]}]},
        {"pricingId": "003MMM", "optionalServices": [{"price": "10.00", "annotations": [
            {"name": "__rule_ptable_ver_1GL", "values": ["3"]}]}]},
    ],
}


def capture_frame(spark, bodies):
    """Capture-shaped rows, one per body (bytes or a message dict)."""
    rows = []
    for i, body in enumerate(bodies):
        raw = body if isinstance(body, (bytes, type(None))) else json.dumps(body).encode()
        stamp = dt.datetime(2026, 6, 1, 12, 0, i)
        rows.append((1000 + i, i % 8, i, stamp, stamp + dt.timedelta(minutes=5), "offers/0/2026/06/01/120000.avro",
                     "AAA", raw))
    schema = ("event_id bigint, hub_partition int, sequence_number bigint, enqueued_at timestamp, "
              "landed_at timestamp, capture_path string, partition_key string, body binary")
    return spark.createDataFrame(rows, schema)


def chosen_of(spark, *bodies):
    return choose_messages(messages(capture_frame(spark, bodies)))


def variant(change):
    msg = copy.deepcopy(GOLDEN)
    change(msg)
    return msg


def flat(spark, *bodies, options=OPTIONS):
    return offers.flatten_offers(chosen_of(spark, *bodies), CODES, options).collect()


def test_golden_stage_counts(spark):
    chosen = chosen_of(spark, GOLDEN)
    assert chosen.count() == 1
    assert legs.request_legs(chosen).count() == 4
    rows = flat(spark, GOLDEN)
    assert len(rows) == 8 and len(rows[0]) == 44
    assert "seg_seatMaps_aircraftEquipmentId" not in rows[0].asDict()
    assert message_reports.missing_seat_maps_audit(chosen).count() == 0
    assert message_reports.missing_pricing_audit(chosen).collect()[0]["unpriced_features"] == 1
    assert message_reports.missing_pricing_audit(chosen).count() == 4


def _attrs(spark, msg, match="any"):
    opts = FlattenOptions(keys=OPTIONS.keys, match=match)
    out = {}
    for r in legs.request_attributes(chosen_of(spark, msg), opts).collect():
        out[(r["passengerId"], r["seg_idx"])] = (r["osm_miles"], r["osm_promo"], r["osm_tier"], r["osm_trip"])
    return out


def test_golden_attributes(spark):
    assert _attrs(spark, GOLDEN) == {
        ("P0", 0): (["500"], [], ["GOLD"], ["RT"]),
        ("P0", 1): (["900"], ["X"], ["GOLD"], ["RT"]),
        ("P1", 0): (["500"], ["X"], [], ["RT"]),
        ("P1", 1): (["900"], ["X"], [], ["RT"]),
    }
    all_scope = _attrs(spark, GOLDEN, "all")
    assert {k: v[1] for k, v in all_scope.items()} == {
        ("P0", 0): [], ("P0", 1): [], ("P1", 0): [], ("P1", 1): ["X"]}


def _avail(spark, msg, **kw):
    opts = FlattenOptions(**kw)
    return {(r["passengerId"], r["seg_idx"]): (r["MAW_count"], r["MAW_available"], r["PPP_count"], r["PPP_available"])
            for r in seats.seat_availability(chosen_of(spark, msg), CODES, opts).collect()}


def test_golden_availability(spark):
    assert set(_avail(spark, GOLDEN).values()) == {(2, 1, 1, 1)}
    by_leg = _avail(spark, GOLDEN, seat_scope="leg")
    assert by_leg[("P0", 0)] == (2, 1, 0, 0) and by_leg[("P1", 1)] == (0, 0, 1, 1)


def test_golden_offers(spark):
    rows = flat(spark, GOLDEN)
    per_type = {(r["resp_pricing_pricingId"], r["optionalServices_price"],
                 None if r["optionalServices_taxes"] is None else tuple(r["optionalServices_taxes"]),
                 tuple(r["catalog_tables"]), tuple(r["catalog_table_values"])) for r in rows}
    assert per_type == {("MAW", "25.00", ("1.88",), ("1GL", "rfisc"), ("4", "0B5")),
                        ("PPP", "40.00", None, ("2AB",), ("9",))}


def _set_seat_maps(value):
    def change(m):
        m["request.criteria.segments"][1]["seatMaps"] = value
    return change


def test_null_seat_maps_drop_rows_and_are_reported(spark):
    msg = variant(_set_seat_maps(None))
    assert len(flat(spark, msg)) == 4
    assert message_reports.missing_seat_maps_audit(chosen_of(spark, msg)).count() == 2


def test_empty_seat_maps_are_not_reported(spark):
    msg = variant(_set_seat_maps([]))
    assert len(flat(spark, msg)) == 4
    assert message_reports.missing_seat_maps_audit(chosen_of(spark, msg)).count() == 0


@pytest.mark.parametrize("change", [
    lambda m: m.__setitem__("request.criteria.passengers", []),
    lambda m: m.__setitem__("request.criteria.optionalServiceMatches", []),
    lambda m: m.__setitem__("request.transactionId", None),
    lambda m: [s.__setitem__("pricingReferences", None) for seg in m["response.segments"]
               for sm in seg["seatMaps"] for r in sm["seatRows"] for s in r["seats"]],
])
def test_missing_levels_give_no_rows(spark, change):
    assert flat(spark, variant(change)) == []


def test_journey_false_still_applies_to_every_row(spark):
    msg = variant(lambda m: m["request.criteria.optionalServiceMatches"][0]["references"][0].__setitem__("isJourney", False))
    assert {v[3][0] for v in _attrs(spark, msg).values()} == {"RT"}


def test_repeated_reference_repeats_value(spark):
    msg = variant(lambda m: m["request.criteria.optionalServiceMatches"][1]["references"].append({"paxReference": "P0"}))
    assert _attrs(spark, msg)[("P0", 0)][2] == ["GOLD", "GOLD"]


def test_two_passenger_types_multiply_counts(spark):
    msg = variant(lambda m: m["request.criteria.passengers"][0].__setitem__("ptcs", ["MIL", "ADT"]))
    rows = flat(spark, msg)
    assert len(rows) == 8
    p0 = [r for r in rows if r["passengerId"] == "P0"]
    assert {r["ptcs"] for r in p0} == {"ADT"} and {r["MAW_count"] for r in p0} == {4}


def test_null_account_codes_keep_rows(spark):
    rows = flat(spark, variant(lambda m: m.__setitem__("request.criteria.accountCodes", None)))
    assert len(rows) == 8 and {r["accountCodes"] for r in rows} == {None}


def test_second_service_annotations_append(spark):
    extra = {"price": "99.00", "annotations": [{"name": "__rule_ptable_row_3ZZ", "values": ["5"]}]}
    rows = flat(spark, variant(lambda m: m["response.pricings"][0]["optionalServices"].append(extra)))
    maw = {(r["optionalServices_price"], tuple(r["catalog_tables"])) for r in rows if r["resp_pricing_pricingId"] == "MAW"}
    assert maw == {("25.00", ("1GL", "rfisc", "3ZZ"))}


def test_two_values_unalign_vectors(spark):
    msg = variant(lambda m: m["response.pricings"][0]["optionalServices"][0]["annotations"][0].__setitem__("values", ["4", "5"]))
    row = [r for r in flat(spark, msg) if r["resp_pricing_pricingId"] == "MAW"][0]
    assert row["catalog_tables"] == ["1GL", "rfisc"] and row["catalog_table_values"] == ["4", "5", "0B5"]


def test_one_leading_underscore_is_not_a_row_annotation(spark):
    msg = variant(lambda m: m["response.pricings"][1]["optionalServices"][0]["annotations"][0].__setitem__(
        "name", "_rule_ptable_row_2AB"))
    assert len(flat(spark, msg)) == 4


def test_number_text_does_not_depend_on_other_messages(spark):
    other = variant(lambda m: (m.__setitem__("request.transactionId", "T2"),
                               m["request.criteria.optionalServiceMatches"][2].__setitem__("value.numberValue", 1.5)))
    chosen = chosen_of(spark, GOLDEN, other)
    opts = FlattenOptions(keys=OPTIONS.keys)
    rows = legs.request_attributes(chosen, opts).filter("transactionId = 'T1' and seg_idx = 0").collect()
    assert {tuple(r["osm_miles"]) for r in rows} == {("500",)}


def test_short_pricing_id_and_null_key_are_skipped(spark):
    def change(m):
        m["response.segments"][0]["seatMaps"][0]["seatRows"][0]["seats"][0]["pricingReferences"] = [{"pricingId": "12"}]
        m["request.criteria.optionalServiceMatches"].append({"key": None, "value.stringValue": "Z",
                                                             "references": [{"isJourney": True}]})
    got = _avail(spark, variant(change))
    assert set(got.values()) == {(1, 0, 1, 1)}


def test_keys_with_dots_and_spaces_become_columns(spark):
    def change(m):
        m["request.criteria.optionalServiceMatches"] += [
            {"key": "a.b", "value.stringValue": "1", "references": [{"isJourney": True}]},
            {"key": "BE 7Day", "value.stringValue": "2", "references": [{"isJourney": True}]},
        ]
    opts = FlattenOptions(keys=("a.b", "BE 7Day"))
    rows = legs.request_attributes(chosen_of(spark, variant(change)), opts).collect()
    assert {(tuple(r["osm_a_b"]), tuple(r["osm_BE 7Day"])) for r in rows} == {(("1",), ("2",))}


def test_second_pricing_of_one_seat_type(spark):
    extra = {"pricingId": "009MAW", "optionalServices": [{"price": "30.00", "annotations": [
        {"name": "__rule_ptable_row_1GL", "values": ["6"]}]}]}
    rows = flat(spark, variant(lambda m: m["response.pricings"].append(extra)))
    assert len(rows) == 12


def test_redelivered_message_gives_the_same_result(spark):
    assert sorted(map(str, flat(spark, GOLDEN, GOLDEN))) == sorted(map(str, flat(spark, GOLDEN)))


def test_seat_with_both_statuses_counts_twice(spark):
    def change(m):
        m["response.segments"][0]["seatMaps"][0]["seatRows"][0]["seats"][1]["features"].append(
            {"description": "SEAT_AVAILABLE"})
    assert set(_avail(spark, variant(change)).values()) == {(3, 2, 1, 1)}


def test_non_numeric_segment_reference_matches_nothing(spark):
    msg = variant(lambda m: m["request.criteria.optionalServiceMatches"][2]["references"][0].__setitem__(
        "tripSegmentReference", "x"))
    assert _attrs(spark, msg)[("P0", 0)][0] == []


def test_corrupt_body_gives_no_rows(spark):
    # Made up for the test: a deliberately truncated body.
    assert flat(spark, b"{bad") == []


def test_keep_unmatched_keeps_what_inner_steps_drop(spark):
    msg = variant(_set_seat_maps(None))
    opts = FlattenOptions(keys=OPTIONS.keys, keep_unmatched=True, keep_position=True)
    rows = flat(spark, msg, options=opts)
    assert {r["resp_pricing_pricingId"] for r in rows} == {"MAW", "PPP", "MMM"}
    legless = [r for r in rows if r["seg_idx"] == 1]
    assert legless and {r["seg_seatMaps_idx"] for r in legless} == {None}
    assert {r["os_id"] for r in rows} == {0, 1, 2}
    assert len(flat(spark, msg)) < len(rows)
