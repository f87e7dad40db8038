"""More reports against the plain-Python model."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from flatloom import jobs

import brute


def _rows(folder):
    return brute.load_rows(f"{tables_dir(folder)}/captures.parquet")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_passenger_mix(spark, folder):
    got = sorted((tuple(r) for r in jobs.passenger_mix_by_pos(spark, tables_dir(folder)).collect()), key=str)
    assert got == brute.passenger_mix(_rows(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_passenger_repeats(spark, folder):
    got = sorted(tuple(r) for r in jobs.passenger_repeat_audit(spark, tables_dir(folder)).collect())
    assert got == brute.passenger_repeats(_rows(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inferred_schema(spark, folder):
    got = {r["path"]: r["leaf_type"] for r in jobs.infer_message_schema(spark, tables_dir(folder)).collect()}
    assert got == brute.inferred_schema(_rows(folder))


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_resend_diff_report(spark, folder):
    got = sorted(tuple(r) for r in jobs.resend_diff_report(spark, tables_dir(folder)).collect())
    assert got == brute.resend_report(_rows(folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_selection_offer_match(spark, folder):
    from tests_support import norm
    sales = brute.load_sales(f"{tables_dir(folder)}/seat_selections.parquet")
    got = sorted((tuple(norm(v) for v in r) for r in jobs.selection_offer_match(spark, tables_dir(folder)).collect()),
                 key=str)
    assert got == brute.offer_match(_rows(folder), sales)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seat_type_conversion(spark, folder):
    sales = brute.load_sales(f"{tables_dir(folder)}/seat_selections.parquet")
    codes = jobs.seat_codes(spark, tables_dir(folder))
    got = sorted(tuple(r) for r in jobs.seat_type_conversion(spark, tables_dir(folder)).collect())
    assert got == brute.conversion(_rows(folder), sales, codes)


def _exact_legs(spark, folder):
    legs = jobs.request_legs(spark, tables_dir(folder)).collect()
    per = {}
    for r in legs:
        d = per.setdefault((r["seg_originAirport"], r["seg_destinationAirport"]), [set(), set()])
        d[0].add((r["transactionId"], r["passengerId"]))
        d[1].add((r["transactionId"], r["passengerId"], r["seg_idx"], r["seg_seatMaps_idx"]))
    return per


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_approximate_passengers_by_route_within_five_percent(spark, folder):
    exact = _exact_legs(spark, folder)
    got = {(r["origin"], r["destination"]): (r["passengers"], r["legs"])
           for r in jobs.approx_distinct_passengers_by_route(spark, tables_dir(folder)).collect()}
    assert got.keys() == exact.keys()
    for k, (p, n) in got.items():
        assert n == len(exact[k][1])
        assert abs(p - len(exact[k][0])) <= 0.05 * len(exact[k][0])


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_price_quantiles_within_rank_tolerance(spark, folder):
    import math
    offers = jobs.msg_reports.seat_offers(jobs.chosen_messages(spark, tables_dir(folder)))
    prices = {}
    for r in offers.collect():
        if brute.valid_price(r["price_text"]):
            prices.setdefault(r["code"], []).append(float(r["price_text"]))
    for r in jobs.approx_price_quantiles(spark, tables_dir(folder)).collect():
        values = sorted(prices[r["code"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sample_sizes_per_city(spark, folder):
    import math
    chosen = jobs.chosen_messages(spark, tables_dir(folder))
    sizes = {r["salesCity"]: r["count"] for r in chosen.groupBy("salesCity").count().collect()}
    sample = jobs.sample_messages_by_city(spark, tables_dir(folder))
    kept = {r["sales_city"]: r["count"] for r in sample.groupBy("sales_city").count().collect()}
    assert set(kept) == set(sizes)
    for city, n in sizes.items():
        assert abs(kept[city] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    again = jobs.sample_messages_by_city(spark, tables_dir(folder))
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_transactions_per_day_within_five_percent(spark, folder):
    from pyspark.sql import functions as F
    msgs = jobs.all_messages(spark, tables_dir(folder), keep_body=False, full=False).filter("transactionId is not null")
    exact = {r["d"]: r["n"] for r in msgs.groupBy(F.to_date("enqueued_at").alias("d"))
             .agg(F.count_distinct("transactionId").alias("n")).collect()}
    got = {r["enqueued_day"]: r["distinct_transactions"]
           for r in jobs.approx_distinct_transactions_daily(spark, tables_dir(folder)).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_drift(spark, folder):
    got = sorted(tuple(r) for r in jobs.schema_drift_report(spark, tables_dir(folder)).collect())
    assert got == brute.schema_drift(_rows(folder))


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_price_change_by_resend(spark, folder):
    got = sorted((tuple(r) for r in jobs.price_change_by_resend(spark, tables_dir(folder)).collect()), key=str)
    assert got == brute.price_changes(_rows(folder))


def test_stage_counts_agree_with_the_tables(spark):
    folder = tables_dir("sf0.01")
    counts = {r["stage"]: r["row_count"] for r in jobs.stage_row_counts(spark, folder).collect()}
    assert counts["messages"] == jobs.chosen_messages(spark, folder).count()
    assert counts["request_legs"] == jobs.request_legs(spark, folder).count()
    assert counts["request_attributes"] == jobs.request_attributes(spark, folder).count()
    assert counts["seat_availability"] == jobs.seat_availability(spark, folder).count()
    assert counts["flatten_offers"] == jobs.flatten_offers(spark, folder).count()
    assert counts["priced_offers"] == jobs.priced_offers(spark, folder).count()
    assert counts["missing_pricing"] == jobs.missing_pricing_audit(spark, folder).count()
    assert counts["null_seat_maps"] == jobs.missing_seat_maps_audit(spark, folder).count()
    audit = jobs.key_uniqueness_audit(spark, folder).first()
    assert counts["distinct_row_keys"] == audit["distinct_keys"] and counts["request_legs"] == audit["rows"]
    assert counts["passenger_ptc_segments"] >= counts["null_seat_maps"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fast_stage_counts_equal_materialised_counts(spark, folder):
    from flatloom.plans import audits
    chosen = jobs.chosen_messages(spark, tables_dir(folder))
    codes = jobs.seat_codes(spark, tables_dir(folder))
    fast = {r["stage"]: r["row_count"] for r in audits.stage_row_counts(chosen, codes).collect()}
    slow = {r["stage"]: r["row_count"] for r in audits.stage_row_counts_by_materialising(chosen, codes).collect()}
    assert fast == slow


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_history(spark, folder):
    got = sorted(tuple(r) for r in jobs.schema_history(spark, tables_dir(folder)).collect())
    assert got == brute.schema_history(_rows(folder))
