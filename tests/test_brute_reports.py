"""Message-level reports against the plain-Python model, on whole small tables."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from flatloom import jobs
from tests_support import norm

import brute

FOLDERS = ["sf0.01", "odd"]


def _rows(folder):
    return brute.load_rows(f"{tables_dir(folder)}/captures.parquet")


def _spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()), key=str)


def _want(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=str)


CASES = {
    "annotation_pairs": brute.annotation_pairs,
    "equipment_attributes": brute.equipment,
    "missing_seat_maps_audit": brute.missing_seat_maps,
    "missing_pricing_audit": brute.missing_pricing,
    "offers_by_sales_city": brute.offers_by_city,
    "message_fanout_report": brute.fanout,
    "seat_map_consistency_audit": brute.consistency,
    "price_text_audit": brute.price_text,
    "offer_price_by_seat_type": brute.offer_prices,
    "tax_by_country": brute.taxes,
    "catalog_table_usage": brute.catalog_usage,
    "kvp_key_catalog": brute.kvp_catalog,
    "flight_seat_snapshot": brute.flight_snapshot,
    "exit_row_availability_check": brute.exit_rows,
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_model(spark, folder, name):
    df = getattr(jobs, name)(spark, tables_dir(folder))
    got = _spark_rows(df)
    if name == "offer_price_by_seat_type":
        got = sorted((r[:6] + (round(r[6], 4) if r[6] is not None else None,) for r in got), key=str)
    if name == "annotation_pairs":
        got = sorted((r[:5] + (tuple(r[5]) if r[5] is not None else None, r[6]) for r in got), key=str)
    assert got == _want(CASES[name](_rows(folder)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_seat_types_present(spark, folder):
    known = set(jobs.seat_codes(spark, tables_dir(folder)))
    got = _spark_rows(jobs.seat_types_present(spark, tables_dir(folder)))
    assert got == _want(brute.seat_types_present(_rows(folder), known))


@pytest.mark.parametrize("folder", FOLDERS)
def test_seat_flags_agree_with_counts(spark, folder):
    flags = {(r[0], r[1], r[2], r[3]): r for r in jobs.seat_flag_pivot(spark, tables_dir(folder)).collect()}
    counts = {(r[0], r[1], r[2], r[3]): r for r in jobs.seat_availability(spark, tables_dir(folder)).collect()}
    assert flags.keys() == counts.keys()
    for key, f in flags.items():
        c = counts[key]
        for code in jobs.seat_codes(spark, tables_dir(folder)):
            assert len(f[f"{code}_flags"]) == c[f"{code}_count"]
            assert sum(f[f"{code}_flags"]) == c[f"{code}_available"]
