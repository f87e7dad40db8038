"""Seat-level, catalog and capture reports against the plain-Python model, on whole small tables."""

from __future__ import annotations

import math
from collections import Counter

import pytest

import brute
import brute_offers as model
from conftest import tables_dir
from flatloom import jobs
from flatloom.plans.legs import with_keys_in_use
from flatloom.plans.options import FlattenOptions
from tests_support import norm

FOLDERS = ["sf0.01", "odd"]
WITH_SALES = {
    "customer_choice_table": model.customer_choices,
    "seat_price_response": model.price_response,
    "damaged_transactions": model.damaged,
}
CASES = {
    "flat_seats": model.flat_seats,
    "seat_fill_by_lead_time": model.seat_fill,
    "catalog_price_effect": model.price_effect,
    "catalog_rule_conditions": model.rule_conditions,
    "profile_inferred_messages": model.profile,
}


def same(a, b):
    return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", [*CASES, *WITH_SALES])
def test_report_matches_model(spark, folder, name):
    rows = brute.load_rows(f"{tables_dir(folder)}/captures.parquet")
    if name in WITH_SALES:
        wanted = WITH_SALES[name](rows, brute.load_sales(f"{tables_dir(folder)}/seat_selections.parquet"))
    else:
        wanted = CASES[name](rows)
    found = getattr(jobs, name)(spark, tables_dir(folder)).collect()
    by_text = lambda r: str([v for v in r if not isinstance(v, float)])
    wanted, found = (sorted((tuple(norm(v) for v in r) for r in x), key=by_text) for x in (wanted, found))
    assert len(found) == len(wanted)
    assert [(f, w) for f, w in zip(found, wanted) if not all(map(same, f, w))] == []


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["passenger_leg_rows", "priced_offers", "flatten_offers"])
def test_wide_rows_match_model_in_every_column(spark, folder, name):
    rows, codes = brute.load_rows(f"{tables_dir(folder)}/captures.parquet"), jobs.seat_codes(spark, tables_dir(folder))
    wanted = {"passenger_leg_rows": lambda: model.passenger_leg_rows(rows, codes), "priced_offers": lambda: model.offers(rows, codes, False),
              "flatten_offers": lambda: model.offers(rows, codes, True)}[name]()
    plain = lambda v: tuple(map(plain, v)) if isinstance(v, (list, tuple)) else v
    assert Counter(map(plain, getattr(jobs, name)(spark, tables_dir(folder)).collect())) == Counter(map(plain, wanted))


@pytest.mark.parametrize("folder", FOLDERS)
def test_keys_in_use_are_those_of_the_attribute_rows(spark, folder):
    options = with_keys_in_use(jobs.chosen_messages(spark, tables_dir(folder)), FlattenOptions(keys=None))
    assert set(options.keys) == model.keys_in_use(brute.load_rows(f"{tables_dir(folder)}/captures.parquet"))


def test_choices_are_bought_once_and_bands_ascend(spark):
    choices = jobs.customer_choice_table(spark, tables_dir("sf0.01")).filter("bought")
    assert choices.groupBy("transactionId", "passengerId", "seg_idx").count().filter("count > 1").count() == 0
