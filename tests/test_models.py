"""Purchase models: held-out quality and output invariants."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from flatloom import jobs
from flatloom.models import features, propensity, seat_choice

FOLDER = "sf0.1"


@pytest.fixture(scope="module")
def examples(spark):
    codes = jobs.seat_codes(spark, tables_dir(FOLDER))
    ex = features.labelled_examples(jobs.chosen_messages(spark, tables_dir(FOLDER)),
                                    jobs.selections(spark, tables_dir(FOLDER)), codes)
    return ex.collect()


def _label(row):
    return row["bought_pricing_id"][3:6] if row["bought_pricing_id"] else features.NONE_LABEL


def test_propensity_scores_every_test_example_and_ranks_buyers_higher(spark, examples):
    scores = {(r["transactionId"], r["passengerId"], r["seg_idx"]): r["score"]
              for r in propensity.purchase_propensity_job(spark, tables_dir(FOLDER)).collect()}
    test = {(r["transactionId"], r["passengerId"], r["seg_idx"]): r["bought_pricing_id"] is not None
            for r in examples if r["split"] == "test"}
    assert scores.keys() == test.keys()
    assert all(0.0 <= s <= 1.0 for s in scores.values())
    pos = [scores[k] for k, y in test.items() if y]
    neg = [scores[k] for k, y in test.items() if not y]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc >= 0.56


def test_seat_choice_beats_the_frequency_baseline(spark, examples):
    probs = {}
    for r in seat_choice.seat_choice_model_job(spark, tables_dir(FOLDER)).collect():
        probs.setdefault((r["transactionId"], r["passengerId"], r["seg_idx"]), {})[r["label"]] = r["probability"]
    train = Counter(_label(r) for r in examples if r["split"] == "train")
    total = sum(train.values())
    model, base = [], []
    for r in examples:
        if r["split"] != "test":
            continue
        cands = probs[(r["transactionId"], r["passengerId"], r["seg_idx"])]
        assert abs(sum(cands.values()) - 1.0) < 1e-6
        assert set(cands) == {features.NONE_LABEL} | {o["code"] for o in r["offers"]}
        truth = _label(r)
        if truth not in cands:
            continue
        model.append(-math.log(max(cands[truth], 1e-300)))
        weights = {c: train.get(c, 0) / total for c in cands}
        base.append(-math.log(weights[truth] / sum(weights.values())))
    assert sum(model) / len(model) <= 0.98 * sum(base) / len(base)


def _thin_messages(spark):
    """Messages of the small tables; for this test, many lose the segments of their response."""
    chosen = jobs.chosen_messages(spark, tables_dir("sf0.01"))
    none = F.array().cast(chosen.schema["responseSegments"].dataType)
    bare = F.substring("transactionId", -1, 1).isin("0", "3", "5")
    return chosen.withColumn("responseSegments", F.when(bare, none).otherwise(F.col("responseSegments")))


@pytest.mark.parametrize("model", [propensity.fit_and_score,
                                   lambda ex, codes: seat_choice.fit_and_predict(seat_choice.candidate_pairs(ex, codes), codes)])
def test_models_take_offers_without_seat_maps(spark, model):
    codes = jobs.seat_codes(spark, tables_dir("sf0.01"))
    examples = features.labelled_examples(_thin_messages(spark), jobs.selections(spark, tables_dir("sf0.01")), codes)
    held_out = {tuple(r) for r in examples.filter("split = 'test'").select(*features.EXAMPLE_KEY).collect()}
    rows = model(examples, codes).collect()
    assert {tuple(r[k] for k in features.EXAMPLE_KEY) for r in rows} == held_out
    assert all(0.0 <= r[-1] <= 1.0 for r in rows)
