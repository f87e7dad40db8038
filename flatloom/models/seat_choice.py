"""Seat choice: which seat type, if any, a passenger buys given the offer shown.

A conditional choice model. Each example's candidates are ``NONE`` plus the
seat types its message prices. Every (example, candidate) pair gets features
(the type itself, its free and total seats in the segment's own seat maps, its
lowest price and price rank; for ``NONE``, how much the offer holds). A
conditional logit learns one utility weight per feature from the training
examples; probabilities are the softmax of the utilities within each example,
so they sum to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatloom import jobs
from flatloom.functions.columns import seat_type_code
from flatloom.models.choice_logit import fit_conditional_logit, softmax_probabilities
from flatloom.models.features import EXAMPLE_KEY, NONE_LABEL, free_seats, labelled_examples


def candidate_pairs(examples: DataFrame, codes: list[str]) -> DataFrame:
    """One row per example and candidate with its feature vector ``x`` and ``chosen``."""
    offered = F.array_distinct(F.transform(F.col("offers"), lambda o: o.code))
    candidates = F.array_union(F.array(F.lit(NONE_LABEL)), offered)
    label = F.coalesce(seat_type_code("bought_pricing_id"), F.lit(NONE_LABEL))
    pairs = examples.select("*", label.alias("true_label"), F.explode(candidates).alias("label"))
    own = F.col("own_seats")
    free = F.lit(0)
    total = F.lit(0)
    for c in codes:
        free = F.when(F.col("label") == c, own.getField(f"{c}_available")).otherwise(free)
        total = F.when(F.col("label") == c, own.getField(f"{c}_count")).otherwise(total)
    prices = F.filter(F.transform(F.col("offers"), lambda o: o.price), lambda v: v.isNotNull())
    price = F.array_min(F.transform(F.filter(F.col("offers"), lambda o: o.code == F.col("label")), lambda o: o.price))
    cheaper = F.size(F.filter(prices, lambda v: v < price))
    is_none = (F.col("label") == NONE_LABEL).cast("double")
    bought = 1.0 - is_none
    free_offered = sum((F.when(F.array_contains(offered, c), free_seats(c)).otherwise(0) for c in codes), F.lit(0))
    numeric = [
        is_none,
        bought * F.log1p(F.coalesce(free, F.lit(0)).cast("double")),
        bought * (F.coalesce(free, F.lit(0)) > 0).cast("double"),
        bought * F.log1p(F.coalesce(total, F.lit(0)).cast("double")),
        bought * F.log1p(F.coalesce(price, F.lit(0.0))),
        bought * price.isNull().cast("double"),
        bought * F.log1p(F.coalesce(cheaper, F.lit(0)).cast("double")),
        is_none * F.log1p(free_offered.cast("double")),
        is_none * F.log1p(F.col("n_passengers").cast("double")),
        is_none * F.col("n_offers").cast("double"),
    ]
    one_hot = [(F.col("label") == F.lit(c)).cast("double") for c in codes]
    return pairs.select(
        *EXAMPLE_KEY, "split", "label",
        F.array(*numeric, *one_hot).alias("x"),
        (F.col("label") == F.col("true_label")).cast("double").alias("chosen"),
    )


def feature_count(codes: list[str]) -> int:
    return 10 + len(codes)


def fit_and_predict(pairs: DataFrame, codes: list[str]) -> DataFrame:
    """Fits on training pairs; returns held-out pairs with probabilities summing to 1 per example."""
    train = pairs.filter(F.col("split") == "train")
    w = fit_conditional_logit(train, EXAMPLE_KEY, feature_count(codes), y="chosen")
    test = pairs.filter(F.col("split") == "test")
    return softmax_probabilities(test, EXAMPLE_KEY, w).select(*EXAMPLE_KEY, "label", "probability")


def seat_choice_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = jobs.seat_codes(spark, tables_dir)
    examples = labelled_examples(jobs.chosen_messages(spark, tables_dir), jobs.selections(spark, tables_dir), codes)
    return fit_and_predict(candidate_pairs(examples, codes), codes)
