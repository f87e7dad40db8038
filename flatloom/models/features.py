"""Examples and features for the purchase models.

An example is one (transaction, passenger, segment) of the request legs whose
message has at least one pricing. Its features come from the message alone:
the request (cabin, passenger count, loyalty tier) and the offer (seat types
priced, their lowest prices, and the free seats of each type in that segment's
own seat maps). Labels come from the sales table: the smallest matching sale.
Examples whose transaction id ends in 0, 1 or 2 are held out for testing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatloom.functions.columns import first_element, or_empty, price_decimal, seat_type_code
from flatloom.operators.nested import compute_once
from flatloom.plans.legs import leg_frame
from flatloom.plans.seats import code_counts, seats_of_maps, status_features
from flatloom.session import ensure_checkpoint_dir

EXAMPLE_KEY = ["transactionId", "passengerId", "seg_idx"]
NONE_LABEL = "NONE"


def is_test(txid: Column) -> Column:
    """Held-out examples: transaction ids ending in 0, 1 or 2."""
    return F.substring(txid, -1, 1).isin("0", "1", "2")


def segment_availability(response_segments: Column, codes: list[str]) -> Column:
    """Per response segment position: counts and free seats of each seat type over its seat maps."""
    return F.transform(
        or_empty(response_segments),
        lambda s: code_counts(
            F.filter(status_features(seats_of_maps(or_empty(s.seatMaps))), lambda x: x.code.isin(*codes)), codes
        ),
    )


def offered_codes(pricings: Column) -> Column:
    """Per seat type offered in the message: the lowest valid first-service price (null if none)."""
    offers = F.transform(
        or_empty(pricings),
        lambda p: F.struct(seat_type_code(p.pricingId).alias("code"),
                           price_decimal(first_element(p.optionalServices).getField("price")).cast("double")
                           .alias("price")),
    )
    return F.filter(offers, lambda o: o.code.isNotNull() & (o.code != ""))


def free_seats(code: str) -> Column:
    """Free seats of a type in the example's own seat maps; 0 if the response has none for its segment."""
    return F.coalesce(F.col("own_seats").getField(f"{code}_available"), F.lit(0))


def examples(chosen: DataFrame, codes: list[str]) -> DataFrame:
    """One row per example with its request and offer features; ``split`` is train or test."""
    per_message = compute_once(
        chosen.filter(F.size("pricings") > 0),
        {"_seat_avail": segment_availability(F.col("responseSegments"), codes),
         "_offers": offered_codes(F.col("pricings"))},
    ).drop("responseSegments", "matches")
    rows = leg_frame(per_message, carry=["_seat_avail", "_offers", "passengers"], per_ptc=False)
    rows = rows.dropDuplicates(EXAMPLE_KEY)
    own = F.get(F.col("_seat_avail"), F.col("seg_idx"))
    tier = F.get(F.filter(or_empty(F.col("passengers")), lambda p: p.id == F.col("passengerId")), 0)
    return rows.select(
        *EXAMPLE_KEY,
        F.when(is_test(F.col("transactionId")), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.coalesce(F.col("seg_cabin"), F.lit("?")).alias("cabin"),
        F.coalesce(tier.getField("profile").getField("loyaltyTier"), F.lit("?")).alias("tier"),
        F.coalesce(F.col("displayCurrency"), F.lit("?")).alias("currency"),
        F.size("ptc_list").alias("n_ptcs"),
        F.size("passengers").alias("n_passengers"),
        F.array_position(F.transform(F.col("passengers"), lambda p: p.id), F.col("passengerId")).alias(
            "passenger_position"),
        F.size("_offers").alias("n_offers"),
        own.alias("own_seats"),
        F.col("_offers").alias("offers"),
    )


def labels(selections: DataFrame) -> DataFrame:
    """Per (transaction, passenger, segment): the pricing id of the smallest matching sale."""
    sales = selections.dropDuplicates(["selection_id"]).filter(F.col("passenger_id").isNotNull())
    return sales.groupBy(
        F.col("transaction_id").alias("transactionId"), F.col("passenger_id").alias("passengerId"), "seg_idx"
    ).agg(F.min_by("pricing_id", "selection_id").alias("bought_pricing_id"))


def labelled_examples(chosen: DataFrame, selections: DataFrame, codes: list[str]) -> DataFrame:
    """Examples with the pricing id bought, if any.

    They are stored first: fitting passes over them many times, and the messages are read only once.
    """
    ensure_checkpoint_dir(chosen.sparkSession)
    return examples(chosen, codes).join(labels(selections), EXAMPLE_KEY, "left").checkpoint()
