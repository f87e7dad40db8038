"""Row counts after each flattening stage.

The counts show fan-out and silent loss between stages. Each stage's rows are
counted per message from array sizes (no stage table is built), and one global
sum adds them up, so the whole report is one pass over the chosen messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flatloom.functions.columns import or_empty
from flatloom.plans import legs, message_reports, offers, seats
from flatloom.plans.legs import ROW_KEY, reference_in_scope, unique_passengers
from flatloom.plans.message_reports import unpriced_status_features
from flatloom.plans.offers import kept_annotations
from flatloom.plans.options import FlattenOptions
from flatloom.plans.seats import counted_features

STAGES = [
    "messages", "passenger_ptcs", "passenger_ptc_segments", "null_seat_maps", "request_legs",
    "distinct_row_keys", "request_attributes", "seat_availability", "missing_pricing", "priced_offers",
    "flatten_offers",
]


def stage_frames(chosen: DataFrame, codes: list[str]) -> dict[str, DataFrame]:
    """The DataFrame whose row count is each stage's count."""
    pax = chosen.select("transactionId", "segments", F.explode(unique_passengers(F.col("passengers"))).alias("_p"))
    pairs = pax.select("transactionId", "segments", F.explode("_p.ptcs").alias("_ptc"))
    request_legs = legs.request_legs(chosen)
    return {
        "messages": chosen,
        "passenger_ptcs": pairs,
        "passenger_ptc_segments": pairs.select(F.explode("segments")),
        "null_seat_maps": message_reports.missing_seat_maps_audit(chosen),
        "request_legs": request_legs,
        "distinct_row_keys": request_legs.select(*ROW_KEY).distinct(),
        "request_attributes": legs.request_attributes(chosen),
        "seat_availability": seats.seat_availability(chosen, codes),
        "missing_pricing": message_reports.missing_pricing_audit(chosen),
        "priced_offers": offers.priced_offers(chosen, codes),
        "flatten_offers": offers.flatten_offers(chosen, codes),
    }


def stage_row_counts_by_materialising(chosen: DataFrame, codes: list[str]) -> DataFrame:
    """Stage counts by building every stage table and counting it (a reference for the fast form)."""
    frames = stage_frames(chosen, codes)
    counts = [frames[s].agg(F.count("*").alias("row_count")).select(F.lit(s).alias("stage"), "row_count")
              for s in STAGES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def _len(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0))


def message_stage_counts(codes: list[str], options: FlattenOptions | None = None) -> dict[str, Column]:
    """A message's row count in every stage, from array sizes alone.

    Leg rows are passenger types x legs; attribute rows need an in-scope attribute
    for the passenger and segment; seat rows need a counted seat; offers multiply
    the scoped row keys by the message's (annotated) pricings. Nothing fans out.
    """
    options = options or FlattenOptions()
    pax = unique_passengers(F.col("passengers"))
    segs = or_empty(F.col("segments"))
    legs = _sum(F.transform(segs, lambda s: _len(s.seatMaps)))
    types = _sum(F.transform(pax, lambda p: _len(p.ptcs)))
    typed = F.size(F.filter(pax, lambda p: _len(p.ptcs) > 0)).cast("bigint")
    keyed = F.filter(or_empty(F.col("matches")), lambda m: m.key.isNotNull())

    def in_scope(pid: Column, i: Column) -> Column:
        return F.exists(keyed, lambda m: F.exists(or_empty(m.references),
                                                   lambda r: reference_in_scope(r, pid, i, options.match)))

    def scoped_legs(p: Column) -> Column:
        return _sum(F.transform(segs, lambda s, i: F.when(in_scope(p.id, i), _len(s.seatMaps)).otherwise(0)))

    scoped_types = _sum(F.transform(pax, lambda p: _len(p.ptcs).cast("bigint") * scoped_legs(p)))
    scoped_keys = _sum(F.transform(F.filter(pax, lambda p: _len(p.ptcs) > 0), scoped_legs))
    counted = F.size(counted_features(F.col("responseSegments"), codes)) > 0
    unpriced = unpriced_status_features(F.col("responseSegments")) > 0
    annotated = F.size(F.filter(or_empty(F.col("pricings")),
                                lambda p: F.size(kept_annotations(p.optionalServices, options)) > 0))
    zero = F.lit(0).cast("bigint")
    return {
        "messages": F.lit(1).cast("bigint"),
        "passenger_ptcs": types,
        "passenger_ptc_segments": types * _len(segs),
        "null_seat_maps": types * F.size(F.filter(segs, lambda s: s.seatMaps.isNull())),
        "request_legs": types * legs,
        "distinct_row_keys": typed * legs,
        "request_attributes": scoped_types,
        "seat_availability": F.when(counted, typed * legs).otherwise(zero),
        "missing_pricing": F.when(unpriced, typed * legs).otherwise(zero),
        "priced_offers": F.when(counted, scoped_keys * _len(F.col("pricings"))).otherwise(zero),
        "flatten_offers": F.when(counted, scoped_keys * annotated).otherwise(zero),
    }


def stage_row_counts(chosen: DataFrame, codes: list[str], options: FlattenOptions | None = None) -> DataFrame:
    """One row per stage with its row count, from one pass and one global sum."""
    per_message = message_stage_counts(codes, options)
    totals = chosen.select(*[per_message[s].alias(s) for s in STAGES]).agg(
        *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in STAGES])
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("row_count")) for s in STAGES])
    return totals.select(F.inline(rows))


def observe_stages(chosen: DataFrame, codes: list[str], options: FlattenOptions | None = None) -> tuple[DataFrame, Observation]:
    """The messages unchanged, and the stage counts that whatever is written from them gathers in the same pass."""
    counts = Observation()
    per_message = message_stage_counts(codes, options)
    return chosen.observe(counts, *[F.sum(per_message[s]).alias(s) for s in STAGES]), counts


def observed_stages(spark: SparkSession, counts: Observation) -> DataFrame:
    """One row per stage with its row count, once the observed messages have been written."""
    found = counts.get
    return spark.createDataFrame([(s, found.get(s) or 0) for s in STAGES], "stage string, row_count bigint")
