"""Priced offers and the flat offer table.

The flat offer table has one row per transaction x passenger x segment x leg x
pricing. Each row carries request attributes, seat availability, the pricing's
seat type and first optional service, and the catalog tables that fired.

Everything is computed per message before the fan-out: the offers of a message
(one per pricing, with its annotation vectors) are built once as a small array,
then attached to each leg row by a generator. There is no join and no shuffle
beyond choosing the message, since every row of a transaction derives from one
message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatloom.functions.columns import (
    annotation_label, digits_to_long, first_element, is_kept_annotation, or_empty, seat_type_code,
)
from flatloom.operators.nested import compute_once
from flatloom.plans.legs import ATTRIBUTE_BASE_COLUMNS, LEG_COLUMNS, attribute_frame, pivot_columns, with_keys_in_use
from flatloom.plans.options import FlattenOptions, key_column_names
from flatloom.plans.seats import count_columns, row_counts, select_leg_counts, with_message_counts
from flatloom.sources.message_schema import SERVICE_FIELDS

SERVICE_COLUMNS = [f"optionalServices_{f}" for f in SERVICE_FIELDS]
CATALOG_COLUMNS = ["catalog_tables", "catalog_table_values"]


def kept_annotations(services: Column, options: FlattenOptions) -> Column:
    """Kept annotations of every service of a pricing, by service then annotation position."""
    return F.flatten(F.transform(
        or_empty(services),
        lambda s: F.filter(or_empty(s.annotations),
                           lambda a: is_kept_annotation(a["name"], options.row_prefix, list(options.extra_names))),
    ))


def message_offers(pricings: Column, options: FlattenOptions, tax_prices: bool = True) -> Column:
    """One offer struct per pricing of a message.

    Fields: ``os_id`` (position), ``resp_pricing_pricingId`` (seat type), the first
    service's fifteen fields, ``catalog_tables`` (labels of kept annotations) and
    ``catalog_table_values`` (their value lists concatenated; null lists skipped).
    With ``tax_prices`` the taxes become their display prices.
    """
    def offer(p: Column, i: Column) -> Column:
        first = first_element(p.optionalServices)
        fields = []
        for f in SERVICE_FIELDS:
            value = first.getField(f)
            if f == "taxes" and tax_prices:
                value = F.transform(value, lambda t: t.displayPrice)
            fields.append(value.alias(f"optionalServices_{f}"))
        kept = kept_annotations(p.optionalServices, options)
        return F.struct(
            i.alias("os_id"),
            seat_type_code(p.pricingId).alias("resp_pricing_pricingId"),
            *fields,
            F.transform(kept, lambda a: annotation_label(a["name"], options.row_prefix)).alias("catalog_tables"),
            F.flatten(F.transform(F.filter(kept, lambda a: a.values.isNotNull()), lambda a: a.values))
            .alias("catalog_table_values"),
        )

    return F.transform(or_empty(pricings), offer)


def base_columns(options: FlattenOptions) -> list[str]:
    """Row key, request and segment columns, and the leg fields if wanted."""
    return ATTRIBUTE_BASE_COLUMNS + (LEG_COLUMNS if options.leg_fields else [])


def _offer_rows(chosen: DataFrame, codes: list[str], options: FlattenOptions,
                annotated_only: bool, tax_prices: bool, extra: list[str] | None = None) -> DataFrame:
    extra = list(extra or [])
    options = with_keys_in_use(chosen, options)
    base = base_columns(options)
    per_message = with_message_counts(chosen, codes, options.seat_scope)
    offers = message_offers(F.col("pricings"), options, tax_prices)
    if annotated_only and not options.keep_unmatched:
        offers = F.filter(offers, lambda o: F.size(o.catalog_tables) > 0)
    per_message = compute_once(per_message, {"_offers": offers}).drop("responseSegments", "pricings")
    count_carry = ["_leg_counts"] if options.seat_scope == "leg" else ["_counts", "_counted"]
    rows = attribute_frame(per_message, options, carry=count_carry + ["_offers"] + extra, per_ptc=False)
    if options.seat_scope == "leg":
        rows = select_leg_counts(rows)
    if not options.keep_unmatched:
        rows = rows.filter(F.col("_counted") > 0)
    m = F.size("ptc_list") if options.count_per_ptc else F.lit(1)
    if options.keep_unmatched:
        m = F.when(m > 0, m).otherwise(1)  # a passenger without a type still sees the message's seats
    # One row per row key: the passenger's smallest type stands for all of them.
    rows = rows.withColumn("ptcs", F.get(F.sort_array("ptc_list"), 0))
    gen = F.explode_outer if options.keep_unmatched else F.explode
    rows = rows.select(
        *base, *pivot_columns(options), *row_counts(codes, m), *extra,
        gen("_offers").alias("_o"),
    )
    offer_cols = ["resp_pricing_pricingId"] + SERVICE_COLUMNS
    if annotated_only:
        offer_cols += CATALOG_COLUMNS
    if options.keep_position:
        offer_cols = ["os_id"] + offer_cols
    return rows.select(
        *base, *key_column_names(options.keys), *count_columns(codes),
        *[F.col("_o").getField(c).alias(c) for c in offer_cols], *extra,
    )


def passenger_leg_rows(chosen: DataFrame, codes: list[str], options: FlattenOptions | None = None) -> DataFrame:
    """Request attributes beside seat availability, one row per passenger type.

    Equal to the inner join of the attribute rows and the availability rows on the row key.
    """
    options = with_keys_in_use(chosen, options or FlattenOptions())
    per_message = with_message_counts(chosen, codes, options.seat_scope).drop("pricings", "responseSegments")
    count_carry = ["_leg_counts"] if options.seat_scope == "leg" else ["_counts", "_counted"]
    rows = attribute_frame(per_message, options, carry=count_carry, per_ptc=True)
    if options.seat_scope == "leg":
        rows = select_leg_counts(rows)
    rows = rows.filter(F.col("_counted") > 0)
    m = F.size("ptc_list") if options.count_per_ptc else F.lit(1)
    return rows.select(*ATTRIBUTE_BASE_COLUMNS, *pivot_columns(options), *row_counts(codes, m))


def priced_offers(chosen: DataFrame, codes: list[str], options: FlattenOptions | None = None) -> DataFrame:
    """One row per row key and pricing: seat type and the first service's fields."""
    return _offer_rows(chosen, codes, options or FlattenOptions(), annotated_only=False, tax_prices=False)


def flatten_offers(chosen: DataFrame, codes: list[str], options: FlattenOptions | None = None,
                   extra: list[str] | None = None) -> DataFrame:
    """The flat offer table: priced offers with catalog vectors and tax display prices.

    A pricing without any kept annotation gives no row (unless ``keep_unmatched``).
    ``extra`` names message columns (such as ``capture_day``) appended to every row.
    """
    return _offer_rows(chosen, codes, options or FlattenOptions(), annotated_only=True, tax_prices=True,
                       extra=extra)


def flat_offer_columns(codes: list[str], options: FlattenOptions | None = None) -> list[str]:
    """Column names of the flat offer table, in order."""
    options = options or FlattenOptions()
    offer_cols = ["resp_pricing_pricingId"] + SERVICE_COLUMNS + CATALOG_COLUMNS
    if options.keep_position:
        offer_cols = ["os_id"] + offer_cols
    return base_columns(options) + key_column_names(options.keys) + count_columns(codes) + offer_cols


def annotation_pairs(chosen: DataFrame, options: FlattenOptions | None = None) -> DataFrame:
    """Kept catalog annotations, one row each, with label, values and row number.

    ``row_number`` is the single all-digit value of a row annotation as a bigint,
    else null; positions of pricing, service and annotation are zero-based.
    """
    options = options or FlattenOptions()
    pricings = chosen.select("transactionId", F.posexplode("pricings").alias("os_id", "_p"))
    services = pricings.select("transactionId", "os_id",
                               F.posexplode("_p.optionalServices").alias("service_idx", "_s"))
    annotations = services.select("transactionId", "os_id", "service_idx",
                                  F.posexplode("_s.annotations").alias("annotation_idx", "_a"))
    kept = annotations.filter(is_kept_annotation(F.col("_a.name"), options.row_prefix, list(options.extra_names)))
    tag_start = len(options.row_prefix) - 2
    from_row = F.substring(F.col("_a.name"), tag_start, 3) == F.lit("row")
    values = F.col("_a.values")
    row_number = F.when(
        F.coalesce(from_row, F.lit(False)) & (F.size(values) == 1), digits_to_long(F.get(values, 0))
    )
    return kept.select(
        "transactionId", "os_id", "service_idx", "annotation_idx",
        annotation_label(F.col("_a.name"), options.row_prefix).alias("label"),
        values.alias("annotation_values"),
        row_number.alias("row_number"),
    )


def equipment_attributes(chosen: DataFrame) -> DataFrame:
    """Distance, duration, aircraft and family of each request leg, from the priced services.

    The source is the first service (by pricing, then service position) with a
    segment entry whose references equal the leg's positions written in decimal;
    the slice figures come from that service's slice with the segment's position.
    """
    # Only what tells of flights goes along to the leg rows.
    services = compute_once(chosen.select("transactionId", "segments", "pricings"), {"_svc": F.filter(
        F.flatten(F.transform(or_empty(F.col("pricings")), lambda p: F.transform(
            or_empty(p.optionalServices), lambda s: F.struct(s.segments.alias("segments"), s.slices.alias("slices"))))),
        lambda s: F.size(s.segments) > 0)}).drop("pricings")
    segs = services.select("transactionId", "_svc", F.posexplode("segments").alias("seg_idx", "_seg"))
    legs = segs.select("transactionId", "_svc", "seg_idx", F.posexplode("_seg.seatMaps").alias("seg_seatMaps_idx", "_leg"))
    seg_ref = F.col("seg_idx").cast("string")
    leg_ref = F.col("seg_seatMaps_idx").cast("string")

    def entry_of(s: Column) -> Column:
        return F.get(F.filter(or_empty(s.segments), lambda e: (e.segmentRef == seg_ref) & (e.legRef == leg_ref)), 0)

    source = F.get(F.filter(F.col("_svc"), lambda s: entry_of(s).isNotNull()), 0)
    found = legs.withColumn("_src", source).filter(F.col("_src").isNotNull())
    entry = entry_of(F.col("_src"))
    slice_ = F.get(F.filter(or_empty(F.col("_src.slices")), lambda x: x.sliceRef == seg_ref), 0)
    return found.select(
        "transactionId", "seg_idx", "seg_seatMaps_idx",
        entry.getField("distance").alias("distance"),
        entry.getField("duration").alias("duration"),
        entry.getField("aircraft").alias("aircraft"),
        entry.getField("aircraftFamily").alias("aircraft_family"),
        slice_.getField("distance").alias("slice_distance"),
        slice_.getField("duration").alias("slice_duration"),
    )
