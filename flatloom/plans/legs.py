"""Request legs and scoped request attributes.

A leg row is one transaction x passenger x passenger type x segment x seat map
("leg"). Positions are zero-based. Scoped key/value attributes (optional service
matches) name the rows they apply to through references; they are matched
inside each row with array functions, which replaces the cross product of rows
and references followed by a grouping shuffle.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatloom.functions.columns import first_element, kvp_value, or_empty, segment_ref
from flatloom.operators.nested import compute_once
from flatloom.plans.options import DEFAULT_KEYS, FlattenOptions, key_column_names
from flatloom.sources.message_schema import LEG_FIELDS, SEGMENT_FIELDS

ROW_KEY = ["transactionId", "passengerId", "seg_idx", "seg_seatMaps_idx"]
REQUEST_COLUMNS = ["accountCodes", "displayCurrency", "merchandisingPos", "salesCity"]
SEGMENT_COLUMNS = [f"seg_{f}" for f in SEGMENT_FIELDS]
LEG_COLUMNS = [f"seg_seatMaps_{f}" for f in LEG_FIELDS]

REQUEST_LEG_COLUMNS = (
    ["transactionId", "passengerId", "ptcs"] + REQUEST_COLUMNS + ["seg_idx"] + SEGMENT_COLUMNS
    + ["seg_seatMaps_idx"] + LEG_COLUMNS
)
# Columns of a request row beside its attributes: the row key, request and segment fields.
ATTRIBUTE_BASE_COLUMNS = ROW_KEY + REQUEST_COLUMNS + ["ptcs"] + SEGMENT_COLUMNS


def unique_passengers(passengers: Column, without_id: bool = False) -> Column:
    """Passenger entries with a non-null id, or all ``without_id``; a repeated id keeps its first entry."""
    indexed = F.transform(or_empty(passengers), lambda p, i: F.struct(p.alias("p"), i.alias("i")))
    firsts = F.filter(
        indexed,
        lambda x: (F.lit(without_id) & x.p.id.isNull()) | (x.p.id.isNotNull()
        & ~F.exists(F.slice(or_empty(passengers), 1, x.i), lambda q: q.id.eqNullSafe(x.p.id))),
    )
    return F.transform(firsts, lambda x: x.p)


def _explode(col: Column, outer: bool) -> Column:
    return F.explode_outer(col) if outer else F.explode(col)


def _posexplode(col: Column, outer: bool) -> Column:
    return F.posexplode_outer(col) if outer else F.posexplode(col)


def leg_frame(chosen: DataFrame, carry: list[str] | None = None, per_ptc: bool = True,
              outer: bool = False) -> DataFrame:
    """Leg rows of each message, with request, segment and leg fields.

    carry: message columns kept beside each row for later per-row work. Keep these
        small (precomputed per message): every carried value is copied per row.
    per_ptc: one row per passenger type (``ptcs``); otherwise one row per row key.
        Either way ``ptc_list`` holds all of the passenger's types.
    outer: keep messages and rows whose passengers, types, segments or legs are
        null or empty, with nulls in their place.
    """
    keep_passengers = "passengers" in (carry or [])
    carry = [c for c in (carry or []) if c not in ("passengers", "segments")]
    base = compute_once(chosen.select(
        "transactionId",
        first_element("accountCodeList").alias("accountCodes"),
        "displayCurrency", "merchandisingPos", "salesCity", "passengers",
        "segments",
        *carry,
    ), {"_pax": unique_passengers(F.col("passengers"), without_id=outer)})
    if not keep_passengers:
        base = base.drop("passengers")
    pax = base.select("*", _explode(F.col("_pax"), outer).alias("_p")).drop("_pax")
    pax = pax.withColumns({"passengerId": F.col("_p.id"), "ptc_list": F.col("_p.ptcs")}).drop("_p")
    if per_ptc:
        pax = pax.select("*", _explode(F.col("ptc_list"), outer).alias("ptcs"))
    else:
        pax = pax.filter(F.size("ptc_list") > 0) if not outer else pax
    segs = pax.select("*", _posexplode(F.col("segments"), outer).alias("seg_idx", "_seg")).drop("segments")
    legs = segs.select("*", _posexplode(F.col("_seg.seatMaps"), outer).alias("seg_seatMaps_idx", "_leg"))
    lifted = {f"seg_{f}": F.col("_seg").getField(f) for f in SEGMENT_FIELDS}
    lifted.update({f"seg_seatMaps_{f}": F.col("_leg").getField(f) for f in LEG_FIELDS})
    return legs.withColumns(lifted).drop("_seg", "_leg")


def request_legs(chosen: DataFrame) -> DataFrame:
    """One row per transaction, passenger, passenger type, segment and leg."""
    return leg_frame(chosen).select(*REQUEST_LEG_COLUMNS)


def reference_in_scope(ref: Column, passenger_id: Column, seg_idx: Column, match: str = "any") -> Column:
    """Whether an attribute reference applies to a row with this passenger and segment.

    ``any``: the journey flag is non-null, or the passenger matches, or the segment
    reference is digits equal to the segment position. ``all``: the journey flag is
    true, or at least one of passenger and segment is named and every named one matches.
    """
    pax = ref.getField("paxReference")
    trip = ref.getField("tripSegmentReference")
    journey = ref.getField("isJourney")
    pax_match = pax == passenger_id
    trip_match = segment_ref(trip) == seg_idx.cast("bigint")
    if match == "any":
        return F.coalesce(journey.isNotNull() | pax_match | trip_match, F.lit(False))
    named = pax.isNotNull() | trip.isNotNull()
    pax_ok = pax.isNull() | F.coalesce(pax_match, F.lit(False))
    trip_ok = trip.isNull() | F.coalesce(trip_match, F.lit(False))
    return F.coalesce(journey, F.lit(False)) | (named & pax_ok & trip_ok)


def scoped_contributions(matches: Column, passenger_id: Column, seg_idx: Column, match: str = "any") -> Column:
    """In-scope (key, value) pairs of a row, by match position then reference position.

    A match with a null key contributes nothing; one with several in-scope
    references contributes once per reference. ``value`` is null when the match
    has neither a number nor a string value.
    """
    keyed = F.filter(or_empty(matches), lambda m: m.key.isNotNull())
    per_match = F.transform(
        keyed,
        lambda m: F.transform(
            F.filter(or_empty(m.references), lambda r: reference_in_scope(r, passenger_id, seg_idx, match)),
            lambda r: F.struct(
                m.key.alias("key"),
                kvp_value(m.getField("value.numberValue"), m.getField("value.stringValue")).alias("value"),
            ),
        ),
    )
    return F.flatten(per_match)


def values_of_key(contribs: Column, key: str) -> Column:
    """Values contributed under one key, in order, skipping contributions with no value."""
    return F.transform(
        F.filter(contribs, lambda c: (c.key == F.lit(key)) & c.value.isNotNull()), lambda c: c.value
    )


def attribute_frame(chosen: DataFrame, options: FlattenOptions, carry: list[str] | None = None,
                    per_ptc: bool = True) -> DataFrame:
    """Leg rows with their in-scope attribute contributions in ``_contribs``.

    Rows without any in-scope contribution are dropped unless ``keep_unmatched``.
    """
    legs = leg_frame(chosen, carry=["matches"] + list(carry or []), per_ptc=per_ptc,
                     outer=options.keep_unmatched)
    contribs = scoped_contributions(F.col("matches"), F.col("passengerId"), F.col("seg_idx"), options.match)
    framed = compute_once(legs, {"_contribs": contribs}).drop("matches")
    if not options.keep_unmatched:
        framed = framed.filter(F.size("_contribs") > 0)
    return framed


def pivot_columns(options: FlattenOptions) -> list[Column]:
    """One list column per attribute key, ``[]`` when the row has none of it."""
    return [values_of_key(F.col("_contribs"), k).alias(n) for k, n in zip(options.keys, key_column_names(options.keys))]


def with_keys_in_use(chosen: DataFrame, options: FlattenOptions) -> FlattenOptions:
    """Options whose ``keys`` name every key that some row of ``request_attribute_values`` has, if they name none.

    Keys are found in the messages, before anything fans out. The usual keys come first, so their column names never
    depend on the data; the others follow in order. One short text per key reaches the driver.
    """
    if options.keys is not None:
        return options
    passengers = F.filter(unique_passengers(F.col("passengers")), lambda p: F.size(p.ptcs) > 0)
    segments = F.filter(F.transform(or_empty(F.col("segments")), lambda s, i: F.when(F.size(s.seatMaps) > 0, i)),
                        lambda i: i.isNotNull())
    known = compute_once(chosen.select("passengers", "segments", "matches"), {"_pax": passengers, "_segs": segments})
    used = F.filter(or_empty(F.col("matches")), lambda m: m.key.isNotNull() & F.exists(
        or_empty(m.references), lambda r: F.exists("_pax", lambda p: F.exists(
            "_segs", lambda i: reference_in_scope(r, p.id, i, options.match)))))
    keys = known.select(F.explode(F.array_distinct(F.transform(used, lambda m: m.key))).alias("key")).distinct().collect()
    found = {r["key"] for r in keys}
    return replace(options, keys=tuple(k for k in DEFAULT_KEYS if k in found) + tuple(sorted(found - set(DEFAULT_KEYS))))

def request_attributes(chosen: DataFrame, options: FlattenOptions | None = None) -> DataFrame:
    """Leg rows with at least one in-scope attribute, one ``osm_<key>`` list per key."""
    options = with_keys_in_use(chosen, options or FlattenOptions())
    framed = attribute_frame(chosen, options)
    return framed.select(*ATTRIBUTE_BASE_COLUMNS, *pivot_columns(options))


def request_attribute_values(chosen: DataFrame, options: FlattenOptions | None = None) -> DataFrame:
    """Long form of the attributes: one row per leg row and key with an in-scope reference."""
    options = options or FlattenOptions()
    framed = attribute_frame(chosen, options)
    keys = F.array_distinct(F.transform(F.col("_contribs"), lambda c: c.key))
    per_key = F.transform(
        keys,
        lambda k: F.struct(
            k.alias("key"),
            F.transform(F.filter(F.col("_contribs"), lambda c: (c.key == k) & c.value.isNotNull()),
                        lambda c: c.value).alias("attr_values"),
        ),
    )
    return framed.select(
        "transactionId", "passengerId", "ptcs", "seg_idx", "seg_seatMaps_idx", F.inline(per_key)
    )
