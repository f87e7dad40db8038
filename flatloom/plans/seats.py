"""Seat availability from the response seat maps.

Status features (available or occupied) are gathered once per message with
array functions, keyed by the seat type in characters 4-6 of the seat's first
pricing id, then counted per seat type. Only these small counts fan out to the
leg rows, never the seat maps themselves. A seat with both statuses counts twice;
one with neither is not counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatloom.functions.columns import (
    SEAT_AVAILABLE, STATUS_DESCRIPTIONS, first_element, or_empty, seat_type_code,
)
from flatloom.operators.nested import compute_once
from flatloom.plans.legs import ROW_KEY, leg_frame
from flatloom.plans.options import FlattenOptions


def seat_type_codes(seat_types: DataFrame) -> list[str]:
    """Seat type codes of the seat type table, sorted. Each becomes two columns, so the list is as short as a schema."""
    codes = seat_types.select("code").where(F.col("code").isNotNull()).distinct()
    values = sorted(r["code"] for r in codes.collect())
    if any(v == "" for v in values):
        raise ValueError("an empty seat type code cannot become a column name")
    return values


def seat_maps(response_segments: Column) -> Column:
    """All seat maps of a response, skipping segments whose seat maps are null."""
    return F.flatten(F.transform(or_empty(response_segments), lambda s: or_empty(s.seatMaps)))


def seats_of_maps(maps: Column) -> Column:
    """All seats of some seat maps."""
    rows = F.flatten(F.transform(maps, lambda m: or_empty(m.seatRows)))
    return F.flatten(F.transform(rows, lambda r: or_empty(r.seats)))


def status_features(seats: Column) -> Column:
    """One (code, available) entry per status feature of each seat.

    ``code`` is the seat type of the seat's first pricing reference, null when
    that reference or its id is missing.
    """
    return F.flatten(F.transform(
        seats,
        lambda st: F.transform(
            F.filter(or_empty(st.features), lambda f: f.description.isin(*STATUS_DESCRIPTIONS)),
            lambda f: F.struct(
                seat_type_code(first_element(st.pricingReferences).getField("pricingId")).alias("code"),
                (f.description == F.lit(SEAT_AVAILABLE)).alias("available"),
            ),
        ),
    ))


def counted_features(response_segments: Column, codes: list[str]) -> Column:
    """Status features of a whole response whose seat type is one of ``codes``."""
    feats = status_features(seats_of_maps(seat_maps(response_segments)))
    return F.filter(feats, lambda x: x.code.isin(*codes))


# Token delimiters for counting by string search: "|" opens and ";" closes each token.
TOKEN_OPEN, TOKEN_CLOSE = "|", ";"


def _token_occurrences(text: Column, token: str) -> Column:
    """Exact occurrences of a delimited token: the delimiters only occur at token edges."""
    return ((F.length(text) - F.length(F.replace(text, F.lit(token), F.lit("")))) / F.lit(len(token))).cast("int")


def token_text(counted: Column) -> Column:
    """The counted features rendered once as ``|<code><1 if available else 0>;`` tokens."""
    return F.concat_ws("", F.transform(counted, lambda x: F.concat(
        F.lit(TOKEN_OPEN), x.code, F.when(x.available, F.lit("1")).otherwise(F.lit("0")), F.lit(TOKEN_CLOSE))))


def counts_from_tokens(text: Column, codes: list[str]) -> Column:
    """``<code>_count`` and ``<code>_available`` as native substring counts over token text."""
    fields = []
    for c in codes:
        free = _token_occurrences(text, f"{TOKEN_OPEN}{c}1{TOKEN_CLOSE}")
        taken = _token_occurrences(text, f"{TOKEN_OPEN}{c}0{TOKEN_CLOSE}")
        fields.append((free + taken).alias(f"{c}_count"))
        fields.append(free.alias(f"{c}_available"))
    return F.struct(*fields)


def tokens_usable(codes: list[str]) -> bool:
    return not any(TOKEN_OPEN in c or TOKEN_CLOSE in c for c in codes)


def code_counts(counted: Column, codes: list[str]) -> Column:
    """A struct of ``<code>_count`` and ``<code>_available`` per code."""
    return _code_counts_by_filter(counted, codes)


def _code_counts_by_filter(counted: Column, codes: list[str]) -> Column:
    fields = []
    for c in codes:
        of_code = F.filter(counted, lambda x: x.code == F.lit(c))
        fields.append(F.size(of_code).alias(f"{c}_count"))
        fields.append(F.size(F.filter(of_code, lambda x: x.available)).alias(f"{c}_available"))
    return F.struct(*fields)


def count_columns(codes: list[str]) -> list[str]:
    return [name for c in codes for name in (f"{c}_count", f"{c}_available")]


def leg_counts(response_segments: Column, codes: list[str]) -> Column:
    """Per response segment and seat map position, the counts of that seat map alone."""
    per_map = F.transform(
        or_empty(response_segments),
        lambda s: F.transform(
            or_empty(s.seatMaps),
            lambda m: F.filter(status_features(seats_of_maps(F.array(m))), lambda x: x.code.isin(*codes)),
        ),
    )
    return F.transform(
        per_map,
        lambda seg: F.transform(
            seg, lambda feats: F.struct(code_counts(feats, codes).alias("counts"), F.size(feats).alias("n"))
        ),
    )


def with_message_counts(chosen: DataFrame, codes: list[str], seat_scope: str = "message") -> DataFrame:
    """Adds ``_counts`` (struct of counts) and ``_counted`` (number of counted features).

    With ``seat_scope="leg"`` it adds ``_leg_counts`` instead, to be indexed per row.
    """
    if seat_scope == "leg":
        return compute_once(chosen, {"_leg_counts": leg_counts(F.col("responseSegments"), codes)})
    counted = compute_once(chosen, {"_feats": counted_features(F.col("responseSegments"), codes)})
    if tokens_usable(codes):
        # Render the features once as text, then count every code natively over it.
        counted = compute_once(counted, {"_tokens": token_text(F.col("_feats")), "_counted": F.size("_feats")})
        counted = counted.withColumn("_counts", counts_from_tokens(F.col("_tokens"), codes)).drop("_tokens")
    else:
        counted = compute_once(counted, {"_counts": code_counts(F.col("_feats"), codes), "_counted": F.size("_feats")})
    return counted.drop("_feats")


def row_counts(codes: list[str], multiplier: Column) -> list[Column]:
    """Count columns of a row: the message's counts times ``multiplier``."""
    return [(F.col("_counts").getField(name) * multiplier).cast("int").alias(name) for name in count_columns(codes)]


def select_leg_counts(df: DataFrame) -> DataFrame:
    """Resolves ``_leg_counts`` at the row's own segment and leg into ``_counts`` and ``_counted``."""
    own = F.get(F.get(F.col("_leg_counts"), F.col("seg_idx")), F.col("seg_seatMaps_idx"))
    return df.withColumns({"_counts": own.getField("counts"), "_counted": F.coalesce(own.getField("n"), F.lit(0))}).drop("_leg_counts")


def seat_availability(chosen: DataFrame, codes: list[str], options: FlattenOptions | None = None) -> DataFrame:
    """Per row key with at least one counted feature, seats of each type and free ones.

    The counts are the message's (or the row's own seat map's, with ``seat_scope="leg"``),
    multiplied by the passenger's number of passenger types unless ``count_per_ptc`` is off.
    """
    options = options or FlattenOptions()
    counted = with_message_counts(chosen.select("transactionId", "accountCodeList", "displayCurrency",
                                                "merchandisingPos", "salesCity", "passengers", "segments",
                                                "responseSegments"), codes, options.seat_scope)
    carry = ["_leg_counts"] if options.seat_scope == "leg" else ["_counts", "_counted"]
    rows = leg_frame(counted, carry=carry, per_ptc=False)
    if options.seat_scope == "leg":
        rows = select_leg_counts(rows)
    rows = rows.filter(F.col("_counted") > 0)
    m = F.size("ptc_list") if options.count_per_ptc else F.lit(1)
    return rows.select(*ROW_KEY, *row_counts(codes, m))


def seat_flag_pivot(chosen: DataFrame, codes: list[str]) -> DataFrame:
    """Per row key, one list of 0/1 flags per seat type: one entry per counted feature,
    repeated once per passenger type as the counts are."""
    counted = compute_once(chosen.select(
        "transactionId", "accountCodeList", "displayCurrency", "merchandisingPos", "salesCity",
        "passengers", "segments", "responseSegments",
    ), {"_feats": counted_features(F.col("responseSegments"), codes)}).drop("responseSegments")
    flags = {f"_f_{c}": F.transform(F.filter(F.col("_feats"), lambda x: x.code == F.lit(c)),
                                    lambda x: x.available.cast("int")) for c in codes}
    flags["_counted"] = F.size("_feats")
    per_message = compute_once(counted, flags).drop("_feats")
    rows = leg_frame(per_message, carry=list(flags), per_ptc=False).filter(F.col("_counted") > 0)
    m = F.size("ptc_list")
    return rows.select(*ROW_KEY, *[F.flatten(F.array_repeat(F.col(f"_f_{c}"), m)).alias(f"{c}_flags") for c in codes])
