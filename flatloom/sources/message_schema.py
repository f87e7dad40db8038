"""Declared schema of one seat-offer message.

A message pairs a seat-map request with its priced response. Its top-level keys
are pre-joined paths written literally with dots (``request.transactionId``), so
they are read with ``getField`` and never through dotted column paths.

Only the fields some job reads are declared: the JSON reader skips every other
key cheaply, and a batch in which a declared field never appears still parses.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def _array(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(element, True)


# Nine request segment fields and eight leg (seat map) fields carried to the output.
SEGMENT_FIELDS = [
    "arrivalTime", "bookingCode", "cabin", "departureTime", "destinationAirport",
    "fareBasisCode", "flight", "originAirport", "ticketDesignator",
]
LEG_FIELDS = [
    "aircraftEquipmentId", "cabin", "departureTime", "destinationAirport",
    "exitAvailableSeatCount", "flight", "originAirport", "regularAvailableSeatCount",
]
LEG_COUNT_FIELDS = {"exitAvailableSeatCount", "regularAvailableSeatCount"}

# Fifteen fields of a priced optional service carried to the flat offer table.
SERVICE_FIELDS = [
    "attributeGroup", "carrier", "commercialName", "concurrence", "displayPrice",
    "displayTotal", "industryOrCarrier", "mustCheckAvailability", "price",
    "reasonForIssuance", "refundReissuable", "salePrice", "subcode",
    "subcodeApplication", "taxes",
]

FEATURE = _struct(("description", S))

LEG = _struct(
    *[(f, L if f in LEG_COUNT_FIELDS else S) for f in LEG_FIELDS],
)

SEGMENT = _struct(*[(f, S) for f in SEGMENT_FIELDS], ("seatMaps", _array(LEG)))

PASSENGER = _struct(("id", S), ("ptcs", _array(S)), ("profile", _struct(("loyaltyTier", S))))

REFERENCE = _struct(("isJourney", B), ("paxReference", S), ("tripSegmentReference", S))

# A number value is declared as text so its JSON spelling (500, 0.73) is kept and
# no other message of the batch can change how it prints.
MATCH = _struct(
    ("key", S),
    ("value.numberValue", S),
    ("value.stringValue", S),
    ("references", _array(REFERENCE)),
)

SEAT = _struct(
    ("seatId", S),
    ("features", _array(FEATURE)),
    ("pricingReferences", _array(_struct(("pricingId", S)))),
)
SEAT_ROW = _struct(("id", S), ("features", _array(FEATURE)), ("seats", _array(SEAT)))
RESPONSE_SEAT_MAP = _struct(("seatRows", _array(SEAT_ROW)))
RESPONSE_SEGMENT = _struct(("seatMaps", _array(RESPONSE_SEAT_MAP)))

TAX = _struct(("code", S), ("country", S), ("displayPrice", S), ("price", S), ("salePrice", S))
ANNOTATION = _struct(("name", S), ("values", _array(S)))
SERVICE_SEGMENT = _struct(
    ("segmentRef", S), ("legRef", S), ("distance", L), ("duration", L),
    ("aircraft", S), ("aircraftFamily", S),
)
SERVICE_SLICE = _struct(("sliceRef", S), ("distance", L), ("duration", L))
SERVICE = _struct(
    *[(f, B if f == "mustCheckAvailability" else S) for f in SERVICE_FIELDS if f != "taxes"],
    ("taxes", _array(TAX)),
    ("annotations", _array(ANNOTATION)),
    ("segments", _array(SERVICE_SEGMENT)),
    ("slices", _array(SERVICE_SLICE)),
)
PRICING = _struct(
    ("pricingId", S),
    ("passengers", _array(_struct(("id", S)))),
    ("optionalServices", _array(SERVICE)),
)

# Top-level keys of a message, as written in the JSON body, with the short column
# name each one gets once parsed.
TOP_LEVEL_KEYS: dict[str, tuple[str, T.DataType]] = {
    "request.transactionId": ("transactionId", S),
    "request.criteria.accountCodes": ("accountCodeList", _array(S)),
    "request.criteria.displayCurrency": ("displayCurrency", S),
    "request.criteria.merchandisingPos": ("merchandisingPos", S),
    "request.criteria.salesCity": ("salesCity", S),
    "request.criteria.passengers": ("passengers", _array(PASSENGER)),
    "request.criteria.segments": ("segments", _array(SEGMENT)),
    "request.criteria.optionalServiceMatches": ("matches", _array(MATCH)),
    "response.segments": ("responseSegments", _array(RESPONSE_SEGMENT)),
    "response.pricings": ("pricings", _array(PRICING)),
}

KNOWN_TOP_LEVEL_KEYS = list(TOP_LEVEL_KEYS)

MESSAGE_SCHEMA = _struct(*[(key, dtype) for key, (_, dtype) in TOP_LEVEL_KEYS.items()])

# A body is either one message object or an array of them; the reader wraps a
# lone object into a one-element array, so one schema accepts both.
BODY_SCHEMA = _array(MESSAGE_SCHEMA)

MESSAGE_COLUMNS = [short for short, _ in TOP_LEVEL_KEYS.values()]


def body_schema_of(columns: list[str]) -> T.ArrayType:
    """The body schema with only the transaction id and the top-level keys behind these short column names."""
    unknown = set(columns) - set(MESSAGE_COLUMNS)
    if unknown:
        raise ValueError(f"no message columns: {sorted(unknown)}")
    return _array(_struct(*[(key, dtype) for key, (short, dtype) in TOP_LEVEL_KEYS.items()
                            if short in columns or short == "transactionId"]))


# Only the transaction id of each message: enough to classify a body and to pick
# one message per transaction before the full parse.
KEY_SCHEMA = _array(_struct(("request.transactionId", S)))
