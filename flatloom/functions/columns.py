"""Column -> Column helpers.

Every helper is a built-in Spark expression, so it stays in the JVM and inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seat feature descriptions that carry a seat's status.
SEAT_AVAILABLE = "SEAT_AVAILABLE"
SEAT_OCCUPIED = "SEAT_OCCUPIED"
STATUS_DESCRIPTIONS = [SEAT_AVAILABLE, SEAT_OCCUPIED]

# Catalog annotations: names that start with the row prefix name a catalog table
# row; the two extra names below are kept as they are.
ROW_PREFIX = "__rule_ptable_row"
EXTRA_ANNOTATION_NAMES = ["BE 7Day", "rfisc"]

# A price written as digits with an optional point and at most two decimals.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{0,2})?\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_element(arr: Column | str) -> Column:
    """First element of an array, null when the array is null or empty."""
    return F.get(_col(arr), 0)


def segment_ref(text: Column | str) -> Column:
    """A segment reference written as digits, as an integer; null for any other text."""
    t = _col(text)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


def dotted_field(struct: Column | str, name: str) -> Column:
    """A struct field whose name contains a dot, read literally."""
    return _col(struct).getField(name)


def kvp_value(number: Column | str, text: Column | str) -> Column:
    """The number's JSON text when present, otherwise the string value."""
    return F.coalesce(_col(number).cast("string"), _col(text))


def availability_flag(description: Column | str) -> Column:
    """1 for an available seat feature, otherwise 0."""
    return F.when(_col(description) == F.lit(SEAT_AVAILABLE), F.lit(1)).otherwise(F.lit(0))


def seat_type_code(pricing_id: Column | str) -> Column:
    """Characters 4-6 of a pricing id such as ``012STW``: the seat type."""
    return F.substring(_col(pricing_id), 4, 3)


def annotation_label(name: Column | str, row_prefix: str = ROW_PREFIX) -> Column:
    """Catalog table label of an annotation name.

    For a row annotation (``<prefix>_<table>``) it is the three characters after
    the prefix and one separator; any other name is its own label.
    """
    n = _col(name)
    tag_start = len(row_prefix) - 2
    label_start = len(row_prefix) + 2
    return F.when(F.substring(n, tag_start, 3) == F.lit("row"), F.substring(n, label_start, 3)).otherwise(n)


def is_kept_annotation(name: Column | str, row_prefix: str = ROW_PREFIX,
                       extra_names: list[str] | None = None) -> Column:
    """Whether an annotation is a catalog row or one of the extra names, exact case."""
    n = _col(name)
    extras = EXTRA_ANNOTATION_NAMES if extra_names is None else extra_names
    return n.startswith(row_prefix) | n.isin(*extras)


def array_length(arr: Column | str) -> Column:
    """Number of elements; 0 for null."""
    return F.coalesce(F.size(_col(arr)), F.lit(0))


def array_sum(arr: Column | str) -> Column:
    """Integer sum of an int array, starting at 0."""
    return F.aggregate(F.coalesce(_col(arr), F.array().cast("array<int>")), F.lit(0), lambda acc, x: acc + x)


def array_flatten(arrs: Column | str) -> Column:
    """Concatenates an array of arrays, skipping null inner arrays."""
    return F.flatten(F.filter(_col(arrs), lambda a: a.isNotNull()))


def or_empty(arr: Column) -> Column:
    """A null array read as empty, so generators and folds see no nulls."""
    return F.coalesce(arr, F.array())


def zip_arrays(*arrs: Column) -> Column:
    """Pairs arrays by position, padding the shorter ones with null."""
    return F.arrays_zip(*arrs)


def pluck_field(arr: Column | str, name: str) -> Column:
    """Maps an array of structs to one of their fields."""
    return F.transform(_col(arr), lambda e: e.getField(name))


def valid_price(text: Column | str) -> Column:
    """Whether a price text is digits, optionally a point and up to two digits."""
    return _col(text).rlike(PRICE_PATTERN)


def price_decimal(text: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """A valid price text as a decimal; null for missing or malformed text."""
    t = _col(text)
    return F.when(valid_price(t), t.try_cast(f"decimal({precision},{scale})"))


def digits_to_long(text: Column | str) -> Column:
    """ASCII digits as a bigint; null for anything else or on overflow."""
    t = _col(text)
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("bigint"))


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def capture_day(path: Column | str) -> Column:
    """The date of the ``YYYY/MM/DD`` folders in a capture file path."""
    p = _col(path)
    ymd = F.regexp_extract(p, r"(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/", 0)
    digits = F.regexp_replace(ymd, "[^0-9]", "")
    return F.when(F.length(digits) == 8, F.try_to_date(digits, "yyyyMMdd"))
