"""Options of the flattening jobs."""

from __future__ import annotations

from dataclasses import dataclass

from flatloom.functions.columns import EXTRA_ANNOTATION_NAMES, ROW_PREFIX

# Scoped attribute keys pivoted into the flat tables by default.
DEFAULT_KEYS = ("fareFamily", "tripType", "channel.type", "loyaltyTier", "segmentLoadFactor", "upsellEligible")


@dataclass(frozen=True)
class FlattenOptions:
    """How messages are flattened.

    match: ``any`` keeps an attribute reference when its journey flag is set, or its
        passenger matches, or its segment matches; ``all`` requires a true journey
        flag, or at least one named scope with every named scope matching.
    seat_scope: ``message`` counts the whole response's seats on every row; ``leg``
        counts only the seat map at the row's own segment and leg position.
    count_per_ptc: multiply seat counts by the passenger's number of passenger types,
        as one row per type would when aggregated.
    keep_unmatched: keep rows that a missing level, attribute, seat count or
        annotation would drop, with nulls in their place.
    keep_position: keep ``os_id``, the pricing's position, in the offer table.
    keys: attribute keys that become ``osm_<key>`` columns; None keeps every key in use.
    leg_fields: add the eight fields of the row's own seat map to the flat offer table.
    """

    match: str = "any"
    seat_scope: str = "message"
    count_per_ptc: bool = True
    keep_unmatched: bool = False
    keep_position: bool = False
    row_prefix: str = ROW_PREFIX
    extra_names: tuple[str, ...] = tuple(EXTRA_ANNOTATION_NAMES)
    keys: tuple[str, ...] | None = DEFAULT_KEYS
    leg_fields: bool = False

    def __post_init__(self):
        if self.match not in ("any", "all"):
            raise ValueError(f"match must be 'any' or 'all', not {self.match!r}")
        if self.seat_scope not in ("message", "leg"):
            raise ValueError(f"seat_scope must be 'message' or 'leg', not {self.seat_scope!r}")


def key_column_names(keys: tuple[str, ...]) -> list[str]:
    """A column name for each attribute key: ``osm_`` plus the key with dots as underscores.

    Column names ignore case. Where two keys would share one, the later gets a number: ``osm_a_b``, ``osm_a_b_2``.
    """
    names: list[str] = []
    taken: set[str] = set()
    for key in keys:
        plain = name = "osm_" + key.replace(".", "_")
        number = 2
        while name.lower() in taken:
            name, number = f"{plain}_{number}", number + 1
        taken.add(name.lower())
        names.append(name)
    return names
