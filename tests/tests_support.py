"""Small helpers shared by tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def norm(v):
    """Comparable form of a value read back from Spark or pyarrow."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v
