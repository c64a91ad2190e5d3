"""Comparison of a Spark result with rows from another engine, as multisets of rounded values."""

import math
from collections import Counter
from datetime import datetime, timezone


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        scale = digits - int(math.floor(math.log10(abs(v)))) - 1
        return round(v, scale)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def multiset(rows, digits: int = 8) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(a_rows, b_rows, digits: int = 8):
    a, b = multiset(a_rows, digits), multiset(b_rows, digits)
    return a - b, b - a
