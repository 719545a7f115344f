"""Small comparison helpers for Spark results."""

from __future__ import annotations

import math


def _canon(v):
    if isinstance(v, float):
        return ("f", "nan" if math.isnan(v) else round(v, 9) + 0.0)
    if v is None:
        return ("n", "")
    if isinstance(v, list):
        return ("l", tuple(_canon(x) for x in v))
    return ("v", repr(v))


def bag(df, columns=None) -> list:
    """Rows of ``df`` (optionally a subset of columns) as a sorted list of canonical tuples."""
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(tuple(_canon(v) for v in r) for r in rows)
