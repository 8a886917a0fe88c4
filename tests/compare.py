"""Comparing result rows across engines: order-insensitive, doubles to 1e-9."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((v is None, str(type(v)), repr(v) if not isinstance(v, float) else round(v, 6)) for v in row)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same_rows(got, expected, label=""):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(expected), f"{label}: {len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert len(g) == len(e), f"{label}: row width {g} vs {e}"
        assert all(same_value(a, b) for a, b in zip(g, e)), f"{label}: {g} != {e}"
