"""Comparing a Spark result with a reference result, row for row."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    """Rows equal as multisets; floats within a tolerance. Returns a message or ''."""
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    if va is not ve:
                        return f"rows differ: {ra} vs {re_}"
                elif not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol):
                    return f"rows differ: {ra} vs {re_}"
            elif va != ve:
                return f"rows differ: {ra} vs {re_}"
    return ""
