"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import decimal
import math

import numpy as np


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-12) + 1e-12
    return a == b


def rows_of(df_rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df_rows]


def assert_same_rows(spark_df, duck_rel, keys=None, rel: float = 1e-6) -> None:
    """Same multiset of rows, matching numbers to a relative tolerance.

    Rows are paired after sorting on ``keys`` (or on every column when no key
    is given).  Column order follows the Spark result.
    """
    columns = spark_df.columns
    got = rows_of(spark_df.collect(), columns)
    ref_columns = list(duck_rel.columns)
    missing = [c for c in columns if c not in ref_columns]
    assert not missing, f"reference lacks columns {missing}"
    pick = [ref_columns.index(c) for c in columns]
    ref = [tuple(_norm(row[i]) for i in pick) for row in duck_rel.fetchall()]
    assert len(got) == len(ref), f"{len(got)} rows from Spark, {len(ref)} from the reference"
    idx = [columns.index(k) for k in keys] if keys else list(range(len(columns)))

    def sort_key(r):
        return tuple((v is None, str(type(v)), v if not isinstance(v, tuple) else str(v)) for v in (r[i] for i in idx))

    got.sort(key=sort_key)
    ref.sort(key=sort_key)
    bad = [(g, r) for g, r in zip(got, ref) if not _close(g, r, rel)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} reference={bad[0][1]}"
