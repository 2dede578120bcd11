"""Order-insensitive comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim == 1):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4f}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df[columns].itertuples(index=False, name=None)),
                  key=_sort_key)


def mismatches(spark_df, expected: pd.DataFrame, tol: float = 1e-6, rounded: dict[str, float] | None = None,
               ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the Spark result and ``expected`` (same column names).

    ``rounded`` maps a column to an allowed difference (for a rounded mean whose
    last digit a floating-point tie can move by one step).
    """
    rounded = rounded or {}
    got = spark_df.toPandas()
    cols = [c for c in got.columns if c not in ignore]
    problems = []
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"expected frame lacks columns {missing}"]
    a, b = rows_of(got, cols), rows_of(expected, cols)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(x, y, rel_tol=tol, abs_tol=tol) or abs(x - y) <= rounded.get(c, 0) + 1e-12
            else:
                ok = x == y
            if not ok:
                problems.append(f"{c}: {x!r} != {y!r} in {ra}")
                break
        if len(problems) > 5:
            break
    return problems
