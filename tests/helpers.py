"""Order-insensitive comparison of Spark results with DuckDB or Python rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    if v is None:
        return ("0", None)
    return ("s", str(v))


def _sort_key(row):
    return tuple((k, "" if x is None else (x if k != "n" or not math.isnan(x) else -1e308))
                 for k, x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(_sort_key(r)))


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n" and a[1] is not None and b[1] is not None:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a[1] == b[1]


def assert_same_rows(got, want, rel=1e-9, abs_=1e-9):
    g, w = normalise(got), normalise(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (rg, rw) in enumerate(zip(g, w)):
        assert len(rg) == len(rw), f"width differs at row {i}"
        for j, (x, y) in enumerate(zip(rg, rw)):
            assert close(x, y, rel, abs_), f"row {i} col {j}: {x} != {y}\n{rg}\n{rw}"
