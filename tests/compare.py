"""Order-insensitive comparison of a Spark result with rows from another engine."""

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual, expected, limit=5):
    a, e = Counter(actual), Counter(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:limit]}; "
        f"extra {list(extra.items())[:limit]}"
    )
