"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

from pyspark.sql import DataFrame, Row


def canon(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Row):
        return tuple(sorted((k, canon(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def canon_json(text):
    """JSON text compared as parsed JSON, numbers as floats."""
    if text is None:
        return None

    def norm(o):
        if isinstance(o, dict):
            return tuple(sorted((k, norm(x)) for k, x in o.items()))
        if isinstance(o, list):
            return tuple(norm(x) for x in o)
        if isinstance(o, bool) or o is None or isinstance(o, str):
            return o
        return float(o)

    return norm(json.loads(text))


def spark_rows(df: DataFrame, json_cols=()) -> Counter:
    out = Counter()
    for r in df.collect():
        out[tuple(canon_json(r[c]) if c in json_cols else canon(r[c]) for c in df.columns)] += 1
    return out


def duck_rows(con, sql: str, columns, json_cols=()) -> Counter:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    out = Counter()
    for r in res.fetchall():
        out[tuple(canon_json(r[i]) if c in json_cols else canon(r[i]) for c, i in zip(columns, idx))] += 1
    return out


def _close(a, b) -> bool:
    """Equal, or floats that the same sum in another order can give."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=2e-9)
    return a == b


def _drop_close(missing: Counter, extra: Counter) -> None:
    """Remove rows that differ only because rounding fell to either side of a half."""
    for row in list(missing):
        twin = next((other for other in extra if missing[row] == extra[other] and _close(row, other)), None)
        if twin is not None:
            del missing[row], extra[twin]


def assert_same(df: DataFrame, con, sql: str, json_cols=()):
    a = spark_rows(df, json_cols)
    b = duck_rows(con, sql, df.columns, json_cols)
    missing, extra = b - a, a - b
    if len(missing) == len(extra) < 100:
        _drop_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(a.values())} spark rows vs {sum(b.values())} duckdb rows; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
