"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["order_lines", "model_predictions", "forecast_log", "scaler_stats", "cluster_centers",
          "segment_playbook", "metric_targets"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return float(v)
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, data_dir: str, keys: list[str], rel: float = 1e-9,
            abs_: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want_rows = res.fetchall()
    missing = [c for c in cols if c not in names]
    if missing:
        return [f"reference lacks columns {missing}"]
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in want_rows]
    kpos = [cols.index(k) for k in keys]
    skey = lambda r: tuple((r[i] is None, str(r[i])) for i in kpos)
    got.sort(key=skey)
    want.sort(key=skey)
    errs = []
    if len(got) != len(want):
        errs.append(f"row count {len(got)} != {len(want)}")
    gm = {tuple(r[i] for i in kpos): r for r in got}
    wm = {tuple(r[i] for i in kpos): r for r in want}
    for k in list(wm)[:100000]:
        if k not in gm:
            errs.append(f"missing key {k}")
        else:
            for c, a, b in zip(cols, gm[k], wm[k]):
                if not _close(a, b, rel, abs_):
                    errs.append(f"{k} {c}: {a!r} != {b!r}")
        if len(errs) > 20:
            break
    for k in gm:
        if k not in wm:
            errs.append(f"extra key {k}")
            if len(errs) > 20:
                break
    return errs
