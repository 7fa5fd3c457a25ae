"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["case_reports", "deliveries", "model_runs", "forecasts", "tuning_trials"]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = connect(tables_dir).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (pd.Timestamp, datetime.date)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dict) or hasattr(v, "asDict"):
        d = v.asDict(recursive=True) if hasattr(v, "asDict") else v
        return tuple(sorted((k, _norm(x)) for k, x in d.items()))
    return v


def _rows(records) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in records]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_matches(spark_df, tables_dir: str, sql: str, key: list[str], rel: float = 1e-9, abs_: float = 1e-6):
    """Same columns, same row count, and equal values row by row after sorting by ``key``."""
    ecols, erows = duck(tables_dir, sql)
    cols = spark_df.columns
    got = spark_df.collect()
    assert list(cols) == list(ecols), (list(cols), list(ecols))
    assert len(got) == len(erows), f"rows: spark {len(got)} vs reference {len(erows)}"
    g = sorted(_rows(got), key=lambda r: tuple(_sort_key(r[cols.index(k)]) for k in key))
    e = sorted(_rows(erows), key=lambda r: tuple(_sort_key(r[cols.index(k)]) for k in key))
    bad = 0
    first = None
    for rg, re_ in zip(g, e):
        for i, c in enumerate(cols):
            if not _close(rg[i], re_[i], rel, abs_):
                bad += 1
                if first is None:
                    first = (c, rg, re_)
                break
    assert bad == 0, f"{bad} rows differ; first: column {first[0]}\n spark {first[1]}\n  ref  {first[2]}"


def _sort_key(v):
    if v is None:
        return (0, "")
    if hasattr(v, "isoformat"):
        return (1, v.isoformat())
    return (1, v) if not isinstance(v, str) else (2, v)
