"""Row-set comparison of a Spark result with DuckDB's answer to the same question."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("vehicle_data", "gps_data", "traffic_data", "weather_data", "emergency_data",
          "device_routes", "feed_messages")


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            source = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def pandas_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], columns: list[str]) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        for c, a, b in zip(columns, g, w):
            assert _close(a, b), f"column {c}: {a!r} != {b!r}\n got {g}\nwant {w}"
