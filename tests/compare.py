"""Comparing a Spark result with rows computed another way (DuckDB SQL, plain Python)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "exam_feed",
    "exam_staged",
    "patients",
    "clinics",
    "filter_presets",
    "chart_selections",
    "healthy_limits",
)

SQL_DIR = Path(__file__).resolve().parent.parent / "cardiolens" / "plans" / "sql"


def normal(v):
    """A comparable form of one value: floats to 9 significant digits, NaN as null, UTC times."""
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def _key(row):
    return tuple((x is not None, str(type(x)), x if x is not None else 0) for x in row)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(normal(v) for v in r) for r in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normal(v) for v in r) for r in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False) -> None:
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"


def has_top_level_order(sql: str) -> bool:
    tail = sql.strip().rsplit(")", 1)[-1].upper()
    return "ORDER BY" in tail
