"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["readings", "vital_ranges", "clinician_findings", "vital_messages"]


def canon(v):
    """A hashable, engine-neutral form of a value (floats to 9 significant digits)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def spark_rows(df) -> list:
    return sorted((canon(tuple(r)) for r in df.collect()), key=repr)


def duck_rows(base_dir: str, sql: str) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = sorted((canon(tuple(r)) for r in rel.fetchall()), key=repr)
    return cols, rows


def assert_same(df, base_dir: str, sql: str) -> None:
    cols, expected = duck_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_set, expected_set = set(got), set(expected)
    missing = [r for r in expected if r not in got_set]
    extra = [r for r in got if r not in expected_set]
    assert not missing and not extra, {"missing": missing[:3], "extra": extra[:3]}
