"""Comparing a Spark result with rows computed another way (DuckDB SQL or plain Python)."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    """Folder of one scale of the sample tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_duckdb(sql: str, folder: str, tables: tuple[str, ...]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if not hasattr(v, "hour"):
            return pd.Timestamp(v).isoformat()
        return v.isoformat()
    if hasattr(v, "tolist"):
        items = v.tolist()
        if not isinstance(items, list):
            return _norm_value(items)
        return tuple(_norm_value(x) for x in items)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (int, bool, str)):
        return v
    return v


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is pd.NaT:
                out.append(None)
            elif isinstance(v, float) and math.isnan(v):
                out.append(None)
            else:
                try:
                    if pd.isna(v) is True:
                        out.append(None)
                        continue
                except (TypeError, ValueError):
                    pass
                out.append(_norm_value(v))
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, _sort_text(x)) for x in r))


def _sort_text(x) -> str:
    return f"{x:.6e}" if isinstance(x, float) else str(x)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Same multiset of rows, floats equal to 1e-9 (rows are matched after sorting)."""
    got = spark_rows(spark_df)
    columns = columns or list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected rows lack columns {missing}"
    a, b = normalise(got, columns), normalise(expected, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
