"""Run reference SQL in DuckDB over the Parquet tables and compare with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["daily_sales", "order_lines", "products", "categories", "reported_errors", "outside_forecasts", "stock_counts"]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        for t in TABLES:
            path = os.path.join(data_dir, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) if not isinstance(v, float) else (False, "f", round(v, 6)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9) -> None:
    """Compare a Spark DataFrame with expected rows: same columns, same multiset of rows."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    expected = expected.copy()
    for field in spark_df.schema.fields:
        if field.dataType.simpleString() == "date":
            expected[field.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in expected[field.name]]
    g = _rows(got, cols)
    e = _rows(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in g}
        ek = {tuple(r[i] for i in idx): r for r in e}
        assert len(gk) == len(g), "duplicate keys in result"
        assert gk.keys() == ek.keys(), f"key sets differ: {list(gk.keys() - ek.keys())[:5]} / {list(ek.keys() - gk.keys())[:5]}"
        pairs = [(gk[k], ek[k]) for k in ek]
    else:
        pairs = list(zip(sorted(g, key=_sort_key), sorted(e, key=_sort_key)))
    bad = []
    for gr, er in pairs:
        for c, a, b in zip(cols, gr, er):
            if not _close(a, b, rel=rel):
                bad.append((c, gr, er))
                break
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
