"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

import math
from pathlib import Path

import pandas as pd

from tests.conftest import duck

SQL_ROOT = Path(__file__).resolve().parents[1] / "coursepulse"


def oracle_text(name: str) -> str:
    found = list(SQL_ROOT.rglob(f"{name}.sql"))
    assert len(found) == 1, found
    return found[0].read_text()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame):
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return rows_of(df.toPandas())


def duck_rows(path: Path, sql: str):
    return rows_of(duck(path).execute(sql).fetchdf())


def assert_same(df, path: Path, sql: str):
    got, want = spark_rows(df), duck_rows(path, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
