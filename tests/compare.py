"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("equity_list", "daily_bars", "intraday_bars", "intraday_archive", "trades", "company_records", "csv_lines")


def duck(data_dir: str, statement: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(statement).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _as_date(v):
    if v is None:
        return None
    if hasattr(v, "date") and callable(v.date):
        return v.date()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), f"{x} != {y}"
            else:
                assert _norm(u) == _norm(v) or str(u) == str(v), f"{x} != {y}"


def assert_matches_sql(df, data_dir: str, statement: str, rel: float = 1e-9) -> None:
    """Spark result equals the DuckDB statement's rows, ignoring order."""
    columns = df.columns
    expected = duck(data_dir, statement)
    assert list(expected.columns) == list(columns), f"{list(expected.columns)} != {columns}"
    from pyspark.sql import functions as F
    from pyspark.sql.types import DateType, TimestampType

    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            # Instants compare as epoch microseconds, whatever the session zone.
            df = df.withColumn(f.name, F.unix_micros(f.name))
            expected[f.name] = expected[f.name].astype(object).map(
                lambda v: None if pd.isna(v) else int(pd.Timestamp(v).value // 1000)
            )
        if isinstance(f.dataType, DateType):
            expected[f.name] = expected[f.name].astype(object).map(lambda v: None if pd.isna(v) else _as_date(v))
    actual = rows(df.toPandas(), columns)
    same_rows(actual, rows(expected, columns), rel)
