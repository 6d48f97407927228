"""DuckDB reference runs and frame comparison for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("app_users", "user_accounts", "activities", "crypto_purchases", "crypto_sales",
              "trade_fees", "wallets", "price_quotes", "card_requests", "card_feed_lines",
              "attribution_events", "fx_sheet_rows", "balance_history", "broker_deals", "ad_spend")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, np.ndarray):
        return tuple(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(value)
    if isinstance(value, np.generic):
        return value.item()
    return value


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    try:
        fa, fb = float(a), float(b)
    except (TypeError, ValueError):
        return str(a) == str(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-6) -> None:
    """Same row count and, matched on ``keys``, the same values (floats within ``rel``)."""
    columns = list(expected.columns)
    assert sorted(actual.columns) == sorted(columns), (list(actual.columns), columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    key_idx = [columns.index(k) for k in keys]

    def sort_key(row):
        return tuple((v is None, str(v)) for v in (row[i] for i in key_idx))

    got = sorted(rows_of(actual, columns), key=sort_key)
    want = sorted(rows_of(expected, columns), key=sort_key)
    for g, w in zip(got, want):
        for col, a, b in zip(columns, g, w):
            assert _close(a, b, rel), f"{col}: {a!r} != {b!r} in row {g} vs {w}"
