"""Shared fixtures: one local Spark session, table locations and a DuckDB reference runner."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from ledgerlens.session import build_session
from ledgerlens.sources.tables import TABLE_NAMES, table_path

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ledgerlens-tests", shuffle_partitions=4,
                            spark__sql__warehouse__dir=tempfile.mkdtemp(prefix="ledgerlens-warehouse-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_DIR}/odd"


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for outputs of one test."""
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


def duck(sql: str, location: str) -> pd.DataFrame:
    """Run DuckDB SQL with the base tables under ``location`` registered as views."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(location, name)}')")
    return con.execute(sql).df()


def _normal(series: pd.Series) -> pd.Series:
    values = series.dropna()
    if len(values) and isinstance(values.iloc[0], (dt.date, dt.datetime, pd.Timestamp, np.datetime64)):
        return pd.to_datetime(series).dt.strftime("%Y-%m-%d %H:%M:%S")
    if pd.api.types.is_datetime64_any_dtype(series):
        return series.dt.strftime("%Y-%m-%d %H:%M:%S")
    return series


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                     rtol: float = 1e-9, atol: float = 1e-6) -> None:
    """Order-insensitive equality of two tables, with a tolerance on floating-point columns."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual = actual.apply(_normal)
    expected = expected.apply(_normal)
    keys = keys or list(actual.columns)
    actual = actual.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    expected = expected.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    for col in actual.columns:
        a, e = actual[col], expected[col]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(e) \
                and not pd.api.types.is_bool_dtype(a):
            a_f, e_f = a.astype("float64").to_numpy(), e.astype("float64").to_numpy()
            same_nan = np.isnan(a_f) == np.isnan(e_f)
            close = np.isclose(a_f, e_f, rtol=rtol, atol=atol, equal_nan=True)
            bad = ~(same_nan & close)
            shown = (actual[bad].head(3).to_dict("records"), expected[bad].head(3).to_dict("records"))
            assert not bad.any(), f"{col}: {shown[0]} vs {shown[1]}"
        else:
            a_o = a.astype(object).where(a.notna(), None)
            e_o = e.astype(object).where(e.notna(), None)
            bad = [i for i, (x, y) in enumerate(zip(a_o, e_o)) if x != y]
            assert not bad, f"{col}: rows {bad[:3]}: {[a_o[i] for i in bad[:3]]} vs {[e_o[i] for i in bad[:3]]}"
