import datetime
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="gateflow-tests-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", work + "/checkpoints")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con.execute(sql).fetchdf()


def normalise(df: pd.DataFrame, keys=None) -> pd.DataFrame:
    """Canonical row order (floats rounded only for sorting) with comparable time types."""
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_float_dtype(df[c]):
            df["__sort_" + c] = df[c].round(6)
        elif pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
        elif df[c].dtype == object:
            first = df[c].dropna()
            if len(first) and isinstance(first.iloc[0], (datetime.date, datetime.datetime)):
                df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    cols = keys or ["__sort_" + c if "__sort_" + c in df.columns else c for c in df.columns if not c.startswith("__sort_")]
    out = df.sort_values(cols, na_position="first").reset_index(drop=True)
    return out[[c for c in out.columns if not c.startswith("__sort_")]]


def assert_same(spark_df, expected: pd.DataFrame, keys=None):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = normalise(got, keys), normalise(expected, keys)
    assert len(g) == len(e), (len(g), len(e))
    for c in g.columns:
        gv, ev = g[c], e[c]
        if pd.api.types.is_float_dtype(gv) or pd.api.types.is_float_dtype(ev):
            pd.testing.assert_series_equal(gv.astype(float), ev.astype(float), check_names=False, atol=1e-6, rtol=1e-9)
        else:
            assert (gv.astype(object).where(gv.notna(), None).tolist()
                    == ev.astype(object).where(ev.notna(), None).tolist()), c
