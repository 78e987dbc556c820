"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["deliveries", "delivery_messages", "feature_messages", "csv_lines"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (float, np.floating)):
        if np.isnan(v):
            return None
        return str(int(v)) if float(v).is_integer() else repr(float(v))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    return str(v)


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [_cell(v) for v in df[c].astype(object)] for c in df.columns}, dtype=object)
    if not len(out):
        return out
    return out.sort_values(list(out.columns), key=lambda s: s.fillna("\x00")).reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """The Spark DataFrame equals the expected rows as a multiset, by column name."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _normal(got), _normal(expected)
    assert len(g) == len(e), (len(g), len(e))
    diff = g.compare(e) if len(g) else None
    assert diff is None or diff.empty, diff.head(20)
