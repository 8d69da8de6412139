"""Queries equal their DuckDB reference SQL over the sf0.01 tables."""

import os

import duckdb
import pandas as pd
import pytest

from campuspulse.plans import coursework, messaging, topics
from campuspulse.plans.reference_sql import REFERENCE_SQL

QUERIES = {
    "user_dimension": coursework.user_dimension,
    "route_oplog": coursework.route_oplog,
    "homework_hourly": coursework.homework_hourly,
    "duplicate_delivery_report": topics.duplicate_delivery_report,
    "direct_messages_hourly": messaging.direct_messages_hourly,
    "practice_hourly": coursework.practice_hourly,
}


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif str(s.dtype).startswith(("float", "int", "uint")):
            df[c] = s.astype("Int64")
    return df.astype(str).sort_values(list(df.columns)).reset_index(drop=True)


@pytest.fixture(scope="module")
def duck(data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con, folder


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, duck, name):
    con, folder = duck
    got = QUERIES[name](spark, folder).toPandas()
    expected = con.execute(REFERENCE_SQL[name]).df()[got.columns.tolist()]
    pd.testing.assert_frame_equal(_normal(got), _normal(expected))
