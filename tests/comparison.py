"""Compare a Spark DataFrame with DuckDB SQL over the same landed tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from campuslake.sources.specs import RAW_SCHEMAS


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", round(v, 9))
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat(sep=" "))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def _key(row):
    return tuple(_norm(v) for v in row)


def bag_diff(spark_df, con, sql: str, limit: int = 5):
    """(missing_in_spark, extra_in_spark) samples and the two row counts."""
    rel = con.sql(sql)
    cols = [c.lower() for c in rel.columns]
    spark_cols = [c.lower() for c in spark_df.columns]
    if cols != spark_cols:
        raise AssertionError(f"columns differ: spark={spark_cols} sql={cols}")
    expected = Counter(_key(r) for r in rel.fetchall())
    actual = Counter(_key(tuple(r)) for r in spark_df.collect())
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return missing, extra, sum(expected.values()), sum(actual.values())
