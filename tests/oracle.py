"""Compare a Spark job with its expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("waveform_messages", "mrn", "hospital_visit", "location_visit", "bed_location")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):  # Decimal
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(result, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in result)


def compare(spark_df, con, sql: str):
    """Return (spark_counter, duck_counter) over the Spark frame's columns."""
    columns = spark_df.columns
    spark_rows = [r.asDict() for r in spark_df.collect()]
    rel = con.sql(sql)
    names = rel.columns
    duck_rows = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(spark_rows, columns), rows_of(duck_rows, columns)
