"""Comparing result rows from Spark and DuckDB."""

import datetime
import decimal
import math

from pyspark.sql import Row


def norm(v):
    """A hashable, comparable form: records as tuples, floats to 9 digits,
    zoned times as naive UTC."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df):
    return sorted((norm(r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((norm(r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got, want = spark_rows(df), duck_rows(con, sql)
    missing = [r for r in want if r not in got][:3]
    extra = [r for r in got if r not in want][:3]
    assert got == want, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
