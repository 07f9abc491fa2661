"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_rows, duck_rows, label=""):
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from DuckDB"
    for x, y in zip(a, b):
        if x != y:
            close = len(x) == len(y) and all(
                (isinstance(p, float) and isinstance(q, float) and abs(p - q) <= 1e-6 * max(1.0, abs(q))) or p == q
                for p, q in zip(x, y))
            assert close, f"{label}: first difference\n spark={x}\n duck ={y}"


def assert_matches_sql(spark_df, con, sql, label=""):
    cols = spark_df.columns
    duck_cols = con.sql(sql).columns
    assert sorted(cols) == sorted(duck_cols), f"{label}: columns {cols} vs {duck_cols}"
    assert_same_rows(rows_of_spark(spark_df, cols), rows_of_duck(con, sql, cols), label)
