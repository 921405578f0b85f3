"""Compare a Spark result with DuckDB SQL, ignoring row order."""

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)


def assert_same(df, con, sql):
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    if s_rows != d_rows:
        only_s = [r for r in s_rows if r not in d_rows][:5]
        only_d = [r for r in d_rows if r not in s_rows][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; spark only {only_s}; sql only {only_d}"
        )
