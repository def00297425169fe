"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if abs(f) < 1e-12:
            return 0.0
        mag = math.floor(math.log10(abs(f)))
        return round(f, max(digits - 1 - mag, 0)) if mag < digits else float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalise(rows, digits=9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9, columns=None):
    cols = columns or spark_df.columns
    got_rows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    con = duck(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    want_rows = [tuple(r[i] for i in idx) for r in rel.fetchall()]
    got, want = normalise(got_rows, digits), normalise(want_rows, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {len(got_rows)} vs sql {len(want_rows)}\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
    return len(got_rows)
