"""Row-multiset comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as _dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = ["raw_claims", "raw_patients", "raw_providers", "ref_icd10_codes",
                "ref_cpt_codes", "authorized_patients", "test_results"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str, tables=INPUT_TABLES):
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    ref_cols, ref_rows = duckdb_rows(data_dir, sql)
    assert df.columns == ref_cols, f"columns differ:\n{df.columns}\n{ref_cols}"
    got_rows = [tuple(r) for r in df.collect()]
    got, want = normalise(got_rows), normalise(ref_rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} reference rows\n"
                             f"only in result: {extra}\nonly in reference: {missing}")
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_rows] == \
               [tuple(_norm(v) for v in r) for r in ref_rows]
