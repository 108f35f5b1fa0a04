"""Helpers to compare a Spark result with a DuckDB query over the same Parquet tables, as a
multiset of rows: the row order is ignored, doubles are compared with a small relative
tolerance and dates and decimals by value."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

TABLES = [
    "access_lines", "shop_orders", "order_returns", "shop_customers", "product_catalog",
    "category_info", "price_bars", "product_reviews", "account_txns", "refund_payments",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    return v


def rows_multiset(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, sql: str, data_dir: str, digits: int = 10) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against DuckDB SQL, by column names and rows."""
    names, expected = duckdb_rows(sql, data_dir)
    got = spark_df.collect()
    if list(spark_df.columns) != names:
        return False, f"columns differ: {spark_df.columns} vs {names}"
    a, b = rows_multiset(got, digits), rows_multiset(expected, digits)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).items())[:5]
    only_sql = list((b - a).items())[:5]
    return False, f"{len(got)} vs {len(expected)} rows; spark only {only_spark}; sql only {only_sql}"


def plan_text(df, mode: str = "formatted") -> str:
    """The text `DataFrame.explain` prints, captured."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()
