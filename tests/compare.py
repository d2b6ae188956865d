"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["raw_quotes", "brokers", "pairs", "aliases", "pair_aliases", "timeframes", "trade_types",
          "ticks", "candles", "trade_rows", "scale_links", "archive_lines", "trading_hours"]


def duck(store_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(store_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        if v == v.to_integral_value():
            return ("num", str(int(v)))
        return ("num", format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        r = round(v, 9) + 0.0
        if r == int(r) and abs(r) < 2 ** 53:
            return ("num", str(int(r)))
        return ("float", r)
    if isinstance(v, int):
        return ("num", str(v))
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(spark_df, store_dir: str, sql: str, ordered: bool = False):
    """Raise AssertionError when the two results differ (as multisets, or in order)."""
    cols, drows = duck(store_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    srows = rows_of(spark_df)
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if ordered:
        assert srows == drows, "row order differs"
    else:
        cs, cd = Counter(srows), Counter(drows)
        if cs != cd:
            only_s = list((cs - cd).elements())[:5]
            only_d = list((cd - cs).elements())[:5]
            raise AssertionError(f"{len(srows)} vs {len(drows)} rows; spark only {only_s}; sql only {only_d}")
    return len(srows)
