"""Column functions for the two clocks of a tick.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_or_col(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(v)


def time_bucket(ts, seconds) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, counted from the epoch.

    The division truncates toward zero, so days start at 00:00 UTC, weeks on
    a Thursday, and instants before 1970 move up toward the epoch.
    ``seconds`` may be a number or a column.
    """
    us = F.unix_micros(_col(ts))
    width = _lit_or_col(seconds).cast("long") * F.lit(_MICROS)
    return F.timestamp_micros(us - us % width)


def truncate_ms(ts) -> Column:
    """Truncate a timestamp (with or without zone) to whole milliseconds."""
    return F.date_trunc("millisecond", _col(ts))


def wall_to_instant(wall, zone) -> Column:
    """Read a wall-clock time in ``zone`` as a UTC instant.

    A wall time inside a forward jump uses the offset in force before it; a
    wall time that occurs twice takes the earlier instant.
    """
    return F.to_utc_timestamp(_col(wall).cast("timestamp"), _lit_or_col(zone))


def broker_instant(epoch_col, zone) -> Column:
    """Broker epoch seconds (counted on the broker's wall clock) as an instant."""
    return F.to_utc_timestamp(F.timestamp_seconds(_col(epoch_col)), _lit_or_col(zone))


def zone_names() -> list[str]:
    """IANA zone names accepted as broker and collector zones."""
    return sorted(zoneinfo.available_timezones())


_ZONE_LIST = None


def _zone_list_sql() -> str:
    global _ZONE_LIST
    if _ZONE_LIST is None:
        _ZONE_LIST = ", ".join("'" + z.replace("'", "''") + "'" for z in zone_names())
    return _ZONE_LIST


def is_region_zone(zone) -> Column:
    """True for an IANA zone name; false for null and offsets like ``UTC+2``.

    For a column name the test is sent as one SQL ``IN`` expression (a hash
    set lookup per row), rather than as hundreds of separate literals.
    """
    if isinstance(zone, str):
        return F.expr(f"coalesce(`{zone}` IN ({_zone_list_sql()}), false)")
    return F.coalesce(zone.isin(zone_names()), F.lit(False))


def millis_between(later, earlier) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (micro parts truncated)."""
    return F.unix_millis(_col(later)) - F.unix_millis(_col(earlier))


#: Tick numbers that fit beside a receive time in one long.
SHORT_TICK_NO = 1 << 22


def order_key(recv_ts="recv_ts", tick_no="tick_no", exact: bool = False) -> Column:
    """One number that orders ticks by (receive millisecond, tick number).

    Ordering aggregates by a number keeps them hash-based.  A long holds times before the year 2039 with tick
    numbers below ``SHORT_TICK_NO``; with ``exact`` the key is a decimal that holds any, at two to three times the cost.
    """
    if exact:
        return F.unix_millis(_col(recv_ts)).cast("decimal(20,0)") * F.lit(1 << 32) + _col(tick_no)
    return F.unix_millis(_col(recv_ts)) * F.lit(SHORT_TICK_NO) + _col(tick_no).cast("long")


def register_sql_functions(spark) -> None:
    """Make ``time_bucket(ts, seconds)`` callable from Spark SQL in this session.

    A SQL function defined by an expression, so queries that call it are
    planned like any built-in expression (no Python at run time).
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION time_bucket(ts TIMESTAMP, seconds INT) "
        "RETURNS TIMESTAMP RETURN timestamp_micros("
        "unix_micros(ts) - unix_micros(ts) % (CAST(seconds AS BIGINT) * 1000000))")
