"""Tick lookups and feed comparisons over the store.

Dimension joins (pairs, brokers, aliases, links, timeframes) are written as
plain joins: Spark broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (and adaptive execution re-checks
the size at run time), otherwise it shuffles.  Range predicates are literal
so they reach the Parquet scan.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import timefn
from tickframe.operators import sequence
from tickframe.sources.store import broker_time_filter


def _ts(v) -> Column:
    return F.lit(v).cast("timestamp")


def _recv_between(a, b, b_inclusive: bool) -> Column:
    cond = F.lit(True)
    if a is not None:
        cond = cond & (F.col("recv_ts") >= _ts(a))
    if b is not None:
        cond = cond & ((F.col("recv_ts") <= _ts(b)) if b_inclusive else (F.col("recv_ts") < _ts(b)))
    return cond


def short_name(n: int) -> Column:
    """First ``n`` characters of the broker name."""
    return F.substring("broker_name", 1, n)


def ticks_for_pair(ticks: DataFrame, pair_id: int) -> DataFrame:
    """All stored ticks of one feed, nine columns unchanged."""
    return ticks.filter(F.col("pair_id") == pair_id).select(*schemas.TICK_COLUMNS)


def compare_brokers(ticks: DataFrame, pairs: DataFrame, brokers: DataFrame,
                    symbol: str, a=None, b=None) -> DataFrame:
    """One symbol's ticks at all brokers, receive time in [a, b), side by side."""
    p = (pairs.filter(F.col("symbol") == symbol).select("pair_id", "broker_id", "symbol")
         .join(brokers.select("broker_id", "broker_name", "is_demo"), "broker_id"))
    t = ticks.filter(_recv_between(a, b, False)).join(p, "pair_id")
    return (t.select(short_name(5).alias("broker_short"), "is_demo", "symbol",
                     *schemas.TICK_COLUMNS)
            .orderBy("recv_ts", "broker_short"))


def alias_links(links: DataFrame, aliases: DataFrame, alias: str) -> DataFrame:
    """Links (pair_id, alias_id, alias) to aliases named exactly ``alias``."""
    named = aliases.filter(F.col("alias") == alias).select("alias_id", "alias")
    return links.select("pair_id", "alias_id").join(named, "alias_id")


def ticks_by_alias(ticks: DataFrame, pairs: DataFrame, brokers: DataFrame, links: DataFrame,
                   aliases: DataFrame, alias: str, a=None, b=None) -> DataFrame:
    """As ``compare_brokers`` but by alias name: one row per tick and matching link."""
    p = (alias_links(links, aliases, alias)
         .join(pairs.select("pair_id", "broker_id", "symbol"), "pair_id")
         .join(brokers.select("broker_id", "broker_name", "is_demo"), "broker_id"))
    t = ticks.filter(_recv_between(a, b, False)).join(p, "pair_id")
    return (t.select(short_name(5).alias("broker_short"), "is_demo", "symbol", "alias_id",
                     "alias", *schemas.TICK_COLUMNS)
            .orderBy("recv_ts", "broker_ts", "broker_short"))


def ticks_wide(ticks: DataFrame, pairs: DataFrame, brokers: DataFrame, links: DataFrame,
               aliases: DataFrame, timeframes: DataFrame, alias: str, seconds: int,
               a=None, b=None) -> DataFrame:
    """Ticks joined with pair, broker, alias and timeframe rows, broker_ts in [a, b)."""
    tf = (timeframes.filter(F.col("seconds") == seconds)
          .select("pair_id", "timeframe_id", "seconds", F.col("name").alias("timeframe_name")))
    dims = (pairs.select("pair_id", "broker_id", "symbol", "point", "digits")
            .join(brokers.select("broker_id", "broker_name", "broker_tz", "is_demo"), "broker_id")
            .join(alias_links(links, aliases, alias), "pair_id")
            .join(tf, "pair_id"))
    t = broker_time_filter(ticks, a, b, b_inclusive=False).join(dims, "pair_id")
    return t.select(*schemas.TICK_COLUMNS, "broker_id", "broker_name", "broker_tz", "is_demo",
                    "symbol", "point", "digits", "alias_id", "alias", "timeframe_id",
                    "seconds", "timeframe_name")


def _wall(v, zone: str) -> Column:
    return F.to_utc_timestamp(F.lit(v).cast("timestamp_ntz").cast("timestamp"), zone)


def _broker_alias_pairs(pairs: DataFrame, links: DataFrame, aliases: DataFrame,
                        broker_id: int, alias: str) -> DataFrame:
    linked = alias_links(links, aliases, alias).select("pair_id")
    return (pairs.filter(F.col("broker_id") == broker_id).select("pair_id")
            .join(linked, "pair_id", "left_semi"))


def fetch_ticks(ticks: DataFrame, pairs: DataFrame, links: DataFrame, aliases: DataFrame,
                broker_id: int, alias: str, a=None, b=None, zone: str = "UTC") -> DataFrame:
    """Bid/ask series of one broker's instrument, recv_ts in [a, b] read in ``zone``."""
    chosen = _broker_alias_pairs(pairs, links, aliases, broker_id, alias)
    cond = F.lit(True)
    if a is not None:
        cond = cond & (F.col("recv_ts") >= _wall(a, zone))
    if b is not None:
        cond = cond & (F.col("recv_ts") <= _wall(b, zone))
    return (ticks.filter(cond).join(chosen, "pair_id", "left_semi")
            .select("pair_id", "recv_ts", "tick_no", "bid", "ask")
            .orderBy("recv_ts", "tick_no"))


def fetch_candles(stored: DataFrame, timeframes: DataFrame, pairs: DataFrame, links: DataFrame,
                  aliases: DataFrame, broker_id: int, alias: str, seconds: int,
                  a=None, b=None, zone: str = "UTC") -> DataFrame:
    """Stored bid candles of one broker's instrument and length, start in [a, b]."""
    chosen = _broker_alias_pairs(pairs, links, aliases, broker_id, alias)
    tf = (timeframes.filter(F.col("seconds") == seconds).select("timeframe_id", "pair_id")
          .join(chosen, "pair_id", "left_semi"))
    cond = F.lit(True)
    if a is not None:
        cond = cond & (F.col("bucket_start") >= _wall(a, zone))
    if b is not None:
        cond = cond & (F.col("bucket_start") <= _wall(b, zone))
    return (stored.filter(cond).join(tf, "timeframe_id")
            .select("pair_id", "timeframe_id", "bucket_start",
                    F.col("open_bid").alias("open"), F.col("high_bid").alias("high"),
                    F.col("low_bid").alias("low"), F.col("close_bid").alias("close"),
                    F.col("tick_volume").alias("volume"))
            .orderBy("bucket_start"))


def align_feeds(ticks: DataFrame, left: int, right: int, a=None, b=None) -> DataFrame:
    """Two feeds side by side on (receive time, ordinal within that time)."""
    t = ticks.filter(_recv_between(a, b, True))
    w = Window.partitionBy("recv_ts").orderBy("tick_no")

    def side(pid: int, name: str) -> DataFrame:
        return (t.filter(F.col("pair_id") == pid)
                .withColumn("k", (F.row_number().over(w) - 1).cast("int"))
                .select("recv_ts", "k", F.col("bid").alias(f"{name}_bid"),
                        F.col("ask").alias(f"{name}_ask")))

    return (side(left, "left").join(side(right, "right"), ["recv_ts", "k"], "full_outer")
            .select("recv_ts", "k", "left_bid", "left_ask", "right_bid", "right_ask")
            .orderBy("recv_ts", "k"))


def _ms_of_hour(c: str) -> Column:
    return F.pmod(F.unix_millis(F.col(c)), F.lit(3_600_000))


def clock_skew(ticks: DataFrame, pairs: DataFrame, brokers: DataFrame, symbol: str,
               a=None, b=None) -> DataFrame:
    """Per tick at live accounts: hours of both clocks and their millisecond gap.

    ``gap_ms`` compares minute, second and millisecond only, so it is off by
    3,600,000 across an hour edge; ``true_gap_ms`` is the real difference.
    """
    p = (pairs.filter(F.col("symbol") == symbol).select("pair_id", "broker_id")
         .join(brokers.filter(F.col("is_demo") == F.lit(False))
               .select("broker_id", "broker_name", "is_demo"), "broker_id"))
    t = ticks.filter(_recv_between(a, b, False)).join(p, "pair_id")
    gap = _ms_of_hour("recv_ts") - _ms_of_hour("broker_ts")
    return (t.select(short_name(4).alias("broker_short"), "is_demo", "pair_id", "recv_ts",
                     "tick_no", F.hour("recv_ts").alias("recv_hour"),
                     F.hour("broker_ts").alias("broker_hour"), "broker_ts",
                     gap.alias("gap_ms"),
                     timefn.millis_between("recv_ts", "broker_ts").alias("true_gap_ms"),
                     F.timestamp_micros(F.unix_micros("broker_ts") + gap * 1000).alias("synthetic_ts"),
                     "is_bad", "bid", "ask")
            .orderBy("recv_ts", "broker_short"))


def previous_tick(ticks: DataFrame, values: list[str]) -> DataFrame:
    """Add ``_prev``: the previous tick of the pair in (recv_ts, tick_no) order.

    Runs as a blocked scan with one block per pair and receive hour, so a
    hot pair is spread over many tasks.
    """
    keyed = (ticks.withColumn(sequence.FEED, F.struct("pair_id"))
             .withColumn(sequence.BLOCK, F.floor(F.unix_seconds("recv_ts") / 3600).cast("long")))
    out = sequence.previous_row(keyed, ["recv_ts", "tick_no"], sequence.order_key_for(keyed), values)
    return out.drop(sequence.FEED, sequence.BLOCK)


def bad_tick_report(ticks: DataFrame) -> DataFrame:
    """Each bad tick beside the tick before it in its pair."""
    t = previous_tick(ticks.select(*schemas.TICK_COLUMNS),
                      ["recv_ts", "broker_ts", "bid", "ask"])
    return (t.filter("is_bad")
            .select("pair_id", "recv_ts", "tick_no", "broker_ts", "bid", "ask",
                    F.col("_prev.recv_ts").alias("prev_recv_ts"),
                    F.col("_prev.broker_ts").alias("prev_broker_ts"),
                    F.col("_prev.bid").alias("prev_bid"), F.col("_prev.ask").alias("prev_ask"),
                    (F.unix_seconds(F.col("_prev.broker_ts")) - F.unix_seconds("broker_ts"))
                    .alias("back_s")))


def quote_staleness(ticks: DataFrame, links: DataFrame, alias_id: int, base: int, other: int,
                    tolerance: timedelta, block_seconds: int = 60) -> DataFrame:
    """As-of join: for each base tick, the other feed's latest tick at most ``tolerance`` older.

    Both feeds' ticks are put on one time line ordered by (receive time,
    other before base, tick number) and cut into blocks of
    ``block_seconds``.  Inside a block a running ``last(ignorenulls)``
    finds the latest other tick; a one-row-per-block summary carries the
    latest other tick of all earlier blocks.  Block size is independent of
    the tolerance, so a busy pair stays spread over many tasks whatever the
    tolerance; the tolerance is applied to the match afterwards.
    """
    tol_ms = int(tolerance.total_seconds() * 1000)
    block_ms = block_seconds * 1000
    linked = links.filter(F.col("alias_id") == alias_id).select("pair_id")
    t = (ticks.filter(F.col("pair_id").isin(base, other))
         .join(linked, "pair_id", "left_semi")
         .withColumn("_ms", F.unix_millis("recv_ts")))
    other_row = F.struct(F.col("recv_ts"), F.col("tick_no"), F.col("bid"), F.col("_ms").alias("ms"))
    line = (t.select(
        "recv_ts", "tick_no", "bid", "_ms",
        F.when(F.col("pair_id") == base, 1).otherwise(0).alias("_kind"),
        F.when(F.col("pair_id") == other, other_row).alias("_other"))
        .withColumn(sequence.FEED, F.struct(F.lit(alias_id).alias("alias_id")))
        .withColumn(sequence.BLOCK, F.floor(F.col("_ms") / block_ms).cast("long")))
    order = ["recv_ts", "_kind", "tick_no"]
    upto = (Window.partitionBy(sequence.FEED, sequence.BLOCK).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    line = line.withColumn("_run", F.last("_other", ignorenulls=True).over(upto))
    ord_key = F.when(F.col("_other").isNotNull(), sequence.order_key_for(t))
    summary = (line.groupBy(sequence.FEED, sequence.BLOCK)
               .agg(F.max_by("_other", ord_key).alias("_last")))
    before = (Window.partitionBy(sequence.FEED).orderBy(sequence.BLOCK)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = (summary.withColumn("_carry", F.last("_last", ignorenulls=True).over(before))
             .select(sequence.FEED, sequence.BLOCK, "_carry"))
    matched = (line.filter(F.col("_kind") == 1)
               .join(carry, [sequence.FEED, sequence.BLOCK], "left")
               .withColumn("_match", F.coalesce("_run", "_carry")))
    fresh = (F.col("_match").isNotNull()
             & (F.col("_ms") - F.col("_match.ms") <= F.lit(tol_ms)))
    m = F.when(fresh, F.col("_match"))
    return matched.select(
        "recv_ts", "tick_no", "bid",
        m["recv_ts"].alias("other_recv_ts"), m["tick_no"].alias("other_tick_no"),
        m["bid"].alias("other_bid"),
        (F.col("_ms") - m["ms"]).alias("age_ms"),
        (m["bid"] - F.col("bid")).alias("bid_gap"))
