"""Open/high/low/close candles from ticks.

Buckets are taken on **broker** time (``time_bucket``); inside a bucket
ticks are ordered by **receive** time and tick number.  A bucket is built
when it holds a tick with broker time in the requested range, and then uses
all of its ticks, also those outside the range.  Bad ticks count.

Plans are single aggregates: first/last prices use ``min_by``/``max_by`` on
one long order key (``timefn.order_key``), which keeps the aggregate
hash-based with a map-side partial step.  For many timeframes at once, ticks
are first reduced to fine *base* candles (width = gcd of the lengths) and
those are rolled up into every timeframe, so ticks are never replicated per
timeframe.
"""

from __future__ import annotations

import math
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import timefn
from tickframe.operators import sequence
from tickframe.sources.store import broker_time_filter


def _ts(v):
    if v is None:
        return None
    return F.lit(v).cast("timestamp")


def in_range(col: str, a, b) -> Column:
    """``col`` in [a, b]; open ends when a or b is None."""
    cond = F.lit(True)
    if a is not None:
        cond = cond & (F.col(col) >= _ts(a))
    if b is not None:
        cond = cond & (F.col(col) <= _ts(b))
    return cond


def _widen(a, b, seconds: int):
    """Scan bounds that cover every bucket of ``seconds`` touching [a, b]."""
    lo = None if a is None else shift_time(a, -seconds)
    hi = None if b is None else shift_time(b, seconds)
    return lo, hi


def shift_time(v, seconds: int):
    """A bound (datetime or ISO text) moved by ``seconds``."""
    from datetime import datetime
    if isinstance(v, str):
        v = datetime.fromisoformat(v)
    return v + timedelta(seconds=seconds)


def time_bucket(ticks: DataFrame, seconds: int) -> DataFrame:
    """pair_id, recv_ts, tick_no and the bucket of broker_ts for one length."""
    return ticks.select("pair_id", "recv_ts", "tick_no",
                        timefn.time_bucket("broker_ts", seconds).alias("bucket_start"))


def _seconds_end(start: Column, seconds: Column) -> Column:
    return start + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def bucket_spine(ticks: DataFrame, timeframes: DataFrame, a=None, b=None) -> DataFrame:
    """Distinct (timeframe, bucket) holding a tick with broker_ts in [a, b].

    Ticks are first reduced to distinct base buckets (width = gcd of all
    lengths, which nest inside every bucket), so the join to timeframes
    multiplies base buckets, not ticks.
    """
    width, _ = base_width(timeframes)
    t = (broker_time_filter(ticks, a, b)
         .select("pair_id", timefn.time_bucket("broker_ts", width).alias("broker_ts"))
         .distinct())
    tf = timeframes.select("timeframe_id", "pair_id", "seconds")
    return (t.join(tf, "pair_id")
            .select("timeframe_id", "pair_id", "seconds",
                    timefn.time_bucket("broker_ts", F.col("seconds")).alias("bucket_start"))
            .distinct()
            .select("timeframe_id", "pair_id", "bucket_start",
                    _seconds_end(F.col("bucket_start"), F.col("seconds")).alias("bucket_end")))


def ticks_in_buckets(ticks: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Each tick once per timeframe row of its pair, with its bucket start."""
    tf = timeframes.select("timeframe_id", "pair_id", "seconds")
    return (ticks.select("pair_id", "recv_ts", "tick_no", "broker_ts").join(tf, "pair_id")
            .select("timeframe_id",
                    timefn.time_bucket("broker_ts", F.col("seconds")).alias("bucket_start"),
                    "pair_id", "recv_ts", "tick_no"))


def _ohlc_from_ticks(ord_col: Column, flag: Column) -> list[Column]:
    aggs = []
    for side in ("bid", "ask"):
        aggs.append(F.min_by(side, ord_col).alias(f"open_{side}"))
    for side in ("bid", "ask"):
        aggs.append(F.max(side).alias(f"high_{side}"))
    for side in ("bid", "ask"):
        aggs.append(F.min(side).alias(f"low_{side}"))
    for side in ("bid", "ask"):
        aggs.append(F.max_by(side, ord_col).alias(f"close_{side}"))
    aggs += [F.sum("volume").alias("_vol"), F.count(F.lit(1)).alias("_n"),
             F.max(flag).alias("_touched")]
    return aggs


def _finish(df: DataFrame) -> DataFrame:
    return (df.filter("_touched")
            .withColumn("trade_volume", F.coalesce(F.col("_vol"), F.lit(0)).cast(schemas.VOLUME))
            .withColumn("tick_volume", F.col("_n").cast(schemas.VOLUME)))


def timeframe_row(timeframes: DataFrame, timeframe_id: int) -> tuple[int, int] | None:
    """(pair_id, seconds) of one timeframe row: a one-row catalog lookup.

    Knowing both as literals lets the tick scan push the pair and the
    widened broker-time range down to Parquet.
    """
    row = (timeframes.filter(F.col("timeframe_id") == timeframe_id)
           .select("pair_id", "seconds").first())
    return None if row is None else (int(row[0]), int(row[1]))


def _one_timeframe(ticks: DataFrame, timeframes: DataFrame, timeframe_id: int, a, b):
    found = timeframe_row(timeframes, timeframe_id)
    if found is None:
        return ticks.filter(F.lit(False)).withColumn("timeframe_id", F.lit(timeframe_id)), 1
    pair_id, seconds = found
    lo, hi = _widen(a, b, seconds)
    t = (broker_time_filter(ticks.filter(F.col("pair_id") == pair_id), lo, hi, b_inclusive=False)
         .withColumn("timeframe_id", F.lit(timeframe_id)))
    return t, seconds


def candles(ticks: DataFrame, timeframes: DataFrame, timeframe_id: int,
            a=None, b=None, exclude_bad: bool = False) -> DataFrame:
    """Candles of one timeframe for buckets with a tick in [a, b] (broker time)."""
    t, seconds = _one_timeframe(ticks, timeframes, timeframe_id, a, b)
    if exclude_bad:
        t = t.filter(~F.col("is_bad"))
    grouped = (t.withColumn("bucket_start", timefn.time_bucket("broker_ts", seconds))
               .withColumn("_ord", sequence.order_key_for(t))
               .groupBy("timeframe_id", "pair_id", "bucket_start")
               .agg(*_ohlc_from_ticks(F.col("_ord"), in_range("broker_ts", a, b))))
    out = _finish(grouped).withColumn(
        "bucket_end", _seconds_end(F.col("bucket_start"), F.lit(seconds)))
    return out


def candle_rows(df: DataFrame) -> DataFrame:
    return df.select(*schemas.CANDLE_COLUMNS)


def candles_with_bounds(ticks: DataFrame, timeframes: DataFrame, timeframe_id: int,
                        a=None, b=None) -> DataFrame:
    """Candle prices and volume sum with pair id and bucket end, by bucket start."""
    c = candles(ticks, timeframes, timeframe_id, a, b)
    return c.select("timeframe_id", "pair_id", "bucket_start", "bucket_end",
                    *schemas.OHLC_COLUMNS, "trade_volume").orderBy("bucket_start")


def candles_clipped(ticks: DataFrame, timeframes: DataFrame, timeframe_id: int,
                    a=None, b=None) -> DataFrame:
    """Open/close over the whole bucket; high, low and volumes over ticks in [a, b]."""
    t, seconds = _one_timeframe(ticks, timeframes, timeframe_id, a, b)
    inside = in_range("broker_ts", a, b)
    aggs = [F.min_by("bid", "_ord").alias("open_bid"), F.min_by("ask", "_ord").alias("open_ask"),
            F.max(F.when(inside, F.col("bid"))).alias("high_bid"),
            F.max(F.when(inside, F.col("ask"))).alias("high_ask"),
            F.min(F.when(inside, F.col("bid"))).alias("low_bid"),
            F.min(F.when(inside, F.col("ask"))).alias("low_ask"),
            F.max_by("bid", "_ord").alias("close_bid"), F.max_by("ask", "_ord").alias("close_ask"),
            F.sum(F.when(inside, F.col("volume"))).alias("_vol"),
            F.count(F.when(inside, F.lit(1))).alias("_n"),
            F.max(inside).alias("_touched")]
    grouped = (t.withColumn("bucket_start", timefn.time_bucket("broker_ts", seconds))
               .withColumn("_ord", sequence.order_key_for(t))
               .groupBy("timeframe_id", "pair_id", "bucket_start").agg(*aggs))
    return (_finish(grouped)
            .withColumn("bucket_end", _seconds_end(F.col("bucket_start"), F.lit(seconds)))
            .select("timeframe_id", "pair_id", "bucket_start", "bucket_end",
                    *schemas.OHLC_COLUMNS, "trade_volume", "tick_volume"))


def base_width(timeframes: DataFrame) -> tuple[int, int]:
    """(gcd, max) of all configured lengths: the base candle width and the widest bucket.

    Reads the distinct lengths of the catalog (a handful of numbers).
    """
    lengths = [int(r[0]) for r in timeframes.select("seconds").distinct().collect()
               if r[0] is not None and r[0] > 0]
    if not lengths:
        return 1, 1
    return reduce(math.gcd, lengths), max(lengths)


def base_candles(ticks: DataFrame, width: int, a=None, b=None, scan_margin: int = 0) -> DataFrame:
    """Per pair and base bucket: first/last prices with their order keys, extremes,
    volume, count and whether a tick lies in [a, b]."""
    lo, hi = _widen(a, b, scan_margin)
    t = broker_time_filter(ticks, lo, hi, b_inclusive=False)
    t = t.withColumn("_ord", sequence.order_key_for(t))
    return base_candles_of(t, width, F.col("_ord"), in_range("broker_ts", a, b))


def base_candles_of(ticks: DataFrame, width: int, order: Column, touched: Column) -> DataFrame:
    """Base candles of all ``ticks``, which ``order`` sorts; ``touched`` marks the ticks that were asked for."""
    return (ticks.withColumn("base_start", timefn.time_bucket("broker_ts", width))
            .groupBy("pair_id", "base_start")
            .agg(F.min(order).alias("first_ord"), F.max(order).alias("last_ord"),
                 F.min_by("bid", order).alias("open_bid"), F.min_by("ask", order).alias("open_ask"),
                 F.max("bid").alias("high_bid"), F.max("ask").alias("high_ask"),
                 F.min("bid").alias("low_bid"), F.min("ask").alias("low_ask"),
                 F.max_by("bid", order).alias("close_bid"), F.max_by("ask", order).alias("close_ask"),
                 F.sum("volume").alias("vol"), F.count(F.lit(1)).alias("n"),
                 F.max(touched).alias("touched")))


def candles_all_timeframes(ticks: DataFrame, timeframes: DataFrame, a=None, b=None,
                           pair_ids=None) -> DataFrame:
    """Candles of every timeframe row of every pair (or of ``pair_ids``)."""
    width, widest = base_width(timeframes)
    tf = timeframes.select("timeframe_id", "pair_id", "seconds")
    if pair_ids is not None:
        ids = [int(p) for p in pair_ids]
        tf = tf.filter(F.col("pair_id").isin(ids))
        ticks = ticks.filter(F.col("pair_id").isin(ids))
    base = base_candles(ticks.join(tf.select("pair_id").distinct(), "pair_id", "left_semi"),
                        width, a, b, widest)
    return merge_base_candles(base, tf)


def merge_base_candles(base: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Candles of every timeframe from base candles, of which a bucket may have several."""
    tf = timeframes.select("timeframe_id", "pair_id", "seconds")
    rolled = (base.join(tf, "pair_id")
              .withColumn("bucket_start", timefn.time_bucket("base_start", F.col("seconds")))
              .groupBy("timeframe_id", "bucket_start")
              .agg(F.min_by("open_bid", "first_ord").alias("open_bid"),
                   F.min_by("open_ask", "first_ord").alias("open_ask"),
                   F.max("high_bid").alias("high_bid"), F.max("high_ask").alias("high_ask"),
                   F.min("low_bid").alias("low_bid"), F.min("low_ask").alias("low_ask"),
                   F.max_by("close_bid", "last_ord").alias("close_bid"),
                   F.max_by("close_ask", "last_ord").alias("close_ask"),
                   F.sum("vol").alias("_vol"), F.sum("n").alias("_n"),
                   F.max("touched").alias("_touched")))
    return candle_rows(_finish(rolled))


def resample_ticks(ticks: DataFrame, pair_id: int, seconds: int) -> DataFrame:
    """Bid OHLC per bucket of **receive** time for one pair; no timeframe row needed."""
    t = ticks.filter(F.col("pair_id") == pair_id)
    t = t.withColumn("_ord", sequence.order_key_for(t))
    return (t.withColumn("bucket_start", timefn.time_bucket("recv_ts", seconds))
            .groupBy("pair_id", "bucket_start")
            .agg(F.min_by("bid", "_ord").alias("open"), F.max("bid").alias("high"),
                 F.min("bid").alias("low"), F.max_by("bid", "_ord").alias("close"),
                 F.count(F.lit(1)).alias("tick_count"), F.max("recv_ts").alias("last_tick_ts")))


def tick_coverage(ticks: DataFrame, a=None, b=None, clock: str = "broker") -> DataFrame:
    """First and last time and tick count per pair in [a, b] on the chosen clock."""
    col = {"broker": "broker_ts", "receive": "recv_ts"}[clock]
    t = broker_time_filter(ticks, a, b) if col == "broker_ts" else ticks.filter(in_range(col, a, b))
    return (t.groupBy("pair_id")
            .agg(F.min(col).alias("first_ts"), F.max(col).alias("last_ts"),
                 F.count(F.lit(1)).alias("tick_count")))


def latest_candle(stored: DataFrame, since) -> DataFrame:
    """Newest stored candle per timeframe starting at or after ``since``."""
    row = F.struct(*[F.col(c) for c in schemas.CANDLE_COLUMNS])
    return (stored.filter(F.col("bucket_start") >= _ts(since))
            .groupBy("timeframe_id").agg(F.max_by(row, "bucket_start").alias("_c"))
            .select("_c.*"))


def alias_pairs(pairs: DataFrame, links: DataFrame, aliases: DataFrame, alias: str) -> DataFrame:
    """Distinct pairs linked to any alias with exactly this name."""
    ids = aliases.filter(F.col("alias") == alias).select("alias_id")
    return (links.join(ids, "alias_id", "left_semi").select("pair_id").distinct()
            .join(pairs.select("pair_id", "broker_id"), "pair_id"))


def compare_broker_candles(ticks: DataFrame, pairs: DataFrame, links: DataFrame,
                           aliases: DataFrame, alias: str, seconds: int,
                           a=None, b=None) -> DataFrame:
    """Bid candles of one instrument at every broker, side by side per bucket.

    ``close_gap`` is a pair's close minus the mean close of all pairs with a
    candle in that bucket.
    """
    chosen = alias_pairs(pairs, links, aliases, alias)
    lo, hi = _widen(a, b, seconds)
    t = (broker_time_filter(ticks, lo, hi, b_inclusive=False)
         .join(chosen.select("pair_id"), "pair_id", "left_semi")
         .withColumn("_ord", sequence.order_key_for(ticks)))
    c = (t.withColumn("bucket_start", timefn.time_bucket("broker_ts", seconds))
         .groupBy("pair_id", "bucket_start")
         .agg(F.min_by("bid", "_ord").alias("open"), F.max("bid").alias("high"),
              F.min("bid").alias("low"), F.max_by("bid", "_ord").alias("close"),
              F.count(F.lit(1)).alias("tick_count"),
              F.max(in_range("broker_ts", a, b)).alias("_touched"))
         .filter("_touched"))
    mean_close = F.avg(F.col("close").cast("double")).over(Window.partitionBy("bucket_start"))
    return (c.join(chosen, "pair_id")
            .withColumn("close_gap", F.col("close").cast("double") - mean_close)
            .select("pair_id", "broker_id", "bucket_start", "open", "high", "low", "close",
                    "tick_count", "close_gap"))
