"""The worked feed: cleaning rules and candle values computed by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import worked
from tickframe.operators import candles, clean


@pytest.mark.parametrize("block_rows", [1, 3, 1 << 20])
def test_repeats_flags_and_numbers(spark, block_rows):
    raw = worked.raw_quotes(spark)
    got = {r.seq: (r.is_bad, r.tick_no)
           for r in clean.clean_quotes(raw, block_rows).select("seq", "is_bad", "tick_no").collect()}
    assert set(got) == set(worked.TICK_NO)
    for seq, no in worked.TICK_NO.items():
        assert got[seq] == (seq in worked.BAD, no), seq


def test_number_by_run_resets_when_the_clock_steps_back(spark):
    raw = worked.raw_quotes(spark)
    got = {r.seq: r.tick_no for r in clean.number_ticks_by_run(raw, block_rows=2).collect()}
    assert got[9] == 1 and got[10] == 0 and got[4] == 1


def test_high_water_examples(spark):
    # Made-up receive times from the rule's own examples: 1000, 1000, 900 and 1000, 1100, 1050.
    raw = worked.raw_quotes(spark).limit(0)
    import datetime as dt
    base = worked.BASE
    rows = []
    for feed, times in (("A", [1000, 1000, 900]), ("B", [1000, 1100, 1050])):
        for i, ms in enumerate(times):
            rows.append((len(rows) + 1, "X", "UTC", False, "UTC", feed, 1.0, 0.0,
                         base + dt.timedelta(milliseconds=ms), worked.EPOCH + i, 1.0 + i, 2.0, 0.0, 1))
    raw = spark.createDataFrame(rows, raw.schema)
    got = [r.tick_no for r in clean.number_ticks_by_high_water(raw, block_rows=1).orderBy("seq").collect()]
    assert got == [0, 1, 2, 0, 0, 1]


def _candle(rows, seconds_from_base, tf):
    start = worked.BASE + dt.timedelta(seconds=seconds_from_base)
    return [r for r in rows if r.bucket_start == start and r.timeframe_id == tf][0]


def test_candles_of_the_worked_feed(spark):
    t, tf = worked.ticks(spark), worked.timeframes(spark)
    rows = candles.candles_all_timeframes(t, tf).collect()
    assert len(rows) == 4
    m0 = _candle(rows, 0, 1)
    assert [m0.open_bid, m0.high_bid, m0.low_bid, m0.close_bid] == [100, 105, 90, 98]
    assert [m0.open_ask, m0.high_ask, m0.low_ask, m0.close_ask] == [102, 108, 92, 99]
    assert (m0.trade_volume, m0.tick_volume) == (11, 5)
    m1 = _candle(rows, 60, 1)
    assert [m1.open_bid, m1.high_bid, m1.low_bid, m1.close_bid] == [101, 104, 101, 103]
    assert (m1.trade_volume, m1.tick_volume) == (5, 4)
    m3 = _candle(rows, 180, 1)
    assert m3.close_ask == 112 and m3.tick_volume == 1
    m5 = _candle(rows, 0, 2)
    assert [m5.open_bid, m5.high_bid, m5.low_bid, m5.close_bid] == [100, 110, 90, 110]
    assert (m5.trade_volume, m5.tick_volume) == (21, 10)
    one = candles.candle_rows(candles.candles(t, tf, 1)).collect()
    assert sorted((r.bucket_start, r.close_bid) for r in one) == sorted(
        (r.bucket_start, r.close_bid) for r in rows if r.timeframe_id == 1)


def test_range_selects_buckets_but_clipping_trims_extremes(spark):
    t, tf = worked.ticks(spark), worked.timeframes(spark)
    at = worked.BASE + dt.timedelta(seconds=30)
    whole = candles.candles(t, tf, 1, at, at).collect()
    assert len(whole) == 1 and whole[0].low_bid == 90 and whole[0].tick_volume == 5
    clipped = candles.candles_clipped(t, tf, 1, at, at).collect()
    assert len(clipped) == 1
    c = clipped[0]
    assert [c.open_bid, c.high_bid, c.low_bid, c.close_bid] == [100, 105, 95, 98]
    assert (c.trade_volume, c.tick_volume) == (5, 2)


def test_resample_labels_buckets_by_start_and_last_tick(spark):
    got = candles.resample_ticks(worked.ticks(spark), 2, 60).orderBy("bucket_start").collect()
    assert got[0].open == Decimal("100") and got[0].last_tick_ts == worked.BASE + dt.timedelta(milliseconds=30500)
    assert [r.tick_count for r in got] == [3, 6, 1]


def test_bad_tick_report_shows_the_predecessor(spark):
    from tickframe.operators import ticks as tick_ops
    rep = tick_ops.bad_tick_report(worked.ticks(spark)).collect()
    assert len(rep) == 1
    r = rep[0]
    assert r.prev_broker_ts == worked.BASE + dt.timedelta(seconds=60) and r.back_s == 2


def test_time_bucket_values(spark):
    from tickframe.functions import timefn
    ts = dt.datetime(2015, 5, 8, 8, 20, 1, 214000)
    df = spark.createDataFrame([(ts,)], "ts timestamp_ntz").select(F.col("ts").cast("timestamp").alias("ts"))
    got = df.select(*[timefn.time_bucket("ts", n).alias(f"b{n}") for n in (300, 900, 1800, 604800)]).first()
    assert got.b300 == dt.datetime(2015, 5, 8, 8, 20)
    assert got.b900 == dt.datetime(2015, 5, 8, 8, 15)
    assert got.b1800 == dt.datetime(2015, 5, 8, 8, 0)
    assert got.b604800 == dt.datetime(2015, 5, 7, 0, 0)
    assert got.b604800.weekday() == 3
