"""Edge rules checked on small hand-built rows and on real data cut into tiny blocks."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import worked
from tickframe import schemas
from tickframe.operators import clean
from tickframe.plans import store_admin
from tickframe.session import work_dir
from tickframe.sources import store


def test_cleaning_does_not_depend_on_block_size(spark, small_store):
    raw = store.read_table(spark, small_store, "raw_quotes")
    cols = ["seq", "is_bad", "tick_no"]
    big = clean.clean_quotes(raw).select(*cols)
    tiny = clean.clean_quotes(raw, block_rows=16).select(*cols)
    assert big.count() == tiny.count()
    assert big.subtract(tiny).count() == 0
    run_big = clean.number_ticks_by_run(raw)
    run_tiny = clean.number_ticks_by_run(raw, block_rows=16)
    assert run_big.subtract(run_tiny).count() == 0


def test_collisions_renumber_above_every_used_number(spark):
    t = dt.datetime(2026, 2, 2, 10, 0, 0, 123000)
    u = t + dt.timedelta(milliseconds=1)

    def tick(recv, no):
        return (1, recv, no, t.replace(microsecond=0), False, Decimal("1.1"), Decimal("1.2"),
                Decimal("0"), Decimal("1"))

    stored = spark.createDataFrame([tick(t, 0), tick(t, 1)], schemas.TICKS)
    new_rows = [(s,) + tick(r, n) for s, r, n in [(1, t, 0), (2, t, 2), (3, t, 2), (4, u, 0)]]
    new = spark.createDataFrame(new_rows, "seq long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.TICKS.fields))
    got = {r.seq: r.tick_no for r in clean.resolve_key_collisions(new, stored).collect()}
    assert got == {1: 3, 2: 2, 3: 4, 4: 0}


def test_refresh_leaves_buckets_before_the_purge_cutoff(spark):
    ticks, tf = worked.ticks(spark), worked.timeframes(spark)
    start = worked.BASE

    def candle(tf_id, offset, close):
        return (tf_id, start + dt.timedelta(seconds=offset), Decimal(100), Decimal(102), Decimal(105),
                Decimal(108), Decimal(90), Decimal(92), Decimal(close), Decimal(99), Decimal(11), Decimal(5))

    # Made-up stored candles: minute 0 and minute 1 stored while incomplete (wrong close),
    # minute 3 correct; the five-minute candle was never stored.
    stored = spark.createDataFrame([candle(1, 0, 1), candle(1, 60, 1), (1, start + dt.timedelta(seconds=180),
                                    *[Decimal(v) for v in (110, 112, 110, 112, 110, 112, 110, 112, 5, 1)])],
                                   schemas.CANDLES)
    cutoff = start + dt.timedelta(seconds=60)
    changed = store_admin.refresh_candles(spark, ticks, tf, stored, None, None, cutoff,
                                          work_dir(spark, "refresh-test")).collect()
    assert [(r.timeframe_id, r.bucket_start) for r in changed] == [(1, start + dt.timedelta(seconds=60))]
    assert changed[0].close_bid == 103 and changed[0].tick_volume == 4


def test_staleness_matches_across_tiny_blocks(spark, small_store):
    from compare import compare
    from tickframe.operators import ticks as tick_ops
    from tickframe.plans import jobs
    t = store.read_table(spark, small_store, "ticks")
    links = store.read_table(spark, small_store, "pair_aliases")
    got = tick_ops.quote_staleness(t, links, jobs.ALIAS_ID, jobs.HOT_PAIR, jobs.PEER_PAIR,
                                   jobs.STALE_TOLERANCE, block_seconds=1)
    compare(got, small_store, jobs.expected_sql("quote_staleness"))


def test_buckets_before_1970_truncate_toward_the_epoch(spark):
    from tickframe.functions import timefn
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 30),)], "ts timestamp_ntz") \
        .select(F.col("ts").cast("timestamp").alias("ts"))
    got = df.select(timefn.time_bucket("ts", 60).alias("b")).first().b
    assert got == dt.datetime(1970, 1, 1, 0, 0)


def test_clock_skew_gap_ignores_the_hour(spark):
    from tickframe.operators import ticks as tick_ops
    # Made-up feed: received at 10:00:00.500, broker clock still at 09:59:59.
    recv = dt.datetime(2026, 2, 2, 10, 0, 0, 500000)
    broker = dt.datetime(2026, 2, 2, 9, 59, 59)
    t = spark.createDataFrame([(7, recv, 0, broker, False, Decimal("1.1"), Decimal("1.2"),
                                None, Decimal("1"))], schemas.TICKS)
    pairs = spark.createDataFrame([(7, 3, "EURUSD", Decimal("0.00001"), Decimal("5"), broker)], schemas.PAIRS)
    brokers = spark.createDataFrame([(3, "Kestrel Markets", "Europe/London", False, broker)], schemas.BROKERS)
    r = tick_ops.clock_skew(t, pairs, brokers, "EURUSD").first()
    assert r.broker_short == "Kest"
    assert (r.recv_hour, r.broker_hour) == (10, 9)
    assert r.gap_ms == 500 - 3599000 and r.true_gap_ms == 1500
    assert r.synthetic_ts == broker + dt.timedelta(milliseconds=500 - 3599000)
