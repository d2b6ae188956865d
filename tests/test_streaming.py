"""Streams read every file that fits the schema and reject the others whole."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tickframe.session import work_dir
from tickframe.sources import store
from tickframe.streaming import feeds


def test_files_with_the_wrong_schema_are_rejected_whole(spark, small_store):
    raw = store.read_table(spark, small_store, "raw_quotes").orderBy("seq")
    base = work_dir(spark, "stream-schema")
    raw.limit(100).coalesce(1).write.parquet(f"{base}/in/a")
    # Made up for the test: a file whose bid column holds text and one without volumes.
    raw.limit(50).withColumn("bid", F.col("bid").cast("string")).coalesce(1).write.parquet(f"{base}/in/b")
    raw.limit(40).drop("volume").coalesce(1).write.parquet(f"{base}/in/c")
    raw.limit(30).coalesce(1).write.parquet(f"{base}/in/d")
    got = feeds.merge_quotes(spark, f"{base}/in/*", f"{base}/out", files_per_batch=1)
    assert got.count() == 130
    assert got.schema == raw.schema
    misfits = [r.path for r in spark.read.parquet(f"{base}/out/misfits").collect()]
    assert sorted(p.split("/")[-2] for p in misfits) == ["b", "c"]


def test_a_failed_batch_is_repeated(spark, small_store):
    raw = store.read_table(spark, small_store, "raw_quotes").limit(20)
    base = work_dir(spark, "stream-failure")
    raw.coalesce(1).write.parquet(f"{base}/in/a")
    seen = []

    def fail(quotes, batch_id):
        raise OSError("storage does not answer")
    with pytest.raises(Exception, match="storage does not answer"):
        feeds.stream_quotes(spark, f"{base}/in/*", f"{base}/out", fail)
    feeds.stream_quotes(spark, f"{base}/in/*", f"{base}/out", lambda quotes, _: seen.append(quotes.count()))
    assert seen == [20]


def test_candles_and_replays_over_batches(spark, small_store):
    # Made up for the test: one feed whose broker clock is given in minutes, one list per batch.
    model = store.read_table(spark, small_store, "raw_quotes").filter("broker_tz = 'Europe/Berlin'").limit(1)
    if model.isEmpty():
        model = store.read_table(spark, small_store, "raw_quotes").limit(1)
    model = model.withColumn("broker_tz", F.lit("UTC")).withColumn("machine_tz", F.lit("UTC"))
    base = work_dir(spark, "stream-late")
    batches = [[(1, 1), (2, 14), (3, 31)], [(3, 31), (4, 16), (5, 2), (6, 50)], [(7, 20), (8, 70)]]
    for k, rows in enumerate(batches):
        made = spark.createDataFrame(rows, "seq long, minute long")
        (model.drop("seq", "broker_epoch", "bid", "ask", "recv_local").crossJoin(made)
         .select("*", F.expr("1767225600 + minute * 60").alias("broker_epoch"), F.expr("1D + seq / 10").alias("bid"),
                 F.expr("2D + seq / 10").alias("ask"), F.expr("timestamp_ntz'2026-01-01' + make_dt_interval(0, 0, 0, seq)").alias("recv_local"))
         .select(*store.read_table(spark, small_store, "raw_quotes").columns)
         .repartition(3).write.parquet(f"{base}/in/{k}"))
        got = feeds.stream_candles(spark, f"{base}/in/*", f"{base}/out", 900, timedelta(minutes=10))
    start = datetime(2026, 1, 1)
    found = {int((r.bucket_start - start).total_seconds()) // 60: (float(r.open_bid), float(r.close_bid), int(r.tick_volume))
             for r in got.collect()}
    # Minute 2 comes when 0 to 15 has ended, minute 20 when 15 to 30 has; minute 50 is in a bucket closed at 60.
    assert found == {0: (1.1, 1.2, 2), 15: (1.4, 1.4, 1), 30: (1.3, 1.3, 1), 45: (1.6, 1.6, 1)}
    clean = spark.read.parquet(f"{base}/out/clean")
    assert sorted(r.seq for r in clean.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_candles_of_a_batch_are_merged_once(spark, small_store):
    plans = {}

    class Seen(feeds.CandleBatches):
        def _write(self, rows, name, batch_id):
            plans[name] = rows._jdf.queryExecution().executedPlan().toString()
            super()._write(rows, name, batch_id)
    quotes = store.read_table(spark, small_store, "raw_quotes").limit(50)
    Seen(work_dir(spark, "stream-merge"), 900, timedelta(minutes=10))(quotes, 0)
    assert "Aggregate" not in plans["candles"] and "Aggregate" not in plans["open"]
