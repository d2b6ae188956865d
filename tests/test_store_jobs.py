"""Jobs that write: reruns add nothing, archives round-trip, counts add up."""

from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import candles, retention
from tickframe.plans import jobs, store_admin
from tickframe.session import work_dir
from tickframe.sources import archive, store


def test_candle_properties(spark, small_store):
    t = store.read_table(spark, small_store, "ticks")
    tf = store.read_table(spark, small_store, "timeframes")
    c = candles.candles_all_timeframes(t, tf).cache()
    bad = c.filter((F.col("low_bid") > F.least("open_bid", "close_bid"))
                   | (F.col("high_bid") < F.greatest("open_bid", "close_bid"))
                   | (F.col("low_ask") > F.least("open_ask", "close_ask"))
                   | (F.col("high_ask") < F.greatest("open_ask", "close_ask")))
    assert bad.count() == 0
    per_tf = c.groupBy("timeframe_id").agg(F.sum("tick_volume").alias("n"))
    expected = t.join(tf, "pair_id").groupBy("timeframe_id").agg(F.count(F.lit(1)).alias("n"))
    got = {r.timeframe_id: int(r.n) for r in per_tf.collect()}
    assert got == {r.timeframe_id: r.n for r in expected.collect()}


def test_second_population_inserts_nothing(spark, small_store):
    t, tf, p, b, c = [store.read_table(spark, small_store, n)
                      for n in ("ticks", "timeframes", "pairs", "brokers", "candles")]
    target = work_dir(spark, "populate-test")
    first = store_admin.populate_candles(spark, t, tf, p, b, c, p.select("pair_id"), None, None, target)
    assert first.count > 0
    after = store_admin.candle_table(spark, c, target)
    again = store_admin.populate_candles(spark, t, tf, p, b, after, p.select("pair_id"), None, None,
                                         work_dir(spark, "populate-test"))
    assert again.count == 0


def test_archive_round_trip_loses_nothing(spark, small_store):
    t, p = store.read_table(spark, small_store, "ticks"), store.read_table(spark, small_store, "pairs")
    cutoff = retention.cutoff_for(jobs.RETENTION_NOW, jobs.RETENTION_HOLD)
    path = store.table_path(work_dir(spark, "archive-test"), "ticks")
    archive.export_archive(t, p, cutoff, path)
    back, rejects = archive.read_archive(spark, path)
    old = t.filter(F.col("broker_ts") < F.lit(cutoff)).select(*schemas.TICK_COLUMNS)
    assert rejects.count() == 0
    cols = schemas.TICK_COLUMNS
    a, b = back.groupBy(*cols).count(), old.groupBy(*cols).count()
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_archive_text_import_rejects_cut_lines(spark, small_store):
    lines = store.read_table(spark, small_store, "archive_lines")
    loaded, rejects = archive.import_archive(lines)
    body = lines.filter((F.col("line_no") > 1) & (F.col("line") != "\\.")).count()
    assert loaded.count() + rejects.count() >= body - 0
    assert rejects.filter(F.col("line").contains("\\.")).count() == 0
    assert loaded.filter(F.col("pair_id").isNull() | F.col("recv_ts").isNull()).count() == 0


def test_purge_keeps_exactly_the_newer_ticks(spark, small_store):
    t = store.read_table(spark, small_store, "ticks")
    cutoff = retention.cutoff_for(jobs.RETENTION_NOW, jobs.RETENTION_HOLD)
    target = work_dir(spark, "purge-test")
    deleted = retention.purge_ticks(spark, t, cutoff, target)
    kept = store.read_table(spark, target, "ticks").select(*schemas.TICK_COLUMNS)
    assert kept.count() + deleted.agg(F.sum("rows_deleted")).first()[0] == t.count()
    assert retention.last_purge_cutoff(spark, target) is not None


def test_staging_twice_copies_nothing_new(spark, small_store):
    t = store.read_table(spark, small_store, "ticks").select(*schemas.TICK_COLUMNS)
    cutoff = retention.cutoff_for(jobs.RETENTION_NOW, jobs.RETENTION_HOLD)
    target = store.table_path(work_dir(spark, "stage-test"), "ticks")
    first = retention.stage_to_warehouse(spark, t, cutoff, target).count()
    assert first == t.filter(F.col("broker_ts") < F.lit(cutoff)).count()
    assert retention.stage_to_warehouse(spark, t, cutoff, target).count() == 0


def test_population_over_a_range_matches_the_open_run_inside_it(spark, small_store):
    import datetime as dt
    t, tf, p, b, c = [store.read_table(spark, small_store, n)
                      for n in ("ticks", "timeframes", "pairs", "brokers", "candles")]
    a, z = dt.datetime(2026, 2, 5), dt.datetime(2026, 2, 9)
    ranged = store_admin.populate_candles(spark, t, tf, p, b, c, p.select("pair_id"), a, z,
                                          work_dir(spark, "populate-range")).inserted
    whole = candles.candles_all_timeframes(t, tf, a, z)
    stored = c.select("timeframe_id", "bucket_start")
    expected = whole.join(stored, ["timeframe_id", "bucket_start"], "left_anti")
    assert ranged.count() == expected.count() > 0
    assert ranged.subtract(expected).count() == 0
