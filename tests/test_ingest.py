"""Batch ingest: daily runs equal one run, reruns add nothing, catalog comes first."""

from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.plans import ingest, jobs
from tickframe.session import work_dir
from tickframe.sources import store


def _cat(spark, store_dir):
    return {n: store.read_table(spark, store_dir, n) for n in ("brokers", "pairs", "aliases", "pair_aliases")}


def test_daily_runs_equal_one_run_and_reruns_add_nothing(spark, small_store):
    raw = store.read_table(spark, small_store, "raw_quotes")
    stored = store.read_table(spark, small_store, "ticks")
    one_target = work_dir(spark, "once")
    once = ingest.ingest(spark, raw, _cat(spark, small_store), stored, one_target, "all")
    whole = once.ticks.cache()
    assert not once.skipped and whole.count() > 0
    again = ingest.ingest(spark, raw, _cat(spark, small_store), stored, one_target, "all")
    assert again.skipped and again.ticks.count() == whole.count()
    target = work_dir(spark, "daily")
    days = sorted(r[0] for r in raw.select(F.to_date("recv_local")).distinct().collect())
    middle = days[len(days) // 2]
    ingest.incremental_ingest(spark, raw.filter(F.to_date("recv_local") < F.lit(middle)), small_store, target)
    daily = ingest.incremental_ingest(spark, raw, small_store, target).cache()
    assert daily.count() == whole.count()
    assert daily.subtract(whole).count() == 0 and whole.subtract(daily).count() == 0
    rerun = ingest.incremental_ingest(spark, raw, small_store, target)
    assert rerun.count() == whole.count()


def test_ingest_keys_are_unique_and_ids_registered(spark, small_store):
    ticks = jobs.ingest_quotes_job(spark, small_store).cache()
    key = ["pair_id", "recv_ts", "tick_no"]
    assert ticks.groupBy(*key).count().filter(F.col("count") > 1).count() == 0
    assert ticks.filter(F.col("pair_id").isNull()).count() == 0
    assert ticks.select(*schemas.TICK_COLUMNS).columns == schemas.TICK_COLUMNS
    flagged = jobs.flag_bad_ticks_job(spark, small_store).filter("is_bad").count()
    assert 0 < ticks.filter("is_bad").count() <= flagged
