"""Changes of a versioned store: all or nothing, seen by the next reader, and done once."""

import pytest
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import candles
from tickframe.plans import ingest, jobs, nightly
from tickframe.session import work_dir
from tickframe.sources import store
from tickframe.sources.versions import VersionedStore


@pytest.fixture
def changed(spark, small_store):
    jobs.prepare(spark)
    return store.open_store(spark, small_store, store.table_path(work_dir(spark, "versions-test"), "store"))


def counts(spark, folder):
    return {n: store.read_table(spark, folder, n).count() for n in schemas.STORE_TABLES}


def test_a_night_changes_the_store_once(spark, small_store, changed):
    raw = store.read_table(spark, small_store, "raw_quotes")
    night = (raw, jobs.NIGHT_NOW, jobs.RETENTION_HOLD)
    first = {r.table_name: r for r in nightly.nightly_run(changed, *night, work_dir(spark, "night")).collect()}
    assert {n: r.rows_after for n, r in first.items()} == counts(spark, changed.path)
    assert all(r.rows_after == r.rows_before + r.rows_added - r.rows_removed for r in first.values())
    wanted = (jobs.ingest_quotes_job(spark, small_store)
              .unionByName(store.read_table(spark, small_store, "ticks").select(*schemas.TICK_COLUMNS)).filter("broker_ts >= '2026-04-06'"))
    kept = store.read_table(spark, changed.path, "ticks").select(*schemas.TICK_COLUMNS)
    assert kept.exceptAll(wanted).isEmpty() and wanted.exceptAll(kept).isEmpty()
    assert changed.read("quarantine").count() == jobs.quarantine_quotes_job(spark, small_store).count()
    again = nightly.nightly_run(VersionedStore(spark, changed.path), *night, work_dir(spark, "night")).collect()
    assert all((r.rows_added, r.rows_removed) == (0, 0) for r in again)


def test_a_run_that_fails_leaves_the_last_version(spark, small_store, changed):
    before = counts(spark, changed.path)
    nightly.add_candles(changed, changed.read("pairs").select("pair_id"))
    nightly.purge(changed, "2026-02-20 00:00:00")
    assert counts(spark, changed.path) == before
    other = VersionedStore(spark, changed.path)
    changed.commit()
    assert counts(spark, changed.path) != before
    with pytest.raises(RuntimeError, match="another run"):
        other.commit()


def test_jobs_work_on_what_earlier_jobs_left(spark, changed):
    assert jobs.populate_candles_job(spark, changed.path).count() > 0
    assert jobs.populate_candles_job(spark, changed.path).count() == 0
    assert jobs.apply_timeframe_template_job(spark, changed.path).count() > 0
    assert jobs.apply_timeframe_template_job(spark, changed.path).count() == 0
    ticks = store.read_table(spark, changed.path, "ticks").count()
    purged = jobs.purge_ticks_job(spark, changed.path).agg(F.sum("rows_deleted")).first()[0]
    assert store.read_table(spark, changed.path, "ticks").count() == ticks - purged
    assert jobs.purge_ticks_job(spark, changed.path).count() == 0


def test_restoring_drops_rows_added_since(spark, changed):
    before, folder = counts(spark, changed.path), work_dir(spark, "snapshot-test")
    nightly.take_snapshot(changed, folder)
    nightly.add_candles(changed, changed.read("pairs").select("pair_id"))
    changed.commit()
    nightly.restore(changed, folder)
    changed.commit()
    assert counts(spark, changed.path) == before


def test_orphans_of_unknown_keys_stay(spark, changed):
    changed.append("pairs", changed.read("pairs").limit(1).withColumn("pair_id", F.lit(900)).withColumn("broker_id", F.lit(77)))
    removed = nightly.delete_with_dependants(changed, "brokers", [77])
    assert removed.agg(F.sum("rows_deleted")).first()[0] == 0
    assert changed.read("pairs").filter("pair_id = 900").count() == 1


def test_each_column_has_its_own_comment(spark, changed):
    changed.append("pairs", changed.read("pairs").limit(1))
    changed.commit()
    folder = VersionedStore(spark, changed.path).folders["pairs"][-1]
    written = spark.read.parquet(f"{changed.path}/data/pairs/{folder}")
    assert len({f.metadata["comment"] for f in written.schema.fields}) == len(schemas.PAIRS)


def test_batches_without_ticks_pass(spark, small_store):
    raw = store.read_table(spark, small_store, "raw_quotes")
    cat = {n: store.read_table(spark, small_store, n) for n in ("brokers", "pairs", "aliases", "pair_aliases")}
    none = store.read_table(spark, small_store, "ticks").limit(0)
    target = work_dir(spark, "no-ticks")
    rejected = raw.filter("broker_tz is null or broker_tz like 'UTC+%' or broker_tz like 'GMT+%'")
    first = ingest.ingest(spark, rejected, cat, none, target, "rejected")
    assert first.ticks.count() == 0 and first.rejects.count() == rejected.select("seq").distinct().count() > 0
    assert ingest.ingest(spark, raw.limit(0), cat, none, target, "empty").ticks.count() == 0
    some = raw.filter("broker_tz = 'Europe/Athens'").limit(50)
    assert ingest.ingest(spark, some, cat, none, target, "some").ticks.count() > 0


def test_a_second_new_length_needs_no_ticks(spark, small_store, changed):
    lines = store.read_table(spark, small_store, "archive_lines")
    first = nightly.backfill_timeframe(changed, lines, 600, "M10")
    # Nothing is left to read but the base candles.
    changed.replace("ticks", changed.read("ticks").limit(0))
    second = nightly.backfill_timeframe(changed, lines.limit(0), 1200, "M20")
    total = [c.agg(F.sum("tick_volume"), F.sum("trade_volume"), F.max("high_bid"), F.min("low_ask")).first() for c in (first, second)]
    assert total[0] == total[1] and second.count() < first.count()
    assert nightly.backfill_timeframe(changed, lines, 600, "M10").count() == 0


def test_candles_are_right_for_any_tick_number(spark):
    rows = [(2, "2026-03-02 10:00:00", 9_000_000, 5), (2, "2026-03-02 10:00:00", 8_999_999, 4), (2, "2026-03-02 10:00:00.001", 1, 7), (2, "2026-03-02 10:00:00.001", 0, 6)]
    ticks = spark.createDataFrame(rows, "pair_id int, recv string, tick_no int, price int").selectExpr(
        "pair_id", "cast(recv as timestamp) recv_ts", "tick_no", "timestamp'2026-03-02 10:00:00' broker_ts", "false is_bad",
        "cast(price as decimal(15,5)) bid", "cast(price as decimal(15,5)) ask", "cast(null as decimal(15,5)) last", "cast(1 as decimal(15,0)) volume")
    frames = spark.createDataFrame([(1, 2, 60)], "timeframe_id int, pair_id int, seconds int")
    for made in (candles.candles(ticks, frames, 1), candles.candles_all_timeframes(ticks, frames)):
        assert [(int(r.open_bid), int(r.close_bid)) for r in made.collect()] == [(4, 7)]
