"""Long sessions, retried batches and repeated populations keep what is stored."""

from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.plans import ingest, store_admin
from tickframe.session import checkpoint_dir, work_dir
from tickframe.sources import store


def test_the_checkpoint_folder_stays_the_same(spark):
    assert len({checkpoint_dir(spark) for _ in range(500)}) == 1


def test_files_of_an_unfinished_batch_do_not_count_as_stored(spark, small_store):
    target = work_dir(spark, "unfinished")
    ticks = store.read_table(spark, small_store, "ticks")
    (store.with_broker_date(ticks.limit(20).select(*schemas.TICK_COLUMNS)).withColumn("batch", F.lit("one"))
     .write.partitionBy(store.TICK_PARTITION, "batch").parquet(store.table_path(target, "ticks")))
    assert ingest.stored_ticks(spark, target, ticks.limit(0)).count() == 0
    spark.createDataFrame([("one",)], "batch string").write.parquet(store.table_path(target, "ingest_log"))
    assert ingest.stored_ticks(spark, target, ticks.limit(0)).count() == 20


def test_a_second_population_keeps_the_first(spark, small_store):
    target = work_dir(spark, "populations")
    t = {n: store.read_table(spark, small_store, n) for n in ("ticks", "timeframes", "pairs", "brokers", "candles")}
    ids = [r[0] for r in t["timeframes"].select("pair_id").distinct().orderBy("pair_id").limit(6).collect()]
    counts = [store_admin.populate_candles(
        spark, t["ticks"], t["timeframes"], t["pairs"], t["brokers"], t["candles"],
        t["pairs"].filter(F.col("pair_id").isin(some)).select("pair_id"), None, None, target).count for some in (ids[:3], ids[3:])]
    assert all(counts)
    assert store_admin.candle_table(spark, t["candles"], target).count() == t["candles"].count() + sum(counts)
