"""Parts of the jobs that change the store: candle population and repair,
ledger loads and archiving.

Parquet files are never edited in place.  Each job writes the new version
of a table to a target folder and reads it back, so a failed run leaves the
previous version intact and the returned DataFrame shows what is on disk.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import candles as candle_ops
from tickframe.operators import retention
from tickframe.sources import archive, store

CANDLE_KEY = ["timeframe_id", "bucket_start"]


def write_and_read(spark: SparkSession, df: DataFrame, target: str, name: str,
                   mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as table ``name`` of ``target`` and return it read back."""
    path = store.table_path(target, name)
    df.write.mode(mode).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Candle population ---------------------------------------------------------

@dataclass
class Population:
    inserted: DataFrame
    count: int


def new_candles(ticks: DataFrame, timeframes: DataFrame, pairs: DataFrame, brokers: DataFrame,
                stored: DataFrame, pair_ids: DataFrame, a=None, b=None) -> DataFrame:
    """Candles of every timeframe of the given pairs that are not yet stored.

    ``pair_ids`` is a DataFrame of pair ids; only those that exist with an
    existing broker take part.  A stored candle is kept even if it was
    stored while incomplete.  The anti join against stored candles reads
    only the candle keys in the computed timeframes (a semi join).
    """
    known = (pairs.select("pair_id", "broker_id")
             .join(brokers.select("broker_id"), "broker_id", "left_semi")
             .join(pair_ids.select("pair_id"), "pair_id", "left_semi")
             .select("pair_id"))
    tf = timeframes.join(known, "pair_id", "left_semi")
    computed = candle_ops.candles_all_timeframes(ticks, tf, a, b)
    stored_keys = stored.select(*CANDLE_KEY)
    if a is not None or b is not None:
        # Computed buckets start within a bucket length of [a, b]; a literal
        # range on the stored keys lets the candle scan skip the rest.
        _, widest = candle_ops.base_width(tf)
        if a is not None:
            stored_keys = stored_keys.filter(
                F.col("bucket_start") >= F.lit(candle_ops.shift_time(a, -widest)).cast("timestamp"))
        if b is not None:
            stored_keys = stored_keys.filter(
                F.col("bucket_start") <= F.lit(candle_ops.shift_time(b, widest)).cast("timestamp"))
    stored_keys = stored_keys.join(tf.select("timeframe_id"), "timeframe_id", "left_semi")
    return computed.join(stored_keys, CANDLE_KEY, "left_anti")


def populate_candles(spark: SparkSession, ticks: DataFrame, timeframes: DataFrame,
                     pairs: DataFrame, brokers: DataFrame, stored: DataFrame,
                     pair_ids: DataFrame, a, b, target: str) -> Population:
    """Write ``new_candles`` below ``<target>/candles_added``; returns this run's candles and their count."""
    new = new_candles(ticks, timeframes, pairs, brokers, stored, pair_ids, a, b)
    # Every run has a folder of its own, so it adds to what earlier runs wrote.
    run = f"{store.table_path(target, 'candles_added')}/run={uuid.uuid4().hex}"
    new.write.parquet(run)
    inserted = spark.read.schema(new.schema).parquet(run)
    # The store's candle table is the old files plus this folder; both are
    # read as one table by ``candle_table``.
    return Population(inserted, inserted.count())


def candle_table(spark: SparkSession, stored: DataFrame, target: str) -> DataFrame:
    """Stored candles plus those added by a population run into ``target``."""
    added = store.read_existing(spark, store.table_path(target, "candles_added"), schemas.CANDLES)
    if added is None:
        return stored
    return stored.select(*schemas.CANDLE_COLUMNS).unionByName(added.select(*schemas.CANDLE_COLUMNS))


def population_report(inserted: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Candles added per (pair, timeframe length), pair totals and the grand total."""
    tf = timeframes.select("timeframe_id", "pair_id", "seconds")
    per_tf = inserted.groupBy("timeframe_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_tf.join(tf, "timeframe_id")
            .rollup("pair_id", "seconds")
            .agg(F.sum("n").cast("long").alias("candles_added"))
            .filter(F.col("pair_id").isNotNull() | F.col("seconds").isNull())
            .select("pair_id", "seconds", "candles_added"))


def refresh_candles(spark: SparkSession, ticks: DataFrame, timeframes: DataFrame,
                    stored: DataFrame, a, b, purge_cutoff, target: str) -> DataFrame:
    """Recompute stored candles of buckets with a tick in [a, b] and rewrite changed ones.

    Buckets starting before ``purge_cutoff`` (default: the earliest broker
    time in ``ticks``) are left alone, since their ticks may be partly
    purged.  Candles missing from the store are not added.  The new candle
    table (unchanged rows plus replaced ones) is written to
    ``<target>/candles``; returns the replaced candles with their new values.
    """
    if purge_cutoff is None:
        purge_cutoff = ticks.agg(F.min("broker_ts")).first()[0]
    cut = F.lit(purge_cutoff).cast("timestamp")
    fresh = candle_ops.candles_all_timeframes(ticks, timeframes, a, b)
    fresh = fresh.filter(F.col("bucket_start") >= cut)
    old = stored.select(*schemas.CANDLE_COLUMNS)
    value_cols = [c for c in schemas.CANDLE_COLUMNS if c not in CANDLE_KEY]
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    joined = old.alias("o").join(fresh.alias("n"), CANDLE_KEY)
    changed = joined.filter(~same).select(*CANDLE_KEY, *[F.col(f"n.{c}").alias(c) for c in value_cols])
    changed = write_and_read(spark, changed, target, "candles_replaced")
    kept = old.join(changed.select(*CANDLE_KEY), CANDLE_KEY, "left_anti")
    write_and_read(spark, kept.unionByName(changed), target, "candles")
    return changed


# Ledger --------------------------------------------------------------------

def write_scale_links(spark: SparkSession, kept: DataFrame, rejects: DataFrame, target: str) -> DataFrame:
    """Write scale-in and scale-out tables and the rejects; return the kept links."""
    ins = kept.filter(F.col("kind") == "in").select(
        "orig_ticket_id", F.col("linked_ticket_id").alias("scalein_ticket_id"))
    outs = kept.filter(F.col("kind") == "out").select(
        "orig_ticket_id", F.col("linked_ticket_id").alias("scaleout_ticket_id"))
    write_and_read(spark, ins, target, "scale_ins")
    write_and_read(spark, outs, target, "scale_outs")
    write_and_read(spark, rejects, target, "scale_link_rejects")
    return write_and_read(spark, kept, target, "scale_links")


# Retention -----------------------------------------------------------------

def export_and_verify(spark: SparkSession, ticks: DataFrame, pairs: DataFrame, cutoff,
                      path: str) -> DataFrame:
    """Export old ticks and return per-pair counts, checked against a read-back.

    Raises if the files read back do not give the exported count per pair.
    """
    counts = archive.export_archive(ticks, pairs, cutoff, path)
    back, _ = archive.read_archive(spark, path)
    back_counts = back.groupBy("pair_id").agg(F.count(F.lit(1)).alias("read_back"))
    check = (counts.join(back_counts, "pair_id", "full_outer")
             .filter(~F.coalesce(F.col("row_count"), F.lit(-1)).eqNullSafe(
                 F.coalesce(F.col("read_back"), F.lit(-1))))
             .count())
    if check:
        raise RuntimeError(f"archive read-back differs for {check} pairs")
    return counts.select("broker_id", "pair_id", "symbol", "row_count")


def archive_and_check(spark: SparkSession, ticks: DataFrame, pairs: DataFrame, brokers: DataFrame,
                      now, hold: timedelta, target: str) -> tuple:
    """Write the broker list and the archive files of old ticks and read them back.

    Returns the cutoff and, per pair with older ticks, the planned rows, the rows read
    back and whether both are equal, so that the pair may be purged.
    """
    base = target.rstrip("/")
    cutoff = retention.cutoff_for(now, hold)
    plan = retention.archive_plan(ticks, pairs, now, hold).select("pair_id", "row_count")
    archive.export_broker_list(brokers, f"{base}/broker_list")
    archive.export_archive(ticks, pairs, cutoff, f"{base}/archive")
    back, _ = archive.read_archive(spark, f"{base}/archive")
    back_counts = back.groupBy("pair_id").agg(F.count(F.lit(1)).alias("read_back"))
    checked = (plan.join(back_counts, "pair_id", "left")
               .withColumn("read_back", F.coalesce("read_back", F.lit(0)).cast("long"))
               .withColumn("purged", F.col("read_back") == F.col("row_count")))
    return cutoff, write_and_read(spark, checked, base, "retention_check")


# Ad hoc SQL ------------------------------------------------------------------

def register_views(spark: SparkSession, store_dir: str, prefix: str = "store_") -> dict[str, str]:
    """Expose every store table as a temporary view ``<prefix><name>``; returns name -> view."""
    names = {}
    for name in schemas.STORE_TABLES:
        view = f"{prefix}{name}"
        store.read_table(spark, store_dir, name).createOrReplaceTempView(view)
        names[name] = view
    return names
