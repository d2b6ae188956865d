"""Mending what was registered wrongly: brokers' time zones and brokers that a store holds twice.

Both carry the change to every table that depends on it and become visible in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import timefn
from tickframe.operators import candles as candle_ops
from tickframe.plans import store_admin
from tickframe.plans.nightly import HISTORY
from tickframe.session import work_dir
from tickframe.sources.store import read_table
from tickframe.sources.versions import VersionedStore

CANDLE_KEY = store_admin.CANDLE_KEY


def _dates(ticks: DataFrame, column: str = "broker_ts") -> set[str]:
    return {str(r[0]) for r in ticks.select(F.to_date(column)).distinct().collect()}


# Time zones ----------------------------------------------------------------

def corrected_candles(stored: DataFrame, ticks: DataFrame, timeframes: DataFrame) -> DataFrame:
    """The stored candles, those of the ticks' pairs with the values that the ticks give.

    A candle whose bucket holds no tick is left out.  Candles from before a pair's first tick stay, since their
    ticks may have been purged; none are added.
    """
    first = ticks.groupBy("pair_id").agg(F.min("broker_ts").alias("_first"))
    frames = timeframes.join(first, "pair_id")
    marked = stored.join(frames.select("timeframe_id", "_first"), "timeframe_id", "left")
    depends = F.coalesce(F.col("bucket_start") >= F.col("_first"), F.lit(False))
    fresh = candle_ops.candles_all_timeframes(ticks, frames.drop("_first"))
    return (marked.filter(~depends).select(*schemas.CANDLE_COLUMNS)
            .unionByName(fresh.join(marked.filter(depends).select(*CANDLE_KEY), CANDLE_KEY, "left_semi").select(*schemas.CANDLE_COLUMNS)))


def correct_broker_zone(store: VersionedStore, broker_id: int, zone: str) -> DataFrame:
    """Give a broker another time zone; returns its ticks whose broker time changed, with ``old_broker_ts``.

    The wall times that its terminals showed stay as they are and are read in the new zone.  Nothing changes
    if the broker is unknown, or its old or new zone isn't an IANA region.
    """
    spark = store.spark
    brokers, stored = store.read("brokers"), store.read("ticks")
    known = brokers.filter((F.col("broker_id") == broker_id) & timefn.is_region_zone("broker_tz")).select("broker_tz").first()
    if known is None or zone not in timefn.zone_names():
        return stored.limit(0).select(*schemas.TICK_COLUMNS, F.col("broker_ts").alias("old_broker_ts"))
    own = store.read("pairs").filter(F.col("broker_id") == broker_id).select("pair_id", F.lit(True).alias("_own"))
    corrected = timefn.wall_to_instant(F.from_utc_timestamp("broker_ts", known.broker_tz), F.lit(zone))
    changed = (stored.join(own, "pair_id").select(*schemas.TICK_COLUMNS, F.col("broker_ts").alias("old_broker_ts"))
               .withColumn("broker_ts", corrected).filter("broker_ts <> old_broker_ts"))
    changed = store_admin.write_and_read(spark, changed, work_dir(spark, "broker-zone"), "ticks")

    def moved(ticks: DataFrame) -> DataFrame:
        return ticks.join(own, "pair_id", "left").withColumn("broker_ts", F.when(F.col("_own"), corrected).otherwise(F.col("broker_ts")))
    dates = _dates(changed, "old_broker_ts")
    if dates:
        store.rewrite("ticks", moved, dates.__contains__)
        store.folders.pop(HISTORY, None)
    store.replace("candles", corrected_candles(store.read("candles"), store.read("ticks").join(own, "pair_id", "left_semi"), store.read("timeframes")))
    store.replace("brokers", brokers.withColumn("broker_tz", F.when(F.col("broker_id") == broker_id, zone).otherwise(F.col("broker_tz"))))
    store.commit()
    return changed


# Brokers registered twice --------------------------------------------------

def duplicate_brokers(brokers: DataFrame) -> DataFrame:
    """broker_id and ``stays``, the smallest id of the same broker, for every broker that is registered more than once.

    Brokers are the same if zone and account kind are equal, and names but for capitals and white space at the ends.
    """
    name = F.lower(F.regexp_replace("broker_name", r"(?U)^\s+|\s+$", ""))
    same = Window.partitionBy(name, "broker_tz", "is_demo")
    return (brokers.select("broker_id", F.min("broker_id").over(same).alias("stays"), F.count("*").over(same).alias("n"))
            .filter("n > 1").drop("n"))


def taken_over(ticks: DataFrame, moves: DataFrame) -> DataFrame:
    """Ticks of pairs that go, numbered after those of the pair that ``stays`` at the same receive time."""
    there = (ticks.join(moves.select(F.col("stays").alias("pair_id")).distinct(), "pair_id", "left_semi")
             .groupBy(F.col("pair_id").alias("stays"), "recv_ts").agg(F.max("tick_no").alias("_last")))
    order = Window.partitionBy("stays", "recv_ts").orderBy("pair_id", "tick_no")
    rest = [c for c in schemas.TICK_COLUMNS if c not in ("pair_id", "recv_ts", "tick_no")]
    return (ticks.join(moves, "pair_id").join(there, ["stays", "recv_ts"], "left")
            .withColumn("_no", (F.coalesce("_last", F.lit(-1)) + F.row_number().over(order)).cast("int"))
            .select(F.col("stays").alias("pair_id"), "recv_ts", F.col("_no").alias("tick_no"), F.col("pair_id").alias("old_pair_id"),
                    F.col("tick_no").alias("old_tick_no"), *rest))


def _renamed(rows: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """The rows with ids that go replaced by those that stay, and ``_old``, the id before."""
    new = moves.select(F.col(moves.columns[0]).alias("_old"), "stays")
    return (rows.withColumnRenamed(column, "_old").join(new, "_old", "left")
            .withColumn(column, F.coalesce("stays", "_old")).drop("stays"))


def _first_of(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    return rows.withColumn("_n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter("_n = 1").drop("_n")


def merge_duplicate_brokers(store: VersionedStore) -> DataFrame:
    """Merge brokers registered more than once, and their pairs of one symbol; returns the ticks that got another pair.

    The smallest id stays each time and takes over ticks, links, candle lengths and candles; what it has itself
    stays as it is.  Candles that gained ticks are then worked out anew.  No tick is lost.
    """
    spark, work = store.spark, work_dir(store.spark, "merge-brokers")
    twice = store_admin.write_and_read(spark, duplicate_brokers(store.read("brokers")), work, "same_brokers")
    gone = twice.filter("broker_id <> stays")
    pairs = store.read("pairs")
    symbols = Window.partitionBy("_broker", "symbol")
    moves = (pairs.join(twice, "broker_id").select("pair_id", F.col("stays").alias("_broker"), "symbol")
             .select("pair_id", F.min("pair_id").over(symbols).alias("stays")).filter("pair_id <> stays"))
    moves = store_admin.write_and_read(spark, moves, work, "same_pairs")
    moved = store_admin.write_and_read(spark, taken_over(store.read("ticks"), moves), work, "ticks")
    if gone.isEmpty():
        return moved

    frames = _renamed(store.read("timeframes"), moves, "pair_id")
    kept = _first_of(frames, ["pair_id", "seconds"], ["_old", "timeframe_id"])
    # Lengths that a pair has twice by itself stay both.
    own = frames.filter("_old = pair_id")
    kept = own.unionByName(kept.filter("_old <> pair_id"))
    to = _first_of(own.unionByName(kept), ["pair_id", "seconds"], ["_old", "timeframe_id"]).select("pair_id", "seconds", F.col("timeframe_id").alias("stays"))
    lengths = frames.filter("_old <> pair_id").join(to, ["pair_id", "seconds"]).select("timeframe_id", "stays", F.col("_old").alias("_from"))
    lengths = store_admin.write_and_read(spark, lengths, work, "lengths")
    candles = _renamed(store.read("candles").join(lengths.select("timeframe_id", "_from"), "timeframe_id", "left"), lengths.drop("_from"), "timeframe_id")
    candles = _first_of(candles, CANDLE_KEY, [F.asc_nulls_first("_from"), "_old"])

    dates = _dates(moved)
    if dates:
        store.rewrite("ticks", lambda rows: rows.join(moves, "pair_id", "left_anti"), dates.__contains__)
        store.append("ticks", moved)
    store.replace("candles", candles)
    store.replace("timeframes", kept)
    store.replace("pair_aliases", _renamed(store.read("pair_aliases"), moves, "pair_id").drop("_old").distinct())
    store.replace("pairs", _renamed(pairs.join(moves, "pair_id", "left_anti"), gone, "broker_id"))
    store.replace("brokers", store.read("brokers").join(gone, "broker_id", "left_anti"))
    store_admin.refresh_candles(spark, store.read("ticks"), store.read("timeframes"), store.read("candles"), None, None, None, work)
    store.replace("candles", read_table(spark, work, "candles"))
    store.folders.pop(HISTORY, None)
    store.commit()
    return moved
