"""Retention: plan an archive run, purge old ticks, compact the tick table.

Parquet files are never changed in place: a purge or compaction writes the
new version of the tick table to a target folder (partitioned by
``broker_date``), so a failed run leaves the old version intact.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.sources import store


def cutoff_for(now, hold: timedelta = timedelta(days=7)) -> datetime:
    """The single cutoff of a run: ``now`` minus the hold period."""
    if isinstance(now, str):
        now = datetime.fromisoformat(now)
    return now - hold


def archive_plan(ticks: DataFrame, pairs: DataFrame, now, hold: timedelta = timedelta(days=7)) -> DataFrame:
    """Per pair with ticks older than the cutoff: count, first time and archive name."""
    if isinstance(now, str):
        now = datetime.fromisoformat(now)
    cutoff = cutoff_for(now, hold)
    cut = F.lit(cutoff).cast("timestamp")
    stamp = "yyyy-MM-dd HH:mm:ss"
    old = (ticks.filter(F.col("broker_ts") < cut).groupBy("pair_id")
           .agg(F.count(F.lit(1)).alias("row_count"), F.min("broker_ts").alias("from_ts")))
    return (old.join(pairs.select("pair_id", "broker_id", "symbol"), "pair_id")
            .select("broker_id", "pair_id", "symbol", "row_count", "from_ts",
                    cut.alias("cutoff"),
                    F.concat(F.lit("TICKDATA-from-"), F.date_format("from_ts", stamp),
                             F.lit("-until-"), F.date_format(cut, stamp), F.lit("-"),
                             F.date_format(F.lit(now).cast("timestamp"), "yyyy-MM-dd_HHmm"),
                             F.lit(".csv")).alias("archive_name")))


def purge_ticks(spark: SparkSession, ticks: DataFrame, cutoff, target: str) -> DataFrame:
    """Write the tick table without ticks older than ``cutoff`` to ``target``.

    Records the cutoff in ``<target>/purge_log``.  Returns, per pair, the
    number of ticks left out.  Candles are not touched.
    """
    cut = F.lit(cutoff).cast("timestamp")
    kept = store.with_broker_date(ticks.filter(F.col("broker_ts") >= cut))
    kept.select(*schemas.TICK_COLUMNS, store.TICK_PARTITION).write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy(store.TICK_PARTITION).parquet(store.table_path(target, "ticks"))
    spark.range(1).select(cut.alias("cutoff"), F.current_timestamp().alias("purged_at")) \
        .write.mode("append").parquet(store.table_path(target, "purge_log"))
    return (ticks.filter(F.col("broker_ts") < cut).groupBy("pair_id")
            .agg(F.count(F.lit(1)).alias("rows_deleted")))


def last_purge_cutoff(spark: SparkSession, target: str):
    """The latest recorded purge cutoff of a store, or None."""
    log = store.read_existing(spark, store.table_path(target, "purge_log"))
    return None if log is None else log.agg(F.max("cutoff")).first()[0]


def compact_ticks(spark: SparkSession, ticks: DataFrame, target: str,
                  rows_per_file: int = 5_000_000, table_name: str | None = None) -> DataFrame:
    """Rewrite the tick table in fewer files, sorted within each broker date.

    Rows are range-partitioned on (broker_date, pair_id, recv_ts) so each
    output file holds one contiguous, sorted slice; the number of slices
    comes from the row count.  Statistics are refreshed with ANALYZE TABLE
    on a table over the new files.  Returns row counts per broker date.
    """
    t = store.with_broker_date(ticks).select(*schemas.TICK_COLUMNS, store.TICK_PARTITION)
    n = t.count()
    parts = max(1, -(-n // rows_per_file))
    path = store.table_path(target, "ticks")
    (t.repartitionByRange(parts, store.TICK_PARTITION, "pair_id", "recv_ts")
     .sortWithinPartitions(store.TICK_PARTITION, "pair_id", "recv_ts", "tick_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(store.TICK_PARTITION).parquet(path))
    name = table_name or f"compacted_ticks_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.catalog.recoverPartitions(name)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    written = store.read_table(spark, target, "ticks")
    return written.groupBy(store.TICK_PARTITION).agg(F.count(F.lit(1)).alias("row_count"))


def write_ticks(ticks: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a tick table partitioned by broker date."""
    (store.with_broker_date(ticks.select(*schemas.TICK_COLUMNS))
     .write.mode(mode).partitionBy(store.TICK_PARTITION).parquet(path))


STAGED_RUN = "staged_run"


def stage_to_warehouse(spark: SparkSession, ticks: DataFrame, cutoff, target_path: str) -> DataFrame:
    """Append ticks older than ``cutoff`` whose key is not yet in the target tick table.

    The target's keys are read once and met in an anti join (broadcast
    when small, shuffled otherwise).  Each run tags its rows with a run id
    column, so the rows it appended can be read back; a rerun finds every
    key present and appends nothing.  Returns the appended rows.
    """
    key = ["pair_id", "recv_ts", "tick_no"]
    existing = store.read_existing(spark, target_path)
    if existing is None:
        existing = spark.createDataFrame([], "pair_id int, recv_ts timestamp, tick_no int")
    run = uuid.uuid4().hex
    new = (ticks.filter(F.col("broker_ts") < F.lit(cutoff).cast("timestamp"))
           .select(*schemas.TICK_COLUMNS)
           .join(existing.select(*key), key, "left_anti"))
    (store.with_broker_date(new).withColumn(STAGED_RUN, F.lit(run))
     .write.mode("append").partitionBy(store.TICK_PARTITION).parquet(target_path))
    return (spark.read.option("mergeSchema", "true").parquet(target_path)
            .filter(F.col(STAGED_RUN) == run)
            .select(*schemas.TICK_COLUMNS))


TICK_KEY = ["pair_id", "recv_ts", "tick_no"]


def tick_digests(ticks: DataFrame, *keys: str) -> DataFrame:
    """Count and digest of the ticks per group, which no order of rows changes."""
    row = F.xxhash64(*schemas.TICK_COLUMNS).cast("decimal(20,0)")
    other = F.xxhash64(F.lit(1), *schemas.TICK_COLUMNS).cast("decimal(20,0)")
    return ticks.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum(row).alias("digest"), F.sum(other).alias("digest2"))


def reconcile_warehouse(ticks: DataFrame, warehouse: DataFrame, cutoff) -> DataFrame:
    """Stored ticks with a broker time before ``cutoff`` that the warehouse lacks or holds with other values.

    Digests of dates are compared first, then those of the feeds of differing dates; only feeds and dates that differ there are
    compared tick by tick.  ``state`` is missing or changed; the values are the store's.
    """
    old = store.with_broker_date(ticks.filter(F.col("broker_ts") < F.lit(cutoff).cast("timestamp")))
    held = store.with_broker_date(warehouse)
    date = store.TICK_PARTITION

    def differing(mine: DataFrame, theirs: DataFrame, *keys: str) -> DataFrame:
        return tick_digests(mine, *keys).join(tick_digests(theirs, *keys), ["rows", "digest", "digest2", *keys], "left_anti").select(*keys)

    dates = [r[0] for r in differing(old, held, date).collect()]
    mine, theirs = (t.filter(F.col(date).isin(dates)) for t in (old, held))
    feeds = differing(mine, theirs, date, "pair_id")
    value = F.struct(*(F.col(c) for c in schemas.TICK_COLUMNS if c not in TICK_KEY))
    # A wrong broker time can have put the warehouse's copy on another date.
    lacking = (mine.join(feeds, [date, "pair_id"], "left_semi").select(*schemas.TICK_COLUMNS, value.alias("mine")))
    span = lacking.agg(F.min("recv_ts"), F.max("recv_ts")).first()
    copies = held.filter(F.col("recv_ts").between(F.lit(span[0]), F.lit(span[1]))).select(*TICK_KEY, value.alias("theirs"))
    state = F.when(F.col("theirs").isNull(), "missing").when(~F.col("mine").eqNullSafe(F.col("theirs")), "changed")
    return (lacking.join(copies, TICK_KEY, "left").withColumn("state", state).filter("state is not null")
            .select(*schemas.TICK_COLUMNS, "state"))
