"""Batch ingest: raw quotes become keyed, flagged ticks in a tick store.

Order of work, per batch:

1. register new brokers, then pairs, then alias links, and write the
   catalog (so ids exist before any tick refers to them);
2. reject rows whose zones are not IANA names; drop repeats; flag bad
   ticks; reject unusable prices and volumes; number ticks by the
   high-water rule (``operators.clean``, blocked per feed);
3. convert both clocks to UTC instants and round prices;
4. renumber keys that collide with stored ticks;
5. write ticks partitioned by (broker_date, batch) and the rejects, then
   record the batch in the store's ingest log.

A batch already in the log is skipped, so a rerun writes nothing twice.  A
batch that failed before its log entry is rewritten whole: its partitions
are replaced with dynamic partition overwrite.  Per-feed end state is kept
in ``<target>/feed_state/batch=<id>`` so the next batch continues every feed
exactly as one run over all quotes would.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import catalog, clean, sequence
from tickframe.sources import store

BATCH = "batch"
OK = "_price_ok"


@dataclass
class IngestResult:
    ticks: DataFrame
    rejects: DataFrame
    skipped: bool


def _log_path(target: str) -> str:
    return store.table_path(target, "ingest_log")


def written_batches(spark: SparkSession, target: str) -> set[str]:
    """Batch ids recorded in the store's ingest log."""
    log = store.read_existing(spark, _log_path(target))
    return set() if log is None else {r[0] for r in log.select("batch").distinct().collect()}


def register_catalog(spark: SparkSession, raw: DataFrame, cat: dict[str, DataFrame],
                     target: str, run_time=None) -> dict[str, DataFrame]:
    """Get-or-create brokers, pairs and alias links for ``raw``; write and re-read them.

    Works on the first quote of every feed (written once), not on all
    quotes.  Each table is written as a new version folder; the versions
    are recorded together in ``catalog_versions`` once all four are
    written, so readers never see a half-registered catalog.
    """
    firsts = catalog.first_quotes(raw)
    path = store.table_path(target, f"feed_firsts_{time.time_ns()}")
    firsts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    raw = spark.read.schema(firsts.schema).parquet(path)
    versions = []
    brokers = _materialize(spark, catalog.register_brokers(raw, cat["brokers"], run_time),
                           target, "brokers", versions)
    pairs = cat["pairs"].select(*schemas.PAIRS.fieldNames()).unionByName(
        catalog.new_pairs(raw, brokers, cat["pairs"], run_time))
    pairs = _materialize(spark, pairs, target, "pairs", versions)
    scope = catalog.batch_pair_ids(raw, brokers, pairs)
    aliases, links = catalog.register_aliases(scope, pairs, cat["aliases"], cat["pair_aliases"],
                                              run_time)
    aliases = _materialize(spark, aliases, target, "aliases", versions)
    links = _materialize(spark, links, target, "pair_aliases", versions)
    spark.createDataFrame(versions, "table_name string, version string") \
        .write.mode("append").parquet(store.table_path(target, "catalog_versions"))
    return {"brokers": brokers, "pairs": pairs, "aliases": aliases, "pair_aliases": links}


def _materialize(spark: SparkSession, df: DataFrame, target: str, name: str,
                 versions: list) -> DataFrame:
    """Write a catalog table as a new version folder and read it back.

    The folder is named by the time it was written and appended to
    ``versions`` for the caller to record.
    """
    version = f"{name}_v{time.time_ns()}"
    path = store.table_path(target, version)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    versions.append((name, version))
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def current_table(spark: SparkSession, target: str, name: str, fallback: str | None = None) -> DataFrame:
    """The latest written version of a catalog table, else the fallback store's table."""
    versions = store.read_existing(spark, store.table_path(target, "catalog_versions"))
    rows = [] if versions is None else versions.filter(F.col("table_name") == name).select("version").collect()
    if rows:
        latest = max((r[0] for r in rows), key=lambda v: int(v.rsplit("_v", 1)[1]))
        return spark.read.schema(schemas.TABLES[name]).parquet(store.table_path(target, latest))
    if fallback is None:
        raise FileNotFoundError(f"no {name} table in {target}")
    return store.read_table(spark, fallback, name)


def clean_batch(raw: DataFrame, block_rows: int = sequence.DEFAULT_BLOCK_ROWS,
                state: DataFrame | None = None) -> DataFrame:
    """Zone-valid quotes cleaned per feed: repeats dropped, is_bad and tick_no added.

    Rows with unusable prices stay in (they count for repeats and bad
    flags) with ``_price_ok`` false and no tick number.  Both clocks are
    converted here, once per quote, as that takes longer than any other step.
    """
    accepted = clean.with_clocks(raw.filter(clean.zones_ok())).drop("machine_tz", "point", "digits")
    return clean.clean_quotes(accepted.withColumn(OK, clean.prices_ok()), block_rows,
                              numbered=OK, state=state)


def ticks_from_clean(cleaned: DataFrame, brokers: DataFrame, pairs: DataFrame,
                     stored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keyed ticks (with seq) from cleaned quotes; collisions renumbered against ``stored``.

    ``keep`` names extra columns of ``cleaned`` to carry along.  The ticks are
    written before collisions are looked for, since that reads them several times.
    """
    good = clean.with_prices(cleaned.filter(F.col(OK)))
    feeds = sequence.materialize(clean.catalog_feeds(brokers, pairs))
    keyed = good.join(feeds, schemas.FEED_COLUMNS)
    new = sequence.materialize(keyed.select(*schemas.TICK_COLUMNS, "seq", *(keep or [])))
    return clean.resolve_key_collisions(new, stored.select(*schemas.TICK_COLUMNS))


def rejects_of(raw: DataFrame) -> DataFrame:
    return clean.quarantine_quotes(raw)


def quarantined(spark: SparkSession, target: str, batch_id: str) -> DataFrame:
    """The rejects of one batch; none if no batch had any."""
    schema = f"seq long, broker_name string, symbol string, reason string, {BATCH} string"
    rows = store.read_existing(spark, store.table_path(target, "quarantine"), schema)
    if rows is None:
        rows = spark.createDataFrame([], schema)
    return rows.filter(F.col(BATCH) == batch_id).drop(BATCH)


def written_ticks(spark: SparkSession, target: str, batch_id: str) -> DataFrame:
    """The ticks of one batch; none if all its quotes were copies or rejects."""
    rows = store.read_existing(spark, store.table_path(target, "ticks"), f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.TICKS.fields)}, {BATCH} string")
    if rows is None:
        return spark.createDataFrame([], schemas.TICKS)
    return rows.filter(F.col(BATCH) == batch_id).select(*schemas.TICK_COLUMNS)


def ingest(spark: SparkSession, raw: DataFrame, cat: dict[str, DataFrame], stored: DataFrame,
           target: str, batch_id: str, block_rows: int = sequence.DEFAULT_BLOCK_ROWS,
           state: DataFrame | None = None, run_time=None, register: bool = True) -> IngestResult:
    """Ingest one batch of raw quotes into the store at ``target``.

    With ``register`` false the catalog in ``cat`` is taken as already
    registered for these quotes.  Cleaning writes its rows once; both the
    ticks and the per-feed end state are derived from that copy.
    """
    from tickframe.session import prepare
    prepare(spark)
    ticks_path = store.table_path(target, "ticks")
    if batch_id in written_batches(spark, target):
        return IngestResult(written_ticks(spark, target, batch_id), quarantined(spark, target, batch_id), True)
    registered = register_catalog(spark, raw, cat, target, run_time) if register else cat
    cleaned = clean_batch(raw, block_rows, state)
    new = ticks_from_clean(cleaned, registered["brokers"], registered["pairs"], stored)
    (store.with_broker_date(new.select(*schemas.TICK_COLUMNS))
     .withColumn(BATCH, F.lit(batch_id))
     .repartitionByRange(store.TICK_PARTITION, "pair_id", "recv_ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(store.TICK_PARTITION, BATCH).parquet(ticks_path))
    (rejects_of(raw).withColumn(BATCH, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(store.table_path(target, "quarantine")))
    state_df = clean.feed_state(raw.filter(clean.zones_ok()), cleaned, OK, state)
    (state_df.withColumn(BATCH, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(store.table_path(target, "feed_state")))
    spark.createDataFrame([(batch_id,)], "batch string") \
        .withColumn("committed_at", F.current_timestamp()) \
        .write.mode("append").parquet(_log_path(target))
    return IngestResult(written_ticks(spark, target, batch_id), quarantined(spark, target, batch_id), False)


def stored_ticks(spark: SparkSession, target: str, fallback: DataFrame) -> DataFrame:
    """Ticks of the target's finished batches plus the original store's ticks.

    A batch that failed before its log entry left files behind; its retry must
    not collide with them.
    """
    mine, log = (store.read_existing(spark, p) for p in (store.table_path(target, "ticks"), _log_path(target)))
    if mine is None or log is None:
        return fallback.select(*schemas.TICK_COLUMNS)
    mine = mine.join(log.select(BATCH).distinct(), BATCH, "left_semi").select(*schemas.TICK_COLUMNS)
    return fallback.select(*schemas.TICK_COLUMNS).unionByName(mine)


DAY_PREFIX = "day-"


def _day_batch() -> F.Column:
    return F.concat(F.lit(DAY_PREFIX), F.date_format(F.to_date("recv_local"), "yyyy-MM-dd"))


def day_state_deltas(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per (feed, day batch): the end state of the feeds that had quotes that day.

    Columns as ``clean.feed_state`` plus ``batch``; a null means the day
    did not move that part of the state (no kept or no numbered quote).
    """
    raw_last = (sequence.with_feed_key(raw, schemas.FEED_COLUMNS).groupBy(sequence.FEED, BATCH)
                .agg(sequence.last_values(clean.REPEAT_FIELDS, "seq").alias("last_raw"), F.max("seq").alias("last_seq")))
    use = F.col(OK)
    kept = (cleaned.groupBy(sequence.FEED, BATCH)
            .agg(F.max_by("broker_epoch", "seq").alias("last_epoch"),
                 F.max(F.when(use, F.col(clean.RECV_MARK))).alias("high_mark"),
                 F.max_by(F.when(use, F.col("tick_no")), F.when(use, F.col("seq"))).alias("last_tick")))
    return raw_last.join(kept, [sequence.FEED, BATCH], "left")


def state_after(spark: SparkSession, target: str, batch_id: str | None = None) -> DataFrame | None:
    """Per-feed state after ``batch_id`` (default: after every finished batch).

    Folds the per-batch deltas: each part comes from the latest batch
    that set it, the receive high-water mark is the maximum.  A batch that
    failed before its log entry doesn't count.
    """
    deltas, log = (store.read_existing(spark, p) for p in (store.table_path(target, "feed_state"), _log_path(target)))
    if deltas is None or log is None:
        return None
    deltas = deltas.join(log.select(BATCH).distinct(), BATCH, "left_semi")
    if batch_id is not None:
        deltas = deltas.filter(F.col(BATCH) <= batch_id)
    b = F.col(BATCH)

    def latest(c):
        return F.max_by(c, F.when(F.col(c).isNotNull(), b)).alias(c)

    folded = deltas.groupBy(sequence.FEED).agg(
        latest("last_raw"), latest("last_seq"), latest("last_epoch"),
        F.max("high_mark").alias("high_mark"), latest("last_tick"))
    return folded


def incremental_ingest(spark: SparkSession, raw: DataFrame, source: str, target: str,
                       block_rows: int = sequence.DEFAULT_BLOCK_ROWS, run_time=None) -> DataFrame:
    """Ingest ``raw`` as daily batches (UTC date of recv_local), carrying per-feed state.

    Days already in the ingest log are skipped.  Pending days continue
    every feed from the state stored by the written days; they are cleaned
    in one blocked pass over all of them, which gives exactly what running
    them one after another gives (the per-feed scan carries the previous
    quote, high-water mark and counter across block edges, whether a
    block ends at a day or anywhere else).  Each day is written, logged
    and given its own state delta under the batch id ``day-YYYY-MM-DD``,
    so a later run, or a rerun of a written day, continues exactly.
    The catalog is registered for the pending quotes before any tick is
    written.  Returns the whole tick table of ``target``.
    """
    from tickframe.session import prepare
    prepare(spark)
    done = sorted(written_batches(spark, target))
    days = raw.withColumn(BATCH, _day_batch())
    pending = days.filter(~F.col(BATCH).isin(done)) if done else days
    cat = {n: current_table(spark, target, n, source)
           for n in ("brokers", "pairs", "aliases", "pair_aliases")}
    registered = register_catalog(spark, pending.drop(BATCH), cat, target, run_time)
    state = state_after(spark, target) if done else None
    cleaned = clean_batch(pending, block_rows, state)
    written_days = [r[0] for r in pending.select(BATCH).distinct().collect()]
    stored = stored_ticks(spark, target, store.read_table(spark, source, "ticks"))
    new = ticks_from_clean(cleaned, registered["brokers"], registered["pairs"], stored, [BATCH])
    ticks_path = store.table_path(target, "ticks")
    (store.with_broker_date(new.select(*schemas.TICK_COLUMNS, BATCH))
     .repartitionByRange(store.TICK_PARTITION, "pair_id", "recv_ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(store.TICK_PARTITION, BATCH).parquet(ticks_path))
    (clean.quarantine_quotes(pending, BATCH)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(store.table_path(target, "quarantine")))
    (day_state_deltas(pending.filter(clean.zones_ok()), cleaned)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(store.table_path(target, "feed_state")))
    if written_days:
        spark.createDataFrame([(d,) for d in sorted(written_days)], "batch string") \
            .withColumn("committed_at", F.current_timestamp()) \
            .write.mode("append").parquet(_log_path(target))
    return store.read_table(spark, target, "ticks").select(*schemas.TICK_COLUMNS)
