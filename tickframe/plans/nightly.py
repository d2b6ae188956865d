"""The nightly run over a versioned store, and its single steps.

A run ingests new quotes, gives new pairs their timeframes, adds candles, then archives and purges old
ticks.  Every step works on the store as the step before left it, and all changes become visible together at
the end: a run that fails anywhere leaves the store as it was, and can simply be repeated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import timefn
from tickframe.operators import candles, catalog, clean, integrity, ledger, retention, sequence, trades
from tickframe.plans import ingest as ingest_plan
from tickframe.plans import store_admin
from tickframe.session import work_dir
from tickframe.sources import archive
from tickframe.sources.store import read_table, table_path
from tickframe.sources.versions import VersionedStore

CATALOG = ("brokers", "pairs", "aliases", "pair_aliases")
#: Base candles of all ticks that the store ever held, and their length in seconds.
HISTORY, BASE_SECONDS = "base_candles", 30


def ingest_new(store: VersionedStore, raw: DataFrame, run_time=None,
               block_rows: int = sequence.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Ingest the quotes that the store hasn't seen; returns the pairs registered for them.

    A feed's quotes arrive in seq order, so those up to the last one seen are copies.  Rejected quotes go to
    the store's ``quarantine``, with the reason; where each feed stands is kept in ``feed_state``.
    """
    spark = store.spark
    state = store.read("feed_state")
    fresh = raw
    if "feed_state" in store.folders:
        fresh = store_admin.write_and_read(spark, clean.without_replays(raw, state), work_dir(spark, "nightly-ingest"), "raw_quotes")
    old_pairs = store.read("pairs")
    if fresh.isEmpty():
        return old_pairs.limit(0)
    work = work_dir(spark, "nightly-ingest")
    before = {name: store.read(name) for name in CATALOG}
    now = ingest_plan.register_catalog(spark, fresh, before, work, run_time)
    for name in CATALOG:
        store.append(name, now[name].join(before[name], schemas.TABLES[name].fieldNames()[:1 + (name == "pair_aliases")], "left_anti"))
    cleaned = ingest_plan.clean_batch(fresh, block_rows, state)
    ticks = store.append("ticks", ingest_plan.ticks_from_clean(cleaned, now["brokers"], now["pairs"], store.read("ticks")))
    if HISTORY in store.folders:
        store.append(HISTORY, exact_base_candles(ticks))
    store.append("quarantine", ingest_plan.rejects_of(fresh))
    ends = clean.feed_state(fresh.filter(clean.zones_ok()), cleaned, ingest_plan.OK, state)
    # Rejected quotes have been seen as well.
    seen = sequence.with_feed_key(fresh, schemas.FEED_COLUMNS).groupBy(sequence.FEED).agg(F.max("seq").alias("seen"))
    ends = ends.join(seen, sequence.FEED, "full_outer").withColumn("last_seq", F.greatest("last_seq", "seen")).drop("seen")
    store.replace("feed_state", ends)
    return now["pairs"].join(old_pairs, "pair_id", "left_anti")


def add_timeframes(store: VersionedStore, pair_ids: DataFrame) -> DataFrame:
    """Give pairs the lengths of the template pair that they lack; returns the new rows."""
    return store.append("timeframes", catalog.apply_timeframe_template(store.read("timeframes"), store.read("pairs"), pair_ids))


def add_candles(store: VersionedStore, pair_ids: DataFrame, a=None, b=None) -> DataFrame:
    """Add the candles of these pairs that the store lacks; returns them."""
    tables = [store.read(name) for name in ("ticks", "timeframes", "pairs", "brokers", "candles")]
    return store.append("candles", store_admin.new_candles(*tables, pair_ids, a, b))


def purge(store: VersionedStore, cutoff, pairs: DataFrame | None = None) -> None:
    """Remove ticks with a broker time before ``cutoff``, if given only of these ``pairs``, and record the cutoff.

    Only the dates up to the cutoff are written anew.
    """
    cut = F.lit(cutoff).cast("timestamp")

    def newer(ticks: DataFrame) -> DataFrame:
        if pairs is None:
            return ticks.filter(F.col("broker_ts") >= cut)
        marked = ticks.join(pairs.select("pair_id", F.lit(True).alias("_done")), "pair_id", "left")
        return marked.filter((F.col("broker_ts") >= cut) | F.col("_done").isNull())

    store.rewrite("ticks", newer, lambda date: date <= str(cutoff)[:10])
    store.append("purge_log", store.spark.range(1).select(cut.alias("cutoff"), F.current_timestamp().alias("purged_at")))


def archive_and_purge(store: VersionedStore, now, hold: timedelta, archive_folder: str) -> DataFrame:
    """Archive ticks older than ``hold`` and purge those of every pair whose files read back whole."""
    tables = [store.read(name) for name in ("ticks", "pairs", "brokers")]
    cutoff, checked = store_admin.archive_and_check(store.spark, *tables, now, hold, archive_folder)
    if not checked.isEmpty():
        failed = checked.filter("not purged").isEmpty()
        purge(store, cutoff, None if failed else checked.filter("purged"))
    return checked


def nightly_run(store: VersionedStore, raw: DataFrame, now, hold: timedelta, archive_folder: str, run_time=None) -> DataFrame:
    """One whole night; returns per market table the rows before, added, removed and after.

    ``archive_folder`` is the folder for this night's archive files.
    """
    spark = store.spark
    before = {name: store.read(name).count() for name in schemas.STORE_TABLES}
    new_pairs = ingest_new(store, raw, run_time)
    add_timeframes(store, new_pairs.select("pair_id"))
    add_candles(store, store.read("pairs").select("pair_id"))
    checked = archive_and_purge(store, now, hold, archive_folder)
    removed = checked.filter("purged").agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0]
    store.commit()
    seen = VersionedStore(spark, store.path)
    rows = []
    for name in schemas.STORE_TABLES:
        after, gone = seen.read(name).count(), removed if name == "ticks" else 0
        rows.append((name, before[name], after - before[name] + gone, gone, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_removed bigint, rows_after bigint")


def repair_warehouse(warehouse: VersionedStore, ticks: DataFrame, cutoff) -> DataFrame:
    """Bring the ticks of a second store in line with ``ticks`` before ``cutoff``; returns those it lacked or held wrongly.

    Ticks that only the warehouse has stay.  Only dates with wrong ticks are written anew.
    """
    found = retention.reconcile_warehouse(ticks, warehouse.read("ticks"), cutoff)
    found = store_admin.write_and_read(warehouse.spark, found, work_dir(warehouse.spark, "reconcile"), "faults")
    wrong = found.filter("state = 'changed'").select(*retention.TICK_KEY)
    dates = {str(r[0]) for r in warehouse.read("ticks").join(wrong, retention.TICK_KEY, "left_semi").select("broker_date").distinct().collect()}
    if dates:
        warehouse.rewrite("ticks", lambda rows: rows.join(wrong, retention.TICK_KEY, "left_anti"), dates.__contains__)
    warehouse.append("ticks", found)
    warehouse.commit()
    return found


def take_snapshot(store: VersionedStore, folder: str) -> None:
    """Copy every market table to a folder, which can be read like any store."""
    for name in schemas.STORE_TABLES:
        store.read(name).select(*schemas.TABLES[name].fieldNames()).write.parquet(table_path(folder, name))


def exact_base_candles(ticks: DataFrame) -> DataFrame:
    """Base candles with order keys that fit any tick number, so that they can be merged with later ones."""
    order = F.col("_ord")
    keyed = ticks.withColumn("_ord", timefn.order_key(exact=True))
    return candles.base_candles_of(keyed, BASE_SECONDS, order, F.lit(True))


def history(store: VersionedStore, archive_lines: DataFrame) -> DataFrame:
    """Base candles of all archived and stored ticks; built once and then kept up to date by every ingest.

    Where the archive and the store hold the same tick, the stored one counts.  Archive lines that
    hold no tick go to the store's ``archive_rejects``.  Restoring a snapshot or changing pairs discards the candles, and the
    next call builds them anew.
    """
    if HISTORY in store.folders:
        return store.read(HISTORY)
    loaded, rejects = archive.import_archive_via(store.spark, archive_lines, work_dir(store.spark, "history"))
    store.replace("archive_rejects", rejects)
    stored = store.read("ticks").select(*schemas.TICK_COLUMNS)
    older = loaded.join(stored, ["pair_id", "recv_ts", "tick_no"], "left_anti").select(*schemas.TICK_COLUMNS)
    return store.replace(HISTORY, exact_base_candles(stored.unionByName(older)))


def backfill_timeframe(store: VersionedStore, archive_lines: DataFrame, seconds: int, name: str, run_time=None) -> DataFrame:
    """Give every pair candles of a new length over the whole history; returns them.

    Pairs that have the length are left alone, and so is the template pair.  ``seconds`` must be a multiple of
    ``BASE_SECONDS``: the candles are merged from base candles, so only the first new length reads any ticks.
    """
    if seconds % BASE_SECONDS:
        raise ValueError(f"a new length must be a multiple of {BASE_SECONDS} seconds")
    frames = store.read("timeframes")
    lacking = (store.read("pairs").filter(F.col("pair_id") != schemas.TEMPLATE_PAIR_ID).select("pair_id")
               .join(frames.filter(F.col("seconds") == seconds), "pair_id", "left_anti"))
    created = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    added = store.append("timeframes", catalog.next_ids(lacking, frames, "timeframe_id", ["pair_id"]).select(
        "timeframe_id", "pair_id", F.lit(seconds).alias("seconds"), F.lit(name).alias("name"), created.alias("created_at")))
    return store.append("candles", candles.merge_base_candles(history(store, archive_lines), added))


def restore(store: VersionedStore, folder: str) -> None:
    """Replace every market table by its copy in a snapshot, so rows added since are gone."""
    for name in schemas.STORE_TABLES:
        store.replace(name, read_table(store.spark, folder, name))
    store.folders.pop(HISTORY, None)


def delete_with_dependants(store: VersionedStore, table: str, keys) -> DataFrame:
    """Remove rows by key and all that depend on them; returns the rows removed per table."""
    return _changed(store, *integrity.cascade_delete(store.spark, _tables(store), table, keys), "rows_deleted")


def change_keys(store: VersionedStore, table: str, mapping: dict) -> DataFrame:
    """Give rows new keys, also where others refer to them; returns the rows changed per table."""
    return _changed(store, *integrity.cascade_rekey(store.spark, _tables(store), table, mapping), "rows_changed")


def _tables(store: VersionedStore) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in schemas.STORE_TABLES}


def _changed(store: VersionedStore, tables: dict[str, DataFrame], counts: DataFrame, column: str) -> DataFrame:
    rows = counts.collect()
    for r in rows:
        if r[column]:
            store.replace(r.table_name, tables[r.table_name])
            if r.table_name == "ticks":
                store.folders.pop(HISTORY, None)
    store.commit()
    return store.spark.createDataFrame([tuple(r) for r in rows], counts.schema)


def load_ledger(store: VersionedStore, types: DataFrame, rows: DataFrame, links: DataFrame, now) -> None:
    """Fill the ledger tables of a store from order types, raw trades and raw scale links."""
    typed, _ = trades.load_trades(rows, types, now)
    typed = store.replace("trades", typed)
    kept, _ = trades.load_scale_links(links, typed)
    store.replace("trade_types", types)
    for name, kind in (("scale_ins", "in"), ("scale_outs", "out")):
        linked = F.col("linked_ticket_id").alias(f"scale{kind}_ticket_id")
        store.replace(name, kept.filter(F.col("kind") == kind).select("orig_ticket_id", linked))


def change_ledger(store: VersionedStore, table: str, mapping: dict) -> DataFrame:
    """Delete or renumber order types or trades with all that refers to them; returns the rows deleted and changed per table."""
    changed, counts = ledger.cascade(store.spark, {name: store.read(name) for name in ledger.KEYS}, table, mapping)
    rows = counts.collect()
    for r in rows:
        if r.rows_deleted or r.rows_changed:
            store.replace(r.table_name, changed[r.table_name])
    store.commit()
    return store.spark.createDataFrame([tuple(r) for r in rows], "table_name string, rows_deleted bigint, rows_changed bigint")
