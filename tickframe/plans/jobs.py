"""Standard runs of every operator over a store folder.

A *store folder* holds one Parquet table per name (``<dir>/<name>.parquet``
or ``<dir>/<name>/``).  Each ``*_job(spark, store_dir)`` reads the tables it
needs with their explicit schemas, applies one operator with the standard
report settings below and returns the result DataFrame, unevaluated unless
the job writes.  Jobs that write (registration, population, retention,
snapshots) change the store if it is versioned, else a new one on top of its
files, under the cluster's shared checkpoint folder, and return what they read back.

The settings are the everyday questions of a desk that compares brokers:
the busiest feed (pair 2, EURUSD at the first live broker), its one-minute
timeframe, the EURUSD and DAX instruments across brokers, and a retention
run one week back from 2026-02-20.  Ranges left as ``None`` are open, so a
job covers the whole tick history.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.operators import candles as candle_ops
from tickframe.operators import arbitrage, catalog, clean, clocks, health, integrity, lags, ledger, retention, sessions, ticks, trades
from tickframe.plans import ingest as ingest_plan
from tickframe.plans import nightly, repairs, store_admin
from tickframe.session import prepare, work_dir
from tickframe.sources import archive, store

# Standard report settings.
HOT_PAIR = 2                 # EURUSD at the first live broker: the busiest feed
PEER_PAIR = 10               # EURUSD at another live broker
HOT_TIMEFRAME = 12           # the one-minute timeframe of HOT_PAIR
BROKER = 2                   # the broker of HOT_PAIR
SYMBOL = "EURUSD"
ALIAS = "EURUSD"
ALIAS_ID = 8                 # the EURUSD alias row
INDEX_ALIAS = "DAX"
INDEX_SYMBOLS = ["GER30", "DE30EUR", "GER40.cash", "DAX40", "GRX"]
BUCKET_SECONDS = 900
RESAMPLE_SECONDS = 300
COMPARE_SECONDS = 3600
THROUGHPUT_SECONDS = 3600
STALE_TOLERANCE = timedelta(minutes=5)
NEW_ZONE = "Europe/Athens"    # the zone that BROKER gets when its own was wrong
CALLER_ZONE = "Europe/Berlin"
FETCH_FROM, FETCH_UNTIL = "2026-02-01 00:00:00", "2026-03-03 00:00:00"
CANDLE_FROM, CANDLE_UNTIL = "2025-12-01 00:00:00", "2026-03-03 00:00:00"
LATEST_SINCE = "2025-12-01 00:00:00"
RETENTION_NOW = "2026-02-20 00:00:00"
RETENTION_HOLD = timedelta(days=7)
NIGHT_NOW = "2026-04-13 00:00:00"
TRADES_NOW = "2026-04-14 00:00:00"
DELETE_BROKERS = [2]
REKEY_PAIRS = {2: 1002, 3: 1003}


def _read(spark: SparkSession, store_dir: str, *names: str):
    prepare(spark)
    got = [store.read_table(spark, store_dir, n) for n in names]
    return got[0] if len(got) == 1 else got


def _store(spark, store_dir, job):
    """The store to change: the folder's own if it is versioned, else a new one on top of its files."""
    prepare(spark)
    return store.open_store(spark, store_dir, store.table_path(work_dir(spark, job), "store"))


# Candles -------------------------------------------------------------------

def time_bucket_job(spark, store_dir):
    return candle_ops.time_bucket(_read(spark, store_dir, "ticks"), BUCKET_SECONDS)


def bucket_spine_job(spark, store_dir):
    t, tf = _read(spark, store_dir, "ticks", "timeframes")
    return candle_ops.bucket_spine(t, tf)


def ticks_in_buckets_job(spark, store_dir):
    t, tf = _read(spark, store_dir, "ticks", "timeframes")
    return candle_ops.ticks_in_buckets(t, tf)


def candles_job(spark, store_dir):
    t, tf = _read(spark, store_dir, "ticks", "timeframes")
    return candle_ops.candle_rows(candle_ops.candles(t, tf, HOT_TIMEFRAME))


def candles_with_bounds_job(spark, store_dir):
    t, tf = _read(spark, store_dir, "ticks", "timeframes")
    return candle_ops.candles_with_bounds(t, tf, HOT_TIMEFRAME)


def candles_clipped_job(spark, store_dir):
    t, tf = _read(spark, store_dir, "ticks", "timeframes")
    return candle_ops.candles_clipped(t, tf, HOT_TIMEFRAME)


def candles_all_timeframes_job(spark, store_dir):
    t, tf = _read(spark, store_dir, "ticks", "timeframes")
    return candle_ops.candles_all_timeframes(t, tf)


def resample_ticks_job(spark, store_dir):
    return candle_ops.resample_ticks(_read(spark, store_dir, "ticks"), HOT_PAIR, RESAMPLE_SECONDS)


def tick_coverage_job(spark, store_dir):
    return candle_ops.tick_coverage(_read(spark, store_dir, "ticks"))


def latest_candle_job(spark, store_dir):
    return candle_ops.latest_candle(_read(spark, store_dir, "candles"), LATEST_SINCE)


def compare_broker_candles_job(spark, store_dir):
    t, p, pa, a = _read(spark, store_dir, "ticks", "pairs", "pair_aliases", "aliases")
    return candle_ops.compare_broker_candles(t, p, pa, a, ALIAS, COMPARE_SECONDS)


def _populate(spark, store_dir):
    changed = _store(spark, store_dir, "populate")
    added = nightly.add_candles(changed, changed.read("pairs").select("pair_id"))
    changed.commit()
    return added


def populate_candles_job(spark, store_dir):
    return _populate(spark, store_dir)


def population_report_job(spark, store_dir):
    return store_admin.population_report(_populate(spark, store_dir), _read(spark, store_dir, "timeframes"))


def refresh_candles_job(spark, store_dir):
    t, tf, c = _read(spark, store_dir, "ticks", "timeframes", "candles")
    target = work_dir(spark, "refresh")
    return store_admin.refresh_candles(spark, t, tf, c, None, None, None, target)


# Tick cleaning -------------------------------------------------------------

def quarantine_quotes_job(spark, store_dir):
    return clean.quarantine_quotes(_read(spark, store_dir, "raw_quotes"))


def drop_repeated_quotes_job(spark, store_dir):
    return clean.drop_repeated_quotes(_read(spark, store_dir, "raw_quotes")).select("seq")


def flag_bad_ticks_job(spark, store_dir):
    return clean.flag_bad_ticks(_read(spark, store_dir, "raw_quotes"))


def number_ticks_by_high_water_job(spark, store_dir):
    return clean.number_ticks_by_high_water(_read(spark, store_dir, "raw_quotes"))


def number_ticks_by_run_job(spark, store_dir):
    return clean.number_ticks_by_run(_read(spark, store_dir, "raw_quotes"))


def normalize_clocks_job(spark, store_dir):
    return clean.normalize_clocks(_read(spark, store_dir, "raw_quotes"))


def cast_prices_job(spark, store_dir):
    return clean.cast_prices(_read(spark, store_dir, "raw_quotes"))


def tag_quotes_job(spark, store_dir):
    raw, b, p = _read(spark, store_dir, "raw_quotes", "brokers", "pairs")
    return clean.tag_quotes(raw, b, p)


# Catalog -------------------------------------------------------------------

def register_brokers_job(spark, store_dir):
    raw, b = _read(spark, store_dir, "raw_quotes", "brokers")
    target = work_dir(spark, "register-brokers")
    return store_admin.write_and_read(spark, catalog.register_brokers(raw, b), target, "brokers")


# Broker table after registration, without created_at (the run time of new rows is open).
REGISTERED_BROKERS_SQL = """
WITH acc AS (SELECT * FROM raw_quotes
             WHERE broker_tz IN (SELECT name FROM pg_timezone_names())
               AND machine_tz IN (SELECT name FROM pg_timezone_names())),
nb AS (SELECT broker_name, broker_tz, is_demo, min(seq) AS first FROM acc GROUP BY ALL),
newb AS (SELECT nb.* FROM nb WHERE NOT EXISTS (
           SELECT 1 FROM brokers b WHERE b.broker_name = nb.broker_name AND b.broker_tz = nb.broker_tz
                                     AND b.is_demo = nb.is_demo))
SELECT broker_id, broker_name, broker_tz, is_demo FROM brokers
UNION ALL
SELECT CAST((SELECT coalesce(max(broker_id), 0) FROM brokers)
            + row_number() OVER (ORDER BY first, broker_name, broker_tz, is_demo) AS INTEGER),
       broker_name, broker_tz, is_demo FROM newb
"""


def register_pairs_job(spark, store_dir):
    raw, b, p = _read(spark, store_dir, "raw_quotes", "brokers", "pairs")
    target = work_dir(spark, "register-pairs")
    brokers = store_admin.write_and_read(spark, catalog.register_brokers(raw, b), target, "brokers")
    pairs = p.select(*schemas.PAIRS.fieldNames()).unionByName(catalog.new_pairs(raw, brokers, p))
    return store_admin.write_and_read(spark, pairs, target, "pairs")


# Pair table after registration, without created_at (the run time of new rows is open).
REGISTERED_PAIRS_SQL = """
WITH acc AS (SELECT * FROM raw_quotes
             WHERE broker_tz IN (SELECT name FROM pg_timezone_names())
               AND machine_tz IN (SELECT name FROM pg_timezone_names())),
allb AS ({brokers}),
bids AS (SELECT broker_name, broker_tz, is_demo, min(broker_id) AS broker_id FROM allb GROUP BY ALL),
qp AS (SELECT bids.broker_id, acc.symbol, min(acc.seq) AS first,
              arg_min(acc.point, acc.seq) AS point, arg_min(acc.digits, acc.seq) AS digits
       FROM acc JOIN bids ON bids.broker_name = acc.broker_name AND bids.broker_tz = acc.broker_tz
                         AND bids.is_demo = acc.is_demo
       GROUP BY ALL),
newp AS (SELECT * FROM qp WHERE NOT EXISTS (
           SELECT 1 FROM pairs p WHERE p.broker_id = qp.broker_id AND p.symbol = qp.symbol))
SELECT pair_id, broker_id, symbol, point, digits FROM pairs
UNION ALL
SELECT CAST((SELECT coalesce(max(pair_id), 0) FROM pairs)
            + row_number() OVER (ORDER BY first, broker_id, symbol) AS INTEGER),
       broker_id, symbol, CAST(point AS DECIMAL(15,5)), CAST(digits AS DECIMAL(15,5)) FROM newp
""".replace("{brokers}", REGISTERED_BROKERS_SQL)


def register_aliases_job(spark, store_dir):
    raw, b, p, a, pa = _read(spark, store_dir, "raw_quotes", "brokers", "pairs", "aliases",
                             "pair_aliases")
    target = work_dir(spark, "register-aliases")
    cat = ingest_plan.register_catalog(spark, raw, {"brokers": b, "pairs": p, "aliases": a,
                                                    "pair_aliases": pa}, target)
    return cat["pair_aliases"]


def resolve_alias_job(spark, store_dir):
    b, p, pa, a = _read(spark, store_dir, "brokers", "pairs", "pair_aliases", "aliases")
    return catalog.resolve_alias(b, p, pa, a, BROKER, SYMBOL)


def reassign_alias_job(spark, store_dir):
    p, a, pa = _read(spark, store_dir, "pairs", "aliases", "pair_aliases")
    target = work_dir(spark, "reassign-alias")
    created, links = catalog.reassign_alias(p, a, pa, INDEX_ALIAS, INDEX_SYMBOLS)
    store_admin.write_and_read(spark, a.select(*schemas.ALIASES.fieldNames()).unionByName(created),
                               target, "aliases")
    return store_admin.write_and_read(spark, links, target, "pair_aliases")


def apply_timeframe_template_job(spark, store_dir):
    changed = _store(spark, store_dir, "timeframe-template")
    added = nightly.add_timeframes(changed, changed.read("pairs").select("pair_id"))
    changed.commit()
    return added.select("timeframe_id", "pair_id", "seconds", "name")


def active_catalog_job(spark, store_dir):
    b, p = _read(spark, store_dir, "brokers", "pairs")
    return catalog.active_catalog(b, p)


def _store_tables(spark, store_dir) -> dict[str, DataFrame]:
    return dict(zip(schemas.STORE_TABLES, _read(spark, store_dir, *schemas.STORE_TABLES)))


def cascade_delete_job(spark, store_dir):
    return nightly.delete_with_dependants(_store(spark, store_dir, "cascade-delete"), "brokers", DELETE_BROKERS)


def cascade_rekey_job(spark, store_dir):
    return nightly.change_keys(_store(spark, store_dir, "cascade-rekey"), "pairs", REKEY_PAIRS)


def check_constraints_job(spark, store_dir):
    return integrity.check_constraints(_store_tables(spark, store_dir))


def snapshot_restore_store_job(spark, store_dir):
    """Takes a snapshot and restores the store from it; returns the rows of both, per table."""
    changed, folder = _store(spark, store_dir, "snapshot"), work_dir(spark, "snapshot")
    nightly.take_snapshot(changed, folder)
    nightly.restore(changed, folder)
    changed.commit()
    rows = [(n, changed.read(n).count(), store.read_table(spark, folder, n).count()) for n in schemas.STORE_TABLES]
    return spark.createDataFrame(rows, "table_name string, store_rows bigint, snapshot_rows bigint")


def correct_broker_zone_job(spark, store_dir):
    return repairs.correct_broker_zone(_store(spark, store_dir, "broker-zone"), BROKER, NEW_ZONE)


def merge_duplicate_brokers_job(spark, store_dir):
    """Ingests the raw quotes that the store hasn't seen, then merges brokers that it holds twice."""
    changed = _store(spark, store_dir, "merge-brokers")
    nightly.ingest_new(changed, _read(spark, store_dir, "raw_quotes"))
    return repairs.merge_duplicate_brokers(changed)


# Trades --------------------------------------------------------------------

def _trades(spark, store_dir, target, now=TRADES_NOW):
    rows, types = _read(spark, store_dir, "trade_rows", "trade_types")
    typed, rejects = trades.load_trades(rows, types, now)
    return store_admin.write_and_read(spark, typed, target, "trades"), rejects


def load_trades_job(spark, store_dir):
    target = work_dir(spark, "trades")
    typed, rejects = _trades(spark, store_dir, target)
    store_admin.write_and_read(spark, rejects, target, "trade_rejects")
    return typed


def load_scale_links_job(spark, store_dir):
    target = work_dir(spark, "scale-links")
    typed, _ = _trades(spark, store_dir, target)
    links = _read(spark, store_dir, "scale_links")
    kept, rejects = trades.load_scale_links(links, typed)
    return store_admin.write_scale_links(spark, kept, rejects, target)


def trade_positions_job(spark, store_dir):
    typed, _ = _trades(spark, store_dir, work_dir(spark, "trade-positions"), NIGHT_NOW)
    links, _ = trades.load_scale_links(_read(spark, store_dir, "scale_links"), typed)
    return ledger.trade_positions(typed, links)


TYPE_CHANGES = {5: None, 4: 40}


def trade_ledger_cascade_job(spark, store_dir):
    changed = _store(spark, store_dir, "ledger")
    if "trades" not in changed.folders:
        nightly.load_ledger(changed, *_read(spark, store_dir, "trade_types", "trade_rows", "scale_links"), TRADES_NOW)
    return nightly.change_ledger(changed, "trade_types", TYPE_CHANGES)


# Archives and retention ----------------------------------------------------

def export_broker_list_job(spark, store_dir):
    b = _read(spark, store_dir, "brokers")
    return archive.export_broker_list(b, store.table_path(work_dir(spark, "broker-list"), "brokers"))


def export_archive_job(spark, store_dir):
    t, p = _read(spark, store_dir, "ticks", "pairs")
    cutoff = retention.cutoff_for(RETENTION_NOW, RETENTION_HOLD)
    path = store.table_path(work_dir(spark, "archive"), "ticks")
    return store_admin.export_and_verify(spark, t, p, cutoff, path)


def import_archive_job(spark, store_dir):
    lines = _read(spark, store_dir, "archive_lines")
    target = work_dir(spark, "import-archive")
    loaded, rejects = archive.import_archive_via(spark, lines, target)
    store_admin.write_and_read(spark, rejects, target, "archive_rejects")
    return loaded


def archive_plan_job(spark, store_dir):
    t, p = _read(spark, store_dir, "ticks", "pairs")
    return retention.archive_plan(t, p, RETENTION_NOW, RETENTION_HOLD)


def purge_ticks_job(spark, store_dir):
    changed = _store(spark, store_dir, "purge")
    cutoff = retention.cutoff_for(RETENTION_NOW, RETENTION_HOLD)
    old = store.broker_time_filter(changed.read("ticks"), None, cutoff, b_inclusive=False)
    nightly.purge(changed, cutoff)
    changed.commit()
    return old.groupBy("pair_id").agg(F.count(F.lit(1)).alias("rows_deleted"))


def compact_ticks_job(spark, store_dir):
    t = _read(spark, store_dir, "ticks")
    return retention.compact_ticks(spark, t, work_dir(spark, "compact"))


def archive_and_purge_job(spark, store_dir):
    changed = _store(spark, store_dir, "retention")
    checked = nightly.archive_and_purge(changed, RETENTION_NOW, RETENTION_HOLD, work_dir(spark, "archive"))
    changed.commit()
    return checked


# The nightly run -------------------------------------------------------------

NEW_LENGTH = (600, "M10")


def backfill_timeframe_job(spark, store_dir):
    changed = _store(spark, store_dir, "backfill")
    added = nightly.backfill_timeframe(changed, _read(spark, store_dir, "archive_lines"), *NEW_LENGTH)
    changed.commit()
    return added


def nightly_store_run_job(spark, store_dir):
    changed = _store(spark, store_dir, "nightly")
    return nightly.nightly_run(changed, _read(spark, store_dir, "raw_quotes"), NIGHT_NOW, RETENTION_HOLD,
                               work_dir(spark, "nightly-archive"))


# Ingest ----------------------------------------------------------------------

def _catalog(spark, store_dir) -> dict[str, DataFrame]:
    names = ("brokers", "pairs", "aliases", "pair_aliases")
    return dict(zip(names, _read(spark, store_dir, *names)))


def ingest_quotes_job(spark, store_dir):
    raw, stored = _read(spark, store_dir, "raw_quotes", "ticks")
    target = work_dir(spark, "ingest")
    result = ingest_plan.ingest(spark, raw, _catalog(spark, store_dir), stored, target, "all")
    return result.ticks


def incremental_ingest_job(spark, store_dir):
    raw = _read(spark, store_dir, "raw_quotes")
    target = work_dir(spark, "incremental-ingest")
    return ingest_plan.incremental_ingest(spark, raw, store_dir, target)


def ingest_throughput_job(spark, store_dir):
    raw = _read(spark, store_dir, "raw_quotes")
    q = clean.with_clocks(clean.distinct_quotes(raw).filter(clean.zones_ok()))
    return health.ingest_throughput(q, THROUGHPUT_SECONDS)


def broker_zone_audit_job(spark, store_dir):
    return health.broker_zone_audit(_read(spark, store_dir, "raw_quotes"))


# Feed statistics -----------------------------------------------------------

def last_tick_job(spark, store_dir):
    return health.last_tick(_read(spark, store_dir, "ticks"))


def ticks_per_minute_job(spark, store_dir):
    return health.ticks_per_minute(_read(spark, store_dir, "ticks"), "hour")


def feed_health_job(spark, store_dir):
    t, p, b, pa, a = _read(spark, store_dir, "ticks", "pairs", "brokers", "pair_aliases", "aliases")
    return health.feed_health(t, p, b, pa, a)


def broker_tick_rates_job(spark, store_dir):
    t, p, b, pa, a = _read(spark, store_dir, "ticks", "pairs", "brokers", "pair_aliases", "aliases")
    return health.broker_tick_rates(t, p, b, pa, a, ALIAS)


def latency_summary_job(spark, store_dir):
    t, p, b = _read(spark, store_dir, "ticks", "pairs", "brokers")
    return health.latency_summary(t, p, b)


GAP_SECONDS = 3600


def feed_gaps_job(spark, store_dir):
    return health.feed_gaps(_read(spark, store_dir, "ticks"), GAP_SECONDS)


def spread_profile_job(spark, store_dir):
    return health.spread_profile(_read(spark, store_dir, "ticks"))


def feed_quality_daily_job(spark, store_dir):
    return health.feed_quality_daily(_read(spark, store_dir, "ticks"))


# Tick queries --------------------------------------------------------------

def ticks_for_pair_job(spark, store_dir):
    return ticks.ticks_for_pair(_read(spark, store_dir, "ticks"), HOT_PAIR)


def compare_brokers_job(spark, store_dir):
    t, p, b = _read(spark, store_dir, "ticks", "pairs", "brokers")
    return ticks.compare_brokers(t, p, b, SYMBOL)


def ticks_by_alias_job(spark, store_dir):
    t, p, b, pa, a = _read(spark, store_dir, "ticks", "pairs", "brokers", "pair_aliases", "aliases")
    return ticks.ticks_by_alias(t, p, b, pa, a, ALIAS)


def ticks_wide_job(spark, store_dir):
    t, p, b, pa, a, tf = _read(spark, store_dir, "ticks", "pairs", "brokers", "pair_aliases",
                               "aliases", "timeframes")
    return ticks.ticks_wide(t, p, b, pa, a, tf, INDEX_ALIAS, BUCKET_SECONDS)


def fetch_ticks_job(spark, store_dir):
    t, p, pa, a = _read(spark, store_dir, "ticks", "pairs", "pair_aliases", "aliases")
    return ticks.fetch_ticks(t, p, pa, a, BROKER, ALIAS, FETCH_FROM, FETCH_UNTIL, CALLER_ZONE)


def fetch_candles_job(spark, store_dir):
    c, tf, p, pa, a = _read(spark, store_dir, "candles", "timeframes", "pairs", "pair_aliases",
                            "aliases")
    return ticks.fetch_candles(c, tf, p, pa, a, BROKER, ALIAS, BUCKET_SECONDS,
                               CANDLE_FROM, CANDLE_UNTIL, CALLER_ZONE)


def align_feeds_job(spark, store_dir):
    return ticks.align_feeds(_read(spark, store_dir, "ticks"), HOT_PAIR, PEER_PAIR)


def clock_skew_job(spark, store_dir):
    t, p, b = _read(spark, store_dir, "ticks", "pairs", "brokers")
    return ticks.clock_skew(t, p, b, SYMBOL)


def bad_tick_report_job(spark, store_dir):
    return ticks.bad_tick_report(_read(spark, store_dir, "ticks"))


def quote_staleness_job(spark, store_dir):
    t, pa = _read(spark, store_dir, "ticks", "pair_aliases")
    return ticks.quote_staleness(t, pa, ALIAS_ID, HOT_PAIR, PEER_PAIR, STALE_TOLERANCE)


def arbitrage_windows_job(spark, store_dir):
    return arbitrage.arbitrage_windows(*_read(spark, store_dir, "ticks", "pairs", "pair_aliases", "aliases"))


def feed_lag_job(spark, store_dir):
    return lags.feed_lags(*_read(spark, store_dir, "ticks", "pairs", "pair_aliases", "aliases"))


def clock_drift_job(spark, store_dir):
    return clocks.clock_drift(_read(spark, store_dir, "ticks"))


def session_gaps_job(spark, store_dir):
    return sessions.session_gaps(*_read(spark, store_dir, "ticks", "pairs", "trading_hours"))


def ad_hoc_feed_sql_job(spark, store_dir):
    """Exposes the store as temporary views and runs an analyst's query.

    The query compares each EURUSD feed's daily mean spread with the
    instrument's mean that day.
    """
    views = store_admin.register_views(spark, store_dir)
    return spark.sql(ADHOC_SPREAD_SQL.format(**views))


ADHOC_SPREAD_SQL = """
WITH daily AS (
  SELECT t.pair_id, to_date(t.broker_ts) AS broker_date,
         avg(CAST(t.ask - t.bid AS DOUBLE)) AS mean_spread, count(*) AS ticks
  FROM {ticks} t
  JOIN {pair_aliases} l ON l.pair_id = t.pair_id
  JOIN {aliases} a ON a.alias_id = l.alias_id
  WHERE a.alias = 'EURUSD'
  GROUP BY t.pair_id, to_date(t.broker_ts)
)
SELECT d.pair_id, p.broker_id, d.broker_date, d.mean_spread, d.ticks,
       d.mean_spread - avg(d.mean_spread) OVER (PARTITION BY d.broker_date) AS spread_vs_peers
FROM daily d JOIN {pairs} p ON p.pair_id = d.pair_id
"""


def expected_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over the store's tables as views."""
    from pathlib import Path
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    from pathlib import Path
    return sorted(p.stem for p in (Path(__file__).parent / "sql").glob("*.sql"))
