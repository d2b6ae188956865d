"""Turning raw quotes into clean, keyed ticks.

The steps follow the collector's order: reject rows with unusable zones,
drop exact repeats, flag ticks whose broker clock went back, reject
unusable prices, put both clocks on UTC, round prices, number ticks that
share a receive millisecond, and renumber keys that collide with stored
ticks.  Every per-feed ordered step goes through ``sequence``'s blocked
scans, so a hot feed is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import decimals, timefn
from tickframe.operators import sequence

REPEAT_FIELDS = ["broker_epoch", "bid", "ask", "last", "volume"]
RECV_MARK = "_recv_mark"


def distinct_quotes(raw: DataFrame) -> DataFrame:
    """One row per seq: rows sharing seq are replayed copies."""
    return raw.dropDuplicates(["seq"])


def zones_ok() -> F.Column:
    return timefn.is_region_zone("broker_tz") & timefn.is_region_zone("machine_tz")


def prices_ok() -> F.Column:
    """Bid, ask and a non-null last fit decimal(15,5); volume fits decimal(15,0)."""
    return (price_fits("bid") & price_fits("ask")
            & (F.col("last").isNull() | price_fits("last"))
            & decimals.whole_volume("volume").isNotNull())


def price_fits(c: str) -> F.Column:
    return decimals.fits_price(c)


def _recv_mark() -> F.Column:
    """Receive wall time truncated to the millisecond, as a long."""
    return F.unix_millis(F.col("recv_local").cast("timestamp"))


def _prepare(raw: DataFrame, block_rows: int) -> tuple[DataFrame, DataFrame]:
    keyed = sequence.with_feed_key(raw, schemas.FEED_COLUMNS)
    return sequence.assign_seq_blocks(keyed, "seq", block_rows)


def drop_repeated_quotes(raw: DataFrame,
                         block_rows: int = sequence.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Keep each quote that differs from the previous raw quote of its feed.

    A feed is (broker_name, broker_tz, is_demo, symbol), nulls equal.  The
    comparison covers broker_epoch, bid, ask, last and volume (null equals
    null, NaN equals NaN), so A, A, A keeps the first and A, B, A keeps all.
    Replayed rows (same seq) count once.  Returns the kept raw rows.
    """
    kept = sequence.drop_repeats(_prepare(raw, block_rows)[0], REPEAT_FIELDS, "seq")
    return kept.drop(sequence.FEED, sequence.BLOCK)


def clean_quotes(raw: DataFrame, block_rows: int = sequence.DEFAULT_BLOCK_ROWS,
                 numbered: str | None = None, state: DataFrame | None = None) -> DataFrame:
    """Drop repeats, then flag bad ticks and number by the high-water rule.

    Adds ``is_bad`` (broker time below the previous kept quote's) and
    ``tick_no`` (0 when the receive millisecond passes every earlier one of
    the feed, else the previous number plus one).  With ``numbered`` naming a
    boolean column, only those rows are numbered; the rest still count for
    ``is_bad``.  ``state`` (see ``feed_state``) continues each feed from an
    earlier run, so runs over consecutive slices of a feed give the same
    result as one run over all of it.  Keeps ``_feed`` and ``_blk``.  While
    rows are sorted, their feed's number stands for its names and zone.
    """
    prepared, feeds = _prepare(raw, block_rows)
    prepared = prepared.drop(*schemas.FEED_COLUMNS)
    last = init = None
    if state is not None:
        state = state.join(feeds, sequence.FEED).drop(sequence.FEED).withColumnRenamed("_feed_no", sequence.FEED)
        last = state.select(sequence.FEED, F.col("last_raw").alias("_last"))
        init = state.select(
            sequence.FEED, F.col("last_epoch").alias("_last_epoch"),
            F.col("high_mark").alias("_high"), F.col("last_tick").alias("_last_tick"))
    kept = sequence.drop_repeats(prepared, REPEAT_FIELDS, "seq", initial=last)
    kept = kept.withColumn(RECV_MARK, _recv_mark())
    numbered_ticks = sequence.flag_and_number(kept, "broker_epoch", RECV_MARK, "seq", numbered, init)
    names = feeds.select(F.col("_feed_no").alias(sequence.FEED), F.col(sequence.FEED).alias("_names"))
    return (numbered_ticks.join(names, sequence.FEED).select("*", "_names.*")
            .drop(sequence.FEED).withColumnRenamed("_names", sequence.FEED))


STATE_SCHEMA = (f"{sequence.FEED} struct<broker_name:string,broker_tz:string,is_demo:boolean,"
                "symbol:string>, last_raw struct<broker_epoch:bigint,bid:double,ask:double,"
                "last:double,volume:bigint>, last_seq bigint, last_epoch bigint, "
                "high_mark bigint, last_tick int")


def feed_state(raw: DataFrame, cleaned: DataFrame, numbered: str | None = None,
               previous: DataFrame | None = None) -> DataFrame:
    """Per-feed end state after a run, to continue the next run from.

    ``raw`` are the run's raw quotes, ``cleaned`` the output of
    ``clean_quotes`` on them.  Feeds absent from the run keep ``previous``.
    One row per feed: last raw quote values, last seq, last kept broker
    epoch, highest numbered receive mark and last tick number.
    """
    raw_last = (sequence.with_feed_key(raw, schemas.FEED_COLUMNS).groupBy(sequence.FEED)
                .agg(sequence.last_values(REPEAT_FIELDS, "seq").alias("last_raw"), F.max("seq").alias("last_seq")))
    use = F.col(numbered) if numbered else F.lit(True)
    kept = (cleaned.groupBy(sequence.FEED)
            .agg(F.max_by("broker_epoch", "seq").alias("last_epoch"),
                 F.max(F.when(use, F.col(RECV_MARK))).alias("high_mark"),
                 F.max_by(F.when(use, F.col("tick_no")),
                          F.when(use, F.col("seq"))).alias("last_tick")))
    now = raw_last.join(kept, sequence.FEED, "left")
    if previous is None:
        return now.select("_feed", "last_raw", "last_seq", "last_epoch", "high_mark", "last_tick")
    p = previous.select(*[F.col(c).alias(f"p_{c}") if c != sequence.FEED else F.col(c)
                          for c in previous.columns])
    merged = now.join(p, sequence.FEED, "full_outer")
    return merged.select(
        sequence.FEED,
        F.coalesce("last_raw", "p_last_raw").alias("last_raw"),
        F.coalesce("last_seq", "p_last_seq").alias("last_seq"),
        F.coalesce("last_epoch", "p_last_epoch").alias("last_epoch"),
        F.greatest("high_mark", "p_high_mark").alias("high_mark"),
        F.coalesce("last_tick", "p_last_tick").alias("last_tick"))


def without_replays(raw: DataFrame, state: DataFrame | None) -> DataFrame:
    """Quotes that come after the last one each feed's ``state`` has seen.

    A feed's quotes arrive in seq order, so one at or below its last seq is a
    copy of a quote that an earlier run has cleaned.
    """
    if state is None:
        return raw
    keyed = sequence.with_feed_key(raw, schemas.FEED_COLUMNS)
    seen = state.select(sequence.FEED, F.col("last_seq").alias("_last_seq"))
    return (keyed.join(seen, sequence.FEED, "left")
            .filter(F.col("_last_seq").isNull() | (F.col("seq") > F.col("_last_seq")))
            .select(*raw.columns))


def flag_bad_ticks(raw: DataFrame, block_rows: int = sequence.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """seq and is_bad for every quote kept by ``drop_repeated_quotes``."""
    return clean_quotes(raw, block_rows).select("seq", "is_bad")


def number_ticks_by_high_water(raw: DataFrame,
                               block_rows: int = sequence.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """seq and tick_no: resets only when the receive time passes its maximum."""
    return clean_quotes(raw, block_rows).select("seq", "tick_no")


def number_ticks_by_run(raw: DataFrame,
                        block_rows: int = sequence.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """seq and tick_no: counts up while the receive millisecond repeats."""
    kept = sequence.drop_repeats(_prepare(raw, block_rows)[0], REPEAT_FIELDS, "seq")
    kept = sequence.materialize(kept.withColumn(RECV_MARK, _recv_mark()))
    return sequence.number_by_run(kept, RECV_MARK, "seq").select("seq", "tick_no")


def with_clocks(df: DataFrame) -> DataFrame:
    """Add broker_ts and recv_ts (UTC instants) from the two wall clocks.

    Both are null for a row whose zones are not IANA region names.
    """
    ok = zones_ok()
    return (df
            .withColumn("broker_ts", F.when(ok, timefn.broker_instant("broker_epoch", "broker_tz")))
            .withColumn("recv_ts", F.when(ok, timefn.wall_to_instant(
                timefn.truncate_ms("recv_local"), "machine_tz"))))


def normalize_clocks(raw: DataFrame) -> DataFrame:
    """seq, broker_ts and recv_ts for each distinct seq with valid zones."""
    return with_clocks(distinct_quotes(raw).filter(zones_ok())).select(
        "seq", "broker_ts", "recv_ts")


def with_prices(df: DataFrame) -> DataFrame:
    """Replace bid, ask, last and volume by their rounded decimal values."""
    return (df
            .withColumn("bid", decimals.round_price("bid"))
            .withColumn("ask", decimals.round_price("ask"))
            .withColumn("last", decimals.round_price("last"))
            .withColumn("volume", decimals.whole_volume("volume")))


def cast_prices(raw: DataFrame) -> DataFrame:
    """Rounded prices per distinct seq; ``ok`` false (values null) on failure."""
    q = distinct_quotes(raw).withColumn("ok", prices_ok())
    q = with_prices(q)
    out = [F.when(F.col("ok"), F.col(c)).alias(c) for c in ("bid", "ask", "last", "volume")]
    return q.select("seq", *out, "ok")


def reject_reason() -> F.Column:
    """First failing check: zone, then price, then volume; null if none fails."""
    price_bad = ~(price_fits("bid") & price_fits("ask")
                  & (F.col("last").isNull() | price_fits("last")))
    return (F.when(~zones_ok(), F.lit("zone"))
            .when(price_bad, F.lit("price"))
            .when(decimals.whole_volume("volume").isNull(), F.lit("volume")))


def quarantine_quotes(raw: DataFrame, *more: str) -> DataFrame:
    """Distinct raw quotes that cannot become ticks, with the reason and ``more`` of their columns.

    Copies of a quote have the same reason, so only rejected ones are compared.
    """
    return (distinct_quotes(raw.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull()))
            .select("seq", "broker_name", "symbol", "reason", *more))


def catalog_feeds(brokers: DataFrame, pairs: DataFrame) -> DataFrame:
    """The catalog's feeds: one pair id per (broker_name, broker_tz, is_demo, symbol)."""
    joined = pairs.join(brokers.select("broker_id", *schemas.BROKER_KEY), "broker_id")
    return (joined.groupBy(*schemas.FEED_COLUMNS)
            .agg(F.min("pair_id").alias("pair_id")))


def tag_quotes(raw: DataFrame, brokers: DataFrame, pairs: DataFrame) -> DataFrame:
    """seq, catalog pair_id (null when unknown), broker_tz and the receive millisecond."""
    feeds = catalog_feeds(brokers, pairs)
    q = distinct_quotes(raw)
    cond = [q[c] == feeds[c] for c in schemas.FEED_COLUMNS]
    return (q.join(feeds, cond, "left")
            .select(q["seq"], feeds["pair_id"], q["broker_tz"],
                    timefn.truncate_ms(q["recv_local"]).cast("timestamp_ntz").alias("recv_ms")))


def resolve_key_collisions(new: DataFrame, stored: DataFrame, order: str = "seq") -> DataFrame:
    """Renumber new ticks whose key (pair_id, recv_ts, tick_no) is taken.

    A new tick collides when a stored tick or an earlier new tick (in
    ``order``) has its key.  Colliding ticks of one (pair_id, recv_ts) get,
    in order, the largest number used there by stored and non-colliding new
    ticks plus 1, 2, ...  Only stored ticks of the new ticks' (pair_id,
    recv_ts) are read, through a range filter and a semi join.  Returns the new ticks with
    their final ``tick_no`` (and ``order``).
    """
    key = ["pair_id", "recv_ts", "tick_no"]
    slot = ["pair_id", "recv_ts"]
    # A collision needs an equal receive time, so only stored ticks inside the
    # new ticks' receive-time range can matter; the literal range reaches the
    # Parquet scan and skips the rest of the tick history.
    lo, hi = new.agg(F.min("recv_ts"), F.max("recv_ts")).first()
    if lo is not None:
        stored = stored.filter(F.col("recv_ts").between(F.lit(lo), F.lit(hi)))
    # Few times have a collision; only their ticks are ordered and numbered.
    keys = new.select(*key, F.lit(1).alias("_new")).unionByName(stored.select(*key, F.lit(0).alias("_new")))
    crowded = sequence.materialize(
        keys.groupBy(*key).agg(F.sum("_new").alias("_new"), F.count("*").alias("_all"))
        .filter("_new > 0 and _all > 1").select(*slot).distinct())
    calm = new.join(crowded, slot, "left_anti")
    new = new.join(crowded, slot, "left_semi")
    stored_keys = stored.select(*key).join(crowded, slot, "left_semi")
    taken = stored_keys.distinct().withColumn("_stored", F.lit(True))
    w_key = Window.partitionBy(*key).orderBy(order)
    marked = (new.join(taken, key, "left")
              .withColumn("_collides", F.col("_stored").isNotNull()
                          | (F.row_number().over(w_key) > 1))
              .drop("_stored"))
    stored_max = stored_keys.groupBy(*slot).agg(F.max("tick_no").alias("_smax"))
    w_slot = Window.partitionBy(*slot)
    new_max = F.max(F.when(~F.col("_collides"), F.col("tick_no"))).over(w_slot)
    w_rank = Window.partitionBy(*slot, "_collides").orderBy(order)
    out = (marked.join(stored_max, slot, "left")
           .withColumn("_base", F.greatest(F.col("_smax"), new_max))
           .withColumn("tick_no", F.when(
               F.col("_collides"),
               (F.coalesce(F.col("_base"), F.lit(-1)) + F.row_number().over(w_rank)).cast("int"))
               .otherwise(F.col("tick_no")))
           .drop("_collides", "_smax", "_base"))
    return calm.unionByName(out)
