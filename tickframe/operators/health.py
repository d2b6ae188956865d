"""Feed statistics: liveness, tick rates, delays and daily quality.

All are grouped aggregates with a map-side partial step, so a hot pair is
combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import timefn
from tickframe.session import checkpoint_dir

QUARTER_MS = 15 * 60_000


def last_tick(ticks: DataFrame) -> DataFrame:
    """Greatest broker time per pair, bad ticks included."""
    return ticks.groupBy("pair_id").agg(F.max("broker_ts").alias("last_tick"))


def _minute_counts(ticks: DataFrame, mode: str) -> DataFrame:
    if mode == "hour":
        minute = F.minute("broker_ts")
    elif mode == "calendar":
        minute = F.date_trunc("minute", "broker_ts")
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'hour' or 'calendar'")
    return ticks.groupBy("pair_id", minute.alias("_minute")).agg(F.count(F.lit(1)).alias("_n"))


def ticks_per_minute(ticks: DataFrame, mode: str = "hour") -> DataFrame:
    """Mean tick count per minute of each pair, rounded half up.

    ``hour`` groups by minute of the hour (at most 60 groups, so the value
    grows with the length of history); ``calendar`` by real minutes.
    """
    return (_minute_counts(ticks, mode).groupBy("pair_id")
            .agg(F.round(F.avg("_n"), 0).cast("long").alias("avg_ticks_per_minute")))


def feed_health(ticks: DataFrame, pairs: DataFrame, brokers: DataFrame, links: DataFrame,
                aliases: DataFrame) -> DataFrame:
    """Per pair and alias link: broker details, last tick and ticks per minute.

    Every pair appears (one row per link, or one with null alias); ticks are
    aggregated once and joined to the catalog afterwards.
    """
    # One pass over the ticks: counts per minute of the hour, carrying each
    # minute's latest broker time, then one row per pair.
    stats = (ticks.groupBy("pair_id", F.minute("broker_ts").alias("_minute"))
             .agg(F.count(F.lit(1)).alias("_n"), F.max("broker_ts").alias("_last"))
             .groupBy("pair_id")
             .agg(F.max("_last").alias("last_tick"),
                  F.round(F.avg("_n"), 0).cast("long").alias("avg_ticks_per_minute")))
    named = links.select("pair_id", "alias_id").join(
        aliases.select("alias_id", "alias"), "alias_id", "left")
    b = brokers.select(F.col("broker_id").alias("_bid"), "broker_id", "broker_name",
                       "is_demo", "broker_tz")
    out = (pairs.select("pair_id", F.col("broker_id").alias("_bid"))
           .join(b, "_bid", "left")
           .join(named, "pair_id", "left")
           .join(stats, "pair_id", "left"))
    return (out.select("alias", "pair_id", "broker_id", "broker_name", "is_demo", "broker_tz",
                       "last_tick", "avg_ticks_per_minute")
            .orderBy(F.asc_nulls_last("alias"), F.asc_nulls_last("broker_name"),
                     F.asc_nulls_last("is_demo")))


def broker_tick_rates(ticks: DataFrame, pairs: DataFrame, brokers: DataFrame,
                      links: DataFrame, aliases: DataFrame, alias: str) -> DataFrame:
    """Calendar ticks per minute of each pair of one instrument, and its share of the busiest."""
    ids = aliases.filter(F.col("alias") == alias).select("alias_id")
    chosen = links.join(ids, "alias_id", "left_semi").select("pair_id").distinct()
    rates = (_minute_counts(ticks.join(chosen, "pair_id", "left_semi"), "calendar")
             .groupBy("pair_id").agg(F.avg("_n").alias("ticks_per_minute")))
    # One row per pair: checkpointed so the largest rate and the output
    # both come from one pass over the ticks.
    checkpoint_dir(rates.sparkSession)
    rates = rates.checkpoint(eager=True)
    top = rates.agg(F.max("ticks_per_minute")).scalar()
    return (rates.join(pairs.select("pair_id", "broker_id"), "pair_id", "left")
            .join(brokers.select("broker_id", "broker_name", "is_demo"), "broker_id", "left")
            .withColumn("ratio", F.col("ticks_per_minute") / top)
            .select("pair_id", "broker_id", "broker_name", "is_demo", "ticks_per_minute", "ratio"))


def latency_summary(ticks: DataFrame, pairs: DataFrame, brokers: DataFrame) -> DataFrame:
    """Receive minus broker time per broker: min, mean, max and tick count.

    Whole-second broker times make each delay up to 1 s too large.
    """
    delay = timefn.millis_between("recv_ts", "broker_ts")
    per_pair = (ticks.groupBy("pair_id")
                .agg(F.min(delay).alias("_min"), F.sum(delay).alias("_sum"),
                     F.max(delay).alias("_max"), F.count(F.lit(1)).alias("_n")))
    return (per_pair.join(pairs.select("pair_id", "broker_id"), "pair_id")
            .join(brokers.select("broker_id"), "broker_id", "left_semi")
            .groupBy("broker_id")
            .agg(F.min("_min").alias("min_delay_ms"),
                 (F.sum("_sum") / F.sum("_n")).cast("double").alias("avg_delay_ms"),
                 F.max("_max").alias("max_delay_ms"), F.sum("_n").alias("tick_count")))


def feed_quality_daily(ticks: DataFrame) -> DataFrame:
    """Per pair and broker date: ticks, bad ticks, ties, mean and max delay."""
    delay = timefn.millis_between("recv_ts", "broker_ts")
    return (ticks.groupBy("pair_id", F.to_date("broker_ts").alias("broker_date"))
            .agg(F.count(F.lit(1)).alias("tick_count"),
                 F.count(F.when(F.col("is_bad"), 1)).alias("bad_count"),
                 F.count(F.when(F.col("tick_no") > 0, 1)).alias("tie_count"),
                 F.avg(delay).alias("avg_delay_ms"), F.max(delay).alias("max_delay_ms")))


def ingest_throughput(quotes: DataFrame, seconds: int) -> DataFrame:
    """Quotes, active brokers and active feeds per interval of receive time.

    ``quotes`` are distinct raw quotes with valid zones and ``recv_ts``.
    Distinct counts are exact (``count(distinct)`` with a partial step).
    """
    return (quotes.groupBy(timefn.time_bucket("recv_ts", seconds).alias("interval_start"))
            .agg(F.count(F.lit(1)).alias("quotes"),
                 F.count_distinct(F.struct("broker_name", "broker_tz", "is_demo")).alias("brokers"),
                 F.count_distinct(F.struct("broker_name", "broker_tz", "is_demo", "symbol"))
                 .alias("feeds")))


def feed_gaps(ticks: DataFrame, min_gap_seconds: int) -> DataFrame:
    """Silent stretches of each pair: consecutive ticks (by receive time) further apart than
    ``min_gap_seconds``, with where the silence started and ended and its length.

    The previous tick comes from the blocked scan in ``ticks.previous_tick``,
    so a busy pair is spread over many tasks.
    """
    from tickframe.operators.ticks import previous_tick
    t = previous_tick(ticks.select("pair_id", "recv_ts", "tick_no"), ["recv_ts"])
    gap = F.unix_millis("recv_ts") - F.unix_millis(F.col("_prev.recv_ts"))
    return (t.filter(F.col("_prev").isNotNull() & (gap > F.lit(min_gap_seconds * 1000)))
            .select("pair_id", F.col("_prev.recv_ts").alias("gap_start"),
                    F.col("recv_ts").alias("gap_end"), (gap / 1000.0).alias("gap_seconds")))


def spread_profile(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Ask minus bid per pair and UTC hour of day: tick count, mean, largest and an
    approximate 95th percentile (bounded memory per group, mergeable across tasks)."""
    spread = (F.col("ask") - F.col("bid")).cast("double")
    return (ticks.groupBy("pair_id", F.hour("broker_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("ticks"), F.avg(spread).alias("mean_spread"),
                 F.max(spread).alias("max_spread"),
                 F.percentile_approx(spread, 0.95, accuracy).alias("p95_spread")))


def broker_zone_audit(raw: DataFrame) -> DataFrame:
    """Per broker and UTC date, the clock offset seen in its quotes beside that of its configured zone.

    A quote's offset is its broker clock minus its receive time, to the nearest
    quarter of an hour.  ``seen_offset`` is the most frequent one in minutes (the
    smallest if tied), ``zone_offset`` that of ``broker_tz`` at noon UTC, null if
    that is no IANA name.  Quotes with an unusable collector zone are left out.
    """
    received = timefn.wall_to_instant(timefn.truncate_ms("recv_local"), "machine_tz")
    ahead = F.col("broker_epoch") * F.lit(1000) - F.unix_millis("recv_ts") + F.lit(QUARTER_MS // 2)
    zone = F.when(timefn.is_region_zone("broker_tz"), F.col("broker_tz"))
    noon = F.to_timestamp(F.col("quote_date")) + F.expr("INTERVAL 12 HOURS")
    broker = ["broker_name", "broker_tz", "is_demo", "quote_date"]
    offsets = (raw.select("seq", *broker[:3], "machine_tz", "recv_local", "broker_epoch")
               .filter(timefn.is_region_zone("machine_tz")).dropDuplicates(["seq"])
               .withColumn("recv_ts", received)
               .withColumn("quote_date", F.to_date("recv_ts"))
               .withColumn("offset", ((ahead - F.pmod(ahead, F.lit(QUARTER_MS))) / 60_000).cast("int"))
               .groupBy(*broker, "offset").agg(F.count(F.lit(1)).alias("n")))
    return (offsets.groupBy(*broker)
            .agg(F.sum("n").alias("quotes"), F.max(F.struct("n", (-F.col("offset")).alias("least"))).alias("most"))
            .select(*broker, "quotes", (-F.col("most")["least"]).alias("seen_offset"),
                    ((F.unix_seconds(F.from_utc_timestamp(noon, zone)) - F.unix_seconds(noon)) / 60).cast("int").alias("zone_offset"))
            .withColumn("fits", F.coalesce(F.col("seen_offset") == F.col("zone_offset"), F.lit(False))))
