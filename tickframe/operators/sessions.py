"""Silence of feeds, counted in the hours in which their instruments are traded.

Weekly hours become merged stretches of open time with a running sum.  The open time between any two
instants is then the difference of two sums, each found by symbol and date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import timefn
from tickframe.operators import sequence

DAY = 86_400_000


def open_stretches(hours: DataFrame, first, last) -> DataFrame:
    """symbol, opens and closes (epoch milliseconds) of all trading hours on local dates from ``first`` to ``last``.

    Overlapping, touching and repeated hours are merged.  Wall times that don't exist or occur twice when clocks
    change are read as those of quotes are.  Rows with an unusable zone, weekday or range of minutes are ignored.
    """
    usable = (timefn.is_region_zone("zone") & F.col("weekday").between(1, 7) & (F.col("opens") >= 0)
              & (F.col("closes") <= 1440) & (F.col("opens") < F.col("closes")))
    days = F.filter(F.sequence(F.lit(first), F.lit(last)), lambda d: F.weekday(d) + 1 == F.col("weekday"))

    def instant(minutes: str) -> Column:
        wall = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col(minutes))
        return F.unix_millis(timefn.wall_to_instant(wall, "zone"))
    dated = hours.filter(usable).select("*", F.explode(days).alias("day"))
    rows = dated.select("symbol", instant("opens").alias("start"), instant("closes").alias("stop")).filter("start < stop")
    order = Window.partitionBy("symbol").orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = rows.withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    return (fresh.withColumn("n", F.sum("new").over(order)).groupBy("symbol", "n")
            .agg(F.min("start").alias("opens"), F.max("stop").alias("closes")).drop("n"))


def open_time(stretches: DataFrame, first, last) -> DataFrame:
    """For each symbol and UTC date: open milliseconds ``before`` it and the open ``parts`` of the date itself."""
    day = F.explode(F.sequence(F.floor(F.col("opens") / DAY), F.floor((F.col("closes") - 1) / DAY)))
    parts = stretches.withColumn("day", day).select("symbol", "day", F.struct(
        F.greatest("opens", F.col("day") * DAY).alias("opens"), F.least("closes", (F.col("day") + 1) * DAY).alias("closes")).alias("part"))
    every = F.sequence(F.unix_date(F.lit(first)).cast("long"), F.unix_date(F.lit(last)).cast("long"))
    none = F.lit(None).cast("struct<opens:bigint,closes:bigint>")
    closed = stretches.select("symbol").distinct().select("symbol", F.explode(every).alias("day"), none.alias("part"))
    days = parts.unionByName(closed).groupBy("symbol", "day").agg(
        F.collect_list("part").alias("parts"), F.coalesce(F.sum(F.expr("part.closes - part.opens")), F.lit(0)).alias("open"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("symbol", "day", "parts", F.coalesce(F.sum("open").over(earlier), F.lit(0)).alias("before"))


def session_gaps(ticks: DataFrame, pairs: DataFrame, hours: DataFrame, minutes: int = 60) -> DataFrame:
    """Consecutive ticks of a feed with more than ``minutes`` of open time between them.

    Only ticks that far apart on the clock are looked up, since open time is never longer.  Feeds
    whose symbol has no trading hours are left out.
    """
    least = minutes * 60_000
    t = ticks.select("pair_id", F.unix_millis("recv_ts").alias("at")).distinct()
    t = sequence.with_feed_key(t, ["pair_id"]).withColumn(sequence.BLOCK, F.floor(F.col("at") / DAY))
    gaps = (sequence.previous_row(t, ["at"], F.col("at"), ["at"]).select("pair_id", F.col("_prev.at").alias("start"), F.col("at").alias("stop"))
            .filter(F.col("stop") - F.col("start") > least).join(pairs.select("pair_id", "symbol"), "pair_id"))
    low, high = ticks.agg(F.min(F.to_date("recv_ts")), F.max(F.to_date("recv_ts"))).first()
    if low is None:
        return gaps.select("pair_id", F.timestamp_millis("start").alias("gap_start"), F.timestamp_millis("stop").alias("gap_end"), F.lit(0).cast("long").alias("open_ms"))
    # A local date can begin a day before or after the UTC date of the same name.
    first, last = F.date_sub(F.lit(low), 2), F.date_add(F.lit(high), 2)
    opened = open_time(open_stretches(hours, first, last), first, last)
    for end in ("start", "stop"):
        since = F.aggregate("parts", F.col("before"), lambda total, p: total + F.greatest(F.lit(0), F.least(F.col(end), p["closes"]) - p["opens"]))
        gaps = gaps.withColumn("day", F.floor(F.col(end) / DAY)).join(opened, ["symbol", "day"]).withColumn(f"open_{end}", since).drop("day", "parts", "before")
    return (gaps.withColumn("open_ms", F.col("open_stop") - F.col("open_start")).filter(F.col("open_ms") > least)
            .select("pair_id", F.timestamp_millis("start").alias("gap_start"), F.timestamp_millis("stop").alias("gap_end"), "open_ms"))
