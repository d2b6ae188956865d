"""The error and drift of brokers' clocks, apart from the delay of the network.

The network only ever adds delay, so a feed's clock shows in the lower edge of its delays over time: the lower
convex hull.  Hulls of single days are merged into the hull of a whole feed, so no task sees more than a day's seconds of a feed,
and the result doesn't depend on how the ticks were cut.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def lower_hull(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners of the lower convex hull, from left to right; exact for any whole numbers."""
    hull: list[tuple[int, int]] = []
    for x, y in sorted(points):
        if hull and hull[-1][0] == x:
            continue
        while len(hull) > 1 and (hull[-1][1] - hull[-2][1]) * (x - hull[-2][0]) >= (y - hull[-2][1]) * (hull[-1][0] - hull[-2][0]):
            hull.pop()
        hull.append((x, y))
    return hull


def _points(rows: pd.DataFrame) -> list[tuple[int, int]]:
    return list(zip(map(int, rows["at"]), map(int, rows["delay"])))


def _day_hull(rows: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(lower_hull(_points(rows)), columns=["at", "delay"])
    out.insert(0, "pair_id", rows["pair_id"].iloc[0])
    return out


def _clock_line(key: tuple, corners: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """The line under all ticks that is highest at their mean time; the flattest if there are several."""
    total = totals.iloc[0]
    start, count = int(total["start"]), int(total["n"])
    middle = start + Fraction(int(total["later"]), count)
    hull = lower_hull(_points(corners))
    edges = [(a, Fraction(b[1] - a[1], b[0] - a[0])) for a, b in zip(hull, hull[1:]) if a[0] <= middle <= b[0]]
    # Two edges meet at the mean time if it falls on a corner; any slope between theirs will do there.
    slopes = [slope for _, slope in edges]
    slope = max(min(slopes), min(max(slopes), Fraction(0))) if slopes else Fraction(0)
    x, y = edges[0][0] if edges else hull[0]
    height = y + (edges[0][1] if edges else 0) * (middle - x)
    return pd.DataFrame({"pair_id": [key[0]], "start": [start], "offset_ms": [float(height - slope * (middle - start))],
                         "drift_ms_per_day": [float(slope * DAY_MS)], "network_ms": [float(Fraction(int(total["delays"]), count) - height)]})


def clock_drift(ticks: DataFrame) -> DataFrame:
    """Per pair: the error of its broker's clock at the first tick, its drift and the mean delay above that.

    ``drift_ms_per_day`` is positive if the clock loses time.  Bad ticks are left out.  The network's smallest delay can't be told from
    the clock's error and is part of ``offset_ms``.
    """
    t = ticks.filter(~F.col("is_bad")).select("pair_id", F.unix_millis("recv_ts").alias("at"), F.unix_millis("broker_ts").alias("broker"))
    t = t.withColumn("delay", F.col("at") - F.col("broker"))
    whole = "decimal(38,0)"
    totals = (t.groupBy("pair_id").agg(F.min("at").alias("start"), F.count("*").alias("n"), F.sum(F.col("at").cast("decimal(20,0)")).alias("sum"),
                                       F.sum(F.col("delay").cast("decimal(20,0)")).alias("delays"))
              .select("pair_id", "start", "n", (F.col("sum") - F.col("start").cast("decimal(20,0)") * F.col("n")).cast(whole).alias("later"), "delays"))
    # Within one second of the broker's clock, delay grows with time: only its ends can touch the hull.
    ends = t.groupBy("pair_id", "broker").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    seconds = ends.select("pair_id", "broker", F.explode(F.array_distinct(F.array("low", "high"))).alias("at"))
    corners = (seconds.select("pair_id", F.floor(F.col("at") / DAY_MS).alias("day"), "at", (F.col("at") - F.col("broker")).alias("delay"))
               .groupBy("pair_id", "day").applyInPandas(_day_hull, "pair_id int, at long, delay long"))
    lines = corners.groupBy("pair_id").cogroup(totals.groupBy("pair_id")).applyInPandas(
        _clock_line, "pair_id int, start long, offset_ms double, drift_ms_per_day double, network_ms double")
    return lines.select("pair_id", F.timestamp_millis("start").alias("start_ts"), "offset_ms", "drift_ms_per_day", "network_ms")
