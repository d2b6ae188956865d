"""By how much one feed's prices trail another's for the same instrument.

Two feeds move at different times, so their moves are never lined up on a grid.  Each product of two price changes
counts wherever both moves overlap, which a feed's price at the two ends of the other's move settles.  Time
is cut into blocks that also hold the last price before and the first one after them, so a block is worked out by
itself and a busy feed is spread over many tasks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.arbitrage import instrument_feeds

HOUR = 3_600_000_000
#: Ticks compared at all lags at once.
TICKS = 10_000


def overlapping_products(at: np.ndarray, before: np.ndarray, after: np.ndarray, times: np.ndarray, prices: np.ndarray,
                         shifts: np.ndarray) -> list[int]:
    """Per shift: sum of the products of one feed's changes with those of another that overlap them, over some of the first one's ticks.

    A tick at ``at`` ends the change ``before`` and starts the change ``after``.  The overlapping changes of the
    other feed add up to its next price at the end of a move less its last price at the start.
    """
    base = int(prices[0])  # keeps the products small
    prices = prices - base
    totals = [base * (int(before.sum()) - int(after.sum()))] * len(shifts)
    for k in range(0, len(at), TICKS):
        moved, ends, starts = at[k:k + TICKS] + shifts[:, None], before[k:k + TICKS], after[k:k + TICKS]
        ending = prices[np.minimum(np.searchsorted(times, moved), len(times) - 1)]
        starting = prices[np.maximum(np.searchsorted(times, moved, "right") - 1, 0)]
        if 2 * TICKS * max(map(int, (np.abs(ends).max(), np.abs(starts).max()))) * int(np.abs(prices).max()) >= 2**62:
            ends, starts = ends.astype(object), starts.astype(object)
        totals = [t + int(x) for t, x in zip(totals, (ending * ends - starting * starts).sum(1))]
    return totals


def feed_lags(ticks: DataFrame, pairs: DataFrame, pair_aliases: DataFrame, aliases: DataFrame,
              max_lag: int = 2000, step: int = 100, width: int = 6 * HOUR) -> DataFrame:
    """Per two feeds of an instrument at different brokers: the lag in milliseconds at which their prices move together most.

    ``lag_ms`` is positive if ``other_pair_id`` trails ``pair_id``, the smaller id; of equal lags the nearest to 0
    counts, then the positive one.  ``correlation`` is null if a feed's price never changed.  Bids of 0 or less are
    left out, and feeds with fewer than two receive times.  ``width`` is the length of a block in microseconds.
    """
    margin = max_lag * 1000
    if width < margin:
        raise ValueError("a block must be at least as long as the largest lag")
    feeds = instrument_feeds(pairs, pair_aliases, aliases)
    prices = (ticks.filter("bid > 0").join(feeds.select("pair_id").distinct(), "pair_id", "left_semi")
              .groupBy("pair_id", F.unix_micros("recv_ts").alias("at")).agg(F.max_by("bid", "tick_no").alias("bid"))
              .select("pair_id", "at", (F.col("bid") * 100_000).cast("long").alias("price")))

    def block(shift: int):
        return F.floor((F.col("at") + shift) / F.lit(width))
    moving = prices.groupBy("pair_id").agg(F.min("at").alias("l"), F.max("at").alias("h")).filter("l < h")
    feeds = feeds.join(moving.select("pair_id"), "pair_id")
    used = prices.select("pair_id", block(0).alias("block")).distinct().join(feeds, "pair_id").select("alias", "block").distinct()
    wanted = used.join(feeds, "alias").select("pair_id", "block").distinct()

    # The last price before each block and its margin, and the first one after them.
    point, none = F.struct("at", "price"), F.lit(None).cast("struct<at: bigint, price: bigint>")
    earlier = prices.groupBy("pair_id", (block(margin) + 1).alias("block")).agg(F.max(point).alias("earlier"))
    later = prices.groupBy("pair_id", (block(-margin) - 1).alias("block")).agg(F.min(point).alias("later"))
    ends = (earlier.select("*", none.alias("later"), F.lit(False).alias("wanted"))
            .unionByName(later.select("*", none.alias("earlier"), F.lit(False).alias("wanted")))
            .unionByName(wanted.select("*", none.alias("earlier"), none.alias("later"), F.lit(True).alias("wanted"))))
    up, down = (Window.partitionBy("pair_id").orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                for o in (F.asc("block"), F.desc("block")))
    ends = (ends.select("pair_id", "block", "wanted", F.last("earlier", True).over(up).alias("earlier"), F.last("later", True).over(down).alias("later"))
            .filter("wanted").select("pair_id", "block", F.explode(F.array("earlier", "later")).alias("p")).filter("p is not null"))
    inside = prices.select("pair_id", F.explode(F.sequence(block(-margin), block(margin))).alias("block"), point.alias("p"))
    points = (inside.unionByName(ends).join(feeds, "pair_id").join(used, ["alias", "block"], "left_semi")
              .select("alias", "block", "pair_id", "broker_id", "p.*"))

    lags = np.arange(-max_lag, max_lag + 1, step)

    def compared(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lines = {}
        for (pair, broker), line in rows.sort_values("at").groupby(["pair_id", "broker_id"]):
            times, values = line["at"].to_numpy(), line["price"].to_numpy()
            change = np.concatenate(([0], np.diff(values), [0]))
            own = times // width == key[1]
            squares = sum(int(c) ** 2 for c in change[1:][own])
            lines[pair] = broker, times, values, times[own], change[:-1][own], change[1:][own], squares
        out = []
        for a, b in combinations(sorted(lines), 2):
            (broker, _, _, at, before, after, mine), (other, times, values, *_, others) = lines[a], lines[b]
            if broker != other:
                totals = overlapping_products(at, before, after, times, values, lags * 1000)
                out += [(key[0], a, b, lag, str(total), str(mine), str(others)) for lag, total in zip(lags.tolist(), totals)]
        return pd.DataFrame(out, columns=["alias", "pair_id", "other_pair_id", "lag_ms", "total", "mine", "others"])

    found = points.groupBy("alias", "block").applyInPandas(
        compared, "alias string, pair_id int, other_pair_id int, lag_ms int, total string, mine string, others string")
    keys = ["alias", "pair_id", "other_pair_id"]
    sums = found.groupBy(*keys, "lag_ms").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "mine", "others")))
    best = sums.groupBy(*keys).agg(F.max_by(F.struct("lag_ms", "total", "mine", "others"), F.struct("total", -F.abs("lag_ms"), "lag_ms")).alias("b"))
    scale = F.sqrt(F.col("b.mine").cast("double") * F.col("b.others").cast("double"))
    return best.select(*keys, "b.lag_ms", F.when(scale > 0, F.col("b.total").cast("double") / scale).alias("correlation"))
