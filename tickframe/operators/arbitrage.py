"""Times at which one broker paid more for an instrument than another asked for it.

Each feed becomes a line of quote changes, cut into blocks of time with the open quote carried over
the border, so a busy feed is spread over many tasks.  Two feeds are only laid over each other in blocks
where the highest bid of one passes the lowest ask of the other; most blocks are settled by that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas

MICROS = 1_000_000


def instrument_feeds(pairs: DataFrame, pair_aliases: DataFrame, aliases: DataFrame) -> DataFrame:
    """alias, pair_id and broker_id: each pair once per name of its instrument."""
    return (pair_aliases.join(aliases.select("alias_id", "alias"), "alias_id")
            .join(pairs.select("pair_id", "broker_id"), "pair_id").select("alias", "pair_id", "broker_id").distinct())


def quote_changes(ticks: DataFrame, max_age: int) -> DataFrame:
    """pair_id, block, at, bid and ask: every change of a feed's quote, null prices standing for none.

    A quote stands until the feed's next tick, for ``max_age`` seconds at most.  Blocks are that long, so
    a quote passes one border at most, where it counts as a change again.  Times are microseconds.
    """
    width = max_age * MICROS
    t = ticks.select("pair_id", "tick_no", "bid", "ask", F.unix_micros("recv_ts").alias("at"))
    t = t.withColumn("block", F.floor(F.col("at") / width))
    later = t.groupBy("pair_id", (F.col("block") - 1).alias("block")).agg(F.min("at").alias("later"))
    follows = F.lead("at").over(Window.partitionBy("pair_id", "block").orderBy("at", "tick_no"))
    t = t.withColumn("next", follows).join(later, ["pair_id", "block"], "left").withColumn("next", F.coalesce("next", "later"))
    t = t.filter(F.col("next").isNull() | (F.col("next") > F.col("at")))
    border, ends = (F.col("block") + 1) * width, F.col("at") + width
    expires = F.col("next").isNull() | (F.col("next") > ends)
    stands = (F.col("bid") > 0) & (F.col("ask") > 0)

    def change(block: Column, at: Column, there) -> Column:
        return F.struct(block.alias("block"), at.alias("at"), *(F.when(there, F.col(c)).alias(c) for c in ("bid", "ask")))
    crosses = F.when(expires, ends).otherwise(F.col("next")) > border
    changes = F.array(change(F.col("block"), F.col("at"), stands), F.when(stands & crosses, change(F.col("block") + 1, border, F.lit(True))),
                      F.when(stands & expires, change(F.floor(ends / width), ends, F.lit(False))))
    return t.select("pair_id", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")).select("pair_id", "c.*")


def _joined(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Stretches that touch become one; ``starts`` to ``ends`` with the largest ``gap``."""
    order = Window.partitionBy(*keys).orderBy("starts")
    fresh = (F.coalesce(F.lag("ends").over(order) != F.col("starts"), F.lit(True))).cast("int")
    return (rows.withColumn("new", fresh).withColumn("n", F.sum("new").over(order)).groupBy(*keys, "n")
            .agg(F.min("starts").alias("starts"), F.max("ends").alias("ends"), F.max("gap").alias("gap")).drop("n"))


def arbitrage_windows(ticks: DataFrame, pairs: DataFrame, pair_aliases: DataFrame, aliases: DataFrame,
                      max_age: int = 600) -> DataFrame:
    """Longest unbroken times in which ``sell_pair_id`` bid more than ``buy_pair_id`` asked.

    Feeds are compared if they share an alias name and belong to different brokers.  Of ticks with equal receive
    time the last counts; a price of 0 or less means no quote.
    """
    width = max_age * MICROS
    feeds = instrument_feeds(pairs, pair_aliases, aliases)
    changes = quote_changes(ticks.join(feeds.select("pair_id").distinct(), "pair_id", "left_semi"), max_age)
    ranges = changes.groupBy("pair_id", "block").agg(F.max("bid").alias("high"), F.min("ask").alias("low")).join(feeds, "pair_id")
    buy = ranges.select("alias", "block", F.col("pair_id").alias("buy_pair_id"), F.col("broker_id").alias("buyer"), "low")
    sell = ranges.select("alias", "block", F.col("pair_id").alias("sell_pair_id"), F.col("broker_id").alias("seller"), "high")
    keys = ["alias", "buy_pair_id", "sell_pair_id"]
    chosen = buy.join(sell, ["alias", "block"]).filter("buyer <> seller and high > low").select(*keys, "block")
    sides = [chosen.join(changes.withColumnRenamed("pair_id", f"{side}_pair_id"), [f"{side}_pair_id", "block"])
             .select(*keys, "block", "at", *(F.struct(F.col(c).alias("price")).alias(s) if s == side else F.lit(None).cast(
                 f"struct<price:{schemas.PRICE.simpleString()}>").alias(s) for s, c in (("buy", "ask"), ("sell", "bid"))))
             for side in ("buy", "sell")]
    block = Window.partitionBy(*keys, "block").orderBy("at")
    now = block.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.last("sell", ignorenulls=True).over(now)["price"] - F.last("buy", ignorenulls=True).over(now)["price"]
    states = sides[0].unionByName(sides[1]).select(
        *keys, "block", F.col("at").alias("starts"), F.coalesce(F.lead("at").over(block), (F.col("block") + 1) * width).alias("ends"), gap.alias("gap"))
    inside = _joined(states.filter("gap > 0 and ends > starts"), [*keys, "block"])
    return _joined(inside.drop("block"), keys).select(
        *keys, F.timestamp_micros("starts").alias("start_ts"), F.timestamp_micros("ends").alias("end_ts"), F.col("gap").alias("max_gap"))
