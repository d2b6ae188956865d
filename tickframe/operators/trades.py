"""The trade ledger: typed trades and scale-in / scale-out links.

Raw trade rows are deduplicated, checked against the six order types and
reduced to one row per ticket.  Choosing a ticket's row is a window per
ticket (a handful of rows each), and the order-type check is a join with the
fixed-size type table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import decimals

PRICE_COLUMNS = ["open_price", "close_price", "sl_price", "tp_price"]


def _lot() -> F.Column:
    return decimals.round_exact("lot_size", 38, 4)


def trade_reject_reason(types: DataFrame) -> F.Column:
    """Reason a raw trade row is rejected (needs ``_known`` from a join with types)."""
    lot = _lot()
    return (F.when(F.col("trade_type").isNull(), F.lit("missing type"))
            .when(F.col("_known").isNull(), F.lit("unknown type"))
            .when(F.col("lot_size").isNull(), F.lit("missing lot"))
            .when(lot.isNull() | (lot < 0) | (lot > F.lit(9.9999).cast("decimal(5,4)")),
                  F.lit("lot out of range")))


def load_trades(rows: DataFrame, types: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Typed trades, one per ticket, and the rejected rows with their reason.

    Exact repeats count once.  A row is rejected for a null or unknown type
    or a lot that is null, negative or above 9.9999 after rounding half up to
    4 places.  Per ticket the kept row is the one with the latest close time
    (rows with a close time first), then the largest open price.  A null
    open time becomes ``now``; null prices become 0; prices are rounded half
    up to 5 places.
    """
    distinct = rows.select(*schemas.TRADE_ROWS.fieldNames()).distinct()
    known = types.select(F.col("trade_type"), F.lit(True).alias("_known")).distinct()
    checked = (distinct.join(known, "trade_type", "left")
               .withColumn("reason", trade_reject_reason(types)))
    rejects = checked.filter(F.col("reason").isNotNull()).drop("_known")
    accepted = checked.filter(F.col("reason").isNull())
    w = Window.partitionBy("ticket_id").orderBy(
        F.col("close_time").isNull().asc(), F.col("close_time").desc(),
        F.col("open_price").desc_nulls_last(), F.col("open_time").desc_nulls_last(),
        F.col("lot_size").desc_nulls_last())
    chosen = (accepted.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1))
    prices = [F.coalesce(decimals.round_exact(c, 19, 5), F.lit(0).cast(schemas.TRADE_PRICE))
              .cast(schemas.TRADE_PRICE).alias(c) for c in PRICE_COLUMNS]
    trades = chosen.select(
        "ticket_id", "trade_type",
        F.coalesce(F.col("open_time"), F.lit(now).cast("timestamp_ntz")).alias("open_time"),
        "expiration_time",
        _lot().cast(schemas.LOT).alias("lot_size"),
        "close_time", *prices)
    return trades, rejects


def load_scale_links(links: DataFrame, trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scale-in and scale-out links whose original ticket is an accepted trade.

    ``kind`` is trimmed and compared without case; other kinds are rejected,
    as are links to unknown original tickets.  Repeated links appear once.
    Returns (links with kind 'in' or 'out', rejects with a reason).
    """
    norm = links.withColumn("kind", F.lower(F.trim("kind")))
    valid_kind = F.col("kind").isin("in", "out")
    known = trades.select(F.col("ticket_id").alias("orig_ticket_id"),
                          F.lit(True).alias("_orig"))
    marked = norm.join(known, "orig_ticket_id", "left")
    reason = (F.when(~valid_kind, F.lit("unknown kind"))
              .when(F.col("_orig").isNull(), F.lit("unknown original ticket")))
    marked = marked.withColumn("reason", reason)
    kept = (marked.filter(F.col("reason").isNull())
            .select("kind", "orig_ticket_id", "linked_ticket_id").distinct())
    rejects = marked.filter(F.col("reason").isNotNull()).select(
        "kind", "orig_ticket_id", "linked_ticket_id", "reason")
    return kept, rejects
