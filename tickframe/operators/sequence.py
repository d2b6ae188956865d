"""Ordered scans over feeds that stay parallel when one feed is huge.

Quote cleaning needs per-feed order: the previous quote, the highest receive
time so far, a running counter.  A window partitioned by feed alone would
put a hot feed (a tenth or a third of all rows) into one task.  Instead each
feed is cut into contiguous *blocks* of its order key, windows run per
(feed, block), and a small per-block summary carries state from block to
block:

1. per block, aggregate what the next blocks need (last row, count, max);
2. a window over the summaries (one row per block, so small) turns those into
   exclusive prefixes;
3. the prefixes are joined back on (feed, block) and combined with the
   in-block window values.

Rows are shuffled once, by (feed, block), for all in-block windows; what a
later step needs of them is written, and the summaries, which are small, are
sent to the rows.  Results do not depend on the block size; tests run with
tiny blocks to cross edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import timefn

FEED = "_feed"
BLOCK = "_blk"

DEFAULT_BLOCK_ROWS = 1 << 20


def order_key_for(ticks: DataFrame) -> Column:
    """``timefn.order_key`` in the cheapest form that is right for these ticks (reads their largest number)."""
    most = ticks.agg(F.max("tick_no")).first()[0]
    return timefn.order_key(exact=most is not None and most >= timefn.SHORT_TICK_NO)


def with_feed_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pack the feed columns into one non-null struct key (nulls inside match)."""
    return df.withColumn(FEED, F.struct(*[F.col(c) for c in cols]))


def assign_seq_blocks(df: DataFrame, order: str = "seq",
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Add ``_blk``, the order key's block within its feed, and number the feeds.

    Block width is chosen per feed from its span and row count, so that a
    block holds about ``block_rows`` rows whatever the feed's size.  In the
    rows ``_feed`` becomes a number, since sorting by names and zones takes
    several times as long; the second result has ``_feed`` as it was and the
    number, ``_feed_no``.
    """
    feeds = materialize(df.groupBy(FEED)
                        .agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"),
                             F.count(F.lit(1)).alias("_n"))
                        .withColumn("_width", F.greatest(
                            F.lit(1).cast("long"),
                            F.ceil((F.col("_hi") - F.col("_lo") + F.lit(1)).cast("double")
                                   * F.lit(float(block_rows)) / F.col("_n")).cast("long")))
                        .select(FEED, "_lo", "_width", F.monotonically_increasing_id().alias("_feed_no")))
    rows = (df.join(feeds, FEED)
            .withColumn(BLOCK, F.floor((F.col(order) - F.col("_lo")) / F.col("_width")).cast("long"))
            .drop(FEED, "_lo", "_width").withColumnRenamed("_feed_no", FEED))
    return rows, feeds.select(FEED, "_feed_no")


def materialize(df: DataFrame) -> DataFrame:
    """Write rows to a new folder under the shared checkpoint folder and read them back.

    What several later steps read is computed once.  Spark also learns how large
    the result is before it plans them: a small summary is then sent to the rows
    it is joined with, instead of shuffling these by feed, which would put a hot
    feed into one task.
    """
    from tickframe.session import work_dir
    path = work_dir(df.sparkSession, "sequence")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def last_values(values: list[str], order: str | Column) -> Column:
    """Aggregate: a struct of ``values`` in the last row.

    One ``max_by`` for each keeps the aggregate hash-based; with a struct or text Spark sorts all rows.
    """
    return F.struct(*[F.max_by(v, order).alias(v) for v in values])


def _in_block(order: list[str]) -> Window:
    return Window.partitionBy(FEED, BLOCK).orderBy(*order)


def _over_blocks() -> Window:
    return Window.partitionBy(FEED).orderBy(BLOCK)


def _before_block() -> Window:
    return _over_blocks().rowsBetween(Window.unboundedPreceding, -1)


def previous_row(df: DataFrame, order: list[str], order_key: Column,
                 values: list[str], name: str = "_prev",
                 initial: DataFrame | None = None) -> DataFrame:
    """Add ``name``: struct of ``values`` of the previous row in feed order.

    Null for the first row of a feed, unless ``initial`` (columns ``_feed``
    and ``_last``, a struct of ``values``) gives the row before the first
    one, e.g. from an earlier run.  ``order_key`` must be a single orderable
    expression equal in order to ``order`` (used to pick each block's last
    row with a hash aggregate).
    """
    row = F.struct(*[F.col(v) for v in values])
    lagged = df.withColumn(name, F.lag(row).over(_in_block(order)))
    last = df.groupBy(FEED, BLOCK).agg(last_values(values, order_key).alias("_last"))
    if initial is not None:
        last = last.unionByName(initial.select(
            FEED, F.lit(-1).cast("long").alias(BLOCK), "_last"))
    carry = materialize(last.withColumn("_carry", F.lag("_last").over(_over_blocks()))
                        .select(FEED, BLOCK, "_carry"))
    return (lagged.join(carry, [FEED, BLOCK], "left")
            .withColumn(name, F.coalesce(F.col(name), F.col("_carry")))
            .drop("_carry"))


def same_values(a: Column, b: Column, fields: list[str]) -> Column:
    """Field-wise null-safe equality of two structs (NaN equals NaN)."""
    cond = F.lit(True)
    for f in fields:
        cond = cond & a[f].eqNullSafe(b[f])
    return cond


def drop_repeats(df: DataFrame, values: list[str], order: str = "seq",
                 initial: DataFrame | None = None) -> DataFrame:
    """Keep rows whose ``values`` differ from the previous row of the feed.

    Expects ``_feed`` and ``_blk``.  Replayed copies of a row (same order key)
    are dropped too, since a copy equals the row before it.  ``initial``
    (``_feed``, ``_last``) is the last row of an earlier run, if any.
    """
    with_prev = previous_row(df, [order], F.col(order), values, initial=initial)
    keep = F.col("_prev").isNull() | ~same_values(
        F.struct(*[F.col(v) for v in values]), F.col("_prev"), values)
    return with_prev.filter(keep).drop("_prev")


def flag_and_number(df: DataFrame, epoch: str, mark: str, order: str = "seq",
                    counted: str | None = None, initial: DataFrame | None = None) -> DataFrame:
    """Add ``is_bad`` and ``tick_no`` (high-water rule) in one pass.

    ``is_bad``: ``epoch`` strictly below the previous row's.  ``tick_no``: 0
    when ``mark`` (a long) exceeds every earlier mark of the feed, otherwise
    the previous numbered row's number plus one.  When ``counted`` names a
    boolean column, only those rows are numbered (the others get null and
    do not move the high-water mark) while all rows take part in ``is_bad``.
    ``initial`` carries an earlier run's end state per feed: ``_last_epoch``,
    ``_high`` (highest numbered mark) and ``_last_tick`` (number of the last
    numbered row).  Expects ``_feed`` and ``_blk``.
    """
    w = _in_block([order])
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    use = F.col(counted) if counted else F.lit(True)
    eff = F.when(use, F.col(mark))
    raised = use & (F.col("_lprev_max").isNull() | (F.col(mark) > F.col("_lprev_max")))
    # Numbers inside the block: of the row, of the last one that passed all earlier marks, and the highest mark.
    local = (df
             .withColumn("_li", F.sum(use.cast("long")).over(upto))
             .withColumn("_lprev_epoch", F.lag(epoch).over(w))
             .withColumn("_lprev_max", F.max(eff).over(w_before))
             .withColumn("_lraise", F.max(F.when(raised, F.col("_li"))).over(upto))
             .withColumn("_lmax", F.greatest("_lprev_max", eff)).drop("_lprev_max"))
    local = materialize(local)
    summary = (local.groupBy(FEED, BLOCK).agg(
        F.sum(use.cast("long")).alias("_cnt"),
        F.max_by(epoch, order).alias("_last_epoch"),
        F.max(eff).alias("_bmax"),
        F.max("_lraise").alias("_bfirst")))
    if initial is not None:
        # The earlier run, seen as one block before all others: its last
        # numbered row is the (_last_tick + 1)-th since its last reset.
        summary = summary.unionByName(initial.select(
            FEED, F.lit(-1).cast("long").alias(BLOCK),
            F.coalesce(F.col("_last_tick").cast("long") + 1, F.lit(0).cast("long")).alias("_cnt"),
            F.col("_last_epoch").cast("long").alias("_last_epoch"),
            F.col("_high").cast("long").alias("_bmax"),
            F.when(F.col("_last_tick").isNotNull(), F.lit(1).cast("long")).alias("_bfirst")))
    wb = _before_block()
    summary = (summary
               .withColumn("_cnt_before", F.coalesce(F.sum("_cnt").over(wb), F.lit(0)).cast("long"))
               .withColumn("_max_before", F.max("_bmax").over(wb))
               .withColumn("_epoch_before", F.lag("_last_epoch").over(_over_blocks())))
    summary = summary.withColumn(
        "_raise_at", F.when(F.col("_bmax").isNotNull() & (
            F.col("_max_before").isNull() | (F.col("_bmax") > F.col("_max_before"))),
            F.col("_cnt_before") + F.col("_bfirst")))
    carry = materialize(summary
                        .withColumn("_reset_before", F.max("_raise_at").over(wb))
                        .select(FEED, BLOCK, "_cnt_before", "_max_before", "_epoch_before", "_reset_before"))
    prev_epoch = F.coalesce(F.col("_lprev_epoch"), F.col("_epoch_before"))
    # The last row that passed all marks of its block reset the number if it passed those of earlier blocks too.
    reset_here = F.col("_max_before").isNull() | (F.col("_lmax") > F.col("_max_before"))
    since = F.when(reset_here, F.col("_lraise")).otherwise(F.col("_reset_before") - F.col("_cnt_before"))
    return (local.join(carry, [FEED, BLOCK], "left")
            .withColumn("is_bad", F.coalesce(F.col(epoch) < prev_epoch, F.lit(False)))
            .withColumn("tick_no", F.when(use, (F.col("_li") - since).cast("int")))
            .drop("_li", "_lprev_epoch", "_lraise", "_lmax", "_cnt_before",
                  "_max_before", "_epoch_before", "_reset_before"))


def number_by_run(df: DataFrame, mark: str, order: str = "seq") -> DataFrame:
    """Add ``tick_no`` that counts up while ``mark`` repeats and resets on change.

    Expects ``_feed`` and ``_blk``.
    """
    w = _in_block([order])
    local = (df.withColumn("_li", F.row_number().over(w).cast("long"))
             .withColumn("_lprev", F.lag(mark).over(w)))
    summary = local.groupBy(FEED, BLOCK).agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.max_by(mark, order).alias("_last_mark"),
        F.max(F.when(F.col("_li") == 1, F.col(mark))).alias("_first_mark"),
        F.max(F.when((F.col("_li") > 1) & ~F.col(mark).eqNullSafe(F.col("_lprev")),
                     F.col("_li"))).alias("_inner_change"))
    wb = _before_block()
    summary = (summary
               .withColumn("_cnt_before", F.coalesce(F.sum("_cnt").over(wb), F.lit(0)).cast("long"))
               .withColumn("_mark_before", F.lag("_last_mark").over(_over_blocks())))
    # Last change position inside each block: an inner change, else the
    # block's first row when it differs from the previous block's last mark.
    first_changes = F.col("_mark_before").isNull() | ~F.col("_first_mark").eqNullSafe(F.col("_mark_before"))
    summary = summary.withColumn(
        "_change_at", F.col("_cnt_before") + F.coalesce(
            F.col("_inner_change"), F.when(first_changes, F.lit(1).cast("long"))))
    carry = (summary.withColumn("_change_before", F.max("_change_at").over(wb))
             .select(FEED, BLOCK, "_cnt_before", "_mark_before", "_change_before"))
    joined = local.join(carry, [FEED, BLOCK], "left")
    prev_mark = F.when(F.col("_li") > 1, F.col("_lprev")).otherwise(F.col("_mark_before"))
    first_of_feed = (F.col("_li") == 1) & F.col("_cnt_before").eqNullSafe(F.lit(0))
    joined = (joined.withColumn("_idx", F.col("_cnt_before") + F.col("_li"))
              .withColumn("_chg", first_of_feed | ~F.col(mark).eqNullSafe(prev_mark)))
    last_change = F.greatest(
        F.max(F.when(F.col("_chg"), F.col("_idx"))).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        F.col("_change_before"))
    return (joined.withColumn("tick_no", (F.col("_idx") - last_change).cast("int"))
            .drop("_li", "_lprev", "_cnt_before", "_mark_before", "_change_before",
                  "_idx", "_chg"))
