"""The broker / instrument catalog: get-or-create, lookups and maintenance.

Catalog tables are dimensions: one row per broker, feed, alias or timeframe.
New ids are the table's largest id plus 1, 2, ... in a stated order, which
is stable across reruns (never ``monotonically_increasing_id``).  The
numbering window runs over the *new* catalog rows only (one row per new
broker, feed or alias after aggregation), never over quotes or ticks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe import schemas
from tickframe.functions import decimals, timefn


def _run_time(run_time) -> Column:
    return F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")


def next_ids(new: DataFrame, existing: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Number ``new`` rows as max(existing id) + 1, 2, ... in ``order``."""
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    w = Window.orderBy(*order)
    return new.withColumn(id_col, (top + F.row_number().over(w)).cast("int"))


def accepted_quotes(raw: DataFrame) -> DataFrame:
    """Quotes whose broker and collector zones are IANA names."""
    return raw.filter(timefn.is_region_zone("broker_tz") & timefn.is_region_zone("machine_tz"))


def first_quotes(raw: DataFrame) -> DataFrame:
    """The first accepted quote of every feed (feed columns, seq, zones, point, digits).

    Registration only needs each feed's first seq and first point and
    digits, so it can run on this one-row-per-feed summary instead of on
    all quotes; ``new_brokers``, ``new_pairs`` and ``batch_pair_ids`` give
    the same result on it as on the quotes.
    """
    # Numbers alone keep the aggregate over all quotes hash-based; the collector's zone is text, so it is a key there.
    by_zone = (accepted_quotes(raw).groupBy(*schemas.FEED_COLUMNS, "machine_tz")
               .agg(F.min_by("point", "seq").alias("point"), F.min_by("digits", "seq").alias("digits"), F.min("seq").alias("seq")))
    first = F.min_by(F.struct("seq", "machine_tz", "point", "digits"), "seq").alias("_q")
    return (by_zone.groupBy(*schemas.FEED_COLUMNS).agg(first)
            .select(*schemas.FEED_COLUMNS, "_q.seq", "_q.machine_tz", "_q.point", "_q.digits"))


def new_brokers(raw: DataFrame, brokers: DataFrame, run_time=None) -> DataFrame:
    """Broker rows to create: (name, zone, is_demo) of accepted quotes not in the catalog.

    Matching is exact on all three values; a catalog row with null is_demo
    matches nothing.  Ids follow each new broker's smallest seq.
    """
    seen = (accepted_quotes(raw).groupBy(*schemas.BROKER_KEY)
            .agg(F.min("seq").alias("_first")))
    missing = seen.join(brokers.select(*schemas.BROKER_KEY), schemas.BROKER_KEY, "left_anti")
    numbered = next_ids(missing, brokers, "broker_id", ["_first"] + schemas.BROKER_KEY)
    return numbered.select("broker_id", *schemas.BROKER_KEY,
                           _run_time(run_time).alias("created_at"))


def register_brokers(raw: DataFrame, brokers: DataFrame, run_time=None) -> DataFrame:
    """The whole broker table after get-or-create for every accepted quote feed."""
    return brokers.select(*schemas.BROKERS.fieldNames()).unionByName(
        new_brokers(raw, brokers, run_time))


def broker_ids(brokers: DataFrame) -> DataFrame:
    """Lowest broker id per exact (name, zone, is_demo)."""
    return brokers.groupBy(*schemas.BROKER_KEY).agg(F.min("broker_id").alias("broker_id"))


def quote_pairs(raw: DataFrame, brokers: DataFrame) -> DataFrame:
    """Accepted quotes with the broker id of their (registered) broker."""
    return accepted_quotes(raw).join(broker_ids(brokers), schemas.BROKER_KEY)


def new_pairs(raw: DataFrame, brokers: DataFrame, pairs: DataFrame, run_time=None) -> DataFrame:
    """Pair rows to create for accepted quotes; ``brokers`` must be registered already.

    point and digits come from the pair's quote with the smallest seq.
    """
    seen = (quote_pairs(raw, brokers).groupBy("broker_id", "symbol")
            .agg(F.min("seq").alias("_first"),
                 F.min_by(F.struct("point", "digits"), "seq").alias("_pd")))
    missing = seen.join(pairs.select("broker_id", "symbol"), ["broker_id", "symbol"], "left_anti")
    numbered = next_ids(missing, pairs, "pair_id", ["_first", "broker_id", "symbol"])
    return numbered.select(
        "pair_id", "broker_id", "symbol",
        decimals.round_price(F.col("_pd.point")).alias("point"),
        decimals.round_price(F.col("_pd.digits")).alias("digits"),
        _run_time(run_time).alias("created_at"))


def register_pairs(raw: DataFrame, brokers: DataFrame, pairs: DataFrame,
                   run_time=None) -> DataFrame:
    """The whole pair table after get-or-create (brokers registered first)."""
    registered = register_brokers(raw, brokers, run_time)
    return pairs.select(*schemas.PAIRS.fieldNames()).unionByName(
        new_pairs(raw, registered, pairs, run_time))


def batch_pair_ids(raw: DataFrame, brokers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct pair ids of the accepted quotes (catalog already registered)."""
    return (quote_pairs(raw, brokers).select("broker_id", "symbol").distinct()
            .join(pairs.select("pair_id", "broker_id", "symbol"), ["broker_id", "symbol"])
            .select("pair_id").distinct())


def alias_links_for(scope: DataFrame, pairs: DataFrame, aliases: DataFrame,
                    links: DataFrame, run_time=None) -> tuple[DataFrame, DataFrame]:
    """New aliases and new links for pairs in ``scope`` (pair_id) lacking a link.

    Such a pair links to the lowest alias id named exactly like its symbol,
    or to a new alias per missing symbol (ids in ascending symbol order).
    """
    unlinked = (scope.join(links.select("pair_id").distinct(), "pair_id", "left_anti")
                .join(pairs.select("pair_id", "symbol"), "pair_id"))
    by_name = aliases.groupBy(F.col("alias").alias("symbol")).agg(F.min("alias_id").alias("alias_id"))
    missing_names = (unlinked.select("symbol").distinct()
                     .join(by_name.select("symbol"), "symbol", "left_anti"))
    created = next_ids(missing_names, aliases, "alias_id", ["symbol"]).select(
        "alias_id", F.col("symbol").alias("alias"), _run_time(run_time).alias("created_at"))
    names = by_name.unionByName(created.select(F.col("alias").alias("symbol"), "alias_id"))
    new_links = unlinked.join(names, "symbol").select("pair_id", "alias_id")
    return created, new_links


def register_aliases(scope: DataFrame, pairs: DataFrame, aliases: DataFrame,
                     links: DataFrame, run_time=None) -> tuple[DataFrame, DataFrame]:
    """(alias table, link table) after linking the unlinked pairs in ``scope``."""
    created, new_links = alias_links_for(scope, pairs, aliases, links, run_time)
    all_aliases = aliases.select(*schemas.ALIASES.fieldNames()).unionByName(created)
    all_links = links.select("pair_id", "alias_id").unionByName(new_links).distinct()
    return all_aliases, all_links


def resolve_alias(brokers: DataFrame, pairs: DataFrame, links: DataFrame,
                  aliases: DataFrame, broker_id: int, symbol: str) -> DataFrame:
    """Aliases linked to the pair of ``broker_id`` and ``symbol`` (exact)."""
    pair = (pairs.filter((F.col("broker_id") == broker_id) & (F.col("symbol") == symbol))
            .join(brokers.select("broker_id"), "broker_id", "left_semi"))
    return (pair.select("pair_id").join(links, "pair_id")
            .join(aliases.select("alias_id", "alias"), "alias_id")
            .select("pair_id", "alias_id", "alias").distinct())


def reassign_alias(pairs: DataFrame, aliases: DataFrame, links: DataFrame,
                   alias: str, symbols: Iterable[str], run_time=None) -> tuple[DataFrame, DataFrame]:
    """Point every link of the listed symbols, at all brokers, to one alias.

    The target is the lowest alias id with exactly that name, or a new alias
    (max id + 1).  Returns (new alias rows, whole link table after).
    """
    symbols = list(symbols)
    found = aliases.filter(F.col("alias") == alias).agg(F.min("alias_id"))
    top = aliases.agg(F.coalesce(F.max("alias_id"), F.lit(0)))
    target_id = F.coalesce(found.scalar(), top.scalar() + 1).cast("int")
    created = (found.toDF("_found").filter(F.col("_found").isNull())
               .select(target_id.alias("alias_id"), F.lit(alias).alias("alias"),
                       _run_time(run_time).alias("created_at")))
    moved = pairs.filter(F.col("symbol").isin(symbols)).select("pair_id")
    kept = links.join(moved, "pair_id", "left_anti").select("pair_id", "alias_id")
    relinked = moved.select("pair_id", target_id.alias("alias_id"))
    return created, kept.unionByName(relinked).distinct()


def apply_timeframe_template(timeframes: DataFrame, pairs: DataFrame,
                             pair_ids, run_time=None,
                             template_pair: int = schemas.TEMPLATE_PAIR_ID) -> DataFrame:
    """New timeframe rows copying the template pair's lengths to ``pair_ids``.

    ``pair_ids`` is a DataFrame with a ``pair_id`` column or a list of ids.
    Lengths a pair already has are skipped; each new row takes the name of
    the lowest template timeframe id of that length.  Ids continue from the
    table's maximum in (pair_id, seconds) order.  Unknown pairs are ignored.
    The template's lengths (one pair's timeframes, a handful of rows) are
    read once and attached to every pair as a literal array, so the pairs
    are never joined to the template as a product.
    """
    if not isinstance(pair_ids, DataFrame):
        spark = timeframes.sparkSession
        pair_ids = spark.createDataFrame([(int(p),) for p in set(pair_ids)], "pair_id int")
    template = (timeframes.filter(F.col("pair_id") == template_pair)
                .groupBy("seconds").agg(F.min_by("name", "timeframe_id").alias("name"))
                .orderBy("seconds").collect())
    lengths = F.array(*[F.struct(F.lit(int(r["seconds"])).alias("seconds"),
                                 F.lit(r["name"]).alias("name")) for r in template]) \
        if template else F.array().cast("array<struct<seconds:int,name:string>>")
    candidates = (pair_ids.select("pair_id").distinct()
                  .join(pairs.select("pair_id"), "pair_id", "left_semi")
                  .select("pair_id", F.explode(lengths).alias("_t"))
                  .select("pair_id", "_t.seconds", "_t.name"))
    missing = candidates.join(timeframes.select("pair_id", "seconds"),
                              ["pair_id", "seconds"], "left_anti")
    numbered = next_ids(missing, timeframes, "timeframe_id", ["pair_id", "seconds"])
    return numbered.select("timeframe_id", "pair_id", "seconds", "name",
                           _run_time(run_time).alias("created_at"))


def active_catalog(brokers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Brokers with their pairs, without the seeded template broker."""
    real = brokers.filter(~((F.col("broker_id") == schemas.TEMPLATE_BROKER_ID)
                            | (F.col("broker_name") == schemas.TEMPLATE_BROKER_NAME)))
    return (real.select("broker_id", "broker_name", "broker_tz", "is_demo")
            .join(pairs.select("broker_id", "pair_id", "symbol", "point", "digits"), "broker_id")
            .select("broker_id", "broker_name", "broker_tz", "is_demo", "pair_id",
                    "symbol", "point", "digits"))


def seed_catalog(spark, created_at="2000-01-01 00:00:00") -> dict[str, DataFrame]:
    """Seed rows of a new store: aliases, the template broker, pair, link and timeframes."""
    ts = F.lit(created_at).cast("timestamp")
    # Seed alias names, in id order 1-7.
    alias_names = ["DUMMY", "SPX", "DOW", "DAX", "NAS100", "Gold", "Silver"]
    # Template timeframes: name and length in seconds, in id order 1-10.
    frames = [("S30", 30), ("M1", 60), ("M5", 300), ("M15", 900), ("M30", 1800),
              ("H1", 3600), ("H4", 14400), ("H8", 28800), ("D1", 86400), ("W1", 604800)]
    aliases = spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(alias_names)], "alias_id INT, alias STRING"
    ).withColumn("created_at", ts)
    brokers = spark.createDataFrame(
        [(1, schemas.TEMPLATE_BROKER_NAME, "UTC", True)],
        "broker_id INT, broker_name STRING, broker_tz STRING, is_demo BOOLEAN",
    ).withColumn("created_at", ts)
    pairs = spark.createDataFrame([(1, 1, "DUMMY")], "pair_id INT, broker_id INT, symbol STRING").select(
        "pair_id", "broker_id", "symbol", F.lit(1).cast(schemas.PRICE).alias("point"),
        F.lit(0).cast(schemas.PRICE).alias("digits"), ts.alias("created_at"))
    links = spark.createDataFrame([(1, 1)], "pair_id INT, alias_id INT")
    timeframes = spark.createDataFrame(
        [(i + 1, 1, s, n) for i, (n, s) in enumerate(frames)],
        "timeframe_id INT, pair_id INT, seconds INT, name STRING").withColumn("created_at", ts)
    trade_types = spark.createDataFrame(
        [(0, "OP_BUY", "Buy at market"), (1, "OP_SELL", "Sell at market"),
         (2, "OP_BUYLIMIT", "Pending buy below the market"),
         (3, "OP_SELLLIMIT", "Pending sell above the market"),
         (4, "OP_BUYSTOP", "Pending buy above the market"),
         (5, "OP_SELLSTOP", "Pending sell below the market")],
        "trade_type INT, code STRING, description STRING")
    return {"aliases": aliases, "brokers": brokers, "pairs": pairs, "pair_aliases": links,
            "timeframes": timeframes, "trade_types": trade_types}
