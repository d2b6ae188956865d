"""Referential integrity of the store: cascades and constraint reports.

The foreign-key tree of the market tables::

    brokers -> pairs -> pair_aliases, ticks, timeframes -> candles
    aliases -> pair_aliases

Cascades work with key sets: the removed (or re-keyed) ids of each parent
are a small set that the big child tables meet in a semi/anti join, which
Spark broadcasts when the set is small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schemas

KEYS = {
    "brokers": ["broker_id"],
    "pairs": ["pair_id"],
    "aliases": ["alias_id"],
    "pair_aliases": ["pair_id", "alias_id"],
    "ticks": ["pair_id", "recv_ts", "tick_no"],
    "timeframes": ["timeframe_id"],
    "candles": ["timeframe_id", "bucket_start"],
}

# (child table, child column, parent table, parent column)
REFERENCES = [
    ("pairs", "broker_id", "brokers", "broker_id"),
    ("pair_aliases", "pair_id", "pairs", "pair_id"),
    ("pair_aliases", "alias_id", "aliases", "alias_id"),
    ("ticks", "pair_id", "pairs", "pair_id"),
    ("timeframes", "pair_id", "pairs", "pair_id"),
    ("candles", "timeframe_id", "timeframes", "timeframe_id"),
]

# Required (non-null) columns beyond the keys.
REQUIRED = {"pairs": ["pair_id", "broker_id"], "ticks": ["pair_id"],
            "timeframes": ["pair_id"], "candles": ["timeframe_id"]}

# Longest allowed text, in characters, per (table, column).
MAX_LENGTH = {("brokers", "broker_name"): 256, ("brokers", "broker_tz"): 256,
              ("pairs", "symbol"): 16, ("aliases", "alias"): 128, ("timeframes", "name"): 128}


def _ids(spark: SparkSession, values: Iterable, col: str, dtype: str = "int") -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{col} {dtype}")


def cascade_delete(spark: SparkSession, tables: dict[str, DataFrame], table: str,
                   keys: Iterable) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove rows of ``table`` with the given key values and all their dependants.

    Returns (the remaining tables, per-table counts of removed rows).
    """
    if table not in ("brokers", "pairs", "aliases", "timeframes"):
        raise ValueError("cascades start at brokers, pairs, aliases or timeframes")
    col = KEYS[table][0]
    t = tables
    # Rows that refer to keys the table never had are no dependants.
    gone = {table: t[table].select(col).join(_ids(spark, keys, col), col, "left_semi").distinct()}
    if table == "brokers":
        gone["pairs"] = t["pairs"].join(gone["brokers"], "broker_id", "left_semi").select("pair_id")
    if "pairs" in gone:
        gone["timeframes"] = (t["timeframes"].join(gone["pairs"], "pair_id", "left_semi")
                              .select("timeframe_id"))
    removed = {}
    kept = dict(t)
    for name in ("brokers", "pairs", "aliases", "timeframes"):
        if name in gone:
            k = KEYS[name][0]
            removed[name] = t[name].join(gone[name], k, "left_semi")
            kept[name] = t[name].join(gone[name], k, "left_anti")
    link_gone = F.lit(False)
    links = t["pair_aliases"]
    lk = links
    if "pairs" in gone:
        lk = lk.join(gone["pairs"].withColumn("_gp", F.lit(True)), "pair_id", "left")
        link_gone = link_gone | F.col("_gp").isNotNull()
    if "aliases" in gone:
        lk = lk.join(gone["aliases"].withColumn("_ga", F.lit(True)), "alias_id", "left")
        link_gone = link_gone | F.col("_ga").isNotNull()
    lk = lk.withColumn("_gone", link_gone)
    removed["pair_aliases"] = lk.filter("_gone").select("pair_id", "alias_id")
    kept["pair_aliases"] = lk.filter(~F.col("_gone")).select("pair_id", "alias_id")
    if "pairs" in gone:
        removed["ticks"] = t["ticks"].join(gone["pairs"], "pair_id", "left_semi")
        kept["ticks"] = t["ticks"].join(gone["pairs"], "pair_id", "left_anti")
    if "timeframes" in gone:
        removed["candles"] = t["candles"].join(gone["timeframes"], "timeframe_id", "left_semi")
        kept["candles"] = t["candles"].join(gone["timeframes"], "timeframe_id", "left_anti")
    counts = None
    for name in schemas.STORE_TABLES:
        c = (removed[name].agg(F.count(F.lit(1)).alias("rows_deleted"))
             .select(F.lit(name).alias("table_name"), "rows_deleted")
             if name in removed else
             spark.createDataFrame([(name, 0)], "table_name string, rows_deleted bigint"))
        counts = c if counts is None else counts.unionByName(c)
    return kept, counts


def _check_mapping(spark: SparkSession, parent: DataFrame, col: str, mapping: dict) -> DataFrame:
    """The mapping as a DataFrame; raises if it merges ids or hits an existing id."""
    news = list(mapping.values())
    if len(set(news)) != len(news):
        raise ValueError("the mapping merges ids")
    m = spark.createDataFrame([(int(o), int(n)) for o, n in mapping.items()],
                              f"{col} int, _new int")
    hits = m.join(parent.select(F.col(col).alias("_new")), "_new", "left_semi").count()
    if hits:
        raise ValueError("the mapping hits an existing id")
    return m


def cascade_rekey(spark: SparkSession, tables: dict[str, DataFrame], table: str,
                  mapping: dict) -> tuple[dict[str, DataFrame], DataFrame]:
    """Give parent rows new ids and rewrite every referring column.

    Returns (the rewritten tables, per-table counts of rows whose id changed).
    """
    col = KEYS[table][0]
    m = _check_mapping(spark, tables[table], col, mapping)
    out = dict(tables)
    changed = {}

    def remap(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        mm = m.withColumnRenamed(col, column)
        # The mapping comes from the caller's memory; sent to the rows, it spares a shuffle by the skewed id.
        j = df.join(F.broadcast(mm), column, "left")
        n = j.filter(F.col("_new").isNotNull())
        res = j.withColumn(column, F.coalesce("_new", column).cast("int")).drop("_new")
        return res.select(*df.columns), n

    targets = [(table, col)] + [(child, ccol) for child, ccol, parent, _ in REFERENCES if parent == table]
    for name, column in targets:
        out[name], n = remap(tables[name], column)
        changed[name] = n
    counts = None
    for name in schemas.STORE_TABLES:
        c = (changed[name].agg(F.count(F.lit(1)).alias("rows_changed"))
             .select(F.lit(name).alias("table_name"), "rows_changed")
             if name in changed else
             spark.createDataFrame([(name, 0)], "table_name string, rows_changed bigint"))
        counts = c if counts is None else counts.unionByName(c)
    return out, counts


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Report duplicate keys, orphans, nulls and over-long strings.

    One row per (kind, table, column, key value) with how many rows share it.
    """
    parts = []
    for name, key in KEYS.items():
        t = tables[name]
        kname = "|".join(key)
        dup = (t.groupBy(*key).agg(F.count(F.lit(1)).alias("count"))
               .filter(F.col("count") > 1)
               .select(F.lit("duplicate").alias("kind"), F.lit(name).alias("table_name"),
                       F.lit(kname).alias("column_name"), _key_text(key).alias("key_value"),
                       "count"))
        parts.append(dup)
        # All null checks of a table in one scan: rows with any null, one
        # output row per null column.
        checked = sorted(set(key) | set(REQUIRED.get(name, [])))
        any_null = F.lit(False)
        for c in checked:
            any_null = any_null | F.col(c).isNull()
        null_cols = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked]),
                             lambda x: x.isNotNull())
        nul = (t.filter(any_null)
               .select(_key_text(key).alias("key_value"), F.explode(null_cols).alias("column_name"))
               .groupBy("column_name", "key_value")
               .agg(F.count(F.lit(1)).alias("count"))
               .select(F.lit("null").alias("kind"), F.lit(name).alias("table_name"),
                       "column_name", "key_value", "count"))
        parts.append(nul)
    for child, ccol, parent, pcol in REFERENCES:
        orphans = (tables[child].filter(F.col(ccol).isNotNull())
                   .join(tables[parent].select(F.col(pcol).alias(ccol)), ccol, "left_anti")
                   .groupBy(F.col(ccol).cast("string").alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("count"))
                   .select(F.lit("orphan").alias("kind"), F.lit(child).alias("table_name"),
                           F.lit(ccol).alias("column_name"), "key_value", "count"))
        parts.append(orphans)
    for (name, c), limit in MAX_LENGTH.items():
        key = KEYS[name]
        long_ = (tables[name].filter(F.char_length(c) > limit)
                 .groupBy(_key_text(key).alias("key_value"))
                 .agg(F.count(F.lit(1)).alias("count"))
                 .select(F.lit("length").alias("kind"), F.lit(name).alias("table_name"),
                         F.lit(c).alias("column_name"), "key_value", "count"))
        parts.append(long_)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
