"""Whole positions from scaled trades, and changes of keys carried through the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.components import connected_components

#: Key column of each table, parents before children.
KEYS = {"trade_types": "trade_type", "trades": "ticket_id", "scale_ins": None, "scale_outs": None}
#: Child table, its column and the parent whose key that column holds.
REFERENCES = [("trades", "trade_type", "trade_types"), ("scale_ins", "orig_ticket_id", "trades"), ("scale_outs", "orig_ticket_id", "trades")]


def trade_positions(trades: DataFrame, links: DataFrame) -> DataFrame:
    """One row per position: all trades that chains of scale links join, however long.

    A linked ticket that is no trade can hold a chain together but adds nothing else.  ``closed`` is null while any trade of
    the position is open.
    """
    members = connected_components(links.select(F.col("orig_ticket_id").alias("a"), F.col("linked_ticket_id").alias("b")))
    grouped = trades.join(members.withColumnRenamed("id", "ticket_id"), "ticket_id", "left")
    return (grouped.groupBy(F.coalesce("component", "ticket_id").alias("position"))
            .agg(F.min("ticket_id").alias("position_id"), F.count("*").alias("tickets"), F.sum("lot_size").cast("decimal(15,4)").alias("lots"),
                 F.min("open_time").alias("opened"), F.when(F.count("close_time") == F.count("*"), F.max("close_time")).alias("closed"))
            .drop("position"))


def cascade(spark: SparkSession, tables: dict[str, DataFrame], table: str, mapping: dict,
            keys: dict[str, str | None] = KEYS, references: list[tuple[str, str, str]] = REFERENCES) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete or renumber rows of ``table`` and follow every reference to them.

    ``mapping`` gives a new key, or None to delete, for old ones; keys that the table lacks are ignored.  Rows that refer
    to a deleted row are deleted too, others take over the new key.  Raises ValueError if two rows
    would share a key.  Returns the changed tables and per table ``rows_deleted`` and ``rows_changed``; nothing is written.
    """
    if keys.get(table) is None:
        raise ValueError(f"{table} has no key to change")
    kind = tables[table].schema[keys[table]].dataType.simpleString()
    moves = {table: spark.createDataFrame(list(mapping.items()), f"old {kind}, new {kind}")}
    changed, counts = {}, []
    for name in keys:
        # A table's own keys change by the mapping, its references by what became of their parents.
        columns = [(keys[name], name)] if name == table else []
        columns += [(column, parent) for child, column, parent in references if child == name and parent in moves]
        if not columns:
            counts.append(spark.createDataFrame([(name, 0, 0)], "table_name string, rows_deleted bigint, rows_changed bigint"))
            continue
        rows, names = tables[name].withColumns({"_gone": F.lit(False), "_moved": F.lit(False)}), tables[name].columns
        if keys[name]:
            rows = rows.withColumn("_key", F.col(keys[name]))
        for column, source in columns:
            move = moves[source].select(F.col("old").alias(column), F.col("new").alias("_new"), F.lit(True).alias("_hit"))
            rows = (rows.join(move, column, "left")
                    .withColumn("_gone", F.col("_gone") | (F.col("_hit").isNotNull() & F.col("_new").isNull()))
                    .withColumn("_moved", F.col("_moved") | F.coalesce(F.col("_new") != F.col(column), F.lit(False)))
                    .withColumn(column, F.coalesce("_new", column)).drop("_new", "_hit"))
        if name == table:
            new = [k for k in mapping.values() if k is not None]
            twice = rows.filter(~F.col("_gone") & F.col(keys[name]).isin(new)).groupBy(keys[name]).count().filter("count > 1")
            if not twice.isEmpty():
                raise ValueError(f"two rows of {table} would share a key")
        if keys[name]:
            moves[name] = (rows.filter(F.col("_gone") | (F.col("_key") != F.col(keys[name])))
                           .select(F.col("_key").alias("old"), F.when(~F.col("_gone"), F.col(keys[name])).alias("new")))
        changed[name] = rows.filter(~F.col("_gone")).select(*names)
        counts.append(rows.agg(F.count_if("_gone").alias("rows_deleted"), F.count_if(F.col("_moved") & ~F.col("_gone")).alias("rows_changed"))
                      .select(F.lit(name).alias("table_name"), "rows_deleted", "rows_changed"))
    return changed, reduce(DataFrame.unionByName, counts)
