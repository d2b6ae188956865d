"""Connected components of a link table, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import work_dir


def _write(links: DataFrame, folder: str, step: int) -> DataFrame:
    links.write.mode("overwrite").parquet(f"{folder}/{step}")
    return links.sparkSession.read.parquet(f"{folder}/{step}")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked id the smallest id that it can reach.

    ``links`` has columns ``a`` and ``b``, in any direction.  Returns ``id`` and
    ``component`` for each id that has a link to another.  Each step links every
    neighbour of an id to the smallest one, first the larger neighbours and then
    the smaller ones, until all links of a component point at its smallest id;
    that takes a logarithmic number of steps.  Neighbours are only aggregated,
    never gathered, and each step is written to the shared checkpoint folder.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    one_way = (links.where("a <> b")
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    current, step = _write(one_way, folder, 0), 0
    before = _state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        step += 1
        large = _write(large, folder, step)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("x"))
        step += 1
        current = _write(small.select("x.a", "x.b").where("a <> b").distinct(), folder, step)
        after = _state(current)
        if after == before:
            break
        before = after
    smallest = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(smallest)
