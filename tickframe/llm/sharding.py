"""Shards of equal row counts by consistent hashing with bounded loads.

Every shard has several points on a hash ring and owns the arcs that end there.
A row belongs to the owner of the arc its key falls on.  No shard takes more than
its share of the rows; what it can't take goes on clockwise to the next shard
with room.  So row counts differ by one at most, and most rows stay with the
owner of their arc when the table changes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The ring is read in this many steps, each counted in parts so that one repeated key is spread.
STEPS, PARTS = 2**14, 8


def ring(shards: int, points: int) -> np.ndarray:
    """The owner of each step of the ring."""
    place = {}
    for shard in range(shards):
        for point in range(points):
            at = int.from_bytes(hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()) % STEPS
            place.setdefault(at, shard)
    at = np.array(sorted(place))
    return np.array([place[x] for x in at])[np.searchsorted(at, np.arange(STEPS)) % len(at)]


def place_counts(cells: np.ndarray, counts: np.ndarray, shards: int, points: int) -> pd.DataFrame:
    """Where the rows of each ring cell go: rows ``low`` up to ``high`` of a cell take a shard's slots from ``slot``.

    ``cells`` are in ring order.  The work depends on the number of cells, not on that of the rows.
    """
    total = int(counts.sum())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    owners = ring(shards, points)
    pieces, waiting = [], []

    def take(cell: int, low: int, high: int, shard: int) -> int:
        n = min(high - low, room[shard] - filled[shard])
        if n:
            pieces.append((cell, low, low + n, shard, filled[shard]))
            filled[shard] += n
        return low + n

    for cell, n in zip(cells.tolist(), counts.tolist()):
        low = take(cell, 0, n, int(owners[cell // PARTS]))
        if low < n:
            waiting.append((cell, low, n))
    following = list(range(1, STEPS + 1))  # the next step whose owner may have room
    following[-1] = 0
    for cell, low, n in waiting:
        step = cell // PARTS
        while low < n:
            seen, at = [step], following[step]
            while filled[owners[at]] >= room[owners[at]]:
                seen.append(at)
                at = following[at]
            for x in seen:
                following[x] = at
            low = take(cell, low, n, int(owners[at]))
    return pd.DataFrame(pieces, columns=["cell", "low", "high", "shard", "slot"])


def shard_rows(rows: DataFrame, key: str, shards: int, points: int = 32, tie_columns: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... within the shard) to every row.

    ``key`` places a row on the ring; nulls are a key like any other.  Rows that
    share a key are spread and ordered by ``tie_columns``.  Only the counts of the
    fixed number of ring cells reach the Spark driver.
    """
    spark = rows.sparkSession
    step = F.shiftrightunsigned(F.xxhash64(key), 64 - 14)
    part = F.pmod(F.xxhash64(key, *tie_columns), F.lit(PARTS))
    placed = rows.select(F.struct("*").alias("row"), (step * PARTS + part).alias("cell"))
    counts = placed.groupBy("cell").count().toPandas().sort_values("cell")
    pieces = place_counts(counts["cell"].to_numpy(), counts["count"].to_numpy(), shards, points)
    ties = [F.xxhash64(f"row.{key}"), f"row.{key}", *(f"row.{c}" for c in tie_columns)]
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy(*ties)) - 1)
    where = spark.createDataFrame(pieces, "cell long, low long, high long, shard int, slot long")
    return (ranked.join(where, "cell").where("rank >= low AND rank < high")
            .select("row.*", "shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot")))


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Documents in shards of equal row counts.

    Returns ``doc_id``, ``size`` (bytes of the text in UTF-8 plus 16, null texts
    having none), ``text_crc32`` (null for a null text), ``law`` (always ``rows``:
    shards differ by one row at most), ``shard``, ``slot`` and ``grown_shard``
    (null, as equal counts need moves between old shards when one is added).
    """
    text = F.encode(F.col("text").cast("string"), "UTF-8")
    rows = documents.select("doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"))
    return (shard_rows(rows, "doc_id", shards, tie_columns=("text_crc32", "size"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
