"""Exact search for the largest inner products.

Vectors are processed by descending length.  They are rotated onto the singular
vectors of the longest ones, so that the first few components carry most of each
product.  A partial sum over these plus the product of the remaining lengths
(Cauchy-Schwarz) bounds the product from above; only pairs whose bound reaches the
query's current k-th score are computed in full, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one stored block, and queries of one block.
BLOCK, QUERIES = 4096, 512
#: Vectors that one task compares with a block of queries.
GROUP = 1 << 18
LONGEST = 2**63 - 1


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow list column, shorter ones being filled with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Whole-number inner products, in floating point where that is exact; ``LONGEST`` stands for all that aren't longs."""
    if not len(queries) or not len(vectors):
        return np.zeros((len(queries), len(vectors)), np.int64)
    most = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if most < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    if most < 2**62:
        return queries @ vectors.T
    return np.clip(queries.astype(object) @ vectors.astype(object).T, -LONGEST, LONGEST).astype(np.int64)


def best_of_block(queries: np.ndarray, own: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  basis: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of one block per query: query row, vector id and score.

    Rows with a query's own id, or with a score below its ``least``, are left out.
    """
    head = max(1, basis.shape[1] // 4)
    q, x = queries @ basis, vectors @ basis
    rest = np.linalg.norm(q[:, head:], axis=1)[:, None] * np.linalg.norm(x[:, head:], axis=1)
    bound = q[:, :head] @ x[:, :head].T + rest
    slack = 1e-9 * (1 + np.linalg.norm(q, axis=1)[:, None] * np.linalg.norm(x, axis=1))
    alive = bound + slack >= least[:, None]
    columns = np.flatnonzero(alive.any(0))
    scores = exact_products(queries, vectors[columns])
    open_ = alive[:, columns] & (ids[columns] != own[:, None]) & (scores >= least[:, None])
    rows, names, found = [], [], []
    for i in range(len(queries)):
        at = np.flatnonzero(open_[i])
        if len(at) > k:
            kth = np.partition(scores[i, at], len(at) - k)[len(at) - k]
            at = at[scores[i, at] >= kth]
        at = at[np.lexsort((ids[columns[at]], -scores[i, at]))[:k]]
        rows.append(np.full(len(at), i))
        names.append(ids[columns[at]])
        found.append(scores[i, at])
        if (np.abs(found[-1]) == LONGEST).any():
            raise OverflowError("an inner product doesn't fit a long")
    return np.concatenate(rows), np.concatenate(names), np.concatenate(found)


def top_inner_products(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                       every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` largest inner products of each query with all other rows.

    Queries are the rows whose id is divisible by ``every``.  Components count as
    ``floor(scale * x)``.  Vectors that are null, or hold null or non-finite
    components, take no part.  A component or score that doesn't fit a long is an
    error.  Shorter vectors count as filled up with zeros.  Rows
    that repeat an id and its vector count once, and a query is never compared with
    its own id.  Ties go to the smaller id.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector_column).cast("array<double>"), lambda v: F.when(F.abs(v * scale) < 2.0**63, F.floor(v * scale)).otherwise(
        F.raise_error(F.lit("a component is too large")).cast("long")))
    usable = F.forall(F.col(vector_column).cast("array<double>"),
                      lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    rows = (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & usable)
            .select(F.col(id_column).cast("long").alias("id"), whole.alias("v")).distinct()
            .withColumn("length2", F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))))
    facts = rows.agg(F.max(F.size("v")), F.sum((F.col("id") % every == 0).cast("long")), F.count("*")).first()
    result = "query_id long, vec_id long, score long"
    width, blocks = facts[0] or 1, max(1, math.ceil((facts[1] or 0) / QUERIES))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A block of queries meets the vectors in several groups, so no task reads the whole table.
    groups = max(math.ceil(facts[2] / GROUP), tasks // blocks, 1)

    longest = rows.orderBy(F.desc("length2"), "id").limit(BLOCK).toArrow()
    first = _matrix(longest.column("v").combine_chunks(), width) if longest.num_rows else np.zeros((0, width), np.int64)
    first_ids = longest.column("id").to_numpy()
    basis = np.linalg.svd(first.astype(float), full_matrices=True)[2].T if len(first) else np.eye(width)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), BLOCK):
                part = batch.slice(a, BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([_matrix(part.column("v"), width).astype("<i8").tobytes()])], ["ids", "matrix"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = np.array([q["id"] for q in row["queries"]])
                queries = np.zeros((len(own), width), np.int64)
                for i, q in enumerate(row["queries"]):
                    queries[i, :len(q["v"])] = q["v"]
                start = exact_products(queries, first)
                start[own[:, None] == first_ids] = np.iinfo(np.int64).min
                least = np.partition(start, -k, axis=1)[:, -k] if len(first) >= k else np.full(len(own), np.iinfo(np.int64).min)
                ids = np.array(row["ids"])
                at, names, scores = best_of_block(queries, own, least, ids,
                                                  np.frombuffer(row["matrix"], "<i8").reshape(len(ids), width), basis, k)
                yield pa.RecordBatch.from_arrays([pa.array(own[at]), pa.array(names), pa.array(scores)],
                                                 ["query_id", "vec_id", "score"])

    queries = (rows.where(F.col("id") % every == 0)
               .groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
               .agg(F.collect_list(F.struct("id", "v")).alias("queries"))
               .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    data = (rows.repartitionByRange(tasks, F.desc("length2"), "id").sortWithinPartitions(F.desc("length2"), "id")
            .select("id", "v").mapInArrow(packed, "ids array<long>, matrix binary")
            .withColumn("group", F.pmod(F.hash("ids"), F.lit(groups)))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    found = data.join(queries, ["block", "group"]).select("ids", "matrix", "queries").mapInArrow(searched, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
