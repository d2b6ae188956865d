"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

A document is the set of its distinct runs of five words, lower-cased (A-Z).  Two
documents are linked when the Jaccard similarity of their whole sets reaches the
threshold; a component is all that links reach.

Documents with equal sets are joined first, so a large group of copies is one
representative.  Representatives sharing a MinHash band are candidates.  Batches
of fingerprint bits of a candidate pair are compared one after another, and the
pair is dropped once the posterior probability that it reaches the threshold
falls below ``miss``.  A sketch of bits then gives a lower bound of how many runs
only one of the two documents has, which drops nearly all pairs just below the
threshold and none that reaches it.  Every surviving pair is verified on the full
sets.

Large groups of near copies never emit all their pairs: each bucket is first
compared with one pivot, the member that shares most buckets with others, and
later only pairs whose members are still in different components are compared.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.components import connected_components
from tickframe.llm.words import chunks, mix, run_hashes, split_words
from tickframe.session import work_dir

BANDS, ROWS = 32, 4
#: Members of a bucket that one task compares with the whole bucket.
SHARE = 250
#: Fingerprint hashes, four bits of each, in 64-bit words that form one batch each.
PRINTS = 512
BATCHES = PRINTS // 16
#: 64-bit words of the sketch that holds, per bit, whether an odd number of runs falls on it.
ODD_WORDS = 32

_FACTORS = np.random.Generator(np.random.PCG64(11)).integers(
    0, 2**32, BANDS * ROWS + PRINTS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of all texts' word runs in one array, and where each text's begin."""
    words = split_words(texts, fold_case=True)
    runs = run_hashes(words.hashes, length)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= length:
            sets.append(np.unique(runs[a:b - length + 1]))
        else:
            sets.append(run_hashes(words.hashes[a:b], b - a) if b > a else runs[:0])
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else runs[:0]), np.concatenate(([0], np.cumsum(sizes)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        hashes, at = shingle_sets(batch.column("text"))
        sizes, full = np.diff(at), np.flatnonzero(np.diff(at))
        n = len(batch)
        low, high = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        bands, prints = np.zeros((n, BANDS), np.uint64), np.zeros((n, BATCHES), np.uint64)
        odd = np.zeros(n * ODD_WORDS, np.uint64)
        word = np.repeat(np.arange(n), sizes) * ODD_WORDS + (hashes >> np.uint64(32)).astype(np.int64) % ODD_WORDS
        np.bitwise_xor.at(odd, word, np.uint64(1) << (hashes & np.uint64(63)))
        if len(full):
            starts = at[:-1][full]
            low[full] = np.add.reduceat(hashes, starts)
            high[full] = np.add.reduceat(mix(hashes + np.uint64(1)), starts)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            least = np.empty((len(_FACTORS), len(full)), np.uint32)
            for k, factor in enumerate(_FACTORS):
                least[k] = np.minimum.reduceat(short * factor, starts)
            key = np.zeros((BANDS, len(full)), np.uint64)
            for r in range(ROWS):
                key = mix(key + least[r:BANDS * ROWS:ROWS].astype(np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None])
            bands[full] = key.T
            nibbles = (least[BANDS * ROWS:] * np.uint32(0x9E3779B1) >> np.uint32(28)).astype(np.uint64)
            shifts = (np.arange(PRINTS, dtype=np.uint64) % np.uint64(16) * np.uint64(4))[:, None]
            prints[full] = np.bitwise_or.reduce((nibbles << shifts).reshape(BATCHES, 16, -1), 1).T
        lists = [pa.ListArray.from_arrays(np.arange(0, n * w + 1, w, dtype=np.int32), pa.array(x.view(np.int64).ravel()))
                 for x, w in ((bands, BANDS), (prints, BATCHES), (odd, ODD_WORDS))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), *lists],
            ["id", "size", "low", "high", "bands", "prints", "odd"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        hashes, at = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.ListArray.from_arrays(at.astype(np.int32), pa.array(hashes.view(np.int64)))],
            ["id", "items"])


@functools.cache
def match_bounds(threshold: float, miss: float) -> list[int]:
    """Fewest equal hashes after each batch that leave the pair a chance of ``miss``.

    A similarity ``s``, uniform beforehand, makes a four-bit fingerprint equal
    with probability ``s + (1 - s) / 16``.
    """
    s = (np.arange(2000) + 0.5) / 2000
    equal = np.log(s + (1 - s) / 16), np.log((1 - s) * 15 / 16)
    bounds = []
    for n in range(16, PRINTS + 1, 16):
        m = np.arange(n + 1)[:, None]
        odds = m * equal[0] + (n - m) * equal[1]
        odds = np.exp(odds - odds.max(1, keepdims=True))
        chance = odds[:, s >= threshold].sum(1) / odds.sum(1)
        bounds.append(int(np.argmax(chance >= miss)))
    return bounds


def _may_match(x: str, y: str, threshold: float, miss: float) -> Column:
    """Whether fingerprints and sketches keep the pair; each is read only if those before it do."""
    def differing(p: str, q: str) -> str:
        d = f"({p} ^ {q})"
        d = f"({d} | shiftright({d}, 1))"
        return f"bit_count(({d} | shiftright({d}, 2)) & 1229782938247303441L)"
    bounds, first = match_bounds(threshold, miss), 4
    some = " + ".join(differing(f"{x}.prints[{k}]", f"{y}.prints[{k}]") for k in range(first))
    every = f"aggregate(zip_with({x}.prints, {y}.prints, (p, q) -> {differing('p', 'q')}), 0, (m, n) -> m + n)"
    # Each differing bit of the sketches stands for at least one run that only one document has.
    apart = f"aggregate(zip_with({x}.odd, {y}.odd, (p, q) -> bit_count(p ^ q)), 0, (m, n) -> m + n)"
    hundredths = round(threshold * 100)
    return F.expr(f"{some} <= {16 * first - bounds[first - 1]} AND {every} <= {PRINTS - bounds[-1]}"
                  f" AND {apart} * {100 + hundredths} <= ({x}.size + {y}.size) * {100 - hundredths}")


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    hundredths = round(threshold * 100)
    x = sets.select(F.col("id").alias("a"), F.col("items").alias("x"))
    y = sets.select(F.col("id").alias("b"), F.col("items").alias("y"))
    # n >= t (|x| + |y| - n), with n written once so that it is worked out once
    both = F.size(F.array_intersect("x", "y")) * (100 + hundredths)
    return (pairs.join(x, "a").join(y, "b")
            .where(both >= (F.size("x") + F.size("y")) * hundredths).select("a", "b"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = 0.75, miss: float = 1e-5) -> DataFrame:
    """Per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable by links, the document's own if
    it has none; ``kept`` marks the document with that id.  Null and empty texts
    have no shingles and no links.  Rows repeating an id count as one document.
    A row without an id is linked with nothing, has no component and is kept.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures, "id long, size long, low long, high long, bands array<long>, prints array<long>, odd array<long>"), "signatures")
    filled = signed.where("size > 0 AND id IS NOT NULL")
    same = filled.groupBy("low", "high", "size").agg(F.min("id").alias("first"))
    first = same.select(F.col("first").alias("id"), "low", "high", "size")

    band = filled.join(first, ["id", "low", "high", "size"], "left_semi").select("id", F.explode("bands").alias("band"))
    shared = band.groupBy("band").agg(F.count("*").alias("members"), F.min("id").alias("l"), F.max("id").alias("h")).where("l < h")
    members = stored(band.join(shared.select("band", "members"), "band"), "members")
    weights = members.groupBy("id").agg(F.sum("members").alias("weight"))
    prints = filled.select("id", "size", "prints", "odd", "bands").join(weights, "id").dropDuplicates(["id"])
    active = stored(members.select("id", "band").join(prints, "id"), "active")
    sets = stored(texts.join(weights.select("id"), "id", "left_semi").mapInArrow(_sets, "id long, items array<long>"), "sets")

    pivot = active.groupBy("band").agg(F.max_by(F.struct("id", "size", "prints", "odd"), F.struct("weight", -F.col("id"))).alias("p"))
    close = (active.alias("x").join(pivot.select("band", "p.*").alias("y"),
                                    (F.col("x.band") == F.col("y.band")) & (F.col("x.id") != F.col("y.id"))
                                    & _may_match("x", "y", threshold, miss))
             .groupBy(F.col("x.id").alias("a")).agg(F.max_by("y.id", "weight").alias("b")))
    links = stored(_verified(close, sets, threshold), "pivot-links")
    found = connected_components(links)

    labelled = active.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_bands = (labelled.groupBy("band").agg(F.min("component").alias("l"), F.max("component").alias("h"), F.count("*").alias("n"))
                  .where("l < h").select("band", F.ceil(F.col("n") / SHARE).cast("int").alias("shares")))
    left = stored(labelled.join(open_bands, "band")
                  .select("band", "shares", "id", "component", "size", "prints", "odd", "bands"), "open")
    # The rows are few and their comparison is long: a fixed number of tasks keeps them apart.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    x = left.withColumn("share", F.pmod(F.hash("id"), "shares")).repartition(tasks, "band", "share").alias("x")
    y = (left.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
         .repartition(tasks, "band", "share").alias("y"))
    # Each pair is kept in the first bucket that it shares.
    rest = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.share") == F.col("y.share")) & (F.col("x.id") < F.col("y.id"))
                   & (F.col("x.component") != F.col("y.component")) & _may_match("x", "y", threshold, miss)
                   & (F.array_intersect("x.bands", "y.bands")[0] == F.col("x.band")))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    # An id that repeats with other texts joins all of them.
    named = filled.select("id", "low", "high", "size").join(same, ["low", "high", "size"]).select("id", "first")
    several = named.groupBy("id").agg(F.min("first").alias("l"), F.max("first").alias("h")).where("l < h")
    repeated = named.join(several, "id").select(F.col("first").alias("a"), F.col("l").alias("b"))
    found = connected_components(links.unionByName(_verified(rest, sets, threshold)).unionByName(repeated))
    known = signed.select("id", "low", "high", "size").join(same, ["low", "high", "size"], "left")
    first = F.when(F.col("id").isNull() | (F.col("size") == 0), F.col("id")).otherwise(F.col("first"))
    return (known.withColumn("first", first).join(found.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "first").alias("component_id"),
                    F.coalesce(F.coalesce("component", "first") == F.col("id"), F.lit(True)).alias("kept")))
