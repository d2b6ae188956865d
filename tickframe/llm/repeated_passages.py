"""Removal of passages that occur more than once in a corpus.

A window is a fixed number of consecutive words.  Every word covered by a window
that also starts anywhere else is removed.

Each window has an anchor, the run of a few words in it with the smallest hash.
Equal windows have equal anchors, so windows whose anchor occurs once are unique.
The stretches of text around the other anchors go to index shards by anchor.  Each
shard builds a compressed FM-index of its distinct stretches and streams them
through it backwards, which gives the number of occurrences of each window.  An
anchor with more distinct stretches than a shard holds has its windows counted by
hash instead, spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.fm_index import FMIndex
from tickframe.llm.words import Words, chunks, mix, run_hashes, split_words
from tickframe.session import small_batches, work_dir

ANCHOR = 12
#: Distinct stretches of text in one index shard.
SHARD = 10_000
#: Bytes of text whose words are looked at together; their hashes and places take many times as much.
CHUNK_BYTES = 250_000


def anchored_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text, first window (as a word number), number of windows, anchor hash."""
    span = window - ANCHOR + 1
    if len(words.hashes) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = run_hashes(words.hashes, ANCHOR)
    # the place in the low bits makes the first of equal hashes the smallest
    low = np.uint64((1 << 20) - 1)
    least, size = hashes & ~low | np.arange(len(hashes), dtype=np.uint64) & low, 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    ends = np.repeat(words.first[1:], np.diff(words.first))
    start = np.flatnonzero(np.arange(len(least)) + window <= ends[:len(least)])
    least, text = least[start], np.searchsorted(words.first, start, "right") - 1
    at = np.flatnonzero(np.concatenate((np.ones(min(1, len(start)), bool), (least[1:] != least[:-1]) | (text[1:] != text[:-1]))))
    first = start[at]
    place = first + ((least[at] & low).astype(np.int64) - first & int(low))
    return text[at], first, np.diff(np.append(at, len(start))), hashes[place]


def _unpacked(column: pa.Array) -> pa.Array:
    reader = zstandard.ZstdDecompressor()
    return pa.array([None if x is None else reader.decompress(x).decode() for x in column.to_pylist()], pa.string())


def count_windows(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """Which windows of each stretch occur more than once among the stretches of a shard, as one bit each."""
    stretches = [np.frombuffer(x, "<u4").astype(np.int64) for x in shard["words"]]
    counts = FMIndex(stretches, shard["copies"].to_numpy(), window).window_counts()
    bits = ((counts > 1) << np.arange(counts.shape[1])).sum(1)
    return pd.DataFrame({"stretch": shard["stretch"], "repeated": bits})[bits > 0]


def without_repeats(documents: DataFrame, finish: Callable[[str | None, np.ndarray], tuple], schema: str,
                    columns: list[str], window: int = 35) -> DataFrame:
    """``columns`` of every row and what ``finish`` makes of its text and the numbers of its removed words.

    ``schema`` names what ``finish`` returns.  Words are runs of characters other than
    ASCII white space; null texts have none.  Results depend on texts alone, so rows
    without an id, or sharing one, are treated like any others.
    """
    if not ANCHOR <= window <= 40:
        raise ValueError(f"a window has {ANCHOR} to 40 words")
    spark = documents.sparkSession
    small_batches(spark)
    folder = work_dir(spark, "repeated-passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    text = F.col("text").cast("string")
    keyed = documents.select(*columns, text.alias("text"), F.xxhash64(text).alias("k1"), F.xxhash64(text, F.lit(1)).alias("k2"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", CHUNK_BYTES):
            at, _, _, anchor = anchored_runs(split_words(batch.column("text")), window)
            keys = batch.column("k1").to_numpy()[at]
            pairs, n = np.unique(np.stack((anchor.view(np.int64), keys)), axis=1, return_counts=True) if len(at) else (np.zeros((2, 0), np.int64), at)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), pa.array(n.astype(np.int32))], ["anchor", "k1", "n"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [None if x is None else writer.compress(x.encode()) for x in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))

    seen = keyed.select("text", "k1").mapInArrow(anchors, "anchor long, k1 long, n int")
    several = seen.groupBy("anchor").agg(F.sum("n").alias("all")).where("all > 1").select("anchor")
    wanted = seen.join(several, "anchor", "left_semi").groupBy("k1").agg(F.collect_set("anchor").alias("anchors"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.set_column(0, "text", _unpacked(batch.column("text")))
            for part in chunks(iter([batch]), "text", CHUNK_BYTES):
                words = split_words(part.column("text"))
                at, first, n, anchor = anchored_runs(words, window)
                keep = np.zeros(len(at), bool)
                sets = [np.array(x, np.int64) for x in part.column("anchors").to_pylist()]
                cut = np.searchsorted(at, np.arange(len(part) + 1))
                for i, some in enumerate(sets):
                    keep[cut[i]:cut[i + 1]] = np.isin(anchor[cut[i]:cut[i + 1]].view(np.int64), some)
                at, first, n, anchor = at[keep], first[keep], n[keep], anchor[keep]
                # the first and last windows hold all words of a stretch
                whole = run_hashes(words.hashes, window)
                whole = mix(whole[first] + mix(whole[first + n - 1] + n.astype(np.uint64))) if len(first) else anchor
                sizes = n + window - 1
                ends = np.cumsum(sizes)
                short = (words.hashes >> np.uint64(32)).astype("<u4")
                data = short[np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())]
                data = pa.Array.from_buffers(pa.binary(), len(n), [
                    None, pa.py_buffer((4 * np.concatenate(([0], ends))).astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("k1").take(pa.array(at)), part.column("k2").take(pa.array(at)), pa.array((first - words.first[at]).astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), data],
                    ["k1", "k2", "start", "anchor", "stretch", "words"])

    sent = keyed.select("text", "k1", "k2").mapInArrow(packed, "text binary, k1 long, k2 long")
    found = stored(sent.join(wanted, "k1").select("text", "k1", "k2", "anchors").mapInArrow(
        stretches, "k1 long, k2 long, start int, anchor long, stretch long, words binary"), "stretches")
    distinct = stored(found.groupBy("anchor", "stretch").agg(F.count("*").alias("copies"), F.first("words").alias("words")), "distinct")
    per_anchor = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shards = max(1, math.ceil(distinct.count() / SHARD))
    # A stretch alone at its anchor repeats as a whole or not at all.
    lone = (distinct.join(per_anchor, "anchor", "left_anti").where("copies > 1")
            .select("stretch", F.lit(-1).cast("long").alias("repeated")))
    shared = distinct.join(per_anchor, "anchor")
    schema_found = "stretch long, repeated long"
    indexed = (shared.where(F.col("n") <= SHARD).select("stretch", "copies", "words", F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
               .groupBy("shard").applyInPandas(lambda x: count_windows(x, window), schema_found))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch, copies, data in zip(*(batch.column(c).to_pylist() for c in ("stretch", "copies", "words"))):
                h = run_hashes(np.frombuffer(data, "<u4").astype(np.uint64), window).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(h), pa.array(np.full(len(h), stretch)), pa.array(np.full(len(h), copies)),
                                                  pa.array(np.arange(len(h), dtype=np.int32))], ["window", "stretch", "copies", "place"])

    crowded = shared.where(F.col("n") > SHARD).select("stretch", "copies", "words").mapInArrow(
        windows, "window long, stretch long, copies long, place int")
    often = crowded.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    hashed = (crowded.join(often, "window", "left_semi").groupBy("stretch")
              .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("repeated")))
    repeated = lone.unionByName(indexed).unionByName(hashed)
    spans = (found.select("k1", "k2", "start", "stretch", (F.length("words") / 4 - window + 1).cast("int").alias("n"))
             .dropDuplicates(["k1", "k2", "start"]).join(repeated, "stretch")
             .groupBy("k1", "k2").agg(F.collect_list(F.struct("start", "n", "repeated")).alias("spans")))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans_, results = batch.column("spans"), []
            flat = spans_.flatten()
            start, n, bits = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("start", "n", "repeated"))
            on = (bits[:, None] >> np.arange(window) & 1).astype(bool) & (np.arange(window) < n[:, None])
            cut = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(spans_), 0).to_numpy(zero_copy_only=False))))
            for value, a, b in zip(_unpacked(batch.column("text")).to_pylist(), cut[:-1], cut[1:]):
                row, place = np.nonzero(on[a:b])
                starts = start[a:b][row] + place
                begun = np.zeros(starts.max() + 2 * window if len(starts) else window, np.int32)
                begun[starts + window] = 1
                begun = np.cumsum(begun)
                results.append(finish(value, np.flatnonzero(begun[window:] > begun[:-window])))
            made = [pa.array(list(c), f.type) for c, f in zip(zip(*results) if results else [()] * len(fields), fields)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *made], [*columns, *(f.name for f in fields)])

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType, _parse_datatype_string
    new = _parse_datatype_string(schema)
    fields = list(to_arrow_schema(new))
    whole = StructType([documents.schema[c] for c in columns] + list(new))
    texts = keyed.mapInArrow(packed, StructType([documents.schema[c] for c in columns] + list(_parse_datatype_string("text binary, k1 long, k2 long"))))
    return texts.join(spans, ["k1", "k2"], "left").select(*columns, "text", "spans").mapInArrow(finished, whole)
