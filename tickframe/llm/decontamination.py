"""Benchmark passages in documents, also with small edits, by the q-gram lemma.

Case and white space don't count.  If an item of ``m`` characters occurs with at
most ``k`` edits, at least ``m - q + 1 - k q`` of its character q-grams occur too,
with their distances to the item's start at most ``k`` apart.  Shared q-grams are
therefore counted in overlapping bands of such distances (diagonals); regions
that reach the number are verified by banded alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 10
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000
_BITS = 22
_BASE = np.uint64(0x9E3779B97F4A7C15)


def normalize(text: str) -> str:
    """Lower-case text with single spaces."""
    return " ".join(text.lower().split())


def grams(text: str) -> np.ndarray:
    """A hash of each run of ``Q`` characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) < Q:
        return codes[:0]
    two = codes[:-1] * _BASE + codes[1:]
    four = two[:-2] * _BASE**np.uint64(2) + two[2:]
    eight = four[:-4] * _BASE**np.uint64(4) + four[4:]
    out = eight[:-2] * _BASE**np.uint64(2) + two[8:]
    return (out ^ (out >> np.uint64(32))) * _BASE


def best_alignment(item: str, region: str, budget: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``item`` into a part of ``region``, with the part's start and end; None beyond ``budget``."""
    at = region.find(item)
    if at >= 0:
        return 0, at, at + len(item)
    codes = np.frombuffer(region.encode("utf-32-le", "surrogatepass"), "<u4")
    place = np.arange(len(codes) + 1)
    row, start = np.zeros(len(codes) + 1, np.int64), place.copy()
    for n, c in enumerate(item, 1):
        kept = row[:-1] + (codes != ord(c))
        deleted = row[1:] + 1
        step = np.concatenate(([n], np.minimum(kept, deleted)))
        origin = np.concatenate(([0], np.where(kept <= deleted, start[:-1], start[1:])))
        level = np.minimum.accumulate(step - place)
        source = np.maximum.accumulate(np.where(step - place == level, place, 0))
        row, start = level + place, origin[source]
        if row.min() > budget:
            return None
    end = int(np.argmin(row))
    return (int(row[end]), int(start[end]), end) if row[end] <= budget else None


class Benchmark:
    """The q-grams of some items, sorted by hash, and items of fewer than ``min_chars`` characters as they are."""

    def __init__(self, items: list[tuple[int, str]], edit_rate: float, min_chars: int):
        short: dict[str, list[int]] = {}
        for name, text in items:
            if len(text) < min_chars and (" " in text or len(text) >= Q):
                short.setdefault(text, []).append(name)
        self.short = ahocorasick.Automaton()
        for text, names in short.items():
            self.short.add_word(text, (len(text), names))
        self.short.make_automaton()
        self.items = items = [x for x in items if len(x[1]) >= min_chars]
        self.budgets = np.array([int(edit_rate * len(t)) for _, t in items], np.int64)
        hashes = [grams(t) for _, t in items]
        self.least = np.array([max(1, len(h) - k * Q) for h, k in zip(hashes, self.budgets)], np.int64)
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])[order]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])[order] if hashes else np.zeros(0, np.int64)
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - _BITS)] = True

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item id, start, end and edits of each item's best occurrence per region of a normalized text."""
        return self._find_short(text) + self._find_long(text)

    def _find_short(self, text: str) -> list[tuple[int, int, int, int]]:
        found = []
        for last, (length, names) in self.short.iter(text) if len(self.short) else ():
            a, b = last + 1 - length, last + 1
            if not (text[a - 1:a].isalnum() and text[a].isalnum() or text[b:b + 1].isalnum() and text[last].isalnum()):
                found += [(name, a, b, 0) for name in names]
        return found

    def _find_long(self, text: str) -> list[tuple[int, int, int, int]]:
        found = grams(text)
        at = np.flatnonzero(self.seen[found >> np.uint64(64 - _BITS)])
        low = np.searchsorted(self.hashes, found[at])
        n = np.searchsorted(self.hashes, found[at], "right") - low
        if not n.sum():
            return []
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        item, diagonal = self.item[entry], np.repeat(at, n) - self.place[entry]
        width = 2 * (self.budgets[item] + 1)
        regions = set()
        for half in (0, 1):  # bands overlap by half, so that any k + 1 neighbouring diagonals share one
            band = (diagonal + width * 1000 + half * width // 2) // width
            # an item's q-gram counts once in a band
            keys = np.unique(np.stack([item, band, self.place[entry]]), axis=1)
            bands, counts = np.unique(keys[:2], axis=1, return_counts=True)
            for i, b in bands[:, counts >= self.least[bands[0]]].T.tolist():
                w = int(2 * (self.budgets[i] + 1))
                regions.add((i, b * w - w * 1000 - half * w // 2))
        out = {}
        for i, first in sorted(regions):
            name, wanted = self.items[i]
            k = int(self.budgets[i])
            a = max(0, first - k)
            best = best_alignment(wanted, text[a:max(0, first + 3 * k + 2 + len(wanted))], k)
            if best:
                out[name, a + best[1], a + best[2]] = best[0]
        return [(name, a, b, edits) for (name, a, b), edits in out.items()]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Ids and normalized texts of the benchmark's items, in blocks of bounded size."""
    known = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    total = known.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_CHARS))
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        yield [(r.item_id, t) for r in rows if (t := normalize(r.text))]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06, min_chars: int = 30) -> DataFrame:
    """One row per benchmark passage found in a document.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (characters of the text in
    lower case with single spaces) and ``edits``, at most ``edit_rate`` of the item's
    length.  Null and empty texts match nothing.  Items of fewer than ``min_chars``
    characters count only as whole words without edits, and single words of fewer
    than ``Q`` not at all: they are in any text.  The benchmark goes to the
    executors in blocks of bounded size, one pass over the documents for each.
    """
    schema = "doc_id long, item_id long, start long, end long, edits long"
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    result = None
    for items in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = Benchmark(items, edit_rate, max(min_chars, Q))
            for batch in batches:
                found = [(i, *x) for i, t in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))) for x in index.find(normalize(t))]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*found)] if found
                                                 else [pa.array([], pa.int64())] * 5, ["doc_id", "item_id", "start", "end", "edits"])
        part = texts.mapInArrow(run, schema)
        result = part if result is None else result.unionByName(part)
    return result


def without_benchmark(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06, min_chars: int = 30) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Every row is judged by its own text, whether or not it has an id or shares it.
    """
    for items in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = Benchmark(items, edit_rate, max(min_chars, Q))
            for batch in batches:
                clean = [t is None or not index.find(normalize(t)) for t in batch.column("text").to_pylist()]
                yield batch.filter(pa.array(clean, pa.bool_()))
        documents = documents.mapInArrow(run, documents.schema)
    return documents
