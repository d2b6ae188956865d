"""Words and word hashes of many texts at once, with numpy over Arrow buffers.

A word is a run of bytes other than the ASCII white space ``\\x20`` and
``\\x09-\\x0D``.  Hashes are 64 bits, depend only on the word's bytes and are the
same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; longer texts are handled alone.
CHUNK_BYTES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[_SPACE] = 0
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of some texts: text ``i`` holds words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text(self, a: int, b: int) -> bytes:
        """Words ``a`` to ``b`` joined by one space."""
        return b" ".join(self.data[self.starts[a]:self.ends[b - 1]].tobytes().split()) if b > a else b""


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of an Arrow string array; null texts have none. ``fold_case`` folds A-Z only."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(data, empty, empty, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    space = _SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.concatenate((space[1:], [True]))
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(data, starts, ends, first, np.zeros(0, np.uint64))
    # Places count from a word's own start, so white space before it changes nothing.
    body, begin = data[starts[0]:], starts - starts[0]
    place = np.arange(len(body), dtype=np.int32) - np.repeat(begin.astype(np.int32), np.diff(np.append(begin, len(body))))
    longest = int(place.max()) + 1
    hashes = np.add.reduceat((_FOLDED if fold_case else _VALUES)[body] * _powers(longest)[place], begin)
    return Words(data, starts, ends, first, mix(hashes + (ends - starts).astype(np.uint64)))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, by its first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # a run is put together from runs of 1, 2, 4, ... words
    out, done, part, size = np.zeros(n, np.uint64), 0, hashes, 1
    while True:
        if length & size:
            out = out * np.uint64(pow(int(_BASE), size, 2**64)) + part[done:done + n]
            done += size
        if done == length:
            return mix(out + np.uint64(length))
        part = part[:-size] * np.uint64(pow(int(_BASE), size, 2**64)) + part[size:]
        size *= 2


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``size`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
