"""Stretches of words that repeat periodically, found on a grammar of the words.

Re-Pair turns the word ids of some texts into a grammar: as long as pairs of
neighbouring symbols repeat, each round replaces the most frequent ones, where
they don't overlap, by new symbols.  What is left of each text is paired up to one
symbol.  A run lies whole in the smallest symbol that covers it and crosses the
border between that symbol's two parts.  So only runs over this border are looked
for, once for all places of a symbol, and then carried over to each of them.  A run
that larger symbols hold in full is found cut off in smaller ones; merging keeps the
whole one.

A symbol set in one round never overlaps another of that round, so a round looks at
no more words than the texts have, and the number of rounds grows with the logarithm
of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.words import Words, chunks, mix, split_words

#: A run is at least this long, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Rounds that replace less than this share of all symbols end the search for frequent pairs.
LEAST_SHARE = 0.02
_PRIMES = np.array([2147483647, 2147483629], np.int64)
_BASES = np.array([1103515245, 1299709117], np.int64)


class Fingerprints:
    """Compares stretches of a sequence in constant time, by two hashes modulo primes."""

    def __init__(self, symbols: np.ndarray):
        self.powers, self.sums = [], []
        values = (mix(symbols.astype(np.uint64) + np.uint64(1)) >> np.uint64(34)).astype(np.int64)
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(len(values) + 1, np.int64)
            done, factor = 1, int(base)
            while done < len(powers):
                part = powers[done:2 * done]
                part[:] = powers[:len(part)] * factor % prime
                done, factor = 2 * done, factor * factor % int(prime)
            self.powers.append(powers)
            self.sums.append(np.append(0, np.cumsum(values * powers[:-1] % prime)))

    def same(self, a: np.ndarray, shift: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Whether ``n`` symbols from ``a`` on equal those ``shift`` later."""
        out = np.ones(len(a), bool)
        for prime, powers, sums in zip(_PRIMES, self.powers, self.sums):
            here, there = (sums[a + n] - sums[a]) % prime, (sums[a + shift + n] - sums[a + shift]) % prime
            out &= here * powers[shift] % prime == there
        return out

    def reach(self, a: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many symbols from ``a`` on, or before it, equal those ``shift`` later; ``most`` at most."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            n = (low + high + 1) // 2
            fits = self.same(a - n if back else a, shift, n)
            low, high = np.where(fits, n, low), np.where(fits, high, n - 1)
        return low


def frequent_pairs(pairs: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Places whose pair is more frequent than those it overlaps; of equal pairs in a row every second one."""
    _, rule, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    rank = (counts.astype(np.uint64) << np.uint64(32)) | (mix(np.arange(len(counts), dtype=np.uint64)) >> np.uint64(32))
    rank = np.where(inside & (counts[rule] > 1), rank[rule], 0)
    border = np.append(True, rank[1:] != rank[:-1])
    first = np.flatnonzero(border)
    offset = np.arange(len(rank)) - first[np.cumsum(border) - 1]
    around = np.concatenate(([0], rank, [0]))
    return np.flatnonzero((rank > 0) & (offset % 2 == 0) & (around[:-2] <= rank) & (around[2:] <= rank))


def _crossing(words: np.ndarray, prints: Fingerprints, low: np.ndarray, border: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs over ``border`` inside ``low`` to ``high``: number of the border, start and end from ``low``, period."""
    found = []
    for right in (True, False):
        # At least two of a run's four periods lie on one side of the border.
        most = np.minimum((high - low) // LEAST_PERIODS, (high - border if right else border - low) // 2)
        of = np.repeat(np.arange(len(low)), most)
        period = np.arange(1, len(of) + 1) - np.repeat(np.cumsum(most) - most, most)
        at = border[of] if right else border[of] - 1
        hit = words[at] == words[at + period if right else at - period]
        of, period = of[hit], period[hit]
        pivot = border[of] if right else border[of] - period
        square = prints.same(pivot if right else pivot - period, period, period)
        of, period, pivot = of[square], period[square], pivot[square]
        start = pivot - prints.reach(pivot, period, pivot - low[of], back=True)
        end = pivot + period + prints.reach(pivot, period, high[of] - period - pivot, back=False)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append((of[long], (start - low[of])[long], (end - low[of])[long], period[long]))
    of, start, end, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, end, start, of))  # the smallest period of a stretch comes first
    of, start, end, period = of[order], start[order], end[order], period[order]
    new = np.ones(len(of), bool)
    new[1:] = (np.diff(of) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
    return of[new], start[new], end[new], period[new]


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run, by start and period.

    ``words`` are the word ids of all texts, of which text ``i`` has ``first[i]`` to ``first[i + 1]``.
    """
    n = len(words)
    prints = Fingerprints(words)
    symbols, at = words.astype(np.int64), np.arange(n)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found, frequent = [(at[:0],) * 3], True
    while True:
        inside = text[1:] == text[:-1]
        if not inside.any():
            break
        size = int(symbols.max()) + 1
        pairs = symbols[:-1] * size + symbols[1:]
        if frequent:
            left = frequent_pairs(pairs, inside)
            frequent = len(left) >= LEAST_SHARE * len(symbols)
        if not frequent:
            starts = np.flatnonzero(np.append(True, ~inside))
            place = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
            left = np.flatnonzero(inside & (place[:-1] % 2 == 0))
        _, one, rule = np.unique(pairs[left], return_index=True, return_inverse=True)
        end = np.append(at[1:], n)
        sample = left[one]
        of, start, stop, period = _crossing(words, prints, at[sample], at[sample + 1], end[sample + 1])
        if len(of):
            # carry the runs of each symbol over to all places of the symbol
            runs = np.bincount(of, minlength=len(one))
            places = left[runs[rule] > 0]
            used = rule[runs[rule] > 0]
            which = np.repeat(np.cumsum(runs)[used] - runs[used], runs[used])
            which += np.arange(len(which)) - np.repeat(np.cumsum(runs[used]) - runs[used], runs[used])
            base = np.repeat(at[places], runs[used])
            found.append((base + start[which], base + stop[which], period[which]))
        symbols[left] = size + rule
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        symbols, at, text = symbols[keep], at[keep], text[keep]
        symbols = np.unique(symbols, return_inverse=True)[1]
    start, end, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (n + 1) + end
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[:len(reach)]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    size = np.where(kept, words.ends - words.starts + 1, 0)
    until = np.append(0, np.cumsum(size))
    source = np.repeat(words.starts - until[:-1], size) + np.arange(until[-1])
    last = until[1:][kept] - 1
    out = np.append(words.data, np.uint8(32))[np.minimum(source, len(words.data))]
    out[last] = 32
    ends = until[words.first]
    some = ends[1:] > ends[:-1]
    out = np.delete(out, ends[1:][some] - 1)
    ends = ends - np.append(0, np.cumsum(some))
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)])


def periodic_runs(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every row with the ``runs`` of its words and the text ``collapsed`` without repeats.

    A run is a stretch of words that equal the ones a period earlier, with the smallest such period, at
    least six words and four periods long, that no neighbouring word extends.  ``runs`` holds start, length and
    period of each, by start and period, counted in words from 0.  ``collapsed`` leaves out all words of a run
    after its first period and joins the others by one space.  A null or blank text has no runs and an empty
    ``collapsed``.  Repeated rows are kept; any other columns may have any name.
    """
    names = [f"c{k}" for k in range(len(columns))]
    kinds = "".join(f"{n} {documents.schema[c].dataType.simpleString()}, " for c, n in zip(columns, names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = split_words(batch.column("text"))
            start, end, period = find_runs(np.unique(words.hashes, return_inverse=True)[1], words.first)
            text = np.searchsorted(words.first, start, side="right") - 1
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            values = [pa.array(x, pa.int64()) for x in (start - words.first[text], end - start, period)]
            offsets = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(values, ["start", "length", "period"]))
            collapsed = _join_words(words, np.cumsum(change)[:-1] == 0).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), runs, collapsed], [*names, "runs", "collapsed"])

    rows = documents.select(*(F.col(c).alias(n) for c, n in zip(columns, names)), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(run, f"{kinds}runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return found.select(*(F.col(n).alias(c) for c, n in zip(columns, names)), "runs", "collapsed")


def strongest_run(runs: Column) -> Column:
    """The run with most periods, ties going to the smaller start and then the smaller period; null if there is none."""
    def better(a: Column, b: Column) -> Column:
        mine, other = a["length"] * b["period"], b["length"] * a["period"]  # runs come by start and period
        return F.when(b["length"].isNull() | (mine > other), a).otherwise(b)
    nothing = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    return F.aggregate(runs, nothing, lambda best, run: better(run, best))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: its number of runs, the strongest one and digests of all runs and of the collapsed text."""
    found = periodic_runs(documents, ["doc_id"]).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
