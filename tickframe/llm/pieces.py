"""SentencePiece encoding and decoding by a relational lattice.

The distinct words of some texts are exploded into substrings of bounded length,
these are joined to the piece table, and the matches grouped by word and end: the
edges of each word's lattice.  Spark's higher-order ``aggregate`` then folds every
lattice into its best path (Viterbi).  Nothing is shuffled: a row carries some
whole texts together with the lattices of the words that no earlier row of the same
task held.

A path's score is the sum of its pieces' scores, ties going to the longer last
piece.  Characters without a piece are written as their UTF-8 bytes, and so is the
sign that stands for a space, so decoding gives back every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.words import chunks, mix
from tickframe.session import small_batches

SPACE = "\u2581"
#: Longer words are cut here, which only moves piece borders.
LONGEST = 256
CHUNK_BYTES = 250_000
#: Characters of new words whose lattices one row carries.
LATTICE_CHARS = 25_000
#: A task forgets the words it knows once they have this many characters.
KNOWN_CHARS = 4_000_000
_WORDS = re.compile(rf"{SPACE}*[^{SPACE}]{{1,{LONGEST}}}|{SPACE}{{1,{LONGEST}}}")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Stands for the space sign where a text itself holds it.
_LITERAL = "\ue000"


def _hashes(codes: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Hashes of all substrings of 1, 2, ... ``most`` characters, by their start."""
    out = np.zeros(len(codes), np.uint64)
    for n in range(1, min(most, len(codes)) + 1):
        out = out[:len(codes) - n + 1] * _FACTOR + codes[n - 1:]
        yield mix(out + np.uint64(n))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


@dataclass
class PieceTable:
    """Pieces by substring hash, the 256 byte pieces and the bytes that each id stands for."""

    hashes: list[np.ndarray]
    ids: list[np.ndarray]
    scores: list[np.ndarray]
    byte_ids: np.ndarray
    values: list[bytes]
    unknown: float
    seen: np.ndarray

    @classmethod
    def load(cls, model: str) -> PieceTable:
        """Read a SentencePiece model with byte pieces."""
        import sentencepiece
        reader = sentencepiece.SentencePieceProcessor(model_file=model)
        by_length: dict[int, list[tuple]] = {}
        byte_ids, values, least = np.full(256, -1), [b""] * len(reader), 0.0
        for i in range(len(reader)):
            piece = reader.id_to_piece(i)
            if reader.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                values[i] = bytes([int(piece[3:5], 16)])
            elif not (reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i)):
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError("pieces that reach over a word's end are not supported")
                by_length.setdefault(len(piece), []).append((int([*_hashes(_codes(piece), len(piece))][-1][0]), i, reader.get_score(i)))
                values[i] = piece.replace(SPACE, " ").encode()
                least = min(least, reader.get_score(i))
        if (byte_ids < 0).any():
            raise ValueError("the model has no byte pieces")
        rows = [sorted(by_length.get(n, [])) for n in range(1, max(by_length) + 1)]
        seen = np.zeros(1 << 20, bool)
        seen[np.array([r[0] for x in rows for r in x], np.uint64) >> np.uint64(44)] = True
        return cls([np.array([r[0] for r in x], np.uint64) for x in rows], [np.array([r[1] for r in x], np.int32) for x in rows],
                   [np.array([r[2] for r in x]) for x in rows], byte_ids, values, least - 10, seen)

    def edges(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Word, start, end, piece and score of every edge, ordered by word and end; piece -1 is a character without one."""
        codes = _codes("".join(words))
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        word, left = np.repeat(np.arange(len(words)), lengths), np.repeat(ends, lengths) - np.arange(len(codes))
        found = []
        begun, raw = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for n, (hashes, ids, scores) in enumerate(zip(self.hashes, self.ids, self.scores), 1):
            # Only substrings that end inside their word go on.
            inside = left[begun] >= n
            begun, raw = begun[inside], raw[inside]
            raw = raw * _FACTOR + codes[begun + n - 1]
            if not len(hashes) or not len(begun):
                continue
            start, h = begun, mix(raw + np.uint64(n))
            if n > 1:
                likely = self.seen[h >> np.uint64(44)]
                start, h = start[likely], h[likely]
            at = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
            hit = hashes[at] == h
            found.append((start[hit], np.full(hit.sum(), n), ids[at[hit]], scores[at[hit]]))
            if n == 1:
                found.append((start[~hit], np.ones((~hit).sum(), np.int64), np.full((~hit).sum(), -1, np.int32), np.full((~hit).sum(), self.unknown)))
        start, n, ids, scores = (np.concatenate(x) for x in zip(*found))
        # Small numbers are sorted much faster.
        order = np.argsort((start + n).astype(np.uint16 if len(codes) < 1 << 16 else np.int64), kind="stable")
        start, n, ids, scores = start[order], n[order], ids[order], scores[order]
        begin = (ends - lengths)[word[start]]
        return word[start], start - begin, start + n - begin, ids, scores

    def best_pieces(self, words: list[str], edges: tuple[np.ndarray, ...], best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in one array and how many each has, from their edges and the best score into each place of each word."""
        word, start, end, ids, scores = edges
        lengths = np.array([len(w) for w in words])
        first = np.cumsum(lengths + 1) - lengths - 1
        fits = np.flatnonzero(best[first[word] + start] + scores == best[first[word] + end])
        into = np.zeros(len(best), np.int64)
        into[first[word[fits]] + end[fits]] = fits  # of equals the last, which is the longest
        used, at, of = np.zeros(len(best), bool), lengths.copy(), np.arange(len(words))
        while len(of):
            used[first[of] + at] = True
            at = start[into[first[of] + at]]
            of, at = of[at > 0], at[at > 0]
        path = into[used]
        ids, word, n = ids[path], word[path], np.ones(len(path), np.int64)
        unknown = np.flatnonzero(ids < 0)
        spelt = [words[word[k]][start[path[k]]] for k in unknown]
        spelt = [self.byte_ids[list((SPACE if c == _LITERAL else c).encode("utf-8", "surrogatepass"))] for c in spelt]
        n[unknown] = [len(x) for x in spelt]
        out = np.repeat(ids, n)
        if len(spelt):
            out[np.repeat(ids < 0, n)] = np.concatenate(spelt)
        return out.astype(np.int32), np.bincount(word, n, len(words)).astype(np.int64)


#: Kinds of an edge's word, start, end, piece and score.
EDGE_KINDS = ["<i4", "<i4", "<i4", "<i4", "<f8"]


def packed_edges(edges: tuple[np.ndarray, ...]) -> bytes:
    """Edges as bytes, one of their columns after another."""
    return b"".join(x.astype(kind).tobytes() for x, kind in zip(edges, EDGE_KINDS))


def unpacked_edges(data: bytes) -> tuple[np.ndarray, ...]:
    """The edges that ``packed_edges`` made bytes of."""
    n = len(data) // 24
    return tuple(np.frombuffer(data, kind, n, 4 * n * k) for k, kind in enumerate(EDGE_KINDS))


def split_pieces(text: str) -> list[str]:
    """Words of a text, each with the spaces before it as space signs."""
    return _WORDS.findall(SPACE + text.replace(SPACE, _LITERAL).replace(" ", SPACE)) if text else []


def number_words(texts: pa.Array, known: dict[str, int]) -> pa.Array:
    """Words of each text by their number in ``known``, which takes up new words."""
    # Arrow splits texts whose words are each one space and some other characters.
    other = pc.match_substring_regex(texts, rf"^\z|^ |  | \z|{SPACE}|[^ ]{{{LONGEST + 1}}}")
    found = [np.zeros(0, np.int32)] * len(texts)
    lists = pc.split_pattern(texts.filter(pc.invert(other)), " ")
    coded = lists.flatten().dictionary_encode()
    number = np.array([known.setdefault(SPACE + w, len(known)) for w in coded.dictionary.to_numpy(zero_copy_only=False)], np.int32)
    words = np.split(number[coded.indices.to_numpy()], np.cumsum(lists.value_lengths().to_numpy()))
    other = pc.fill_null(other, False).to_numpy(zero_copy_only=False)
    for k, x in zip(np.flatnonzero(~other & texts.is_valid().to_numpy(zero_copy_only=False)), words):
        found[k] = x
    for k in np.flatnonzero(other):
        found[k] = np.array([known.setdefault(w, len(known)) for w in split_pieces(texts[int(k)].as_py())], np.int32)
    ends = np.append(0, np.cumsum([len(x) for x in found])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)), mask=texts.is_null())


def encode_documents(documents: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """``columns`` of every row and ``piece_ids``, those of its whole text (null for a null text).

    ``model`` is the path of a SentencePiece model on the Spark driver, which sends
    it to the executors.
    """
    small_batches(documents.sparkSession)
    table = PieceTable.load(model)
    edge = "struct<start: int, score: double>"
    names = [f"c{k}" for k in range(len(columns))]
    kinds = [documents.schema[c].dataType.simpleString() for c in columns]

    def lattice(words: list[str]) -> tuple[pa.Array, bytes]:
        """Edges of each word by the place where they end, and all of them packed."""
        if not words:
            return pa.array([], pa.list_(pa.list_(pa.struct([("start", pa.int32()), ("score", pa.float64())])))), b""
        found = table.edges(words)
        word, start, end, _, scores = found
        lengths = np.array([len(w) for w in words])
        first = np.cumsum(lengths) - lengths
        cut = np.searchsorted(first[word] + end, np.arange(1, lengths.sum() + 2))
        edges = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(scores)], ["start", "score"])
        places = pa.ListArray.from_arrays(cut.astype(np.int32), edges)
        return pa.ListArray.from_arrays(np.append(first, lengths.sum()).astype(np.int32), places), packed_edges(found)

    def lattices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        held = 0
        for batch in chunks(batches, "text", CHUNK_BYTES):
            if held > KNOWN_CHARS:
                known, held = {}, 0
            before = len(known)
            numbers = number_words(batch.column("text").cast(pa.string()), known)
            words = list(islice(known, before, None))
            lengths = np.array([len(w) for w in words], np.int64)
            held += int(lengths.sum())
            # Rows with lattices alone come first, so that no row grows with the number of new words.
            part = np.cumsum(lengths) // LATTICE_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(words)]
            for a, b in zip(cuts, cuts[1:]):
                last = b == len(words)
                one = [0, len(batch) if last else 0]
                rows = [pa.ListArray.from_arrays(one, batch.column(n)) for n in names]
                places, edges = lattice(words[a:b])
                yield pa.RecordBatch.from_arrays(
                    [*rows, pa.array([before + a], pa.int32()), pa.ListArray.from_arrays(one, numbers), pa.array([words[a:b]], pa.list_(pa.string())),
                     pa.ListArray.from_arrays([0, b - a], places), pa.array([edges], pa.binary())], [*names, "before", "numbers", "words", "lattices", "edges"])

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of a task arrive in the order in which its words were numbered.
        pool, sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                before = row.column("before")[0].as_py()
                if before == 0:
                    pool, sizes = pool[:0], sizes[:0]
                elif before != len(sizes):
                    raise RuntimeError("rows of a task came out of order")
                words = row.column("words").flatten().to_pylist()
                if words:
                    best = row.column("best").flatten().flatten().to_numpy(zero_copy_only=False)
                    pool, sizes = (np.concatenate(x) for x in zip((pool, sizes), table.best_pieces(words, unpacked_edges(row.column("edges")[0].as_py()), best)))
                texts = row.column("numbers").flatten()
                if not len(texts):  # lattices of words in the rows to come
                    continue
                at = np.cumsum(sizes) - sizes
                used = texts.flatten().to_numpy(zero_copy_only=False)
                n = sizes[used] if len(used) else np.zeros(0, np.int64)
                values = pool[np.repeat(at[used] - np.cumsum(n) + n, n) + np.arange(n.sum())] if len(used) else pool
                ends = np.concatenate(([0], np.cumsum(n)))[np.concatenate(([0], np.cumsum(np.nan_to_num(
                    texts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).astype(np.int64))))]
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values), mask=texts.is_null())
                yield pa.RecordBatch.from_arrays([*(row.column(c).flatten() for c in names), lists], [*names, "piece_ids"])

    made = ", ".join(f"{n} array<{t}>" for n, t in zip(names, kinds))
    chunked = documents.select(*(F.col(c).alias(n) for c, n in zip(columns, names)), F.col("text").cast("string").alias("text")).mapInArrow(
        lattices, f"{made}, before int, numbers array<array<int>>, words array<string>, lattices array<array<array<{edge}>>>, edges binary")
    # The best score of any path to each place of each word.
    best = F.expr("""transform(lattices, word -> aggregate(word, array(0D), (best, ending) -> array_append(best,
        aggregate(ending, double('-infinity'), (most, e) -> greatest(most, best[e.start] + e.score)))))""")
    result = chunked.select(*names, "before", "numbers", "words", "edges", best.alias("best")).mapInArrow(
        assembled, ", ".join(f"{n} {t}" for n, t in zip(names, kinds)) + ", piece_ids array<int>")
    return result.select(*(F.col(n).alias(c) for c, n in zip(columns, names)), "piece_ids")


def decode_documents(encoded: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """``columns`` of every row and ``text``, what its ``piece_ids`` stand for."""
    values = pa.array(PieceTable.load(model).values, pa.binary())
    names = [f"c{k}" for k in range(len(columns))]
    kinds = ", ".join(f"{n} {encoded.schema[c].dataType.simpleString()}" for c, n in zip(columns, names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("piece_ids")
            spelt = values.take(ids.flatten())
            sizes = pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False)
            ends, data = np.zeros(len(ids) + 1, np.int32), np.zeros(0, np.uint8)
            if len(spelt):
                ends = np.frombuffer(spelt.buffers()[1], np.int32)[np.append(0, np.cumsum(sizes))]
                # The first space of each text was put there by the encoding.
                data = np.delete(np.frombuffer(spelt.buffers()[2], np.uint8)[:ends[-1]], ends[:-1][sizes > 0])
                ends = ends - np.append(0, np.cumsum(sizes > 0)).astype(np.int32)
            present = np.packbits(ids.is_valid().to_numpy(zero_copy_only=False), bitorder="little")
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [pa.py_buffer(x) for x in (present, ends, data)])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:  # ids that no text encodes to
                texts = pa.array([t and t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), texts], [*names, "text"])
    rows = encoded.select(*(F.col(c).alias(n) for c, n in zip(columns, names)), "piece_ids")
    return rows.mapInArrow(run, f"{kinds}, text string").select(*(F.col(n).alias(c) for c, n in zip(columns, names)), "text")
