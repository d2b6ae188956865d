"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell the labels of a bounded sample
apart: whole words and the beginnings of words, which also catch inflected and
compound insults.  The nearest examples by exact cosine come from an inverted
index in blocks that store each term's largest weight; a block is read only while
its bound can beat the neighbours found so far.  Votes weighted by similarity are
turned into probabilities by a curve fitted on the examples' own neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.language import held_out
from tickframe.llm.words import _FOLDED, chunks, mix, split_words

PREFIXES = (2, 3, 4, 6, 8)
BLOCK = 64
#: Examples read at a time when learning.
FITTED = 200


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of all texts' words, a row for each word, and where each text's words begin."""
    words = split_words(texts, fold_case=True)
    kinds = [words.hashes]
    padded = np.concatenate((_FOLDED[words.data], np.zeros(max(PREFIXES), np.uint64)))
    start, h = words.starts, np.zeros(len(words.starts), np.uint64)
    for n in range(max(PREFIXES)):
        h = h * np.uint64(0xD1B54A32D192ED03) + np.where(start + n < words.ends, padded[start + n], np.uint64(0))
        if n + 1 in PREFIXES:
            kinds.append(mix(h + np.uint64(n + 1)))
    return np.stack(kinds, 1), words.first


class Neighbours:
    """Labelled examples and their index."""

    def __init__(self, ids: list[int], texts: pa.Array, labels: np.ndarray, terms: int, k: int):
        self.k = k
        toxic_terms = [t for i, t in self._sets(texts) if labels[i]]
        names, toxic = np.unique(np.concatenate(toxic_terms), return_counts=True) if toxic_terms else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        names, toxic = names[toxic >= 3], toxic[toxic >= 3]
        share = np.zeros(len(names), np.int64)
        for _, terms_ in self._sets(texts):
            share += np.isin(names, terms_, assume_unique=True)
        usual = labels.mean() if len(labels) else 0.0
        # how far toxic texts with the term exceed their usual number, in standard deviations
        told = (toxic - share * usual) / np.sqrt(share * usual * (1 - usual) + 1e-9)
        chosen = np.flatnonzero((told > 4) & (4 * toxic >= share))
        chosen = np.sort(chosen[np.argsort(-told[chosen], kind="stable")[:terms]])
        self.terms, self.weight = names[chosen], np.log((len(texts) + 1) / (share[chosen] + 0.5))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.terms >> np.uint64(44)] = True
        vectors = [v for k in range(0, len(texts), FITTED) for v in self.vectors(texts.slice(k, FITTED))]
        filled = [i for i, (t, _) in enumerate(vectors) if len(t)]
        # like examples side by side, so that block bounds are tight
        filled.sort(key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]), i))
        self.ids, self.labels = np.array([ids[i] for i in filled], np.int64), labels[filled]
        none = np.setdiff1d(np.arange(len(vectors)), filled)
        self.without = (labels[none].sum() + 0.5) / (len(none) + 0.5 / max(usual, 1e-3))
        at = np.repeat(np.arange(len(filled)), [len(vectors[i][0]) for i in filled])
        term = np.concatenate([vectors[i][0] for i in filled]) if filled else np.zeros(0, np.int64)
        value = np.concatenate([vectors[i][1] for i in filled]) if filled else np.zeros(0)
        order = np.lexsort((at, term))
        self.post, self.value = at[order], value[order]
        blocks = (len(filled) + BLOCK - 1) // BLOCK
        cells = term[order] * max(blocks, 1) + self.post // BLOCK
        self.cut = np.searchsorted(cells, np.arange(len(self.terms) * max(blocks, 1) + 1))
        self.most = np.zeros(len(self.terms) * max(blocks, 1))
        np.maximum.at(self.most, cells, self.value)
        self.most = self.most.reshape(len(self.terms), max(blocks, 1))
        self.slope, self.shift = 1.0, 0.0
        self._calibrate([vectors[i] for i in filled[::max(1, len(filled) // 1000)]],
                        range(0, len(filled), max(1, len(filled) // 1000)))

    @staticmethod
    def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Number and distinct terms of each text, some texts at a time."""
        for k in range(0, len(texts), FITTED):
            hashes, first = text_terms(texts.slice(k, FITTED))
            yield from ((k + i, np.unique(hashes[a:b])) for i, (a, b) in enumerate(zip(first[:-1], first[1:])))

    def vectors(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Numbers and unit-length TF-IDF weights of the index terms in each text."""
        hashes, first = text_terms(texts)
        word, kind = np.nonzero(self.seen[hashes >> np.uint64(44)])
        terms = hashes[word, kind]
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        word, at = word[known], at[known]
        out, cut = [], np.searchsorted(word, first)
        for a, b in zip(cut[:-1], cut[1:]):
            number, count = np.unique(at[a:b], return_counts=True)
            value = (1 + np.log(count)) * self.weight[number]
            out.append((number, value / max(np.linalg.norm(value), 1e-12)))
        return out

    def nearest(self, terms: np.ndarray, values: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their cosines; ties go to the first."""
        bounds = values @ self.most[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        few = 1 + 2 * self.k // BLOCK
        sums = self._sums(terms, values, order[:few], skip)
        if len(order) > few:
            least = np.partition(sums, -self.k)[-self.k] if len(sums) > self.k else 0.0
            rest = order[few:]
            rest = rest[bounds[rest] >= least - 1e-12]
            if len(rest):
                sums = sums + self._sums(terms, values, rest, skip)
        best = np.flatnonzero(sums)
        if len(best) > self.k:
            best = best[sums[best] >= np.partition(sums[best], -self.k)[-self.k]]
        best = best[np.lexsort((best, -sums[best]))[:self.k]]
        return best, sums[best]

    def _sums(self, terms: np.ndarray, values: np.ndarray, blocks: np.ndarray, skip: int) -> np.ndarray:
        """Cosines with the examples of some blocks, zero for all others."""
        cells = (terms[:, None] * self.most.shape[1] + blocks).ravel()
        low, n = self.cut[cells], self.cut[cells + 1] - self.cut[cells]
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        sums = np.bincount(self.post[at], np.repeat(np.repeat(values, len(blocks)), n) * self.value[at], len(self.ids))
        if skip >= 0:
            sums[skip] = 0
        return sums

    def vote(self, best: np.ndarray, score: np.ndarray) -> float:
        """Log odds of the similarity-weighted votes."""
        yes = float(score @ self.labels[best])
        return float(np.log((yes + 0.1) / (float(score.sum()) - yes + 0.1)))

    def _calibrate(self, vectors: list, own: range) -> None:
        votes = np.array([self.vote(*self.nearest(*v, skip=i)) for v, i in zip(vectors, own)])
        truth = self.labels[list(own)[:len(votes)]]
        if len(set(truth.tolist())) < 2:
            return
        x, beta = np.stack([votes, np.ones(len(votes))], 1), np.array([1.0, 0.0])
        for _ in range(25):  # Newton steps of a logistic fit, held back a little
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), x.T @ (truth - p) - 0.1 * (beta - [1, 0]))
            beta = beta + step
        self.slope, self.shift = max(beta[0], 0.05), beta[1]

    def score(self, terms: np.ndarray, values: np.ndarray) -> tuple[float, list[int]]:
        """Probability that a text is toxic, and the ids of its three nearest examples."""
        if not len(terms):
            return float(self.without), []
        best, score = self.nearest(terms, values)
        odds = np.clip(self.slope * self.vote(best, score) + self.shift, -30, 30)
        return float(1 / (1 + np.exp(-odds))), self.ids[best[:3]].tolist()


def score_toxicity(documents: DataFrame, labels: DataFrame, examples: int = 8000, terms: int = 4096, k: int = 15) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``evidence``.

    At most ``examples`` rows of ``labels`` (``doc_id``, ``toxic``) are learnt from.
    ``evidence`` lists the nearest labelled documents.  Null and empty texts, and texts
    without any telling term, get the share of toxic examples among texts like them.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int"))
    chosen = chosen.distinct().orderBy(F.xxhash64("doc_id"), "toxic").limit(examples)
    sample = texts.join(chosen, "doc_id").orderBy(F.xxhash64("doc_id", "text"), "toxic").limit(examples).toArrow()
    index = Neighbours(sample.column("doc_id").to_pylist(), sample.column("text").combine_chunks(),
                       sample.column("toxic").to_numpy().astype(float), terms, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = [index.score(*x) for x in index.vectors(batch.column("text"))]
            scores = np.array([x[0] for x in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                 pa.array([x[1] for x in found], pa.list_(pa.int64()))], ["doc_id", "score", "predicted", "evidence"])
    return texts.mapInArrow(run, "doc_id long, score double, predicted int, evidence array<long>")


def document_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of four fifths of them."""
    found = score_toxicity(documents, labels.where(~held_out(5, 0)))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted", "evidence")
