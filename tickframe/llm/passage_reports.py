"""What removing repeated passages leaves of each document."""

from __future__ import annotations

import hashlib
import re
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from tickframe.llm.repeated_passages import without_repeats

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _digest(text: str | None, removed: np.ndarray) -> tuple:
    words = (text or "").encode().split()
    if len(removed):
        kept = np.ones(len(words), bool)
        kept[removed] = False
        return len(words), len(removed), hashlib.sha256(b" ".join(compress(words, kept.tolist()))).hexdigest()
    return len(words), 0, hashlib.sha256(b" ".join(words)).hexdigest()


def _kept_text(text: str | None, removed: np.ndarray) -> tuple:
    if text is None or not len(removed):
        return text, len(removed) == 0
    words = [m.span() for m in _WORD.finditer(text)]
    breaks = np.flatnonzero(np.diff(removed) > 1)
    out, at = [], 0
    for a, b in zip(removed[np.concatenate(([0], breaks + 1))], removed[np.concatenate((breaks, [len(removed) - 1]))]):
        out.append(text[at:words[a][0]])
        at = words[b][1]
    return "".join(out) + text[at:], len(removed) < len(words)


def repeated_passage_report(documents: DataFrame, window: int = 35) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and the SHA-256 of the kept words joined by one space."""
    return without_repeats(documents, _digest, "n_words long, n_removed long, kept_sha256 string", ["doc_id"], window)


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """The documents without repeated passages; those of which nothing is left go."""
    others = [c for c in documents.columns if c != "text"]
    kept = without_repeats(documents, _kept_text, "text string, some_left boolean", others, window)
    return kept.where("some_left").select(*documents.columns)
