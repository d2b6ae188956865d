"""Periodic runs against a direct search for every period."""

import random

from tickframe.llm.periodic_runs import periodic_runs, run_report
from tickframe.llm.words import split_words


def runs_of(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_text(rng):
    words = []
    for _ in range(rng.randrange(12)):
        part = [rng.choice("abcdefgh"[:rng.choice((1, 2, 8))]) for _ in range(rng.randrange(1, 8))]
        words += part * rng.choice((1, 1, 2, 4, 7))
        if rng.random() < 0.3:
            words += words[len(words) // 2:]
    return " ".join(words)


def test_runs_and_collapsed_texts_equal_a_direct_search(spark):
    rng = random.Random(2)
    texts = [made_up_text(rng) for _ in range(300)] + [None, "", " \n", "é " * 9, "x\t\n" * 5000, "no repeats here"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a a a a a a", "clash"), (0, texts[0], "clash")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs(documents, ["doc_id"]).collect()
    assert len(found) == len(rows)
    for r in found:
        words = ("a a a a a a" if r.doc_id is None else texts[r.doc_id] or "").split()
        wanted = runs_of(words)
        gone = {k for s, n, q in wanted for k in range(s + q, s + n)}
        assert [tuple(x) for x in r["runs"]] == wanted
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_report_names_the_strongest_run(spark):
    texts = ["x x x x x x y a b a b a b a b a b a b", "a b a b a b a b c d d d d d d d d d", "plain", None]
    rows = run_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {
        0: (2, 0, 6, 1, 6000), 1: (2, 9, 9, 1, 9000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_white_space_before_a_word_changes_nothing():
    import pyarrow as pa
    plain, indented = (split_words(pa.array([t, "b"])) for t in ("some words", " \n  some   words"))
    assert list(plain.hashes) == list(indented.hashes)
