"""Corpus operators on small made-up rows, against brute force or exact round trips."""

import hashlib
import math
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickframe.llm.decontamination import benchmark_matches, without_benchmark
from tickframe.llm.inner_products import top_inner_products
from tickframe.llm.labelled_pages import labelled_pages
from tickframe.llm.language import document_languages
from tickframe.llm.licences import scan_licences
from tickframe.llm.main_text import ContentModel, extract_main_text
from tickframe.llm.near_duplicates import near_duplicates
from tickframe.llm import licences, near_duplicates as duplicates, repeated_passages
from tickframe.llm.passage_reports import repeated_passage_report
from tickframe.llm.sharding import shard_documents
from tickframe.llm.toxicity import document_toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard int"


def sentence(rng, n, words="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()):
    return " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, shared passages, null, empty and repeated rows, and a column named like a result."""
    rng = random.Random(3)
    base, passage = sentence(rng, 200).split(), sentence(rng, 60)
    texts = [sentence(rng, rng.choice((3, 40, 120))) for _ in range(30)]
    texts += [" ".join(base)] * 5
    for n in range(12):
        near = list(base)
        for _ in range(n):
            near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    texts += [f"{sentence(rng, 20)}\n{passage} {sentence(rng, 10)}" for _ in range(4)]
    texts += ["la " * 80, None, "", " \n", "x", "é▁ \U0001F600", "y" * 3000]
    rows = [(i, t, "en", "s", None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[1], (None, "no id", None, None, None, None)], DOCUMENTS).repartition(3).cache()


def test_shards_have_equal_counts_and_gapless_slots(documents, spark):
    found = shard_documents(documents, 7).collect()
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert len(found) == documents.count()
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert shard_documents(documents.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(documents):
    rows = {r.doc_id: r.text for r in documents.collect() if r.doc_id is not None}
    sets = {}
    for i, t in rows.items():
        w = (t or "").lower().replace("É", "É").split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    least = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    for r in near_duplicates(documents).collect():
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), least[r.doc_id], least[r.doc_id] == r.doc_id)
    assert near_duplicates(documents.limit(0)).count() == 0


def test_pairs_just_below_the_threshold_are_not_verified(spark):
    # Made-up texts: 30 copies of one text with an edit each, and 30 texts that are about 0.7 similar to all of them.
    rng = random.Random(5)
    base = [f"w{k}" for k in range(300)]
    rows = []
    for n in range(60):
        words = list(base)
        for place in [7 * n % 300] if n < 30 else rng.sample(range(0, 300, 6), 10):
            words[place] = f"x{n}-{place}"
        rows.append((n, " ".join(words)))
    signed = spark.createDataFrame(rows, "id long, text string").mapInArrow(
        duplicates._signatures, "id long, size long, low long, high long, bands array<long>, prints array<long>, odd array<long>")
    kept = (signed.alias("x").join(signed.alias("y"), F.expr("x.id < y.id") & duplicates._may_match("x", "y", 0.75, 1e-5))
            .selectExpr("x.id", "y.id").collect())
    sets = [{tuple(t.split()[k:k + 5]) for k in range(296)} for _, t in rows]
    similar = {(a, b) for a in range(60) for b in range(a + 1, 60) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    found = {tuple(r) for r in kept}
    assert similar <= found
    assert len(found - similar) <= 90


def test_cleaning_keeps_repeated_rows_once(spark):
    rng = random.Random(8)
    twice, nameless, both, first, second = (sentence(rng, 90) for _ in range(5))
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (None, both), (7, both), (5, both), (3, first), (3, second), (4, f"{first} end")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), 0) for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    left = corpus_pipeline.without_repeated_passages(spark, kept, "")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, twice), (None, nameless), (5, both), (3, first), (3, second)])


@pytest.mark.parametrize("shard", [10_000, 1])
def test_repeated_passages_equal_brute_force(documents, shard, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD", shard)
    rows = [(r.doc_id, (r.text or "").split()) for r in documents.collect()]
    seen = Counter(tuple(w[k:k + 35]) for _, w in rows for k in range(len(w) - 34))
    wanted = Counter()
    for i, w in rows:
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        wanted[i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert Counter(map(tuple, repeated_passage_report(documents).collect())) == wanted


def test_inner_products_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1 + i % 3) for _ in range(9)], "x") for i in range(300)]
    rows += [(1000, rows[0][1], "x"), (1001, None, "x"), (1002, [1.0, None], "x"), (1003, [math.inf] * 9, "x")]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows if i < 1001}
    for q in (0, 100, 200, 1000):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best


def test_large_vectors_take_part(spark):
    rows = [(0, [3e6, 1.0]), (1, [1000.0, -5e5]), (2, [70_000.0, 1e6]), (3, [-9.0, 0.5]), (4, [9e5, 7e5])]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    best = sorted((-sum(a * b for a, b in zip(whole[0], v)), i) for i, v in whole.items() if i)
    assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank)] == best


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main>%s</main>", '<div class="wrap"><article>%s</article></div>', '<div id="content">%s</div>'])
def test_short_articles_without_headings_are_kept(around):
    model = ContentModel(labelled_pages())
    for n in (1, 2, 3):
        for words in (4, 90):
            article = [" ".join(["word"] * words)] * n
            body = "<nav><a>Home</a></nav>" + around % "".join(f"<p>{p}</p>" for p in article) + "<footer>(c)</footer>"
            assert model.extract(f"<html><body>{body}</body></html>").split("\n") == article
    inline = around % '<![foo[x]]><p>One <span class="advert">BUY</span> <a class="ref">two</a></p><p>Three</p>'
    assert model.extract(f"<body>{inline}</body>") == "One two\nThree"


def test_main_text_of_unseen_layouts(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><header><a href="/">Home</a></header>'
            '<div class="cookie-notice">We use cookies</div><main><h1>Head &amp; tail</h1><p>Some  <b>bold</b>\ntext<p>More'
            '<form><p>Your name</p></form></main><div id="comments"><p>First!</p></div><footer>(c)</footer>')
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(rows, labelled_pages()).collect()} == {
        1: "Head & tail\nSome bold text\nMore", 2: "", 3: ""}


def test_model_learns_its_pages():
    model = ContentModel(labelled_pages())
    assert model.pair[0, 0] > 0.9 and model.pair[1, 1] > 0.9


def test_languages_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(9)
    kinds = {"aa": "kala maka laka kama".split(), "bb": "tiso sito osti toss".split()}
    # invented words; "vile" stands for an insult
    rows = [(i, sentence(rng, 60, kinds[lang]) + (" vile vile" if i % 5 < 2 else ""), lang) for i in range(400) for lang in [rng.choice(list(kinds))]]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "123 !", "aa")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in document_languages(docs).collect()}
    assert found[900].lang_pred == found[901].lang_pred == "und"
    assert sum(found[i].lang_pred == lang for i, _, lang in rows if found[i].held_out) >= 0.95 * sum(found[i].held_out for i, _, _ in rows)
    labels = spark.createDataFrame([(i, int(i % 5 < 2)) for i in range(400)], "doc_id long, toxic int")
    scored = [r for r in document_toxicity(docs, labels).collect() if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 5 < 2) for r in scored) >= 0.95 * len(scored)
    assert document_toxicity(docs, labels.limit(0)).count() == docs.count()


def test_benchmark_passages_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly box"
    texts = [f"before {item} after", f"x {item.replace('brown', 'browm').upper()}", item[:40], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame([(5, item), (6, "fox"), (7, None)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 5, 0), (1, 5, 1)]


def test_short_benchmark_items_match_whole_words(spark):
    docs = spark.createDataFrame([(1, "So: what IS\n2+2? Four."), (2, "somewhat is 2+2?"), (3, "what is 2+2"), (4, "A cat."), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "What is 2+2?"), (8, "a cat"), (9, "is"), (10, " "), (11, None)], "item_id long, text string")
    assert {tuple(r) for r in benchmark_matches(docs, items).collect()} == {(1, 7, 4, 16, 0), (4, 8, 0, 5, 0)}
    assert {r.doc_id for r in without_benchmark(docs, items).collect()} == {2, 3, 5}


def test_rows_with_benchmark_passages_go_whatever_their_id(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly box"
    rows = [(None, item), (None, "clean"), (1, f"x {item}"), (1, "also clean"), (2, None)]
    kept = without_benchmark(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[1], rows[3], rows[4]])


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
             ("a/x.txt", "plain"), ("a/b/c/y.txt", "plain"), ("a/b/z.txt", "one\nReleased under the MIT License.\ntwo"), ("q.txt", None), (None, "plain")]
    found = scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.licence, r.inherited_from) for r in found} == {
        "a/LICENSE": ("MIT", None), "a/b/COPYING": ("Apache-2.0", None), "a/x.txt": ("MIT", "a"), "a/b/c/y.txt": ("Apache-2.0", "a/b"),
        "a/b/z.txt": ("MIT", None), "q.txt": (None, None), None: (None, None)}


def test_wrapped_licences_are_found(spark):
    texts = Path(licences.__file__).parent / "licence_texts"
    mit, bsd2, bsd3, gpl = ((texts / f"{n}.txt").read_text() for n in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"))
    # made-up holders and files
    owner = "Copyright (c) 2019-2021 Ann Example <ann@example.org>\n"
    header = gpl[gpl.index("    This program is free software"):gpl.index("Also add information on how")]
    commented = "".join(f"# {line.strip()}\n" for line in header.strip().splitlines())
    files = {
        "m/LICENSE": (mit.replace("MIT License\n", f"The MIT License (MIT)\n\n{owner}"), "MIT"), "m/src/a.py": ("import os\n", "MIT"),
        "g/COPYING": (gpl, "GPL-3.0"), "b/LICENSE.txt": (f"{owner}All rights reserved.\n\n{bsd3}", "BSD-3-Clause"),
        "x/a.py": (f"#!/usr/bin/python\n# Counts apples and pears.\n#\n# {owner}#\n{commented}import os\nprint(os.name)\n", "GPL-3.0"),
        "x/b.c": ("/*\n * " + f"{owner}\n{bsd2}".replace("\n", "\r\n * ") + "*/\r\nint main() { return 0; }\r\n", "BSD-2-Clause"),
        "x/c.c": (f"/* {mit}*/\nint licence = 1;\n", "MIT"), "x/d.c": ("int licence = 1;\n", None),
        "x/e.pas": ("unit e;\n// This program is free software; you can redistribute it and/or\n// modify it under the terms of the GNU General Public\n"
                    "// License as published by the Free Software Foundation; either\n// version 2 of the License, or any later version.\nend.\n", "GPL-2.0")}
    found = scan_licences(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {p: licence for p, (_, licence) in files.items()}


def test_pieces_decode_to_the_same_text(documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tickframe.llm.jobs import piece_model
    from tickframe.llm.pieces import decode_documents, encode_documents
    encoded = encode_documents(documents, piece_model(), ["doc_id"])
    found = Counter((r.doc_id, r.text) for r in decode_documents(encoded, piece_model(), ["doc_id"]).collect())
    assert found == Counter((r.doc_id, r.text) for r in documents.collect())


def test_encoding_and_decoding_run_in_separate_tasks(documents, spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tickframe.llm.jobs import encode_decode_job
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    decoded = encode_decode_job(spark, str(tmp_path))
    assert decoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert Counter((r.doc_id, r.text) for r in decoded.collect()) == Counter((r.doc_id, r.text) for r in documents.collect())


def largest_batch(spark):
    """Bytes of the largest batch in which 17 MB of made-up texts in one partition reach Python."""
    texts = spark.range(0, 3000, 1, 1).select(F.concat(F.col("id"), F.repeat(F.lit(" made up"), 700)).alias("text"))

    def sizes(batches):
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])
    return texts.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0]


def test_texts_are_encoded_in_small_batches(documents, spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tickframe.llm.jobs import piece_model
    from tickframe.llm.pieces import encode_documents
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    encode_documents(documents, piece_model(), ["doc_id"])
    assert largest_batch(spark) < 6_000_000


def test_repeated_passages_are_removed_in_small_batches(documents, spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    repeated_passage_report(documents)
    assert largest_batch(spark) < 6_000_000
