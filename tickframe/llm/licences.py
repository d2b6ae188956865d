"""Licences of files by their notices and by their folders.

Each line, paragraph and run of legal paragraphs of a file, and the whole of a
licence file, is a sparse TF-IDF vector over the words of known notices and licence
texts.  The most similar one by cosine names the licence.  A file without a notice
of its own inherits from the nearest folder above it that holds a licence file.
All work is DataFrame operations.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free "
        "Software Foundation, either version {2} of the License, or (at your option) any later version. This {0} is distributed in the hope "
        "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
        "PURPOSE. See the GNU {1} for more details. You should have received a copy of the GNU {1} along with this {0}. If not, see "
        "<https://www.gnu.org/licenses/>.")
_GENERAL, _LESSER, _AFFERO = "General Public License", "Lesser General Public License", "Affero General Public License"
#: Licence identifiers with their usual notices and, from ``licence_texts``, their full texts.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met. Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
                   "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
                   "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *((name, part) for name, *words in (
        ("GPL-3.0", "program", _GENERAL, "3"), ("GPL-2.0", "program", _GENERAL, "2"), ("AGPL-3.0", "program", _AFFERO, "3"),
        ("LGPL-3.0", "library", _LESSER, "3"), ("LGPL-2.1", "library", _LESSER, "2.1"))
      for whole in [_GNU.format(*words)] for part in (whole, whole[:whole.index(" This ")])),
    # All BSD licences open with this sentence, so it names none of them.
    (None, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met:"),
    *((file.stem, file.read_text()) for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))),
)
#: Names of files that state the licence of their folder.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.].*)?$"
#: A text that has none of these can't be like a notice: each notice has one.
_SIGNS = r"(?i)licen[sc]|permission\W+is|redistribution|public\W+domain"
#: Paragraphs with one of these next to each other may be one licence.
_LEGAL = r"(?i)licen[sc]|permission|redistribut|copyright|warrant|public\W+domain"
_COMMENT = r"[ \t]*(?:#|//|--|;|%|dnl\b|rem\b)"


def _words(text: Column) -> Column:
    words = F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}.+-]+"), lambda w: F.regexp_replace(w, r"[.-]+$", ""))
    return F.filter(words, lambda w: w != "")


def _parts(text: Column, whole: Column) -> Column:
    """What may be a notice in a text, as structs of ``span``, larger for larger parts, and ``line``.

    Notices wrap over lines, so paragraphs and runs of legal paragraphs count beside
    single lines.  Paragraphs end at lines without letters and at the borders of
    comments.  Lines that name a copyright's year and holder are left out of them.
    """
    plain = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), r"(?im)^\W*copyright\b.*\d{4}.*$", "")
    apart = F.regexp_replace(plain, r"""/\*|\*/|<!--|-->|\(\*|\*\)|\"{3}|'{3}""", "\n\n")
    apart = F.regexp_replace(apart, rf"(?im)^({_COMMENT}.*\n)(?!{_COMMENT})", "$1\n")
    apart = F.regexp_replace(apart, rf"(?im)^(?!{_COMMENT})(.*\n)(?={_COMMENT})", "$1\n")
    paragraphs = F.split(apart, r"\n[^\p{L}\p{N}]*\n")
    runs = F.split(F.array_join(F.transform(paragraphs, lambda x: F.when(x.rlike(_LEGAL), x).otherwise("\0")), "\n\n"), "\0")

    def spanning(parts: Column, span: int) -> Column:
        return F.transform(F.filter(parts, lambda x: x.rlike(_SIGNS)), lambda x: F.struct(F.lit(span).alias("span"), x.alias("line")))
    return F.concat(spanning(F.split(text, r"\r?\n"), 0), spanning(F.filter(paragraphs, lambda x: F.trim(x).contains("\n")), 0),
                    spanning(F.filter(runs, lambda x: F.btrim(x, F.lit("\n")).contains("\n\n")), 1),
                    spanning(F.when(whole, F.array(plain)).otherwise(F.array().cast("array<string>")), 2))


def template_vectors(spark: SparkSession, notices: tuple = NOTICES) -> DataFrame:
    """Unit-length TF-IDF weights of the notices' words: ``template``, ``licence``, ``word``, ``idf`` and ``weight``."""
    rows = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "template int, licence string, notice string").coalesce(1)
    terms = rows.select("template", "licence", F.explode(_words(F.col("notice"))).alias("word")).groupBy("template", "licence", "word").count()
    idf = terms.groupBy("word").agg(F.log((len(notices) + 1) / F.count("*")).alias("idf"))
    weighted = terms.join(idf, "word").withColumn("w", F.col("count") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, "template").select("template", "licence", "word", "idf", (F.col("w") / F.col("norm")).alias("weight"))


def scan_licences(files: DataFrame, columns: tuple[str, ...] = (), threshold: float = 0.8, notices: tuple = NOTICES) -> DataFrame:
    """Per file: ``path``, ``columns``, ``licence``, ``score`` and ``inherited_from``.

    ``files`` has ``path`` (folders separated by ``/``) and ``text``.  ``licence`` is
    that of the most similar notice with a cosine of ``threshold`` or more; ties go to
    the first notice.  The whole of a licence file goes before its parts, and several
    paragraphs together before one.  Words that no notice holds count towards a text's
    length with the largest weight, so that a notice must make up most of its part of
    the text.  Otherwise
    it is that of the licence file in the nearest folder above, then named in
    ``inherited_from``; several there count as the first by name.  It is null if
    there is neither.  Rows with a null path have only licences of their own.
    """
    templates = template_vectors(files.sparkSession, notices)
    known = templates.select("word", "idf").distinct()
    named = F.regexp_extract("path", r"([^/]*)$", 1)
    files = files.select("path", *columns, "text", F.xxhash64("path", *columns, "text").alias("file"))
    # Dealt out by file once, all that follows stays in place.  Rows that repeat a file only scale its vectors.
    noticed = (files.where(F.col("text").rlike(_SIGNS)).select("file", "path", "text").repartition("file")
               .select("file", F.posexplode(_parts(F.col("text"), F.coalesce(named.rlike(LICENCE_FILE), F.lit(False)))).alias("part", "found"))
               .select("file", F.struct("found.span", "part").alias("part"), "found.line"))
    terms = noticed.select("file", "part", F.explode(_words(F.col("line"))).alias("word")).groupBy("file", "part", "word").count()
    weighted = terms.join(F.broadcast(known), "word", "left").withColumn("w", F.col("count") * F.coalesce("idf", F.log(F.lit(len(notices) + 1))))
    vectors = weighted.groupBy("file", "part").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"),
                                                   F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("word", "w"))).alias("known"))
    scores = (vectors.select("file", "part", "norm", F.inline("known"))
              .join(F.broadcast(templates.select("template", "licence", "word", "weight")), "word")
              .groupBy("file", "part", "norm", "template", "licence").agg(F.sum(F.col("w") * F.col("weight")).alias("dot"))
              .withColumn("score", F.round(F.col("dot") / F.col("norm"), 6)).where(F.col("score") >= threshold))
    order = F.struct("score", -F.col("template"))
    likest = scores.groupBy("file", "part").agg(F.max_by(F.struct("licence", "score"), order).alias("own"), F.max(order).alias("order"))
    best = (likest.where("own.licence IS NOT NULL").groupBy("file").agg(F.max_by("own", F.struct("part.span", "order")).alias("own"))
            .select("file", F.col("own.licence").alias("own"), "own.score"))

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    light = files.select("path", *columns, "file")
    owned = light.join(best, "file", "left")
    stated = (owned.where(F.col("own").isNotNull() & named.rlike(LICENCE_FILE))
              .groupBy(folder.alias("above")).agg(F.min_by("own", "path").alias("theirs")))
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (owned.where("own IS NULL AND path IS NOT NULL").select("path", F.explode(above).alias("above")).distinct()
                 .join(stated, "above").groupBy("path")
                 .agg(F.max_by("theirs", F.length("above")).alias("theirs"), F.max_by("above", F.length("above")).alias("above")))
    return (owned.join(inherited, "path", "left")
            .select("path", *columns, F.coalesce("own", "theirs").alias("licence"), "score",
                    F.when(F.col("own").isNull(), F.col("above")).alias("inherited_from")))
