"""Language identification by compression.

Each language has a zstandard raw-content dictionary of sample text.  A text is
encoded with every dictionary; the smallest encoding names the language.  Long
texts are encoded in pieces, since a long text soon serves as its own dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PIECE = 1024
SETTINGS = zstandard.ZstdCompressionParameters.from_level(
    3, min_match=4, strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_checksum=False, write_dict_id=False)
_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """Lower-case words of letters, so that neither capitals nor symbols weigh in."""
    return _OTHER.sub(" ", text.lower())


def learn_dictionaries(labelled: DataFrame, rows_per_language: int = 100, dictionary_bytes: int = 16_000) -> dict[str, bytes]:
    """Sample text of every language in ``labelled`` (``id``, ``text``, ``lang``), the most frequent language first.

    A dictionary is made of equally long pieces from varying places of ``rows_per_language`` rows, and has
    ``dictionary_bytes`` at most, however large the table is.
    """
    length = dictionary_bytes // rows_per_language
    start = 1 + F.pmod(F.xxhash64("id", "text"), F.greatest(F.length("text") - length + 1, F.lit(1)))
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"))
    sample = (known.select("id", "lang", F.substring("text", start.cast("int"), F.lit(length)).alias("text")).withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= rows_per_language).collect())
    found: dict[str, list[str]] = {
        row.lang: [] for row in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    for row in sorted(sample, key=lambda r: (r.lang, r.n)):
        found[row.lang].append(letters(row.text))
    return {lang: " ".join(texts).encode()[:dictionary_bytes] for lang, texts in found.items()}


class Identifier:
    """Compares the encodings of texts under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = [x for x in dictionaries if len(dictionaries[x]) >= 8]
        self.encoders = []
        for x in self.languages:
            data = zstandard.ZstdCompressionDict(dictionaries[x], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(compression_params=SETTINGS)
            self.encoders.append(zstandard.ZstdCompressor(dict_data=data, compression_params=SETTINGS))

    def sizes(self, text: str) -> np.ndarray:
        """Encoded bytes of the whole text under each dictionary, without the fixed bytes of a frame."""
        data = letters(text).encode()
        pieces = [data[a:a + PIECE] for a in range(0, len(data), PIECE)]
        return np.array([sum(len(e.compress(p)) - 8 for p in pieces) for e in self.encoders], float)

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and margin: by how much the next best encoding is larger, as a share."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        sizes = np.maximum(self.sizes(text), 1)
        best = int(np.argmin(sizes))
        if len(sizes) == 1:
            return self.languages[best], 1.0, 1.0
        odds = np.exp(-(sizes - sizes[best]) / (1 + 0.02 * sizes[best]))
        return self.languages[best], float(1 / odds.sum()), float(np.partition(sizes, 1)[1] / sizes[best] - 1)


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes], narrow: float = 0.01, keep: bool = False) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    ``lang_pred`` is ``und`` for a null text or one without letters.  A document is
    rejected if it is undetermined or the next language's encoding is less than
    ``narrow`` larger than the best.  With ``keep``, the
    documents that aren't rejected are returned instead, with all their columns and
    the found language as ``lang``.  Ties go to the language learnt from more rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(dictionaries)
        for batch in batches:
            found = [identifier.identify(t) for t in batch.column("text").to_pylist()]
            rejected = pa.array([x[0] == UNDETERMINED or x[2] < narrow for x in found], pa.bool_())
            langs = pa.array([x[0] for x in found], pa.string())
            if keep:
                yield batch.set_column(batch.schema.get_field_index("lang"), "lang", langs).filter(pc.invert(rejected))
            else:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), langs, pa.array([x[1] for x in found], pa.float64()), rejected],
                                                 ["doc_id", "lang_pred", "score", "rejected"])
    if keep:
        return documents.mapInArrow(run, documents.schema)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean"))


def held_out(parts: int, part: int, id_column: str = "doc_id") -> Column:
    """Whether a row is kept back from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(documents: DataFrame) -> DataFrame:
    """Languages of all documents, learnt from the labels of two thirds of them."""
    labelled = documents.where(~held_out(3, 1)).select(F.col("doc_id").alias("id"), "text", "lang")
    found = identify_languages(documents, learn_dictionaries(labelled))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "rejected")
