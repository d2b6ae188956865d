"""Every operator over the tables of a corpus folder, with standard settings.

Each job takes a Spark session and a folder holding ``documents``, ``embeddings``,
``pages``, ``benchmark`` and ``labels`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickframe.llm.decontamination import benchmark_matches
from tickframe.llm.inner_products import top_inner_products
from tickframe.llm.labelled_pages import labelled_pages
from tickframe.llm.language import document_languages
from tickframe.llm.main_text import extract_main_text
from tickframe.llm.near_duplicates import near_duplicates
from tickframe.llm.passage_reports import repeated_passage_report
from tickframe.llm.pieces import decode_documents, encode_documents
from tickframe.llm.sharding import shard_documents
from tickframe.llm.toxicity import document_toxicity
from tickframe.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    return shard_documents(read(spark, folder, "documents"))


def top_inner_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding."""
    return top_inner_products(read(spark, folder, "embeddings"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(read(spark, folder, "pages"), labelled_pages())


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read(spark, folder, "documents"))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses with the passages that occur elsewhere."""
    return repeated_passage_report(read(spark, folder, "documents"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    return document_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def encode_decode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to."""
    # Written in between, so that a task never holds the Python workers of both.
    path = f"{work_dir(spark, 'pieces')}/encoded"
    encode_documents(read(spark, folder, "documents"), piece_model(), ["doc_id"]).write.parquet(path)
    return decode_documents(spark.read.parquet(path), piece_model(), ["doc_id", "piece_ids"])


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return document_languages(read(spark, folder, "documents"))


def benchmark_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
