"""Cleaning of a document corpus for language-model training, one stage after another.

Every stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns their piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import jobs
from tickframe.llm.decontamination import without_benchmark
from tickframe.llm.language import identify_languages, learn_dictionaries
from tickframe.llm.near_duplicates import near_duplicates
from tickframe.llm.passage_reports import remove_repeated_passages
from tickframe.llm.pieces import encode_documents
from tickframe.session import small_batches, work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear, with that language."""
    small_batches(spark)
    learnt = learn_dictionaries(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify_languages(docs, learnt, keep=True)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Rows that share an id or have none are compared like all others, by a key of id and text.
    """
    folder = work_dir(spark, "groups")
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    ids = rows.groupBy("row").agg(F.min("doc_id").alias("id"), F.count("*").alias("times"))
    (near_duplicates(rows, "row").select("row", "component_id").distinct().join(ids, "row")
     .write.parquet(f"{folder}/rows"))
    grouped = spark.read.parquet(f"{folder}/rows")
    chosen = grouped.groupBy("component_id").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id", "row")).alias("row")).select("row")
    # Most documents pass untouched; only rows with the same id and text are brought together.
    repeated = grouped.where("times > 1").select("row")
    others = grouped.select("row").join(chosen, "row", "left_anti").unionByName(repeated).distinct()
    once = rows.join(repeated.join(chosen, "row", "left_semi"), "row", "left_semi").dropDuplicates(["row"])
    return rows.join(others, "row", "left_anti").unionByName(once).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_benchmark(docs, jobs.read(spark, sf_dir, "benchmark")).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encode_documents(docs, jobs.piece_model(), ["doc_id", "lang", "source"])


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark", without_benchmark_passages),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each written before the next reads it."""
    folder = work_dir(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
