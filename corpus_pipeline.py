"""Clean a corpus and pack it for training.

Five stages turn the ``documents`` table into packed sequences: language, near
duplicates, repeated passages, benchmark passages, packing.  Each stage works on
all documents that the one before it kept; between stages the documents are
stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm import decontamination, language, near_duplicates, packing, queries, repeats
from epipanel.llm.columns import number_others
from epipanel.session import new_run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told.

    Languages are learned from the labels in ``lang``.  If no document has one, all
    documents with a letter are kept.
    """
    samples = language.language_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    plain = number_others(docs, "doc_id", "text")
    found = language.classify_language(plain, samples)
    return found.where("not rejected").select(plain.columns).toDF(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out of the texts that occur more than once in the corpus."""
    return repeats.remove_repeats(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file(queries.WORD_TOKENIZER))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_passages", without_repeats),
    ("benchmark_passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed pieces."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
