"""The corpus operators applied to whole tables of a folder.

Each function takes the session and a folder with the tables ``documents``,
``benchmark``, ``pages`` and ``embeddings`` as Parquet.  Tokenizer files are taken
from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.session import new_run_folder

from . import collocations, decontamination, exact_duplicates, language, lexical, near_duplicates, packing, records, repeats, tokens, topk, warc, webtext

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
QUERY_EVERY = 100


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def context_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that every context limit keeps, from the exact histogram of encoded lengths."""
    # The histogram is read several times and holds one row per length.
    histogram = tokens.length_histogram(table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER)).checkpoint()
    return tokens.context_report(histogram)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to binary token records and describe each document from the files."""
    target = new_run_folder(spark, "token-records")
    return records.encoded_table(table(spark, folder, "documents"), target, tokenizer_file(BYTE_TOKENIZER))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    samples = language.language_samples(docs.where(~language.held_out()))
    found = language.classify_language(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    found = decontamination.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        decontamination.item_digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and describe each capture from the archives."""
    target = new_run_folder(spark, "warc")
    files = warc.write_archives(table(spark, folder, "pages"), target)
    return warc.page_captures(warc.assemble_captures(warc.read_records(files, target, with_payload=False)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return webtext.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = topk.integer_vectors(table(spark, folder, "embeddings"))
    return topk.exact_top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), 10)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), words=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated string of 200 bytes takes from each document."""
    return repeats.describe_repeats(table(spark, folder, "documents"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_duplicates.mark_exact_duplicates(table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    target = new_run_folder(spark, "max-sketches")
    return lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), target)


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(table(spark, folder, "documents"))
