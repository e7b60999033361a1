"""Each operation of this package over its whole table, with a digest of long results.

Every function takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.llm.embedding_dedup import near_duplicate_vectors
from meterworks.llm.html_text import extract_text
from meterworks.llm.lexical_search import ranked_documents
from meterworks.llm.line_dedup import deduplicate_lines
from meterworks.llm.minhash_dedup import near_duplicate_groups
from meterworks.llm.neighbours import nearest_vectors
from meterworks.llm.packing import pack_documents
from meterworks.llm.piece_codec import decode_texts, encode_texts
from meterworks.llm.private_data import private_spans
from meterworks.llm.quality import quality_scores
from meterworks.llm.substring_dedup import deduplicate_substrings
from meterworks.llm.toxicity import toxicity_scores
from meterworks.llm.whitening import whitened_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that an earlier one has in a run of 50, and a digest of the rest."""
    docs = deduplicate_substrings(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", _sha256(kept).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the line passages that an earlier one has."""
    return deduplicate_lines(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document by shingles of four words."""
    return near_duplicate_groups(_table(spark, folder, "documents"), width=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, and its length."""
    pages = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    return pack_documents(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each embedding with others of its label."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose id is divisible by 20."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's piece ids, and a digest of what they decode to."""
    docs = encode_texts(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    docs = decode_texts(docs, text_col="decoded")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"),
                       _sha256(F.col("decoded")).alias("decoded_sha256"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that best match the words of each benchmark item."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's coordinates on the first 16 principal components, scaled to variance 1."""
    return whitened_vectors(_table(spark, folder, "embeddings"))


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and a digest of what exact patterns find."""
    found = private_spans(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", _sha256(F.array_join("base", ",")).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))
