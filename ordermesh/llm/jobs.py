"""One function per corpus job over a folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.llm import alignment, credentials, languages, leaks, lines, pages, personal, pieces, quality, similar, vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal.find(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return leaks.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document; a document stands for a repository, its source for the owner."""
    return credentials.find(table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vectors.link(table(spark, folder, "embeddings"))


def _held_out(doc_id: Column) -> Column:
    """Every third document, by a checksum of its id, teaches nothing and so measures accuracy."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    filters = languages.fit(docs.where(~_held_out(F.col("doc_id"))).select("text", "lang"))
    return languages.predict(docs, filters).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that an earlier one repeats."""
    return lines.deduplicate(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    return similar.join(table(spark, folder, "documents"), size=3, percent=90)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return pages.extract(table(spark, folder, "pages"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    return pieces.encode(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether it is good enough to keep."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.judge(table(spark, folder, "documents")).select("doc_id", *counts, "base_failed", "kept")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of every document correspond, with a digest of their groups."""
    found = alignment.align(table(spark, folder, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
