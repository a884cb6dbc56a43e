"""From raw documents to token ids, in stages that each keep what the one before kept.

``STAGES`` lists them in order as (name, function). A function takes the
session, the documents and the folder of tables, and returns the documents it
keeps, with their columns; the last returns token ids. ``run`` writes every
stage's result and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermesh.llm import languages, leaks, lines, pieces, similar
from ordermesh.llm.jobs import table
from ordermesh.sources import sinks


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any letter or in a language that no label names go; a missing ``lang`` is filled in."""
    return languages.keep_identified(docs, languages.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that an earlier one repeats go, and documents of which nothing is left."""
    kept = lines.deduplicate(docs).where("n_lines_removed = 0 OR trim(text) <> ''")
    return kept.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` and ``_row``, a hash of the row's file and place in it: no other row has it, and every read gives it again."""
    key = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row")
    try:
        return docs.select("*", key)
    except AnalysisException:  # not read from files
        path = sinks.run_folder(spark, "row_keys")
        docs.write.parquet(path)
        return spark.read.parquet(path).select("*", key)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays, the one with the smallest id.

    Rows that share an id and rows without one are documents of their own, so
    of a file loaded twice one copy stays.
    """
    rows = _with_row_keys(spark, docs)
    groups = similar.join(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    groups = groups.join(rows.select("_row", "doc_id"), "_row").checkpoint()
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    later = groups.select("_row").join(first, "_row", "left_anti")
    return rows.join(later, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return leaks.remove(docs, table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids."""
    return pieces.encode(docs)


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("n-gram Jaccard join", drop_similar_documents),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the documents that every stage keeps."""
    docs = table(spark, folder, "documents")
    target = sinks.run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{target}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
