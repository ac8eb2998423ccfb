"""Corpus jobs: each applies one operator to a whole table of a folder.

A job is a function ``(spark, tables_dir) -> DataFrame``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.llm import decontaminate, language, licences, line_dedup, packing, quality, set_join, simhash, top_k, vector_codes
from segscope.llm.sampling import hash_sample
from segscope.session import cut_lineage
from segscope.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents say nearly the same?  One row per document with its group."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines does each document lose to earlier documents, and what stays of it?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex(spark)
    index.add(docs)
    kept = line_dedup.drop_shared_lines(docs, index)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which training sequence holds which part of each document?

    The tokenizer is ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    placed = packing.packed_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def best_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most like each fiftieth one, by exact integer inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def _fold(folds: int):
    """A fixed fold of each document, from 0."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, _fold(5) != 0)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def learnt_quality(spark: SparkSession, tables_dir: str, docs: DataFrame) -> quality.LineField | None:
    """A line field fitted on a bounded sample of two thirds of the labelled documents."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where(_fold(3) != 1)
    chosen = hash_sample(labels.where("quality IS NOT NULL"), quality.FIT_DOCUMENTS, "doc_id")
    return quality.fit_line_field(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is the text of every document?"""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, learnt_quality(spark, tables_dir, docs))
    good = (F.col("quality_score") >= 0.5).cast("int")
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), F.col("quality_score").alias("score"), good.alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark items, and how closely?"""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Under which licences do documents say they stand?"""
    return licences.find_licences(read_table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The short code of every vector, what it loses, and what the vectors of its label lose together."""
    coded, books = vector_codes.compress(read_table(spark, tables_dir, "embeddings"), ["vec_id", "label"])
    coded = cut_lineage(coded)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    digest = F.sha2(F.lit(books.text() if books else ""), 256)
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold nearly the same five-word shingles?  One row per document with its component."""
    return set_join.similar_sets(read_table(spark, tables_dir, "documents"))
