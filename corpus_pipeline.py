"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage
before it kept.  ``run`` writes every stage's result as a table in the shared
checkpoint folder and goes on from there, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.llm import decontaminate, jobs, line_dedup, packing, quality, simhash
from segscope.session import new_work_dir
from segscope.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good; repeated rows are treated alike, and a null text counts as empty."""
    scored = quality.score_quality(docs, jobs.learnt_quality(spark, tables_dir, docs))
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that several documents share in the first of them only.

    No document goes, but one may come out empty, as a null text does.  Rows
    without an id keep their lines.
    """
    index = line_dedup.LineIndex(spark)
    index.add(docs)
    kept = line_dedup.drop_shared_lines(docs, index)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a ``row_key`` that tells different texts of one id apart and is never null."""
    return docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once.

    Documents without an id, and different texts under one id, are documents
    of their own.  Texts without words are one group.
    """
    rows = _with_row_key(docs)
    groups = simhash.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "doc.text"))
    ids = rows.select(F.col("row_key").alias("doc_id"), F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row_key").alias("place"))
    first = groups.join(ids, "doc_id").groupBy("component_id").agg(F.min("place").alias("place")).select("place.row_key")
    return rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; another text under the same id stays."""
    rows = _with_row_key(docs)
    leaks = decontaminate.find_leaks(rows.select(F.col("row_key").alias("doc_id"), "doc.text"), read_table(spark, tables_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.packed_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns the places in the packed sequences."""
    path, docs = new_work_dir(spark, "corpus"), read_table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
