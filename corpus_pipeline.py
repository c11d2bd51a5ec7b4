"""Turns crawled documents into packed training sequences.

Each stage takes the documents that the stage before it kept.  ``run`` writes what
a stage returns as Parquet and reads it again for the next one, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import language_id, packing, quality_grades, queries, secret_scan, shingle_join
from clickpulse.llm.tables import read, stored


def drop_undetermined_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents without any text in a language: null texts and those without letters.

    Without labelled documents no language can be told, and all texts with letters are kept.
    """
    prototypes = language_id.learn_languages(docs)
    if not prototypes:
        return docs.filter(language_id.has_letters(F.col("text")))
    return docs.filter(language_id.identify_language(F.col("text"), prototypes)["lang"] != language_id.UNDETERMINED)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents that are more likely toxic or poor than good."""
    model = queries.document_grades_model(spark, sf_dir)
    return docs.filter(F.get(quality_grades.grade_text(F.col("text"), model)["tails"], F.lit(1)) >= 0.5)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps of each group of similar documents the one with the smallest id.

    Documents without id are kept; of rows that repeat an id and a text, one is.
    Ids may repeat with other texts, as in corpora merged from several sources, so
    rows are compared and removed by a number of their own.
    """
    row = "_row"
    rows = stored(docs.withColumn(row, F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())), "numbered-documents")
    linked = shingle_join.link_similar_texts(rows, key=row).filter(F.col("component_id") != F.col(row)).select("component_id", row)
    linked = stored(linked, "similar-documents")
    members = linked.union(linked.select("component_id").distinct().select("component_id", F.col("component_id").alias(row)))
    firsts = (members.join(rows.select(row, "doc_id"), row).groupBy("component_id")
              .agg(F.min(F.struct("doc_id", row)).alias("first")).select(f"first.{row}"))
    others = members.select(row).join(firsts, row, "left_anti")
    return rows.join(others, row, "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret in the texts by a mask; keeps all documents."""
    found = secret_scan.scan_secrets(docs, keep_text=True)
    return (found.withColumn("text", secret_scan.masked(F.col("text"), F.col("secrets")))
            .withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens.

    Python processes still hold memory of earlier stages here, so they remember fewer words.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), remembered=1 << 18)


STAGES = [
    ("language", drop_undetermined_language),
    ("quality", drop_poor_documents),
    ("near_duplicates", drop_similar_documents),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
