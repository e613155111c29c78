"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the one before
has kept. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import bpe, packing, pii, quality_model, quality_rules, similar
from tickerlens.llm.tables import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, accepts."""
    rows = docs.select(F.struct("*").alias("row"))  # documents may have columns named like results
    return quality_model.fit(docs, table(spark, data_dir, "labels")).scores(rows, "row.text").where("score >= 0.5").select("row.*")


def keep_passing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a source that passes."""
    rows = docs.select(F.struct("*").alias("row"))
    return quality_rules.judge(rows, "row.source", "row.text").where("kept").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, the one
    with the smallest id."""
    grouped = similar.groups(docs, width=5, threshold=(4, 5))
    others = stored(grouped.where("component_id != doc_id").select("doc_id"), "pipeline")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the kind of personal data in its place."""
    return pii.redact(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents' tokens in sequences of 2048."""
    return packing.pack(docs, bpe.rank_file(), size=2048)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_passing),
    ("near duplicates", keep_one_of_similar),
    ("personal data", hide_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline")
    return docs
