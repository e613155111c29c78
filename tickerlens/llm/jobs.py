"""Runnable jobs over the stored tables: job(spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import bpe, main_text, neighbours, packing, phrases, pii, quality_model, quality_rules, secrets, sharding, similar, url_rules
from tickerlens.llm.spans import count_of, listed
from tickerlens.llm.tables import table

#: Hosts and paths to judge addresses by.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _digest(spans: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return spans.select(
        "doc_id",
        *(count_of(F.col("known"), k).alias(f"n_{k}") for k in kinds),
        F.sha2(listed(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def secrets_of(docs: DataFrame) -> DataFrame:
    """Per document: secrets by kind, a digest of the known ones and all spans."""
    return _digest(secrets.find_secrets(docs.select("doc_id", "text")), ("assign", "access", "hex"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    return secrets_of(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of their ids and of what they decode to."""
    encoded = bpe.encode_texts(table(spark, data_dir, "documents"), bpe.rank_file())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    found = neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def personal_data_of(docs: DataFrame) -> DataFrame:
    """Per document: personal data by kind, a digest of the known spans and all spans."""
    return _digest(pii.find_personal_data(docs.select("doc_id", "text")), ("email", "ip", "card", "phone"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal_data_of(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_text.extract(table(spark, data_dir, "pages"), "page_id", "html", "url")
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    scored = quality_model.fit(docs, table(spark, data_dir, "labels")).scores(docs)
    return scored.select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: where each piece lies, and a checksum of its ids."""
    packed = packing.pack(table(spark, data_dir, "documents"), bpe.rank_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, by group."""
    return similar.groups(table(spark, data_dir, "documents"), width=3, threshold=(9, 10))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass."""
    judged = quality_rules.judge(table(spark, data_dir, "documents", "doc_id", "source", "text"))
    return judged.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address with the rule that fits it, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(table(spark, data_dir, "pages"), rules)


def shards_of(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Per document: its size, a checksum of its text, its shard and place
    there, and the shard that it would have with one more of them."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(data) + 1).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1] * shards).alias("shard"),
        sharding.shard_of(F.col("doc_id"), [1] * (shards + 1)).alias("grown_shard"),
    )
    return sharding.numbered(placed)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over eight shards, by their ids alone."""
    return shards_of(table(spark, data_dir, "documents", "doc_id", "text"))


def standing_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of up to five words that stand out most in each language."""
    return phrases.collocations(table(spark, data_dir, "documents", "lang", "text"))
