"""Text-collection jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import (
    conversations,
    decontamination,
    language_id,
    lexical_search,
    packing,
    page_text,
    personal_data,
    phrases,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    vector_search,
)

SHARDS = 8

# Every so many vectors is asked for its nearest.
QUERY_STEP = 100


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    return page_text.page_texts(read_table(spark, folder, "pages"))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and whether it is sure enough."""
    return language_id.document_languages(read_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards are balanced by bytes, and a new
    shard would deal all documents anew."""
    shards = sharding.balanced_shards(read_table(spark, folder, "documents"), SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities that each document is of low quality and toxic."""
    labels = read_table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return toxicity.toxic_documents(read_table(spark, folder, "documents"), labels, ["low_quality", "toxic"])


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered conversations, without those that a longer one begins with."""
    return conversations.rendered_conversations(read_table(spark, folder, "conversations"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every token of every document in the training sequences."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every possible secret in the documents and whether it is one."""
    return secret_scan.find_secrets(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    found = decontamination.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_distinct(F.filter("spans.item_id", lambda item: item.isNotNull()))
    names = F.array_join(F.sort_array(F.transform(items, lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def collocations_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def documents_for_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; the counts and the checksum cover what fixed
    rules find, ``spans`` everything."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
