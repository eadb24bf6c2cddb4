"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import bpe, exact_copies, filter_audit, main_text, mixture, near_copies, quality, shards, top_vectors, toxicity, warc
from feedline.llm.tables import hand_over_few_texts, stored, table


def vocabulary(path: str | None = None) -> list[bytes]:
    """Tokens of a rank file; by default the multilingual one in the folder TOKENIZER_DIR."""
    return bpe.read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def shard_documents(spark: SparkSession, folder: str, number: int = 40) -> DataFrame:
    """Every document's place after a uniform shuffle into equal shards, with its size and checksum."""
    placed = shards.shuffle_into_shards(table(spark, folder, "documents").select("doc_id", "text"), number)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return placed.select("doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def similar_vectors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` embeddings with the greatest inner product for every fiftieth embedding."""
    vectors = table(spark, folder, "embeddings").select("vec_id", top_vectors.scaled("embedding").alias("vector"))
    return top_vectors.top_vectors(vectors, vectors.where("vec_id % 50 = 0"), k)


def encode_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text these decode to."""
    hand_over_few_texts(spark)
    tokens = vocabulary(ranks)
    encoded = table(spark, folder, "documents").select("doc_id", bpe.encode("text", tokens).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(bpe.decode("ids", tokens), 256).alias("decoded_sha256"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    documents = table(spark, folder, "documents")
    sized = stored(documents.select("doc_id", "source", mixture.count_words("text").alias("size")), "sizes")
    mixed = mixture.mix(sized).apply(sized)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    graded = toxicity.severity(documents, documents, table(spark, folder, "labels"))
    return graded.select("doc_id", "severity", "toxic")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", main_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """All pages written to WARC archives, as read back from them."""
    archives = warc.write_archives(table(spark, folder, "pages"), date)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def grade_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected quality grade of every document, the chance of a good one, and whether it is selected."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    graded = quality.expected_grade(documents, documents, table(spark, folder, "labels"))
    return graded.select("doc_id", "expected_grade", "tail_chance", F.col("selected").alias("kept"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to; the smallest id of a group is kept."""
    found = near_copies.near_copies(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for each document's text."""
    found = exact_copies.exact_copies(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, at every place in each of their 120 orders."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    labelled = {"good": labels.where("quality = 1").selectExpr("doc_id id"), "toxic": labels.where("toxic = 1").selectExpr("doc_id id")}
    return filter_audit.audit(documents, filter_audit.text_filters(documents), labelled, part=F.col("source"))
