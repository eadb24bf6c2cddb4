"""From raw documents to training tokens, in five stages.

``run(spark, folder)`` applies them to the table of documents in ``folder``. Each stage takes
(spark, documents, folder) and returns the documents that go on; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import bpe, exact_copies, jobs, mixture, near_copies, toxicity
from feedline.llm.tables import hand_over_few_texts, stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the folder's labels, does not call toxic."""
    whole = docs.select("text", F.struct(docs.columns).alias("whole"))
    return toxicity.severity(whole, docs, table(spark, sf_dir, "labels")).where(~F.col("toxic")).select("whole.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which share four fifths of their shingles or more."""
    return near_copies.drop_near_copies(docs, similarity=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: a repeated document is repeated rows."""
    sized = stored(docs.select("doc_id", "source", mixture.count_words("text").alias("size")), "sizes")
    mixed = mixture.mix(sized).apply(docs.select("doc_id", "source", F.struct(docs.columns).alias("whole"))).where("copies > 0")
    return mixed.select("whole", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("whole.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with their number and whether they decode to its text."""
    hand_over_few_texts(spark)
    tokens = jobs.vocabulary()
    encoded = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn("ids", bpe.encode("text", tokens))
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids",
                          (bpe.decode("ids", tokens) == F.col("text").cast("binary")).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of the documents in ``sf_dir``; every stage is written to the shared folder before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline/" + name.replace(" ", "-"))
    return docs
