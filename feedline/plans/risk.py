"""Batch jobs of the risk feed, each a function of (spark, folder of tables).

The score topic and the change topic are decoded with declared schemas and
joined on exact email. Every job reads whole tables and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline import topics
from feedline.functions import payloads as P
from feedline.operators import risk as R
from feedline.session import run_dir
from feedline.sources import broker, tables


SALT_BUCKETS = 8  # tasks that one customer's scores spread over


def score_records(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "score_events")


def scores(spark: SparkSession, base: str,
           fields: tuple[str, ...] = ("customer", "score")) -> DataFrame:
    """Decoded score records of the score topic (the fields the risk jobs use)."""
    return R.parse_scores(broker.topic_scan(score_records(spark, base), topics.SCORE_TOPIC),
                          fields=fields)


def envelopes(spark: SparkSession, base: str) -> DataFrame:
    return R.decode_envelopes(tables.read(spark, base, "change_envelopes"))


def customers(spark: SparkSession, base: str) -> DataFrame:
    """(email, birthYear) per customer record, with record coordinates."""
    return R.customer_birth_years(envelopes(spark, base))


def payload_to_text(spark: SparkSession, base: str) -> DataFrame:
    """Score records' keys and values as UTF-8 text, unchanged."""
    return score_records(spark, base).select(
        "partition", "offset",
        P.payload_to_text(F.col("key")).alias("key_text"),
        P.payload_to_text(F.col("value")).alias("value_text"))


def parse_json_payload(spark: SparkSession, base: str) -> DataFrame:
    """Score payloads parsed and flattened, with the text of non-JSON values."""
    return R.parse_scores(score_records(spark, base), with_corrupt=True).select(
        "partition", "offset", "customer", "score", "riskDate", "corrupt")


def first_entry(spark: SparkSession, base: str) -> DataFrame:
    """The element of each change envelope's first entry; null when absent."""
    return envelopes(spark, base).select("partition", "offset", "element")


def decode_base64(spark: SparkSession, base: str) -> DataFrame:
    """Envelope key and first element decoded from base64; null when invalid."""
    return envelopes(spark, base).select("partition", "offset", "set_name", "element_text")


def require_fields(spark: SparkSession, base: str) -> DataFrame:
    """Decoded change elements carrying both an email and a birthday."""
    return R.customer_records(envelopes(spark, base)).select(
        "partition", "offset", "customerName", "email", "phone", "birthDay")


def birth_year(spark: SparkSession, base: str) -> DataFrame:
    """Birth year as the birthday's text before its first hyphen."""
    return R.customer_records(envelopes(spark, base)).select(
        "partition", "offset", "birthDay", P.birth_year(F.col("birthDay")).alias("birthYear"))


def risk_scores(spark: SparkSession, base: str) -> DataFrame:
    """(customer, score) per score record."""
    return scores(spark, base).select("customer", "score")


def view_query(spark: SparkSession, base: str, view: str = "customer_risk") -> DataFrame:
    """The decoded scores (all three fields) named as a view and queried in SQL."""
    scores(spark, base, ("customer", "score", "riskDate")).createOrReplaceTempView(view)
    return spark.sql(f"SELECT customer, score FROM {view}")


def customer_birth_years(spark: SparkSession, base: str) -> DataFrame:
    """(email, birthYear) per valid customer record."""
    return customers(spark, base).select("email", "birthYear")


def rejected_envelopes(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Change records that yield no customer, with the reason, written to a quarantine table.

    The quarantine (under ``folder``, a new run folder by default) keeps the
    record's coordinates, reason and raw value; the job returns it read back.
    """
    folder = folder or f"{run_dir(spark, 'rejected_envelopes')}/quarantine"
    decoded = envelopes(spark, base)
    (R.rejected_envelopes(decoded, keep=("topic", "timestamp", "value_text"))
     .write.parquet(folder))
    return spark.read.parquet(folder).select("partition", "offset", "set_name", "reason")


def risk_with_birth_year(spark: SparkSession, base: str) -> DataFrame:
    """Every score joined to the birth year of each customer record of its email."""
    return R.join_scores_to_customers(scores(spark, base), customers(spark, base))


def to_keyed_json(spark: SparkSession, base: str, score_as_string: bool = False) -> DataFrame:
    """The joined rows as (key, JSON value) records keyed by customer.

    The score is a JSON number; ``score_as_string`` writes it as a JSON string
    instead, for consumers that read it as text.
    """
    joined = risk_with_birth_year(spark, base)
    if score_as_string:
        joined = joined.withColumn("score", F.col("score").cast("string"))
    return joined.select(*P.keyed_json(F.col("customer"), "customer", "score", "email", "birthYear"))


def risk_with_latest_customer(spark: SparkSession, base: str) -> DataFrame:
    """Each score joined to the latest valid customer record of its email."""
    latest = R.latest_customers(customers(spark, base))
    # Spark cannot split a busy customer's scores when the other side is an aggregate; salt them.
    return R.join_scores_to_customers(scores(spark, base), latest, SALT_BUCKETS)


def unmatched_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score records that no valid customer record matches."""
    return R.unmatched_scores(scores(spark, base), customers(spark, base))


def risk_quality_check(spark: SparkSession, base: str) -> DataFrame:
    """Quality report of the published scores: failing records per check."""
    return R.score_quality(score_records(spark, base))


def risk_score_calculation(spark: SparkSession, base: str) -> DataFrame:
    """Trend risk score per customer from rapid step tests, beside the latest published score."""
    tests = R.step_tests(envelopes(spark, base))
    return R.step_trend_scores(tests, scores(spark, base))
