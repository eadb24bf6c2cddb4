"""Risk feed operators: score events, change envelopes and their join.

Scores arrive as JSON ``{customer, score, riskDate}``; customers arrive as
sorted-set writes whose first member is base64 JSON ``{customerName, email,
phone, birthDay}``. All decoding is native column expressions, and every
function here works on batch and streaming frames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import payloads as P
from feedline.schemas import CHANGE_ENVELOPE, CUSTOMER, SCORE_EVENT, STEP_TEST

RECORD = ["topic", "partition", "offset", "timestamp"]


def parsed_once(df: DataFrame, value: F.Column, name: str) -> DataFrame:
    """Adds ``value`` as column ``name``, computed once per row.

    Catalyst moves filters below projections by copying the projected
    expression into the filter, so a filter on a JSON field would parse the
    JSON again. A one-element ``explode`` is a barrier no filter on its
    output can cross, so each payload is parsed exactly once.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _typed(value: F.Column, name: str) -> F.Column:
    """Null for a customer that is not text, and for texts like "NaN" that Spark takes for scores."""
    if name == "customer":
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return F.when(F.abs(value) < float("inf"), value) if name == "score" else value


def parse_scores(records: DataFrame, with_corrupt: bool = False,
                 fields: tuple[str, ...] = ("customer", "score", "riskDate")) -> DataFrame:
    """One row per score record: coordinates and the ``fields`` of the score schema.

    Fields are matched case-sensitively; a field of the wrong JSON type is
    null on its own. Only the requested fields are converted (the date is
    the costly one). With ``with_corrupt``, ``corrupt`` keeps the text of a
    value that is not one complete JSON object.
    """
    text = P.payload_to_text(F.col("value"))
    schema = T.StructType([f for f in SCORE_EVENT.fields if f.name in fields])
    typed = T.StructType([T.StructField(f.name, T.VariantType() if f.name == "customer" else f.dataType) for f in schema.fields])
    parts = [P.json_value(text, typed).alias("parsed")]
    if with_corrupt:
        parts.append(F.when(~P.is_json_object(text), text).alias("corrupt"))
    parsed = parsed_once(records.select(*RECORD, "value"), F.struct(*parts), "_score")
    cols = [F.col(c) for c in RECORD] + [
        _typed(F.col("_score.parsed").getField(f.name), f.name).alias(f.name) for f in schema.fields]
    if with_corrupt:
        cols.append(F.col("_score.corrupt").alias("corrupt"))
    return parsed.select(*cols)


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Every change record with its first member decoded.

    Columns: coordinates, ``value_text``, ``entries`` (the ``zSetEntries``
    array), ``set_name`` and ``element_text`` (base64-decoded, null when not
    valid base64), ``element`` and the customer fields parsed from the text.
    Only the field spelled exactly ``zSetEntries`` is read. The envelope and
    the customer JSON are each parsed once per record.
    """
    text = P.payload_to_text(F.col("value"))
    envelope = F.struct(text.alias("value_text"), P.json_value(text, CHANGE_ENVELOPE).alias("env"))
    decoded = parsed_once(records.select(*RECORD, "value"), envelope, "_env").select(
        *RECORD, F.col("_env.value_text").alias("value_text"),
        F.col("_env.env.key").alias("set_key"),
        F.col("_env.env.zSetEntries").alias("entries"))
    decoded = decoded.select(
        "*", P.decode_base64(F.col("set_key")).alias("set_name"),
        P.first_entry(F.col("entries")).alias("element"))
    decoded = decoded.withColumn("element_text", P.decode_base64(F.col("element")))
    decoded = parsed_once(decoded, P.json_value(F.col("element_text"), CUSTOMER), "_customer")
    return decoded.select(*[c for c in decoded.columns if c != "_customer"],
                          *[F.col("_customer").getField(f.name).alias(f.name) for f in CUSTOMER.fields])


def is_customer(decoded: DataFrame):
    return F.col("email").isNotNull() & F.col("birthDay").isNotNull()


def customer_records(decoded: DataFrame) -> DataFrame:
    """Change records that carry a customer: both email and birthday present."""
    return decoded.where(is_customer(decoded))


def customer_birth_years(decoded: DataFrame) -> DataFrame:
    """(email, birthYear) per customer record, with its record coordinates."""
    return customer_records(decoded).select(
        *RECORD, "email", P.birth_year(F.col("birthDay")).alias("birthYear"))


def rejection_reason() -> F.Column:
    """The first reason a change record yields no customer."""
    return (F.when(F.col("value_text").isNull() | ~P.is_json(F.col("value_text")),
                   "bad_envelope")
            .when(F.coalesce(F.size("entries"), F.lit(0)) <= 0, "no_entries")
            .when(F.col("element_text").isNull(), "bad_base64")
            .when(~P.is_json_object(F.col("element_text")), "bad_element")
            .otherwise("missing_fields"))


def rejected_envelopes(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Change records that give no customer, with the first reason that applies.

    Exactly the records :func:`customer_records` drops, so together they
    account for every record. ``keep`` adds more columns of the record.
    """
    return (decoded.where(~is_customer(decoded))
            .select("partition", "offset", "set_name", rejection_reason().alias("reason"), *keep))


def never_broadcast(customers: DataFrame) -> DataFrame:
    """``customers`` for a join that sorts them, however small Spark takes them to be.

    Spark estimates decoded customers from their compressed files, so it would send millions of
    them through its driver to every task.
    """
    return customers if customers.isStreaming else customers.hint("merge")


def join_scores_to_customers(scores: DataFrame, customers: DataFrame,
                             salt_buckets: int = 1) -> DataFrame:
    """Inner join on exact, case-sensitive ``customer = email``.

    Every (score, customer record) pair is kept, so a customer written twice
    doubles its scores; null customers never match. On batch input both sides
    are sorted, and AQE splits the hot customer's partition.

    With ``salt_buckets`` > 1 (for streams, where the symmetric hash join
    keeps both sides in state by key), each score gets a salt from its record
    coordinates and each customer row is repeated once per salt, so one busy
    customer's scores spread over that many state partitions. The salt is a
    hash of (topic, partition, offset), so a retried micro-batch salts alike,
    and the result is the same as without salting.
    """
    s = scores.select("customer", "score", *[c for c in ("topic", "partition", "offset")
                                             if salt_buckets > 1])
    c = never_broadcast(customers.select("email", "birthYear"))
    if salt_buckets > 1:
        s = s.withColumn("_salt", F.pmod(F.xxhash64("topic", "partition", "offset"),
                                         F.lit(salt_buckets)).cast("int"))
        c = c.withColumn("_csalt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        cond = (s["customer"] == c["email"]) & (s["_salt"] == c["_csalt"])
    else:
        cond = s["customer"] == c["email"]
    return s.join(c, cond, "inner").select("customer", "score", "email", "birthYear")


def latest_customers(customers: DataFrame) -> DataFrame:
    """One customer record per email: the greatest (timestamp, partition, offset).

    ``max_by`` aggregates partially before the shuffle, so an email written
    many times costs one buffer per task, not one row per write.
    """
    return (customers.groupBy("email")
            .agg(F.max_by(F.struct("birthYear"),
                          F.struct("timestamp", "partition", "offset")).alias("latest"))
            .select("email", "latest.birthYear"))


def unmatched_scores(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Score records whose customer equals no customer email (null customers included)."""
    emails = never_broadcast(customers.select("email"))
    return (scores.join(emails, scores["customer"] == emails["email"], "left_anti")
            .select("partition", "offset", "customer", "score"))


SCORE_RANGE = (-20.0, 20.0)  # scores are multiples of 0.5 in this range


def score_quality(records: DataFrame) -> DataFrame:
    """Counts of score records failing each quality check, one row per check.

    Checks: the value is not a JSON object; customer missing; key differs
    from the customer; score missing, sent as text, out of range or not a
    multiple of 0.5; riskDate missing; and redeliveries (the same key and
    value again at a later offset). One aggregate over the records, plus one
    grouped count for redeliveries; both aggregate partially before the
    shuffle.
    """
    text = P.payload_to_text(F.col("value"))
    once = parsed_once(records.select("key", "value"), F.struct(
        F.from_json(text, SCORE_EVENT).alias("p"),
        P.is_json_object(text).alias("obj"),
        F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.score", "variant")).alias("kind"),
        P.payload_to_text(F.col("key")).alias("key_text")), "_q")
    parsed, obj = F.col("_q.p"), F.col("_q.obj")
    lo, hi = SCORE_RANGE
    flags = once.select(
        (~obj).alias("not_json"),
        (obj & parsed.getField("customer").isNull()).alias("customer_missing"),
        (parsed.getField("customer").isNotNull()
         & ~F.col("_q.key_text").eqNullSafe(parsed.getField("customer"))).alias("key_differs"),
        (obj & parsed.getField("score").isNull()).alias("score_missing"),
        (F.col("_q.kind") == "STRING").alias("score_as_text"),
        (~parsed.getField("score").between(lo, hi)).alias("score_out_of_range"),
        ((parsed.getField("score") * 2) != F.floor(parsed.getField("score") * 2)).alias("score_not_half_step"),
        (obj & parsed.getField("riskDate").isNull()).alias("risk_date_missing"))
    checks = flags.columns
    totals = flags.agg(F.count(F.lit(1)).alias("records"),
                       *[F.count(F.when(F.col(c), 1)).alias(c) for c in checks])
    stacked = totals.select("records", F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).alias("failed")) for c in checks])).alias("r"))
    per_check = stacked.select("r.check", "r.failed", "records")
    copies = (records.groupBy("topic", "partition", "key", "value").agg(F.count(F.lit(1)).alias("n"))
              .agg(F.sum(F.col("n") - 1).alias("failed"), F.sum("n").alias("records"))
              .select(F.lit("redelivered").alias("check"),
                      F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
                      F.coalesce("records", F.lit(0)).cast("long").alias("records")))
    return per_check.unionByName(copies)


STEP_TEST_SET = "RapidStepTest"


def step_tests(decoded: DataFrame) -> DataFrame:
    """Distinct rapid step tests per customer email, with the step time in ms.

    Tests are the first members of writes to the step-test set; a test
    delivered or written more than once counts once. Tests without an email
    or with no steps are left out.
    """
    parsed = parsed_once(decoded.where(F.col("set_name") == STEP_TEST_SET),
                         F.from_json(F.col("element_text"), STEP_TEST), "_t")
    tests = parsed.select(F.col("_t.customer.email").alias("email"), "_t.startTime",
                          "_t.stopTime", "_t.testTime", "_t.totalSteps")
    return (tests.where(F.col("email").isNotNull() & (F.col("totalSteps") > 0)
                        & F.col("testTime").isNotNull() & F.col("startTime").isNotNull())
            .dropDuplicates(["email", "startTime", "stopTime", "testTime", "totalSteps"])
            .withColumn("step_ms", F.col("testTime") / F.col("totalSteps")))


def step_trend_scores(tests: DataFrame, scores: DataFrame, limit: float = 20.0) -> DataFrame:
    """Per customer: tests taken, mean and latest step time, a trend score, the published score.

    The trend score is the latest test's step time against the mean of the
    customer's earlier tests, as a percentage change (positive when the
    latest test is faster; null if the earlier ones took no time), clipped to +-``limit`` and rounded to a multiple
    of 0.5; null with a single test. ``published_score`` is the customer's
    latest score record (greatest timestamp, partition, offset).
    """
    per_customer = tests.groupBy("email").agg(
        F.count(F.lit(1)).alias("tests"),
        F.sum("step_ms").alias("_total"),
        F.max_by("step_ms", F.struct("startTime", "stopTime", "testTime")).alias("latest_step_ms"))
    earlier = F.try_divide(F.col("_total") - F.col("latest_step_ms"), F.col("tests") - 1)
    change = F.try_divide(earlier - F.col("latest_step_ms"), earlier) * 100
    score = F.when((F.col("tests") > 1) & change.isNotNull(), F.round(F.greatest(F.least(change, F.lit(limit)),
                                                          F.lit(-limit)) * 2) / 2)
    trend = per_customer.select(
        "email", "tests", (F.col("_total") / F.col("tests")).alias("mean_step_ms"),
        "latest_step_ms", score.cast("float").alias("score"))
    published = (scores.where(F.col("customer").isNotNull())
                 .groupBy("customer")
                 .agg(F.max_by("score", F.struct("timestamp", "partition", "offset")).alias("published_score"))
                 .withColumnRenamed("customer", "email"))
    return trend.join(published, "email", "left")
