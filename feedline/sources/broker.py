"""Topic sources: broker logs as batch or streaming DataFrames.

A topic is read with the Kafka source's six columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``). Offline, a topic log is
a Parquet table or a folder of segment files with the same columns; the
filters below are plain column predicates, so the topic test reaches the
Parquet scan as a pushed filter (see :mod:`feedline.sources.tables` for
reading log tables and folders, batch or streaming). With the Kafka
connector installed, :func:`kafka_stream` builds the same frame from a live
broker.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.session import exists, names


def _literal_prefix(pattern: str) -> str:
    """The fixed text a ``^``-anchored regular expression must start with."""
    if not pattern.startswith("^"):
        return ""
    out = []
    i = 1
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern) and not pattern[i + 1].isalnum():
            out.append(pattern[i + 1])
            i += 2
            continue
        if ch in ".^$*+?()[]{}|\\":
            break
        out.append(ch)
        i += 1
    # A quantifier applies to the character before it, which is then optional.
    if i < len(pattern) and pattern[i] in "*?{" and out:
        out.pop()
    return "".join(out)


def topic_scan(log: DataFrame, topic: str) -> DataFrame:
    """Every record of one topic, unchanged; redeliveries and bad payloads kept."""
    return log.where(F.col("topic") == topic)


def topic_pattern_scan(log: DataFrame, pattern: str) -> DataFrame:
    """Every record whose topic matches ``pattern`` (regular-expression search).

    The pattern's fixed leading text is also tested with ``startswith``, which
    the Parquet reader can push down, before the full regular expression.
    """
    re.compile(pattern)
    prefix = _literal_prefix(pattern)
    cond = F.col("topic").rlike(pattern)
    if prefix:
        cond = F.col("topic").startswith(prefix) & cond
    return log.where(cond)


POSITIONS = "topic string, partition int, offset long"


def positions(log: DataFrame) -> DataFrame:
    """How far ``log`` goes: the greatest offset of each topic and partition."""
    return log.groupBy("topic", "partition").agg(F.max("offset").alias("offset"))


def after(log: DataFrame, reached: DataFrame) -> DataFrame:
    """Records beyond the positions ``reached``; partitions without one are read from their start."""
    reached = reached.select("topic", "partition", F.col("offset").alias("_reached"))
    return log.join(reached, ["topic", "partition"], "left").where(
        F.col("_reached").isNull() | (F.col("offset") > F.col("_reached"))).select(*log.columns)


def _numbered(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the complete tables ``number=<n>`` in ``folder``, the newest last."""
    found = (int(n.partition("=")[2]) for n in names(spark, folder) if n.startswith("number="))
    return sorted(n for n in found if exists(spark, f"{folder}/number={n}/_SUCCESS"))


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The positions stored last; none before the first."""
    stored = _numbered(spark, folder)
    if not stored:
        return spark.createDataFrame([], POSITIONS)
    return spark.read.schema(POSITIONS).parquet(f"{folder}/number={stored[-1]}")


def store_positions(reached: DataFrame, folder: str) -> None:
    """Store positions as a table of their own; until it is complete, the earlier ones hold."""
    number = max(_numbered(reached.sparkSession, folder), default=-1) + 1
    reached.select("topic", "partition", "offset").coalesce(1).write.mode("overwrite").parquet(f"{folder}/number={number}")


def catch_up(log: DataFrame, stored_in: str, delivered_to: str) -> DataFrame:
    """Deliver the records after the stored positions, then store the new ones; returns the delivered records.

    A run that stops before its positions are stored is repeated: its delivery, numbered like the
    positions it started from, is then replaced.
    """
    spark = log.sparkSession
    number = max(_numbered(spark, stored_in), default=-1)
    reached, path = read_positions(spark, stored_in), f"{delivered_to}/after={number}"
    after(log, reached).write.mode("overwrite").parquet(path)
    delivered = spark.read.schema(log.schema).parquet(path)
    store_positions(positions(delivered.select("topic", "partition", "offset").unionByName(reached)), stored_in)
    return delivered


def kafka_options(bootstrap_servers: str, *, subscribe: str | None = None,
                  subscribe_pattern: str | None = None, starting_offsets: str = "earliest",
                  fail_on_data_loss: bool = True,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of the Kafka source; data-loss checking is a source option."""
    if (subscribe is None) == (subscribe_pattern is None):
        raise ValueError("give exactly one of subscribe and subscribe_pattern")
    opts = {"kafka.bootstrap.servers": bootstrap_servers,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(fail_on_data_loss).lower()}
    if subscribe is not None:
        opts["subscribe"] = subscribe
    else:
        opts["subscribePattern"] = subscribe_pattern
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_stream(spark: SparkSession, **options) -> DataFrame:
    """A live topic as a stream; needs the Kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**kafka_options(**options)).load()
