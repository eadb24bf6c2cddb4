"""Topic sinks: keyed records to a folder (exactly once) or to a broker.

Offline, a topic is a folder written by Spark's file sink, whose metadata
log makes output exactly-once across restarts from the same checkpoint;
readers see only committed files. With the Kafka connector installed, the
same records go to a broker (at-least-once).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.schemas import BROKER_RECORD
from feedline.session import exists
from feedline.streaming.runner import run_available


def write_topic_folder(records: DataFrame, folder: str, checkpoint: str,
                       partition_by: str | None = None):
    """Append a stream of records to a folder with a checkpoint, until the input ends."""
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("path", folder).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return run_available(writer)


def read_topic_folder(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


#: Time covered by one piece of a partition when its records are numbered.
SLICE_SECONDS = 60


def append_to_log(records: DataFrame, folder: str, partitions: Column, slice_seconds: int = SLICE_SECONDS) -> None:
    """Append (key, value, topic, timestamp) records to a topic log, with partitions and offsets.

    ``partitions`` is the number of partitions of a record's topic; equal keys share one. Offsets go
    on from those in ``folder`` without gaps, by time. The records of a partition are
    numbered in slices of time, side by side, so that a busy topic is the work of many tasks. Only one
    job may append at a time.
    """
    spark = records.sparkSession
    last = (read_log(spark, folder).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_next"))
            if exists(spark, folder) else spark.createDataFrame([], "topic string, partition int, _next long"))
    place = ["topic", "partition"]
    sliced = records.select("key", "value", "topic", F.pmod(F.xxhash64("key"), partitions).cast("int").alias("partition"), "timestamp",
                            F.floor(F.unix_seconds("timestamp") / slice_seconds).alias("_slice"))
    before = Window.partitionBy(*place).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*place, "_slice").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).join(last, place, "left")
              .select(*place, "_slice", (F.col("_before") + F.coalesce("_next", F.lit(0))).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(*place, "_slice").orderBy("timestamp"))
    numbered = sliced.withColumn("_inside", inside).join(starts, [*place, "_slice"])
    (numbered.withColumn("offset", F.col("_start") + F.col("_inside") - 1).select(*BROKER_RECORD.fieldNames())
     .write.mode("append").parquet(folder))


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """A topic log with the broker's six columns."""
    return spark.read.schema(BROKER_RECORD).parquet(folder)


def kafka_sink_options(bootstrap_servers: str, topic: str | None = None) -> dict[str, str]:
    """Kafka sink options; without ``topic`` each row's ``topic`` column routes it."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topic:
        opts["topic"] = topic
    return opts


def to_kafka(records: DataFrame, checkpoint: str, **options):
    """Start a stream of (key, value[, topic]) records into Kafka (needs the connector)."""
    return (records.select(*[c for c in ("key", "value", "topic") if c in records.columns])
            .writeStream.format("kafka").options(**kafka_sink_options(**options))
            .option("checkpointLocation", checkpoint).start())


def keyed_text(records: DataFrame) -> DataFrame:
    """Binary or text keys and values of a topic read back as text."""
    return records.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))
