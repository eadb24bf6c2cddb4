"""Changelog sink: every change of a keyed running table, per micro-batch.

Update-mode output cannot go to a file sink, so each micro-batch is written
from ``foreachBatch`` into its own folder, ``batch_id=<n>``, overwriting that
folder: a batch retried after a failure replaces its own earlier attempt.
Readers rebuild the table by keeping, per key, the row of the greatest batch
id. With ``as_json``, the rows are stored as JSON text records (``key``,
``value``), as a changelog topic carries them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedline.operators.transit import latest_by_key
from feedline.session import exists, mkdirs, names, read_text, write_text
from feedline.streaming.runner import run_available


RECORD = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def claim(spark: SparkSession, table: str, job: str) -> bool:
    """Create ``table`` for ``job``; False if another job has. The first to create the file of its name is the one."""
    mkdirs(spark, table)
    return write_text(spark, f"{table}/_created", job) or read_text(spark, f"{table}/_created") == job


def _writer(changes: DataFrame, folder: str, checkpoint: str, output_mode: str, json_fields: Sequence[str] | None,
            key: str | None) -> DataStreamWriter:
    mkdirs(changes.sparkSession, folder)

    def publish(batch: DataFrame, batch_id: int) -> None:
        if json_fields is not None:
            batch = batch.select(F.col(key).cast("string").alias("key"),
                                 F.to_json(F.struct(*json_fields)).alias("value"))
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return (changes.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint).foreachBatch(publish))


def write_changelog(changes: DataFrame, folder: str, checkpoint: str, output_mode: str = "update",
                    json_fields: Sequence[str] | None = None, key: str | None = None) -> StreamingQuery:
    """Run ``changes`` to the end of its input, writing one folder per batch id."""
    return run_available(_writer(changes, folder, checkpoint, output_mode, json_fields, key))


def start_changelog(changes: DataFrame, folder: str, checkpoint: str, json_fields: Sequence[str] | None = None,
                    key: str | None = None) -> StreamingQuery:
    """Like :func:`write_changelog`, but go on at once while it runs."""
    return _writer(changes, folder, checkpoint, "update", json_fields, key).trigger(availableNow=True).start()


SNAPSHOTS = "_snapshots"


def _compacted(spark: SparkSession, folder: str) -> tuple[int, str | None, int]:
    """Number of the last compaction, its snapshot and the last batch in that."""
    found = [n.split(".") for n in names(spark, f"{folder}/{SNAPSHOTS}") if n.startswith("manifest.")]
    last = max(((int(number), snapshot, int(through)) for _, number, snapshot, through in found), default=(-1, None, -1))
    return last[0], last[1], last[2]


def _batches(spark: SparkSession, folder: str, after: int) -> list[int]:
    """Complete batches later than ``after``."""
    found = (int(n.partition("=")[2]) for n in names(spark, folder) if n.startswith("batch_id="))
    return sorted(n for n in found if n > after and exists(spark, f"{folder}/batch_id={n}/_SUCCESS"))


def read_changes(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every change row that the changelog holds, with its ``batch_id``: the last snapshot's and all later ones."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    _, snapshot, through = _compacted(spark, folder)
    later = [f"{folder}/batch_id={n}" for n in _batches(spark, folder, through)]
    changes = (spark.read.schema(full).option("basePath", folder).parquet(*later) if later
               else spark.createDataFrame([], full))
    if snapshot is None:
        return changes
    return spark.read.schema(full).parquet(f"{folder}/{SNAPSHOTS}/{snapshot}").unionByName(changes)


def compact(spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str]) -> bool:
    """Keep only the latest change per key of all complete batches, while writer and readers go on.

    The latest changes are written to a snapshot, and a manifest, created in one step, then puts it in the place of
    its batches. Before that step nothing has changed for readers, so a compaction that
    stops can be run again. The batches' files stay for readers that still use them. Returns False if there is
    nothing to compact.
    """
    number, _, through = _compacted(spark, folder)
    batches = _batches(spark, folder, through)
    if not batches:
        return False
    changes = read_changes(spark, folder, schema).where(F.col("batch_id") <= batches[-1])
    values = [f.name for f in schema.fields if f.name not in keys]
    snapshot = uuid.uuid4().hex
    (latest_by_key(changes, list(keys), "batch_id", [*values, "batch_id"]).coalesce(1)
     .write.parquet(f"{folder}/{SNAPSHOTS}/{snapshot}"))
    return write_text(spark, f"{folder}/{SNAPSHOTS}/manifest.{number + 1}.{snapshot}.{batches[-1]}", "")


def read_latest(spark: SparkSession, folder: str, schema: T.StructType,
                keys: Sequence[str]) -> DataFrame:
    """The rebuilt table: per key, the row of the greatest batch id."""
    changes = read_changes(spark, folder, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    return latest_by_key(changes, list(keys), "batch_id", values)


def read_latest_json(spark: SparkSession, folder: str, value_schema: T.StructType,
                     keys: Sequence[str]) -> DataFrame:
    """The rebuilt table of a JSON changelog: latest value per key, parsed."""
    changes = read_changes(spark, folder, RECORD)
    latest = latest_by_key(changes, ["key"], "batch_id", ["value"])
    parsed = F.from_json(F.col("value"), value_schema)
    return latest.select(*[parsed.getField(f.name).alias(f.name) for f in value_schema.fields])


def read_last_batch(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of the greatest batch id: the table of a complete-mode stream."""
    changes = read_changes(spark, folder, schema)
    last = changes.agg(F.max("batch_id").alias("batch_id"))
    return changes.join(last, "batch_id", "left_semi").select(*[f.name for f in schema.fields])
