"""Console sink that also keeps what it printed.

Every row of an appended micro-batch is printed: a small batch by the driver, the rows of a
large one by the tasks that hold them, in their executors' logs. The whole batch is also written to
``capture/batch_id=<n>``, so the printed stream can be checked later. A retried
batch rewrites its own capture folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from feedline.session import mkdirs
from feedline.streaming.runner import run_available


#: Rows of a batch that the driver prints itself.
DRIVER_ROWS = 50_000


def print_lines(rows: Iterable[Row]) -> None:
    for row in rows:
        print("|".join("NULL" if v is None else str(v) for v in row))


def print_rows(batch: DataFrame, batch_id: int | None = None) -> None:
    """Print every row of ``batch`` under its column names, values separated by ``|``."""
    if batch_id is not None:
        print(f"-------------------------------------------\nBatch: {batch_id}\n"
              f"-------------------------------------------")
    print("|".join(batch.columns))
    number = batch.count()
    if number <= DRIVER_ROWS:
        print_lines(batch.toLocalIterator())
    else:
        batch.foreachPartition(print_lines)
        print(f"({number} rows in the executors' logs)")


def print_and_capture(stream: DataFrame, capture: str, checkpoint: str):
    mkdirs(stream.sparkSession, capture)

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{capture}/batch_id={batch_id}")
        print_rows(batch.sparkSession.read.schema(batch.schema).parquet(f"{capture}/batch_id={batch_id}"), batch_id)

    writer = (stream.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(emit))
    return run_available(writer)


def read_capture(spark: SparkSession, capture: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(capture).select(*[f.name for f in schema.fields])
