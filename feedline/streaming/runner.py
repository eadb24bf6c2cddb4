"""Running streams to the end of their input, and staging input in waves.

A query is started with ``trigger(availableNow=True)``: it processes every
file present at start, in as many micro-batches as the source's per-trigger
limit makes, and stops. Started again with the same checkpoint it resumes
where it stopped; with a new checkpoint it replays from the first file.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedline.session import mkdirs


def run_available(writer: DataStreamWriter, name: str | None = None) -> StreamingQuery:
    """Start ``writer`` over the input available now and wait until it is done."""
    if name:
        writer = writer.queryName(name)
    return await_end(writer.trigger(availableNow=True).start())


def await_end(query: StreamingQuery) -> StreamingQuery:
    """Wait until ``query`` has ended; raises if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
    return query


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# State that grows with the data (stream-stream join buffers) lives on disk
# in RocksDB; state bounded by a dimension (per station, per stop) stays in
# the default in-memory store, which is several times faster per batch.
LARGE_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Settings for joins of streams, which change the state a little for every record: a micro-batch
# saves its changes instead of whole files, and a write does not look its key up to count the rows.
JOIN_STATE = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_store(spark: SparkSession, provider: str = LARGE_STATE, settings: Mapping[str, str] | None = None):
    """Queries started inside use ``provider``, with ``settings``, for their state.

    The provider is recorded in the query's checkpoint at its first batch,
    so a restart from that checkpoint keeps it.
    """
    wanted = {STATE_STORE_PROVIDER: provider, **(settings or {})}
    previous = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Waves:
    """A table written into one folder in successive waves of files.

    Rows are split into ``waves`` contiguous ranges of ``order`` (a numeric
    column expression) and each wave into ``files`` files or more, in
    proportion to the table's partitions, so a stream over
    the folder sees the table arrive in order, a few files at a time. Only
    the two bounds of ``order`` reach the driver.
    """

    def __init__(self, df: DataFrame, folder: str, order: Column, waves: int = 2, files: int = 2):
        mkdirs(df.sparkSession, folder)
        bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
        lo = float(bounds["lo"] or 0)
        # A table of many partitions is written by as many tasks.
        files = max(files, -(-df.rdd.getNumPartitions() // waves))
        span = float((bounds["hi"] or 0) - (bounds["lo"] or 0)) + 1.0
        self._df = df.withColumn("_wave", F.floor((order.cast("double") - F.lit(lo)) / F.lit(span) * waves))
        self._order = order
        self.folder = folder
        self.waves = waves
        self.files = files
        self.written = 0

    def write_next(self) -> bool:
        """Append the next wave's files; False when every wave is written."""
        if self.written >= self.waves:
            return False
        part = self._df.where(F.col("_wave") == self.written)
        last = self.written == self.waves - 1
        if last:
            part = self._df.where(F.col("_wave") >= self.written)
        (part.repartitionByRange(self.files, self._order).drop("_wave")
         .write.mode("append").parquet(self.folder))
        self.written += 1
        return True

    def write_all(self) -> None:
        while self.write_next():
            pass
