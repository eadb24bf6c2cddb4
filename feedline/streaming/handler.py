"""Caller-supplied logic on every micro-batch of a stream, which bad records do not stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedline.streaming.runner import run_available

Handler = Callable[[DataFrame, int], None]
PLACE = "_place"


def _bad_records(batch: DataFrame, number: int, handler: Handler) -> list[tuple[int, str]]:
    """Places of the records on which ``handler`` fails alone, each with its error."""
    bad, parts = [], [batch]
    while parts:
        part = parts.pop()
        try:
            handler(part.drop(PLACE), number)
        except Exception as error:
            low, middle, high = part.agg(F.min(PLACE), F.percentile_approx(PLACE, 0.5, 1_000_000), F.max(PLACE)).first()
            if low == high:
                bad.append((low, str(error)))
                continue
            middle = min(middle, high - 1)
            parts += [part.where(F.col(PLACE) > middle), part.where(F.col(PLACE) <= middle)]
    return bad


def run_handler(stream: DataFrame, handler: Handler, checkpoint: str, quarantine: str | None = None) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` on every micro-batch of ``stream`` until its input ends.

    With ``quarantine``, a batch on which the handler fails is halved until the records at fault are alone.
    They are written to ``quarantine/batch_id=<n>`` with their ``error``, and the handler gets the others again, in
    one call. It may thus see records of a batch several times, the last time all of them, so it must replace what
    it did for the same ``batch_id``. If it fails on records together but on none alone, the stream stops.
    """
    def careful(batch: DataFrame, number: int) -> None:
        try:
            handler(batch, number)
        except Exception:
            kept = f"{quarantine}/_batches/{number}"
            batch.withColumn(PLACE, F.monotonically_increasing_id()).write.mode("overwrite").parquet(kept)
            placed = batch.sparkSession.read.parquet(kept)
            bad = batch.sparkSession.createDataFrame(_bad_records(placed, number, handler), f"{PLACE} long, error string")
            placed.join(bad, PLACE).drop(PLACE).write.mode("overwrite").parquet(f"{quarantine}/batch_id={number}")
            handler(placed.join(bad, PLACE, "left_anti").drop(PLACE), number)

    return run_available(stream.writeStream.option("checkpointLocation", checkpoint)
                         .foreachBatch(handler if quarantine is None else careful))
