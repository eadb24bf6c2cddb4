"""The status page as a job that runs until it is stopped and renews the page at a set interval.

One query keeps the board, its weather and the count of unreadable records in a single state. Each
renewal writes the whole page to a folder of its own, so readers always find a complete one. A restart
from the checkpoint goes on with the state it had.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedline.functions import display as D
from feedline.session import exists, mkdirs, names, remove
from feedline.streaming import board as B

PAGE = ("position int, line string, color_code string, station_name string, train_a string, train_b string, "
        "entries long, headline string")
#: Pages that stay for readers who are still busy with them.
PAGES_KEPT = 3


def page_from_state(state: DataFrame) -> tuple[DataFrame, int]:
    """The page and the number of records that could not be decoded."""
    weather = B.headline_from_state(state).first()
    page = B.board_from_state(state).select(
        "position", "line", "color_code", "station_name", D.display_default(F.col("train_a")).alias("train_a"),
        D.display_default(F.col("train_b")).alias("train_b"), "entries", F.lit(weather["headline"]).alias("headline"))
    return page, weather["undecodable"]


def keep_page(stops: DataFrame, log: DataFrame, folder: str, checkpoint: str, every: str | None = "10 seconds",
              show: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the job; the page goes to ``folder`` and, if given, to ``show`` with the number of unreadable records.

    Without ``every`` it reads what is there and ends.
    """
    spark = stops.sparkSession
    mkdirs(spark, folder)
    written: list[str] = []

    def renew(state: DataFrame, number: int) -> None:
        # Several parts of the page read the state, which is written so that it is computed once.
        path, known = f"{folder}/renewal={number}", f"{folder}/_states/{number}"
        state.write.mode("overwrite").parquet(known)
        page, undecodable = page_from_state(spark.read.schema(B.STATE_SCHEMA).parquet(known))
        page.write.mode("overwrite").parquet(path)
        if show is not None:
            show(spark.read.schema(PAGE).parquet(path), undecodable)
        remove(spark, known)
        written.append(path)
        if len(written) > PAGES_KEPT:
            remove(spark, written.pop(0))

    # The state has a row per station, so every renewal can hold all of it.
    writer = (B.board_state(B.board_feed(stops, log)).writeStream.outputMode("complete").queryName("status-page")
              .option("checkpointLocation", checkpoint).foreachBatch(renew))
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def read_page(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete page; an empty one before the first."""
    numbers = sorted((int(n.partition("=")[2]) for n in names(spark, folder) if n.startswith("renewal=")), reverse=True)
    for number in numbers:
        if exists(spark, f"{folder}/renewal={number}/_SUCCESS"):
            return spark.read.schema(PAGE).parquet(f"{folder}/renewal={number}")
    return spark.createDataFrame([], PAGE)
