"""Reading corpus tables, and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.session import run_dir

#: Rows of two or three numbers that may be broadcast; with more, joins shuffle.
BROADCAST_ROWS = 500_000

#: Whole texts that Spark hands to Python at a time; its default of 10,000 takes hundreds of MB per task.
TEXTS_AT_ONCE = 1_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let Python steps of this session take at most ``TEXTS_AT_ONCE`` rows at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_AT_ONCE:
        spark.conf.set(setting, str(TEXTS_AT_ONCE))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read from there.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = f"{run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows, else unchanged."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def unused(df: DataFrame, name: str) -> str:
    """``name``, with more underscores in front if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def in_order(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with each group together in one partition and sorted, so that a task can read it row by row.

    Nulls come first. A task holds no more of a group than the function that reads it keeps.
    """
    return rows.repartition(group).sortWithinPartitions(group, *order)
