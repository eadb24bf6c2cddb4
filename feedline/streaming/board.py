"""The status board and its weather as one streaming aggregate over the stop and transit feeds.

Spark cannot stack an aggregate on an aggregate in a stream, nor run an
outer join of an aggregate, so everything is kept as a single state keyed by
(line, station_id): station records and platform transitions under their line,
turnstile entries under no line, since they count on every line of their station, and weather
and records that do not decode under neither. Every field is a
conditional ``max_by`` or count, so the state after any split of the input
into micro-batches, in any order, equals the batch board; emptied platform
slots stay in state, so a late record cannot refill them out of order. The
log is decoded once, whatever its records feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline import topics
from feedline.functions import display as D
from feedline.operators import transit as X
from feedline.operators.combine import latest_in_task

STATE_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()), T.StructField("station_id", T.LongType()),
    T.StructField("stations", T.LongType()), T.StructField("station_name", T.StringType()),
    T.StructField("order", T.IntegerType()), T.StructField("train_a", T.StringType()),
    T.StructField("train_b", T.StringType()), T.StructField("entries", T.LongType()),
    T.StructField("temperature", T.FloatType()), T.StructField("status", T.StringType()),
    T.StructField("undecodable", T.LongType()),
])
NO_LINE = ""


def board_feed(stops: DataFrame, log: DataFrame, prefix: str = topics.PREFIX) -> DataFrame:
    """One feed of station records and of what the log's records say.

    Of records that say the same kind of thing about the same platform or station, each task
    passes on the latest, with their number as ``records``.
    """
    stations = X.assign_line(stops).where(F.col("line") != NO_LINE).select(
        F.lit("station").alias("kind"), "line", "station_id", "stop_id", "station_name", "order", F.lit(True).alias("ok"),
        F.lit(1).cast("long").alias("records"))
    decoded = X.decode_log(log, ["topic", "partition", "offset"], prefix).where("kind != 'other'")
    arrival = (F.col("kind") == "arrival") & F.col("ok")
    no_text = F.lit(None).cast("string")
    itself = F.array(F.struct(F.lit(1).alias("phase"), F.col("station_id").cast("long").alias("station_id"), no_text.alias("direction"),
                              no_text.alias("train_id"), no_text.alias("train_status")))
    records = decoded.select(
        "kind", "ok", F.when(arrival, F.col("line")).otherwise(NO_LINE).alias("line"), "topic", "partition", "offset", "event_ms",
        "temperature", "status", F.lit(1).cast("long").alias("records"),
        F.isnull("temperature").alias("_no_temperature"), F.isnull("status").alias("_no_status"),
        F.inline(F.when(arrival, X.platform_steps()).otherwise(itself)))
    about = ["kind", "ok", "line", "station_id", "direction", "_no_temperature", "_no_status"]
    latest = latest_in_task(records.drop("train_status"), about, X.TRANSITION_ORDER, "records")
    return stations.unionByName(latest.drop("_no_temperature", "_no_status"), allowMissingColumns=True)


def board_state(feed: DataFrame) -> DataFrame:
    """What is known per (line, station_id), as ``STATE_SCHEMA``."""
    kind, order = F.col("kind"), F.struct(*X.TRANSITION_ORDER)

    def train(direction: str):
        return F.max_by(F.col("train_id"), F.when((kind == "arrival") & (F.col("direction") == direction), order))

    def latest(field: str):
        return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), order))

    def number(which):
        return F.sum(F.when(which, F.col("records")).otherwise(0))

    station = F.max_by(F.struct("station_name", "order"), F.when(kind == "station", F.col("stop_id")))
    return (feed.groupBy("line", "station_id")
            .agg(F.count_if(kind == "station").alias("stations"),
                 station.alias("_station"), train("a").alias("train_a"), train("b").alias("train_b"),
                 number((kind == "turnstile") & F.col("ok")).alias("entries"),
                 latest("temperature").alias("temperature"), latest("status").alias("status"),
                 number(~F.col("ok")).alias("undecodable"))
            .select("line", "station_id", "stations",
                    F.col("_station.station_name").alias("station_name"),
                    F.col("_station.order").alias("order"), "train_a", "train_b", "entries",
                    "temperature", "status", "undecodable"))


def board_from_state(state: DataFrame) -> DataFrame:
    """The board: keyed rows that have a station record, with their station's entries."""
    entries = state.where((F.col("line") == NO_LINE) & F.col("station_id").isNotNull()).select("station_id", "entries")
    board = (state.where(F.col("stations") > 0).drop("entries").join(entries, "station_id", "left")
             .withColumn("entries", F.coalesce("entries", F.lit(0)).cast("long"))
             .withColumn("color_code", D.line_color_code(F.col("line"))))
    return X.board_order(board).select(
        "position", "line", "color_code", "station_id", "station_name", "order",
        "train_a", "train_b", "entries")


def headline_from_state(state: DataFrame) -> DataFrame:
    """One row: the weather headline, its default without any reading, and how many records did not decode."""
    found = state.where((F.col("line") == NO_LINE) & F.col("station_id").isNull())
    latest = found.agg(F.coalesce(F.max("temperature"), F.lit(D.DEFAULT_TEMPERATURE)).cast("float").alias("temperature"),
                       F.coalesce(F.max("status"), F.lit(D.DEFAULT_STATUS)).alias("status"),
                       F.coalesce(F.sum("undecodable"), F.lit(0)).cast("long").alias("undecodable"))
    return latest.select(D.weather_headline(F.col("temperature"), F.col("status")).alias("headline"), "undecodable")
