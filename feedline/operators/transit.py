"""Transit feed operators: stations, platform transitions, counts and weather.

Every "latest" operator takes explicit ordering columns that are unique per
key, so results never depend on how feeds interleave or on input order.
They are ``max_by`` aggregates: partial before the shuffle, so a hot key
(the hub station) costs one buffer per task, and they run unchanged as
streaming aggregates in update mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from feedline import schemas as S
from feedline import topics
from feedline.functions import display as D
from feedline.operators.avro import decode_by_kind, decode_messages
from feedline.operators.combine import latest_in_task
from feedline.sources import broker

COORDS = ["topic", "partition", "offset", "timestamp"]
TRANSITION_ORDER = ["event_ms", "topic", "partition", "offset", "phase"]


#: The furthest epoch milliseconds that a timestamp, which counts microseconds, can hold.
LATEST_MS = (2**63 - 1) // 1000


def event_time(event_ms: Column) -> Column:
    """The time of epoch milliseconds; null beyond the range of timestamps."""
    return F.when(event_ms.between(-LATEST_MS, LATEST_MS), F.timestamp_millis(event_ms))


# --- decoding ---------------------------------------------------------------

def _readable(decoded: DataFrame, keep_failed: bool, counted: Observation | str | None) -> DataFrame:
    """Records that decode, or all; how many do not is counted on the way, as metric ``undecodable`` of ``counted``."""
    good = F.col("key_ok") & F.col("value_ok")
    if counted is not None:
        decoded = decoded.observe(counted, F.count_if(~good).alias("undecodable"), F.count(F.lit(1)).alias("records"))
    return decoded if keep_failed else decoded.where(good)


def decode_arrivals(log: DataFrame, prefix: str = topics.PREFIX, keep_failed: bool = False,
                    counted: Observation | str | None = None) -> DataFrame:
    """Arrival records of every station topic under ``prefix``, decoded.

    With ``counted``, the same pass counts the records that do not decode: for a batch in that
    observation, for a stream in each micro-batch's progress under that name.
    """
    records = broker.topic_pattern_scan(log, topics.arrival_pattern(prefix))
    return _readable(decode_messages(records, S.ARRIVAL_KEY, S.ARRIVAL_VALUE, COORDS), keep_failed, counted)


def decode_turnstile(log: DataFrame, prefix: str = topics.PREFIX, keep_failed: bool = False,
                     counted: Observation | str | None = None) -> DataFrame:
    """Turnstile records decoded, one row per rider entry; keeps the key bytes."""
    records = broker.topic_scan(log, topics.turnstile_topic(prefix))
    return _readable(decode_messages(records, S.TURNSTILE_KEY, S.TURNSTILE_VALUE, COORDS + ["key"]), keep_failed, counted)


def decode_weather(log: DataFrame, prefix: str = topics.PREFIX, keep_failed: bool = False,
                   counted: Observation | str | None = None) -> DataFrame:
    records = broker.topic_scan(log, topics.weather_topic(prefix))
    return _readable(decode_messages(records, S.WEATHER_KEY, S.WEATHER_VALUE, COORDS), keep_failed, counted)


def decode_log(log: DataFrame, keep: list[str], prefix: str = topics.PREFIX) -> DataFrame:
    """Every record of the log with its ``kind``, decoded under that kind's schemas in one pass."""
    kind = (F.when(F.col("topic").rlike(topics.arrival_pattern(prefix)), "arrival")
            .when(F.col("topic") == topics.turnstile_topic(prefix), "turnstile")
            .when(F.col("topic") == topics.weather_topic(prefix), "weather")
            .otherwise("other"))
    kinds = {"arrival": (S.ARRIVAL_KEY, S.ARRIVAL_VALUE),
             "turnstile": (S.TURNSTILE_KEY, S.TURNSTILE_VALUE),
             "weather": (S.WEATHER_KEY, S.WEATHER_VALUE)}
    return decode_by_kind(log.withColumn("kind", kind), "kind", kinds, keep)


# --- stations -----------------------------------------------------------------

def assign_line(stops: DataFrame) -> DataFrame:
    """One line per stop from its flags: red, then blue, then green, else ''."""
    return stops.select(
        "stop_id", "station_id", "station_name", "order",
        D.line_from_flags(F.col("red"), F.col("blue"), F.col("green")).alias("line"))


def latest_by_key(rows: DataFrame, keys: list[str], order: str | list[str],
                  values: list[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``keys``: last write wins."""
    order_cols = [order] if isinstance(order, str) else order
    ordering = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    return (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), ordering).alias("_latest"))
            .select(*keys, *[F.col("_latest").getField(v).alias(v) for v in values]))


def station_table(stops: DataFrame) -> DataFrame:
    """One row per station id: the line, name and order of its greatest stop_id."""
    return latest_by_key(assign_line(stops), ["station_id"], "stop_id",
                         ["station_name", "order", "line"])


def line_stations(stops: DataFrame) -> DataFrame:
    """Last stop record per (line, station_id) of the single-line reading."""
    return latest_by_key(assign_line(stops), ["line", "station_id"], "stop_id",
                         ["stop_id", "station_name", "order"])


def board_stations(stops: DataFrame) -> DataFrame:
    """Stations shown on the board: (line, station_id) with a line, name and order."""
    return line_stations(stops).where(F.col("line") != "")


# --- platforms ------------------------------------------------------------------

def platform_steps() -> Column:
    """An arrival as an array: 'clear the previous platform' (phase 0) and 'occupy this one' (phase 1).

    The departure exists only when both ``prev_*`` fields are set (not null,
    0 or ''). Any direction other than 'a' means 'b'.
    """
    def side(direction):
        return F.when(direction == "a", F.lit("a")).otherwise(F.lit("b"))

    departure = F.struct(
        F.lit(0).alias("phase"), F.col("prev_station_id").cast("long").alias("station_id"),
        side(F.col("prev_direction")).alias("direction"),
        F.lit(None).cast("string").alias("train_id"),
        F.lit(None).cast("string").alias("train_status"))
    arrival = F.struct(
        F.lit(1).alias("phase"), F.col("station_id").cast("long").alias("station_id"),
        side(F.col("direction")).alias("direction"),
        F.col("train_id"), F.col("train_status"))
    has_departure = (F.col("prev_station_id").isNotNull() & (F.col("prev_station_id") != 0)
                     & F.col("prev_direction").isNotNull() & (F.col("prev_direction") != ""))
    return F.when(has_departure, F.array(departure, arrival)).otherwise(F.array(arrival))


def arrival_transitions(arrivals: DataFrame) -> DataFrame:
    """The platform steps of each arrival, one per row."""
    return (arrivals.select("topic", "partition", "offset", "event_ms", "line",
                            F.inline(platform_steps()))
            .select("topic", "partition", "offset", "phase", "event_ms", "line",
                    "station_id", "direction", "train_id", "train_status"))


def known_station_filter(transitions: DataFrame, stations: DataFrame) -> DataFrame:
    """Transitions whose (line, station_id) is a board station."""
    keys = stations.select("line", "station_id")
    return transitions.join(keys, ["line", "station_id"], "left_semi").select(*transitions.columns)


def unknown_station_updates(transitions: DataFrame, stations: DataFrame) -> DataFrame:
    """Transitions naming a station that is not on their line."""
    keys = stations.select("line", "station_id")
    return transitions.join(keys, ["line", "station_id"], "left_anti").select(*transitions.columns)


def by_known_station(transitions: DataFrame, stations: DataFrame) -> DataFrame:
    """All transitions with ``known``: whether their (line, station_id) is a board station."""
    keys = stations.select("line", "station_id").distinct().withColumn("_known", F.lit(True))
    return (transitions.join(keys, ["line", "station_id"], "left")
            .select(*transitions.columns, F.coalesce("_known", F.lit(False)).alias("known")))


def latest_transitions(transitions: DataFrame) -> DataFrame:
    """The transitions that can be the last of their slot: each task's last ones."""
    used = [*TRANSITION_ORDER, "line", "station_id", "direction", "train_id", "train_status"]
    return latest_in_task(transitions.select(*used), ["line", "station_id", "direction"], TRANSITION_ORDER)


def platform_state(transitions: DataFrame) -> DataFrame:
    """Current train per (line, station_id, direction): the last transition wins.

    A winning departure leaves the slot empty, whichever train was there.
    """
    return (latest_transitions(transitions).groupBy("line", "station_id", "direction")
            .agg(F.max_by(F.struct("train_id", "train_status"),
                          F.struct(*TRANSITION_ORDER)).alias("_slot"))
            .select("line", "station_id", "direction",
                    F.col("_slot.train_id").alias("train_id"),
                    F.col("_slot.train_status").alias("train_status")))


def platform_slots(transitions: DataFrame) -> DataFrame:
    """Train id and status at platforms a and b per (line, station_id), in one aggregate.

    Each platform's value is the ``max_by`` over that platform's transitions
    only, so the per-slot state and its pivot to two columns take a single
    shuffle (of each task's last transitions, so the hub station costs one row
    per task and platform).
    """
    def slot(direction: str):
        won = F.when(F.col("direction") == direction, F.struct(*TRANSITION_ORDER))
        return F.max_by(F.struct("train_id", "train_status"), won)

    return (latest_transitions(transitions).groupBy("line", "station_id")
            .agg(slot("a").alias("_a"), slot("b").alias("_b"))
            .select("line", "station_id",
                    F.col("_a.train_id").alias("train_a"), F.col("_a.train_status").alias("status_a"),
                    F.col("_b.train_id").alias("train_b"), F.col("_b.train_status").alias("status_b")))


def station_platforms(stations: DataFrame, transitions: DataFrame) -> DataFrame:
    """Platforms a and b of each board station, from its known transitions; null when empty."""
    wide = platform_slots(known_station_filter(transitions, stations))
    return stations.select("line", "station_id").join(wide, ["line", "station_id"], "left")


# --- counts ----------------------------------------------------------------------

def count_by_station(entries: DataFrame) -> DataFrame:
    """Entries per payload station_id, across lines."""
    return entries.groupBy("station_id").agg(F.count(F.lit(1)).alias("count"))


def count_current_rows(entries: DataFrame) -> DataFrame:
    """Entries per station reading the topic as a table keyed by message key.

    Only the last record per key (greatest timestamp, partition, offset)
    counts, so entries made in the same millisecond collapse into one.
    """
    current = latest_by_key(entries, ["key"], ["timestamp", "partition", "offset"],
                            ["station_id"])
    return count_by_station(current)


def station_entries(stations: DataFrame, counts: DataFrame) -> DataFrame:
    """Each board station's total entries by station_id alone, default 0."""
    c = counts.select(F.col("station_id").cast("long").alias("station_id"), "count")
    return (stations.select("line", "station_id").join(c, "station_id", "left")
            .select("line", "station_id", F.coalesce("count", F.lit(0)).cast("long").alias("entries")))


# --- weather ---------------------------------------------------------------------

def current_weather(readings: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Latest temperature and latest status, each on its own; 70.0 and sunny by default.

    A null field is missing: the field keeps the value of the last reading
    that had it. Always exactly one row.
    """
    order = order or ["event_ms", "partition", "offset"]
    ordering = F.struct(*order)

    def latest(field):
        return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), ordering))

    return readings.agg(
        F.coalesce(latest("temperature"), F.lit(D.DEFAULT_TEMPERATURE).cast("float")).alias("temperature"),
        F.coalesce(latest("status"), F.lit(D.DEFAULT_STATUS)).alias("status"))


# --- board -----------------------------------------------------------------------

def board_order(stations: DataFrame) -> DataFrame:
    """Adds ``position``: rank by line (blue, green, red), then order (nulls last), then id.

    Ranks are taken within each line (a window partitioned by line), and
    each line is offset by the sizes of the lines before it, which come
    from a per-line count of at most three rows.
    """
    rank = (stations.where(D.line_rank(F.col("line")).isNotNull())
            .withColumn("_rank", F.row_number().over(
                Window.partitionBy("line").orderBy(F.col("order").asc_nulls_last(), "station_id"))))
    sizes = stations.groupBy("line").agg(F.count(F.lit(1)).alias("_n"))
    lines = F.array(*[F.lit(x) for x in D.LINES])
    later = sizes.select(
        F.explode(F.slice(lines, D.line_rank(F.col("line")) + 1, len(D.LINES))).alias("line"),
        "_n")
    offsets = later.groupBy("line").agg(F.sum("_n").alias("_offset"))
    return (rank.join(F.broadcast(offsets), "line", "left")  # at most one row per line
            .withColumn("position", (F.col("_rank") + F.coalesce("_offset", F.lit(0))).cast("int"))
            .drop("_rank", "_offset"))


def status_board(stations: DataFrame, transitions: DataFrame, counts: DataFrame) -> DataFrame:
    """The board: per (line, station_id) colour, name, order, trains and entries.

    Positions come from the station list alone; the platform slots (one row
    per station with transitions) and the entry counts (one row per station
    id) are joined to it, so every join is between small frames.
    """
    slots = platform_slots(known_station_filter(transitions, stations)).select(
        "line", "station_id", "train_a", "train_b")
    entries = counts.select(F.col("station_id").cast("long").alias("station_id"),
                            F.col("count").alias("_count"))
    board = (board_order(stations.select("line", "station_id", "station_name", "order"))
             .join(slots, ["line", "station_id"], "left")
             .join(entries, "station_id", "left")
             .withColumn("entries", F.coalesce("_count", F.lit(0)).cast("long"))
             .withColumn("color_code", D.line_color_code(F.col("line"))))
    return board.select(
        "position", "line", "color_code", "station_id", "station_name", "order",
        "train_a", "train_b", "entries")
