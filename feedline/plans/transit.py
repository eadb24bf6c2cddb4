"""Batch jobs of the transit feed, each a function of (spark, folder of tables).

The transit log carries arrival, turnstile and weather topics as headered
Avro; the stop table carries the stations. The board joins the per-line
stations with the platform state, the entry counts and the weather.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedline import schemas as S
from feedline import topics
from feedline.functions import avro as AV
from feedline.functions import display as D
from feedline.operators import transit as X
from feedline.operators.avro import decode_messages, encode_messages
from feedline.session import open_files, run_dir
from feedline.sinks import topic as topic_sink
from feedline.sources import broker, tables

ARRIVAL_COLUMNS = ["topic", "partition", "offset", "event_ms", "station_id", "train_id",
                   "direction", "line", "train_status", "prev_station_id", "prev_direction"]
TRANSITION_COLUMNS = ["topic", "partition", "offset", "phase", "event_ms", "line",
                      "station_id", "direction", "train_id", "train_status"]


def transit_log(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "transit_log")


def stops(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "stops")


def arrivals(spark: SparkSession, base: str) -> DataFrame:
    return X.decode_arrivals(transit_log(spark, base))


def entries(spark: SparkSession, base: str) -> DataFrame:
    return X.decode_turnstile(transit_log(spark, base))


def weather(spark: SparkSession, base: str) -> DataFrame:
    return X.decode_weather(transit_log(spark, base))


def transitions(spark: SparkSession, base: str) -> DataFrame:
    return X.arrival_transitions(arrivals(spark, base))


# --- scans and decoding -------------------------------------------------------

def topic_scan(spark: SparkSession, base: str, topic: str | None = None) -> DataFrame:
    """Every record of one topic (default: turnstile entries), unchanged."""
    return broker.topic_scan(transit_log(spark, base), topic or topics.turnstile_topic())


def topic_pattern_scan(spark: SparkSession, base: str, pattern: str | None = None) -> DataFrame:
    """Every record whose topic matches the pattern (default: all arrival topics)."""
    return broker.topic_pattern_scan(transit_log(spark, base), pattern or topics.arrival_pattern())


def avro_topic_decode(spark: SparkSession, base: str, counted: Observation | str = "arrivals") -> DataFrame:
    """Arrival records decoded into typed rows; undecodable ones are skipped, and counted in ``counted``."""
    return X.decode_arrivals(transit_log(spark, base), counted=counted).select(*ARRIVAL_COLUMNS)


def decode_failures(spark: SparkSession, base: str) -> DataFrame:
    """Arrival, turnstile and weather records that do not decode, per topic."""
    failed = X.decode_log(transit_log(spark, base), ["topic"]).where((F.col("kind") != "other") & ~F.col("ok"))
    return failed.groupBy("topic").agg(F.count(F.lit(1)).alias("failed"))


def decode_turnstile_entries(spark: SparkSession, base: str) -> DataFrame:
    """Turnstile records decoded, one row per rider entry; undecodable records skipped."""
    return entries(spark, base).select("partition", "offset", "event_ms", "station_id",
                                       "station_name", "line")


def decode_weather_readings(spark: SparkSession, base: str) -> DataFrame:
    """Weather records decoded into temperature (the stored 32-bit value) and status."""
    return weather(spark, base).select("partition", "offset", "event_ms", "temperature", "status")


def event_key_millis(spark: SparkSession, base: str) -> DataFrame:
    """Event-time keys read in epoch milliseconds and rebuilt from the time.

    A key beyond the range of timestamps has no time and is rebuilt from its number.
    """
    keys = decode_messages(transit_log(spark, base),
                           [S.ARRIVAL_KEY, S.TURNSTILE_KEY, S.WEATHER_KEY], None,
                           ["topic", "partition", "offset"]).where("key_ok")
    times = keys.select("topic", "partition", "offset", "event_ms", "key_schema_id",
                        X.event_time(F.col("event_ms")).alias("event_time"))
    times = times.withColumn("_ms", F.coalesce(F.unix_millis("event_time"), F.col("event_ms")))
    rebuilt = encode_messages(times, S.ARRIVAL_KEY, None,
                              ["topic", "partition", "offset", "event_ms", "event_time", "key_schema_id"],
                              {"timestamp": "_ms"})
    return rebuilt.select("topic", "partition", "offset", "event_ms", "event_time",
                          AV.with_schema_id(F.col("key"), F.col("key_schema_id")).alias("rebuilt"))


def _published(rows: DataFrame, key: S.AvroRecord, value: S.AvroRecord,
               keep=("topic", "partition", "offset")) -> DataFrame:
    return encode_messages(rows, key, value, list(keep), {"timestamp": "event_ms"})


def avro_topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Typed arrival, turnstile and weather rows encoded again as headered Avro."""
    log = transit_log(spark, base)
    return (_published(X.decode_arrivals(log), S.ARRIVAL_KEY, S.ARRIVAL_VALUE)
            .unionByName(_published(X.decode_turnstile(log), S.TURNSTILE_KEY, S.TURNSTILE_VALUE))
            .unionByName(_published(X.decode_weather(log), S.WEATHER_KEY, S.WEATHER_VALUE)))


def routed_records(spark: SparkSession, base: str) -> DataFrame:
    """Arrivals addressed to their station's own topic, entries to the shared one."""
    log = transit_log(spark, base)
    names = X.station_table(stops(spark, base)).select("station_id", "station_name")
    arr = X.decode_arrivals(log)
    arr = arr.join(names, arr["station_id"].cast("long") == names["station_id"], "left") \
        .select(arr["*"], names["station_name"].alias("_name"))
    arr = arr.withColumn("topic", F.coalesce(D.station_topic_name(F.col("_name")), F.col("topic")))
    routed_arrivals = _published(arr, S.ARRIVAL_KEY, S.ARRIVAL_VALUE, ["topic", "timestamp"])
    routed_entries = _published(
        X.decode_turnstile(log).withColumn("topic", F.lit(topics.turnstile_topic())),
        S.TURNSTILE_KEY, S.TURNSTILE_VALUE, ["topic", "timestamp"])
    return routed_arrivals.unionByName(routed_entries)


ENTRY_PARTITIONS = 6  # of the turnstile topic, which takes most records
ROUTED_RECORDS_PER_FILE = 5_000_000  # caps file size within a topic folder


def routed_topic_sink(spark: SparkSession, base: str) -> DataFrame:
    """Route and write the records to a folder partitioned by topic; read them back.

    Each task writes one file per topic it holds (Spark sorts a task's rows
    by topic before writing), so no shuffle is added to group topics; a busy
    topic's files are capped at ``ROUTED_RECORDS_PER_FILE`` records.
    """
    folder = f"{run_dir(spark, 'routed_topic_sink')}/topics"
    (routed_records(spark, base).drop("timestamp").write.option("maxRecordsPerFile", ROUTED_RECORDS_PER_FILE)
     .partitionBy("topic").parquet(folder))
    written = spark.read.schema("key binary, value binary, topic string").parquet(folder)
    return written.select("topic", "key", "value")


def partitioned_publish(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The routed records as a log with partitions and offsets in ``folder``, read back like any topic log."""
    folder = folder or f"{run_dir(spark, 'partitioned_publish')}/log"
    busy = F.when(F.col("topic") == topics.turnstile_topic(), ENTRY_PARTITIONS).otherwise(1)
    topic_sink.append_to_log(routed_records(spark, base), folder, busy)
    return topic_sink.read_log(spark, folder)


def topic_catch_up(spark: SparkSession, base: str, stopped_at: str = "2026-03-16T00:00:00Z", folder: str | None = None) -> DataFrame:
    """Records after the positions at which a run stopped at ``stopped_at``, delivered to a folder.

    The positions, kept in ``folder`` (a new run folder by default), are moved on only after delivery.
    """
    folder = folder or run_dir(spark, "topic_catch_up")
    log = transit_log(spark, base)
    if broker.read_positions(spark, f"{folder}/positions").isEmpty():
        earlier = log.where(F.col("timestamp") < F.lit(stopped_at).cast("timestamp"))
        broker.store_positions(broker.positions(earlier), f"{folder}/positions")
    return broker.catch_up(log, f"{folder}/positions", f"{folder}/delivered")


def transit_log_ingest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Classify and decode every record in one pass; write typed and quarantine tables.

    Under ``folder`` (a new run folder by default): ``decoded`` (all records,
    partitioned by kind), ``arrivals``, ``turnstile_entries``, ``weather`` and
    ``quarantine`` (the records that fail, with their bytes). Returns the
    per-record classification read back from the written table.
    """
    folder = folder or run_dir(spark, "transit_log_ingest")
    decoded = X.decode_log(transit_log(spark, base), ["topic", "partition", "offset", "timestamp", "key", "value"])
    # Raw bytes are kept only for the records that fail, for the quarantine.
    decoded = (decoded.withColumn("key", F.when(~F.col("ok"), F.col("key")))
               .withColumn("value", F.when(~F.col("ok"), F.col("value"))))
    with open_files(spark, 8):  # four kinds, readable or not
        decoded.write.partitionBy("kind", "ok").parquet(f"{folder}/decoded")
    table = spark.read.schema(decoded.schema).parquet(f"{folder}/decoded")
    coords = ["topic", "partition", "offset", "timestamp", "event_ms"]
    typed = {"arrivals": ("arrival", [c for c in ARRIVAL_COLUMNS if c not in coords]),
             "turnstile_entries": ("turnstile", ["station_id", "station_name", "line"]),
             "weather": ("weather", ["temperature", "status"])}
    for name, (k, fields) in typed.items():
        (table.where((F.col("kind") == k) & F.col("ok")).select(*coords, *fields)
         .write.parquet(f"{folder}/{name}"))
    (table.where(~F.col("ok")).select("topic", "partition", "offset", "timestamp", "kind", "key", "value")
     .write.parquet(f"{folder}/quarantine"))
    return table.select("topic", "partition", "offset", "kind", "ok", "event_ms")


# --- stations and lines -----------------------------------------------------------

def assign_line(spark: SparkSession, base: str) -> DataFrame:
    """Each stop with one line from its flags: red, then blue, then green, else ''."""
    return X.assign_line(stops(spark, base))


def latest_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Last stop per (line, station_id), the empty line included."""
    return X.line_stations(stops(spark, base)).select(
        "line", "station_id", "stop_id", "station_name", "order")


def station_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per station id: name, order and line of its greatest stop_id."""
    return X.station_table(stops(spark, base)).select("station_id", "station_name", "order", "line")


def line_color_code(spark: SparkSession, base: str) -> DataFrame:
    """Each line value of the stops with its display colour code."""
    lines = X.assign_line(stops(spark, base)).select("line").distinct()
    return lines.select("line", D.line_color_code(F.col("line")).alias("color_code"))


def station_topic_name(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct station name with its topic slug and arrival topic name."""
    names = stops(spark, base).select("station_name").distinct()
    return names.select("station_name", D.station_slug(F.col("station_name")).alias("slug"),
                        D.station_topic_name(F.col("station_name")).alias("topic"))


def status_label(spark: SparkSession, base: str) -> DataFrame:
    """Each train status with its display label."""
    statuses = arrivals(spark, base).select("train_status").distinct()
    return statuses.select("train_status", D.status_label(F.col("train_status")).alias("label"))


def board_order(spark: SparkSession, base: str) -> DataFrame:
    """Board stations with their 1-based position: line (blue, green, red), then order, then id."""
    board = X.board_stations(stops(spark, base))
    return X.board_order(board).select("line", "station_id", "order", "position")


# --- platforms and counts -------------------------------------------------------

def arrival_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Each arrival as a departure from its previous platform (when known) and an arrival."""
    return transitions(spark, base).select(*TRANSITION_COLUMNS)


def known_station_filter(spark: SparkSession, base: str) -> DataFrame:
    """Transitions of stations that are on their line; each half of an arrival on its own."""
    return X.known_station_filter(transitions(spark, base), X.board_stations(stops(spark, base)))


def unknown_station_updates(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Transitions naming a station not on their line: what the board ignores.

    One pass writes all transitions to ``folder`` (a new run folder by default): those that the board
    uses under ``known=true``, the ignored ones, which are returned, under ``known=false``.
    """
    folder = folder or f"{run_dir(spark, 'station_updates')}/updates"
    updates = X.by_known_station(transitions(spark, base).select(*TRANSITION_COLUMNS), X.board_stations(stops(spark, base)))
    with open_files(spark, 2):
        updates.write.partitionBy("known").parquet(folder)
    return spark.read.schema(updates.schema).parquet(folder).where(~F.col("known")).drop("known")


def platform_state(spark: SparkSession, base: str) -> DataFrame:
    """Current train per slot over all transitions, unknown stations included."""
    return X.platform_state(transitions(spark, base))


def count_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Turnstile entries per payload station id, across lines."""
    return X.count_by_station(entries(spark, base))


def count_current_rows(spark: SparkSession, base: str) -> DataFrame:
    """Entries per station when only the last record per message key counts."""
    return X.count_current_rows(entries(spark, base))


def station_entries(spark: SparkSession, base: str) -> DataFrame:
    """Each board station's total entries by station id, 0 when none."""
    stations = X.board_stations(stops(spark, base))
    return X.station_entries(stations, X.count_by_station(entries(spark, base)))


def station_platforms(spark: SparkSession, base: str) -> DataFrame:
    """Train id and status at platforms a and b of each board station."""
    return X.station_platforms(X.board_stations(stops(spark, base)), transitions(spark, base))


def require_topics(log: DataFrame, prefix: str = topics.PREFIX) -> None:
    """Fail early when the arrival or turnstile topics are absent from the log.

    Each test is a ``take(1)``, which scans partitions incrementally and
    stops at the first matching record.
    """
    sources = {"arrivals": broker.topic_pattern_scan(log, topics.arrival_pattern(prefix)),
               "turnstile": broker.topic_scan(log, topics.turnstile_topic(prefix))}
    missing = [name for name, records in sources.items() if not records.select("topic").take(1)]
    if missing:
        raise RuntimeError(f"source topics missing from the log: {missing}")


def status_board_and_weather(spark: SparkSession, base: str,
                             check_sources: bool = True) -> tuple[DataFrame, DataFrame]:
    """The board and its one-row weather headline."""
    log = transit_log(spark, base)
    if check_sources:
        require_topics(log)
    stations = X.board_stations(stops(spark, base))
    board = X.status_board(stations, transitions(spark, base), X.count_by_station(entries(spark, base)))
    return board, weather_board(spark, base)


def status_board(spark: SparkSession, base: str) -> DataFrame:
    """The status board; fails early when the arrival or turnstile topics are missing."""
    return status_board_and_weather(spark, base)[0]


def display_defaults(spark: SparkSession, base: str) -> DataFrame:
    """The board's trains with '---' for an empty platform."""
    board = status_board_and_weather(spark, base, check_sources=False)[0]
    return board.select("line", "station_id",
                        D.display_default(F.col("train_a")).alias("train_a"),
                        D.display_default(F.col("train_b")).alias("train_b"))


# --- weather ---------------------------------------------------------------------

def current_weather(spark: SparkSession, base: str) -> DataFrame:
    """Latest temperature and latest status, each on its own; 70.0 and sunny by default."""
    return X.current_weather(weather(spark, base))


def weather_board(spark: SparkSession, base: str) -> DataFrame:
    """The board's one-row headline from the latest temperature and status."""
    latest = X.current_weather(weather(spark, base), ["event_ms", "topic", "partition", "offset"])
    return latest.select("temperature", "status",
                         D.weather_headline(F.col("temperature"), F.col("status")).alias("headline"))


def weather_headline(spark: SparkSession, base: str) -> DataFrame:
    """Each weather reading with its headline text."""
    return weather(spark, base).select(
        "partition", "offset", "temperature", "status",
        D.weather_headline(F.col("temperature"), F.col("status")).alias("headline"))


# --- message routing -------------------------------------------------------------

def merge_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Stations, transitions and entries (fanned out to every line) as one feed."""
    stations = X.assign_line(stops(spark, base)).where(F.col("line") != "").select(
        F.lit("station").alias("kind"), "line", "station_id", "stop_id")
    moves = transitions(spark, base).select(
        F.lit("transition").alias("kind"), "line", "station_id", "topic", "partition",
        "offset", "phase")
    fanned = entries(spark, base).select(
        F.lit("entry").alias("kind"), F.explode(F.array(*[F.lit(x) for x in D.LINES])).alias("line"),
        F.col("station_id").cast("long").alias("station_id"), "topic", "partition", "offset")
    merged = stations.unionByName(moves, allowMissingColumns=True) \
        .unionByName(fanned, allowMissingColumns=True)
    return merged.select("kind", "line", "station_id", F.col("stop_id").cast("long"), "topic",
                         "partition", "offset", F.col("phase").cast("int"))


def route_messages(spark: SparkSession, base: str) -> DataFrame:
    """Station and arrival messages to their line; summaries to all three lines."""
    lines = [F.lit(x) for x in D.LINES]
    stations = X.assign_line(stops(spark, base)).where(F.col("line").isin(*D.LINES)).select(
        F.lit("station").alias("kind"), "line", "station_id")
    arr = arrivals(spark, base).where(F.col("line").isin(*D.LINES)).select(
        F.lit("arrival").alias("kind"), "line", F.col("station_id").cast("long"), "train_id")
    summaries = X.count_by_station(entries(spark, base)).select(
        F.lit("summary").alias("kind"), F.explode(F.array(*lines)).alias("line"),
        F.col("station_id").cast("long"), "count")
    merged = stations.unionByName(arr, allowMissingColumns=True) \
        .unionByName(summaries, allowMissingColumns=True)
    return merged.select("kind", "line", "station_id", "train_id", F.col("count").cast("long"))
