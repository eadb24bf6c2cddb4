"""Streaming jobs, each a function of (spark, folder of tables).

Each job streams its tables' own files from the first, so many bytes per
micro-batch, until it has read what is there; started again with the same
checkpoint it goes on with what is new. The job returns its sink read back:
the rebuilt table of a changelog, or the records of an append sink.
Only :func:`stream_resume`, which stops its streams part-way, first deals the
tables out in waves of files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline import topics
from feedline.functions import payloads as P
from feedline.operators import risk as R
from feedline.operators import transit as X
from feedline.plans import transit
from feedline.session import run_dir
from feedline.sinks import changelog, console
from feedline.sinks import topic as topic_sink
from feedline.sources import broker, tables
from feedline.streaming import board as B
from feedline.streaming import once, page
from feedline.streaming.handler import run_handler
from feedline.streaming.runner import JOIN_STATE, Waves, await_end, run_available, state_store

#: Input of one micro-batch: enough to keep a cluster busy, and little to repeat after a failure.
BATCH_BYTES = 64 << 30
WAVES = 2
FILES_PER_WAVE = 2
COMPACTED_BATCHES = 12
JOIN_SALT_BUCKETS = 8  # state partitions one customer's scores spread over

JOINED = T.StructType([
    T.StructField("customer", T.StringType()), T.StructField("score", T.FloatType()),
    T.StructField("email", T.StringType()), T.StructField("birthYear", T.StringType()),
])
COUNTS = T.StructType([T.StructField("station_id", T.IntegerType()),
                       T.StructField("count", T.LongType())])
SUMMARY = T.StructType([T.StructField("STATION_ID", T.IntegerType()),
                        T.StructField("COUNT", T.LongType())])
SLOTS = T.StructType([T.StructField(n, t) for n, t in [
    ("line", T.StringType()), ("station_id", T.LongType()), ("direction", T.StringType()),
    ("train_id", T.StringType()), ("train_status", T.StringType())]])
LINE_STATIONS = T.StructType([T.StructField(n, t) for n, t in [
    ("line", T.StringType()), ("station_id", T.LongType()), ("stop_id", T.LongType()),
    ("station_name", T.StringType()), ("order", T.IntegerType())]])
STATIONS = T.StructType([T.StructField(n, t) for n, t in [
    ("station_id", T.LongType()), ("station_name", T.StringType()),
    ("order", T.IntegerType()), ("line", T.StringType())]])
WEATHER = T.StructType([T.StructField("temperature", T.FloatType()),
                        T.StructField("status", T.StringType())])
SCORES = T.StructType([T.StructField("customer", T.StringType()),
                       T.StructField("score", T.FloatType())])


def source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` as a stream of its own files."""
    return tables.stream_table(spark, base, name, max_bytes_per_trigger=BATCH_BYTES)


def _order_of(name: str):
    return F.col("stop_id") if name == "stops" else F.unix_micros("timestamp")


def stage(spark: SparkSession, base: str, name: str, folder: str,
          waves: int = WAVES, files: int = FILES_PER_WAVE) -> Waves:
    """Table ``name`` prepared to arrive in ``folder`` in waves of files."""
    return Waves(tables.read(spark, base, name), folder, _order_of(name), waves, files)


def run_in_waves(sources: list[Waves], run: Callable[[], object]) -> None:
    """Write each source's next wave, then run the stream over what is there."""
    while True:
        wrote = [w.write_next() for w in sources]
        if not any(wrote):
            return
        run()


def per_trigger(waves: Waves) -> int:
    """Files of one micro-batch: more of them, not more micro-batches, for a larger table."""
    return max(1, waves.files // FILES_PER_WAVE)


def _log_stream(spark: SparkSession, waves: Waves, name: str) -> DataFrame:
    return tables.stream(spark, waves.folder, name, max_files_per_trigger=per_trigger(waves))


# --- transit state ------------------------------------------------------------

def _changelog_job(spark: SparkSession, base: str, job: str, table: str,
                   build: Callable[[DataFrame], DataFrame], schema: T.StructType,
                   keys: list[str], json_key: str | None = None) -> DataFrame:
    run = run_dir(spark, job)
    json_fields = [f.name for f in schema.fields] if json_key else None
    changelog.write_changelog(build(source(spark, base, table)), f"{run}/changes", f"{run}/checkpoint",
                              json_fields=json_fields, key=json_key)
    if json_key:
        return changelog.read_latest_json(spark, f"{run}/changes", schema, keys)
    return changelog.read_latest(spark, f"{run}/changes", schema, keys)


def stream_count_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Running entry count per station over the turnstile stream; changed totals emitted."""
    return _changelog_job(spark, base, "stream_count_by_station", "transit_log",
                          lambda s: X.count_by_station(X.decode_turnstile(s)),
                          COUNTS, ["station_id"])


def _summary(stream: DataFrame) -> DataFrame:
    counts = X.count_by_station(X.decode_turnstile(stream))
    return counts.select(F.col("station_id").alias("STATION_ID"), F.col("count").alias("COUNT"))


def turnstile_summary(spark: SparkSession, base: str, table: str | None = None, job: str | None = None) -> DataFrame:
    """Running count per station published as a JSON changelog {STATION_ID, COUNT}.

    The output ``table`` (a new run folder by default) is created once: of several jobs, the first to put its name
    on it keeps it current, and goes on from its checkpoint when it is started again; the others read it.
    """
    table, job = table or run_dir(spark, "turnstile_summary"), job or uuid.uuid4().hex
    if changelog.claim(spark, table, job):
        changelog.write_changelog(_summary(source(spark, base, "transit_log")), f"{table}/changes", f"{table}/checkpoint",
                                  json_fields=SUMMARY.fieldNames(), key="STATION_ID")
    return changelog.read_latest_json(spark, f"{table}/changes", SUMMARY, ["STATION_ID"])


def changelog_compaction(spark: SparkSession, base: str) -> DataFrame:
    """What the summary's changelog holds after being compacted while it was written and once more at the end.

    The entries are first dealt out in files, so that the count is written in many micro-batches.
    """
    run = run_dir(spark, "changelog_compaction")
    entries = broker.topic_scan(tables.read(spark, base, "transit_log"), topics.turnstile_topic())
    waves = Waves(entries, f"{run}/log", _order_of("transit_log"), COMPACTED_BATCHES // FILES_PER_WAVE, FILES_PER_WAVE)
    waves.write_all()
    counts, changes = _summary(_log_stream(spark, waves, "transit_log")), f"{run}/changes"
    query = changelog.start_changelog(counts, changes, f"{run}/checkpoint", SUMMARY.fieldNames(), "STATION_ID")
    while query.isActive and not changelog.compact(spark, changes, changelog.RECORD, ["key"]):
        query.awaitTermination(1)
    await_end(query)
    changelog.compact(spark, changes, changelog.RECORD, ["key"])
    held = F.from_json(F.col("value"), SUMMARY)
    return changelog.read_changes(spark, changes, changelog.RECORD).select(*[held[n].alias(n) for n in SUMMARY.fieldNames()])


def changelog_sink(spark: SparkSession, base: str) -> DataFrame:
    """The count table's changes, one write per batch id, rebuilt by latest batch."""
    return _changelog_job(spark, base, "changelog_sink", "transit_log", _summary,
                          SUMMARY, ["STATION_ID"], json_key="STATION_ID")


def stream_latest_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Last stop per (line, station) kept current over the stop stream."""
    return _changelog_job(spark, base, "stream_latest_by_key", "stops", X.line_stations,
                          LINE_STATIONS, ["line", "station_id"])


def station_table_stream(spark: SparkSession, base: str) -> DataFrame:
    """Station table kept current from the stop stream; every change published as JSON."""
    def build(stops: DataFrame) -> DataFrame:
        return X.station_table(stops).select("station_id", "station_name", "order", "line")

    return _changelog_job(spark, base, "station_table_stream", "stops", build,
                          STATIONS, ["station_id"], json_key="station_id")


def stream_platform_state(spark: SparkSession, base: str) -> DataFrame:
    """Platform occupancy kept current over the log stream; late records cannot refill slots."""
    def build(log: DataFrame) -> DataFrame:
        return X.platform_state(X.arrival_transitions(X.decode_arrivals(log)))

    return _changelog_job(spark, base, "stream_platform_state", "transit_log", build,
                          SLOTS, ["line", "station_id", "direction"])


def stream_current_weather(spark: SparkSession, base: str) -> DataFrame:
    """Latest weather, the one-row table rewritten in full (complete mode) per batch."""
    run = run_dir(spark, "stream_current_weather")
    latest = X.current_weather(X.decode_weather(source(spark, base, "transit_log")))
    changelog.write_changelog(latest, f"{run}/changes", f"{run}/checkpoint", output_mode="complete")
    return changelog.read_last_batch(spark, f"{run}/changes", WEATHER)


def status_board_stream(spark: SparkSession, base: str) -> DataFrame:
    """The board kept current over the stop and log streams."""
    run = run_dir(spark, "status_board_stream")
    state = B.board_state(B.board_feed(source(spark, base, "stops"), source(spark, base, "transit_log")))
    changelog.write_changelog(state, f"{run}/changes", f"{run}/checkpoint")
    final = changelog.read_latest(spark, f"{run}/changes", B.STATE_SCHEMA, ["line", "station_id"])
    return B.board_from_state(final)


def status_page(spark: SparkSession, base: str) -> DataFrame:
    """The whole page, headline and totals included, once the job that renews it has read everything.

    Fails early when the arrival or turnstile topics are missing.
    """
    transit.require_topics(transit.transit_log(spark, base))
    run = run_dir(spark, "status_page")
    await_end(page.keep_page(source(spark, base, "stops"), source(spark, base, "transit_log"), f"{run}/pages", f"{run}/checkpoint", every=None))
    return page.read_page(spark, f"{run}/pages")


# --- risk join ------------------------------------------------------------------

def _risk_records(score_log: DataFrame, change_log: DataFrame) -> DataFrame:
    scores = R.parse_scores(broker.topic_scan(score_log, topics.SCORE_TOPIC),
                            fields=("customer", "score"))
    customers = R.customer_birth_years(R.decode_envelopes(change_log))
    joined = R.join_scores_to_customers(scores, customers, JOIN_SALT_BUCKETS)
    return joined.select(*P.keyed_json(F.col("customer"), "customer", "score", "email", "birthYear"))


def _joined_from_records(records: DataFrame) -> DataFrame:
    parsed = F.from_json(F.col("value"), JOINED)
    return records.select(*[parsed.getField(f.name).alias(f.name) for f in JOINED.fields])


def publish_risk_join(spark: SparkSession, base: str, job: str) -> str:
    """Stream-stream join of scores and customers appended as keyed JSON to a folder.

    Both topics stream from the start; the file sink keeps output exactly-once
    across restarts. Returns the sink folder.
    """
    run = run_dir(spark, job)
    records = _risk_records(source(spark, base, "score_events"), source(spark, base, "change_envelopes"))
    with state_store(spark, settings=JOIN_STATE):
        topic_sink.write_topic_folder(records, f"{run}/sink", f"{run}/checkpoint")
    return f"{run}/sink"


def json_topic_sink(spark: SparkSession, base: str) -> DataFrame:
    """The joined risk rows as (key, value) text records, read back from the sink."""
    sink = publish_risk_join(spark, base, "json_topic_sink")
    return topic_sink.keyed_text(topic_sink.read_topic_folder(spark, sink))


def risk_with_birth_year_stream(spark: SparkSession, base: str) -> DataFrame:
    """The risk join as a restartable stream-stream job, read back from its sink."""
    sink = publish_risk_join(spark, base, "risk_with_birth_year_stream")
    return _joined_from_records(topic_sink.read_topic_folder(spark, sink))


def stream_stream_join(spark: SparkSession, base: str) -> DataFrame:
    """Scores and customers joined as two streams, read back from the keyed JSON sink."""
    sink = publish_risk_join(spark, base, "stream_stream_join")
    return _joined_from_records(topic_sink.read_topic_folder(spark, sink))


def risk_once_per_score(spark: SparkSession, base: str) -> DataFrame:
    """Each score with its customer's birth year once, however often the customer was written."""
    run = run_dir(spark, "risk_once_per_score")
    scores = R.parse_scores(broker.topic_scan(source(spark, base, "score_events"), topics.SCORE_TOPIC), fields=("customer", "score"))
    customers = R.customer_birth_years(R.decode_envelopes(source(spark, base, "change_envelopes")))
    with state_store(spark):
        topic_sink.write_topic_folder(once.join_once(scores, customers, JOIN_SALT_BUCKETS), f"{run}/sink", f"{run}/checkpoint")
    return spark.read.schema(once.JOINED).parquet(f"{run}/sink")


def console_sink(spark: SparkSession, base: str) -> DataFrame:
    """The score stream printed per micro-batch; the printed batches read back whole."""
    run = run_dir(spark, "console_sink")
    scores = R.parse_scores(broker.topic_scan(source(spark, base, "score_events"), topics.SCORE_TOPIC),
                            fields=("customer", "score")).select("customer", "score")
    console.print_and_capture(scores, f"{run}/capture", f"{run}/checkpoint")
    return console.read_capture(spark, f"{run}/capture", SCORES)


def stream_resume(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stop the join and the board part-way; resume the join, replay the board.

    The join restarts from its checkpoint after each wave. The board runs
    over the first wave with one checkpoint and then starts again with a new
    checkpoint, replaying every file from the start; its final state is
    written to ``board`` beside the join's sink, under ``folder`` (a new run
    folder by default).
    """
    run = folder or run_dir(spark, "stream_resume")
    scores_src = stage(spark, base, "score_events", f"{run}/scores")
    changes_src = stage(spark, base, "change_envelopes", f"{run}/changes")
    stops_src = stage(spark, base, "stops", f"{run}/stops")
    log_src = stage(spark, base, "transit_log", f"{run}/log")
    records = _risk_records(_log_stream(spark, scores_src, "score_events"), _log_stream(spark, changes_src, "change_envelopes"))
    state = B.board_state(B.board_feed(_log_stream(spark, stops_src, "stops"), _log_stream(spark, log_src, "transit_log")))
    attempt = {"n": 0}

    def run_both():
        with state_store(spark, settings=JOIN_STATE):
            topic_sink.write_topic_folder(records, f"{run}/sink", f"{run}/join_checkpoint")
        attempt["n"] += 1
        changelog.write_changelog(state, f"{run}/board_changes_{attempt['n']}",
                                  f"{run}/board_checkpoint_{attempt['n']}")

    run_in_waves([scores_src, changes_src, stops_src, log_src], run_both)
    final = changelog.read_latest(spark, f"{run}/board_changes_{attempt['n']}",
                                  B.STATE_SCHEMA, ["line", "station_id"])
    B.board_from_state(final).write.parquet(f"{run}/board")
    return _joined_from_records(topic_sink.read_topic_folder(spark, f"{run}/sink"))


# --- caller-supplied handlers ---------------------------------------------------

def stream_handler(spark: SparkSession, base: str) -> DataFrame:
    """A handler over all three topic logs: records per topic in every micro-batch."""
    run = run_dir(spark, "stream_handler")
    merged = reduce(DataFrame.unionByName, [source(spark, base, name) for name in tables.LOGS])

    def count_topics(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{run}/stats/batch_id={batch_id}"))

    run_handler(merged, count_topics, f"{run}/checkpoint", f"{run}/quarantine")
    return spark.read.schema("topic string, records long, batch_id long").parquet(f"{run}/stats")
