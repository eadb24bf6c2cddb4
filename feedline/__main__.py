"""Submitted jobs: ``python -m feedline <job> [options]`` (or through spark-submit).

Jobs read topics from Kafka (``--bootstrap``) or from folders of topic-log
files (``--source``), and keep their checkpoints under ``--checkpoint``
(default: beside ``--output``, or a new folder under ``spark.checkpoint.dir``).

  risk-scores           score topic decoded and printed per micro-batch
  customer-birth-years  change topic decoded to (email, birthYear), printed
  risk-join             scores joined to birth years, appended as keyed JSON
  station-table         stop rows ingested by id over JDBC, station changelog
  status-board          the status page kept current over the stop and transit feeds
"""

from __future__ import annotations

import argparse
import time
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline import schemas as S
from feedline import topics
from feedline.functions import payloads as P
from feedline.operators import risk as R
from feedline.operators import transit as X
from feedline.plans import ingest, transit
from feedline.session import build_session, run_dir
from feedline.sinks import changelog, console, topic as topic_sink
from feedline.sources import broker, tables
from feedline.streaming import page
from feedline.streaming.runner import JOIN_STATE, state_store


def _topic(spark: SparkSession, args, table: str, topic: str | None = None,
           pattern: str | None = None) -> DataFrame:
    """One topic (or pattern) as a stream, from the broker or a folder of log files."""
    if args.bootstrap:
        return broker.kafka_stream(spark, bootstrap_servers=args.bootstrap, subscribe=topic,
                                   subscribe_pattern=pattern,
                                   fail_on_data_loss=not args.allow_data_loss)
    log = _table_stream(spark, args, table)
    if topic:
        return broker.topic_scan(log, topic)
    return broker.topic_pattern_scan(log, pattern) if pattern else log


def _table_stream(spark: SparkSession, args, table: str) -> DataFrame:
    if not args.source:
        raise ValueError(f"--source must name the folder that holds {table}")
    return tables.stream_table(spark, args.source, table, max_files_per_trigger=args.files_per_trigger)


def _checkpoint(spark: SparkSession, args, job: str) -> str:
    """By default beside the output, whose batches it numbers: a restart then goes on where it was."""
    if args.checkpoint:
        return args.checkpoint
    return f"{args.output}/_checkpoints/{job}" if args.output else f"{run_dir(spark, job)}/checkpoint"


def _console(df: DataFrame, checkpoint: str, trigger: str | None):
    writer = (df.writeStream.outputMode("append").foreachBatch(console.print_rows)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()


def risk_scores(spark, args):
    scores = R.parse_scores(_topic(spark, args, "score_events", topics.SCORE_TOPIC))
    scores.createOrReplaceTempView("customer_risk")
    return _console(spark.sql("SELECT customer, score FROM customer_risk"),
                    _checkpoint(spark, args, "risk-scores"), args.trigger)


def customer_birth_years(spark, args):
    customers = R.customer_birth_years(R.decode_envelopes(
        _topic(spark, args, "change_envelopes", topics.CHANGE_TOPIC)))
    return _console(customers.select("email", "birthYear"),
                    _checkpoint(spark, args, "customer-birth-years"), args.trigger)


def risk_join(spark, args):
    scores = R.parse_scores(_topic(spark, args, "score_events", topics.SCORE_TOPIC),
                            fields=("customer", "score"))
    customers = R.customer_birth_years(R.decode_envelopes(
        _topic(spark, args, "change_envelopes", topics.CHANGE_TOPIC)))
    joined = R.join_scores_to_customers(scores, customers, args.salt_buckets)
    records = joined.select(*P.keyed_json(F.col("customer"), "customer", "score", "email", "birthYear"))
    checkpoint = _checkpoint(spark, args, "risk-join")
    if args.bootstrap:
        return topic_sink.to_kafka(records.select(F.col("key").cast("binary"), "value"), checkpoint,
                                   bootstrap_servers=args.bootstrap, topic=args.output_topic)
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("path", args.output).option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=args.trigger) if args.trigger
            else writer.trigger(availableNow=True)).start()


def station_table(spark, args):
    """Poll the stop table by id, publish new rows, keep the station changelog current."""
    checkpoint = _checkpoint(spark, args, "station-table")
    published = f"{args.output}/stops_topic"
    mark = f"{args.output}/stops.mark.json"
    polls = 0
    while True:
        ingest.publish_new_stops(spark, args.jdbc_url, mark, f"{published}/poll={int(time.time() * 1000)}")
        records = spark.readStream.schema("stop_id long, topic string, value string") \
            .parquet(f"{published}/*")
        parsed = F.from_json(F.col("value"), S.STOPS)
        stops = records.select(*[parsed.getField(f.name).alias(f.name) for f in S.STOPS.fields])
        table = X.station_table(stops).select("station_id", "station_name", "order", "line")
        changelog.write_changelog(table, f"{args.output}/station_changelog", checkpoint,
                                  json_fields=["station_id", "station_name", "order", "line"],
                                  key="station_id")
        polls += 1
        if args.polls and polls >= args.polls:
            return None
        time.sleep(args.poll_seconds)


def status_board(spark, args):
    """Renew and print the status page at every --trigger interval until stopped; without one, once."""
    def show(rows: DataFrame, undecodable: int) -> None:
        console.print_rows(rows.orderBy("position"))
        print(f"records that do not decode: {undecodable}")

    if args.source:
        transit.require_topics(tables.read_table(spark, args.source, "transit_log"))
    log = _topic(spark, args, "transit_log", pattern=topics.board_pattern())
    return page.keep_page(_table_stream(spark, args, "stops"), log, f"{args.output}/pages",
                          _checkpoint(spark, args, "board"), args.trigger, show)


JOBS = {"risk-scores": risk_scores, "customer-birth-years": customer_birth_years,
        "risk-join": risk_join, "station-table": station_table, "status-board": status_board}
DISK_STATE_JOBS = {"risk-join"}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="feedline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", help="folder with one subfolder of log files per table")
    parser.add_argument("--bootstrap", help="Kafka bootstrap servers (needs the connector)")
    parser.add_argument("--allow-data-loss", action="store_true")
    parser.add_argument("--output", help="output folder")
    parser.add_argument("--output-topic", default="risk-with-birth-year")
    parser.add_argument("--checkpoint")
    parser.add_argument("--trigger", help="processing-time trigger, e.g. '10 seconds'; "
                                          "default: process what is available and stop")
    parser.add_argument("--files-per-trigger", type=int, default=1)
    parser.add_argument("--salt-buckets", type=int, default=8,
                        help="state partitions one customer's scores spread over in the join")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--poll-seconds", type=float, default=300)
    parser.add_argument("--polls", type=int, default=0, help="stop after this many polls")
    args = parser.parse_args(argv)
    spark = build_session()
    # Join buffers grow with the data and live on disk; other state is bounded.
    with state_store(spark, settings=JOIN_STATE) if args.job in DISK_STATE_JOBS else nullcontext():
        query = JOBS[args.job](spark, args)
        if query is not None:
            query.awaitTermination()


if __name__ == "__main__":
    main()
