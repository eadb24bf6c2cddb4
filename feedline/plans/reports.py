"""Report jobs over the risk and transit feeds, each a function of (spark, folder of tables)."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline import topics
from feedline.operators import network as N
from feedline.operators import reports
from feedline.operators import risk as R
from feedline.operators import transit as X
from feedline.plans import network, risk, transit
from feedline.session import run_dir
from feedline.sources import broker, tables

log = logging.getLogger(__name__)


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each customer's record in the change feed, with the time it held."""
    return reports.customer_versions(R.customer_records(risk.envelopes(spark, base)))


def risk_by_birth_year(spark: SparkSession, base: str) -> DataFrame:
    """Customers, distinct scores and mean score per year of birth."""
    records = broker.topic_scan(risk.score_records(spark, base), topics.SCORE_TOPIC).dropDuplicates(["value"])
    return reports.risk_by_birth_year(R.parse_scores(records, fields=("customer", "score")),
                                      R.customer_records(risk.envelopes(spark, base)))


def hourly_ridership(spark: SparkSession, base: str, start: str = network.PERIOD_START, end: str = network.PERIOD_END,
                     folder: str | None = None) -> DataFrame:
    """Entries per station and full hour from ``start`` to before ``end``, beside what the extract leads one to expect.

    The number of entries outside that range is logged, and written to ``outside`` under ``folder``
    (a new run folder by default), next to the hourly counts that the log is reduced to.
    """
    folder = folder or run_dir(spark, "hourly_ridership")
    hours = spark.range(1).select(F.ceil(F.unix_seconds(F.lit(start).cast("timestamp")) / 3600),
                                  F.floor(F.unix_seconds(F.lit(end).cast("timestamp")) / 3600) - 1).first()
    reports.entries_by_hour(transit.entries(spark, base)).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("station_id long, hour long, entries long").parquet(f"{folder}/counts")
    outside = counts.where(~F.col("hour").between(*hours)).agg(F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"))
    outside.write.parquet(f"{folder}/outside")
    log.info("%d entries lie outside %s to %s", spark.read.parquet(f"{folder}/outside").first()[0], start, end)
    return reports.hourly_ridership(transit.stops(spark, base), counts, tables.read(spark, base, "ridership_seed"),
                                    tables.read(spark, base, "ridership_curve"), *hours)


def segment_travel_times(spark: SparkSession, base: str) -> DataFrame:
    """How long trains take between neighbouring stops of their run."""
    return reports.segment_travel_times(transit.arrivals(spark, base))


def train_outages(spark: SparkSession, base: str) -> DataFrame:
    """When each train was broken down or out of service, where it began and for how many arrivals."""
    return reports.train_outages(transit.arrivals(spark, base))


def monthly_ridership(spark: SparkSession, base: str) -> DataFrame:
    """The ridership extract of every month in the log, counted from its turnstile entries."""
    return reports.monthly_ridership(transit.entries(spark, base), X.station_table(transit.stops(spark, base)))


def ridership_by_weather(spark: SparkSession, base: str, end: str = network.PERIOD_END) -> DataFrame:
    """Riders per station and hour in each kind of weather, for all that happened before ``end``."""
    end_ms = 1000 * int(datetime.fromisoformat(end).timestamp())
    return reports.ridership_by_weather(transit.entries(spark, base), transit.weather(spark, base), end_ms)


def trip_times(spark: SparkSession, base: str, start: int = 70001, folder: str | None = None) -> DataFrame:
    """The shortest time from station ``start`` to every station that trains reach from it, changes included.

    Intermediate times are written to ``folder`` (a new run folder by default).
    """
    links = reports.network_links(segment_travel_times(spark, base), N.line_membership(transit.stops(spark, base)))
    return reports.trip_times(links, start, folder or run_dir(spark, "trip_times"))
