"""Batch jobs of the rail network: routes and expected turnstile load.

The expected load replaces the ridership simulator's random draw with its
deterministic estimate: each line station's day-type average riders times
the hour's share of a day's riders, per period of a time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.operators import network as N
from feedline.sources import tables

# The month the ridership extract is applied to, in 5-minute periods.
PERIOD_START = "2026-03-02T00:00:00Z"
PERIOD_END = "2026-03-30T00:00:00Z"
STEP_SECONDS = 300


def _stops(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "stops")


def line_membership(spark: SparkSession, base: str) -> DataFrame:
    """The stops of each line; a stop with two flags is on both lines."""
    return N.line_membership(_stops(spark, base))


def distinct_line_stations(spark: SparkSession, base: str, key: str = "station_id") -> DataFrame:
    """One station per line and key (default station_id): its first stop in route order."""
    stations = N.distinct_line_stations(N.line_membership(_stops(spark, base)), key)
    return stations.select("line", "station_id", "stop_id", "station_name", "order")


def line_topology(spark: SparkSession, base: str) -> DataFrame:
    """Stations numbered from 0 along each line, with previous and next neighbours."""
    return N.line_topology(distinct_line_stations(spark, base))


def _partitions(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")),
               spark.sparkContext.defaultParallelism)


def ridership_lookup(spark: SparkSession, base: str, start: str = PERIOD_START,
                     end: str = PERIOD_END, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Each line station's averages and the hour's share, per 5-minute period of the range."""
    return N.ridership_lookup(distinct_line_stations(spark, base),
                              tables.read(spark, base, "ridership_seed"),
                              tables.read(spark, base, "ridership_curve"),
                              start, end, step_seconds, _partitions(spark))


def ridership_unmatched(spark: SparkSession, base: str) -> DataFrame:
    """Line stations without a ridership seed row, where a lookup would fail."""
    return N.ridership_unmatched(distinct_line_stations(spark, base),
                                 tables.read(spark, base, "ridership_seed"))


def day_type_riders(spark: SparkSession, base: str, weekday_only: bool = False) -> DataFrame:
    """Riders of each period's day type, rounded half to even."""
    lookup = ridership_lookup(spark, base)
    return N.day_type_riders(lookup, weekday_only).select(
        "line", "station_id", "period_start", "riders")


def expected_entries(spark: SparkSession, base: str, step_seconds: int = STEP_SECONDS,
                     divisor: float | None = None, weekday_only: bool = False) -> DataFrame:
    """Expected entries per station and period; divisor defaults to periods per hour."""
    divisor = divisor if divisor is not None else 3600 / step_seconds
    riders = N.day_type_riders(ridership_lookup(spark, base, step_seconds=step_seconds),
                               weekday_only)
    return N.expected_entries(riders, divisor).select(
        "line", "station_id", "period_start", "riders", "expected")


def expand_counts(spark: SparkSession, base: str) -> DataFrame:
    """One row per expected entry, numbered from 1, per station and period."""
    return N.expand_counts(expected_entries(spark, base)).select(
        "line", "station_id", "period_start", "entry_no")
