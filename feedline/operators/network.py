"""Rail network operators: line membership, routes and expected ridership.

Routes come from per-line windows (partitioned by line), and the expected
turnstile load is a join of stations with their ridership averages and the
hourly share, generated per station over a range of periods.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def line_membership(stops: DataFrame) -> DataFrame:
    """One row per (line, stop) for each true flag; two flags give two rows."""
    flags = F.array(*[F.when(F.col(line), F.lit(line)) for line in ("red", "blue", "green")])
    return (stops.select("stop_id", "station_id", "station_name", "order",
                         F.explode(flags).alias("line"))
            .where(F.col("line").isNotNull())
            .select("line", "stop_id", "station_id", "station_name", "order"))


def distinct_line_stations(membership: DataFrame, key: str = "station_id") -> DataFrame:
    """One station per (line, key): its first stop in route order.

    The first stop has the smallest ``order`` (nulls after all values), then
    the smallest ``stop_id``.
    """
    first = F.min_by(F.struct("stop_id", "station_id", "station_name", "order"),
                     F.struct(F.col("order").isNull(), F.col("order"), F.col("stop_id")))
    return (membership.groupBy("line", key).agg(first.alias("_first"))
            .select("line", *[F.col("_first").getField(c).alias(c)
                              for c in ("station_id", "stop_id", "station_name", "order")]))


def line_topology(stations: DataFrame) -> DataFrame:
    """Position from 0 along each line, with the previous (a) and next (b) station."""
    w = Window.partitionBy("line").orderBy(F.col("order").asc_nulls_last(), "station_id")
    return stations.select(
        "line", "station_id", "station_name",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.lag("station_id").over(w).alias("prev_station_id"),
        F.lead("station_id").over(w).alias("next_station_id"))


def _epoch_seconds(ts: str | datetime) -> int:
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp())


def hourly_share(curve: DataFrame) -> DataFrame:
    """The curve's hours 0 to 23: at most 24 rows, as hour is the curve's key."""
    return curve.where(F.col("hour").between(0, 23)).select("hour", "ridership_ratio")


def ridership_lookup(stations: DataFrame, seed: DataFrame, curve: DataFrame,
                     start: str | datetime, end: str | datetime, step_seconds: int,
                     partitions: int) -> DataFrame:
    """Each station's averages and the hour's share for every period in [start, end).

    Stations meet their seed rows first (stations without one drop out),
    are spread over ``partitions`` tasks, and each task generates its
    stations' periods with ``sequence``; the 24-row curve is broadcast.
    """
    lo, hi = _epoch_seconds(start), _epoch_seconds(end)
    n_periods = max(0, -(-(hi - lo) // step_seconds))
    averages = seed.select("station_id", "avg_weekday_rides", "avg_saturday_rides",
                           "avg_sunday_holiday_rides")
    per_station = (stations.select("line", "station_id").join(averages, "station_id", "inner")
                   .repartition(partitions, "line", "station_id"))
    periods = per_station.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(n_periods - 1))).alias("_k")) \
        if n_periods > 0 else per_station.where(F.lit(False)).withColumn("_k", F.lit(0))
    periods = periods.withColumn(
        "period_start", F.timestamp_seconds(F.lit(lo) + F.col("_k").cast("long") * step_seconds))
    return (periods.withColumn("hour", F.hour("period_start"))
            .join(F.broadcast(hourly_share(curve)), "hour", "left")
            .select("line", "station_id", "period_start", "avg_weekday_rides",
                    "avg_saturday_rides", "avg_sunday_holiday_rides", "ridership_ratio"))


def day_type_riders(lookup: DataFrame, weekday_only: bool = False) -> DataFrame:
    """Riders of the period's day type, rounded half to even; null when unknown.

    Monday to Friday use the weekday average, Saturday and Sunday their own;
    ``weekday_only`` uses the weekday average every day.
    """
    dow = F.dayofweek("period_start")  # 1 = Sunday ... 7 = Saturday
    if weekday_only:
        average = F.col("avg_weekday_rides")
    else:
        average = (F.when(dow == 7, F.col("avg_saturday_rides"))
                   .when(dow == 1, F.col("avg_sunday_holiday_rides"))
                   .otherwise(F.col("avg_weekday_rides")))
    return lookup.withColumn("riders", F.bround(average, 0).cast("long"))


def expected_entries(riders: DataFrame, divisor: float) -> DataFrame:
    """``max(floor(riders * ratio / divisor), 0)``, in double precision."""
    estimate = F.floor(F.col("riders").cast("double") * F.col("ridership_ratio") / F.lit(float(divisor)))
    return riders.withColumn(
        "expected", F.when(F.col("riders").isNotNull(), F.greatest(estimate, F.lit(0))).cast("long"))


def expand_counts(counts: DataFrame, count_col: str = "expected") -> DataFrame:
    """``n`` rows numbered 1 to n per positive count; none for zero or null."""
    return (counts.where(F.col(count_col) > 0)
            .select("*", F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int"))).alias("entry_no")))


def ridership_unmatched(stations: DataFrame, seed: DataFrame) -> DataFrame:
    """Line stations whose id has no ridership seed row."""
    ids = seed.select("station_id")
    return stations.select("line", "station_id").join(ids, "station_id", "left_anti") \
        .select("line", "station_id")

