"""Reports over decoded feeds: customer history, risk by birth year, ridership, and how trains run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.operators.network import hourly_share
from feedline.operators.transit import event_time

MINUTE_MS, HOUR_MS, DAY_MS = 60_000, 3_600_000, 86_400_000


def with_previous(rows: DataFrame, keys: list[str], order: list[str], time_slice: Column, values: list[str],
                  among: Column | None = None) -> DataFrame:
    """``rows`` with ``_before``: ``values`` of the row before it with the same ``keys``, in ``order``; null for the first.

    With ``among``, only rows for which it is true count as the row before. ``_place`` numbers a key's rows
    from 1 and ``_rows`` is their number. Rows of a key are put in order by slices of time, which must rise
    with ``order``, so that a key with very many rows is the work of many tasks. What each slice ends with
    is then handed on to the next.
    """
    counts = F.lit(True) if among is None else among
    sliced = rows.withColumn("_slice", time_slice).withColumn("_this", F.when(counts, F.struct(*values)))
    last = sliced.groupBy(*keys, "_slice").agg(F.max_by("_this", F.when(counts, F.struct(*order))).alias("_last"), F.count("*").alias("_n"))
    key = Window.partitionBy(*keys)
    earlier = key.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*[F.col(k).alias(f"_next_{k}") for k in keys], F.col("_slice").alias("_next_slice"),
                          F.last("_last", ignorenulls=True).over(earlier).alias("_carried"),
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_n").over(key).alias("_rows"))
    in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    inside = F.last("_this", ignorenulls=True).over(in_slice.rowsBetween(Window.unboundedPreceding, -1))
    here = [F.col(k).eqNullSafe(F.col(f"_next_{k}")) for k in keys] + [F.col("_slice").eqNullSafe(F.col("_next_slice"))]
    return (sliced.withColumn("_inside", inside).withColumn("_number", F.row_number().over(in_slice))
            .join(carried, reduce(Column.__and__, here))
            .select(*rows.columns, F.coalesce("_inside", "_carried").alias("_before"),
                    (F.col("_earlier") + F.col("_number")).alias("_place"), "_rows"))


def customer_versions(records: DataFrame) -> DataFrame:
    """Each version of a customer's record and when it held.

    A record starts a version if it is its email's first or differs from the record just
    before it, so redeliveries change nothing and a return to earlier values is a new version.
    The current version has no ``valid_to``.
    """
    order, values = ["timestamp", "partition", "offset", "topic"], ["customerName", "phone", "birthDay"]
    day = F.floor(F.unix_seconds("timestamp") / 86_400)
    changes = with_previous(records, ["email"], order, day, values).where(~F.struct(*values).eqNullSafe(F.col("_before")))
    in_order = Window.partitionBy("email").orderBy(*order)
    return changes.select("email", F.row_number().over(in_order).alias("version"), "customerName", "phone", "birthDay",
                          F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(in_order).alias("valid_to"))


def year_of_birthday(birthday: Column) -> Column:
    """The year of a birthday written as yyyy-MM-dd or MM/dd/yyyy, else null."""
    return (F.when(birthday.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.substring(birthday, 1, 4))
            .when(birthday.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.substring(birthday, 7, 4)).cast("int"))


def risk_by_birth_year(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, scores and mean score per birth year, by each email's latest customer record.

    Scores are summed per customer before they meet the customers, so a busy customer is one row
    in the join. Scores of unknown customers are left out; birthdays of another form share a null year.
    """
    latest = customers.groupBy("email").agg(F.max_by("birthDay", F.struct("timestamp", "partition", "offset")).alias("birthDay"))
    sums = (scores.where("customer is not null and score is not null").groupBy("customer")
            .agg(F.count("*").alias("n"), F.sum(F.col("score").cast("double")).alias("total")))
    known = sums.join(latest, sums["customer"] == latest["email"])
    return (known.groupBy(year_of_birthday(F.col("birthDay")).alias("birth_year"))
            .agg(F.count("*").alias("customers"), F.sum("n").alias("scores"), (F.sum("total") / F.sum("n")).alias("avg_score")))


def entries_by_hour(entries: DataFrame) -> DataFrame:
    """Turnstile entries per station and hour since the epoch, by the time of the event."""
    hour = F.floor(F.col("event_ms") / HOUR_MS).alias("hour")
    return entries.groupBy(F.col("station_id").cast("long").alias("station_id"), hour).agg(F.count("*").alias("entries"))


def hourly_ridership(stations: DataFrame, counts: DataFrame, seed: DataFrame, curve: DataFrame, first: int, last: int) -> DataFrame:
    """Counted and expected entries of every station for the hours ``first`` to ``last`` since the epoch.

    Stations are those of ``stations`` and of ``counts`` (:func:`entries_by_hour`) within these hours.
    Expected are the station's average riders on such a day times the hour's share of a day.
    """
    counts = counts.where(F.col("hour").between(first, last))
    ids = stations.select(F.col("station_id").cast("long")).unionAll(counts.select("station_id")).distinct()
    hours = ids.select("station_id", F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))).alias("hour"))
    kinds = ["avg_weekday_rides", "avg_saturday_rides", "avg_sunday_holiday_rides"]
    averages = seed.groupBy("station_id").agg(*[F.avg(k).alias(k) for k in kinds])
    # Day 0 was a Thursday; Sunday is 0 here.
    weekday = F.pmod(F.floor(F.col("hour") / 24) + 4, F.lit(7))
    riders = F.when(weekday == 6, F.col(kinds[1])).when(weekday == 0, F.col(kinds[2])).otherwise(F.col(kinds[0]))
    share = hourly_share(curve).withColumnRenamed("hour", "_of_day")
    return (hours.join(counts, ["station_id", "hour"], "left").join(averages, "station_id", "left")
            .join(F.broadcast(share), F.pmod("hour", F.lit(24)) == F.col("_of_day"), "left")
            .select("station_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                    F.coalesce("entries", F.lit(0)).alias("entries"), (riders * F.col("ridership_ratio")).alias("expected")))


def monthly_ridership(entries: DataFrame, stations: DataFrame) -> DataFrame:
    """Rides per station and month in the form of the ridership extract, with averages per kind of day.

    A station's rides on weekdays, Saturdays and Sundays are divided by the number of such days of the month on
    which anyone entered anywhere: null if there is none. Entries whose time is beyond all dates have no month
    and are left out.
    """
    day = event_time(F.col("event_ms")).cast("date")
    daily = (entries.groupBy(F.col("station_id").cast("long").alias("station_id"), day.alias("day")).agg(F.count("*").alias("rides"))
             .withColumn("month", F.trunc("day", "month")))
    weekday = F.dayofweek("day")  # 1 is Sunday
    kinds = {"avg_weekday_rides": weekday.between(2, 6), "avg_saturday_rides": weekday == 7, "avg_sunday_holiday_rides": weekday == 1}
    days = daily.select("month", "day").distinct().groupBy("month").agg(*[F.count_if(k).alias(f"_{name}") for name, k in kinds.items()])
    rides = daily.groupBy("station_id", "month").agg(*[F.sum(F.when(k, F.col("rides")).otherwise(0)).alias(name) for name, k in kinds.items()],
                                                     F.sum("rides").alias("monthtotal"))
    names = stations.select("station_id", F.col("station_name").alias("stationame"))
    return (rides.join(days, "month").join(names, "station_id", "left")
            .select("station_id", "stationame", F.date_format("month", "MM/dd/yyyy").alias("month_beginning"),
                    *[F.try_divide(F.col(name), F.col(f"_{name}")).alias(name) for name in kinds], "monthtotal"))


def ridership_by_weather(entries: DataFrame, readings: DataFrame, end_ms: int) -> DataFrame:
    """Entries per station and weather status before ``end_ms``, in all and per hour that the status held.

    A reading holds until the next one, the last until the end. Entries before the first reading have no status.
    In minutes without a reading the weather does not change, so their entries are counted before they are put
    in order with the readings.
    """
    order, day = ["event_ms", "_kind", "partition", "offset"], F.floor(F.col("event_ms") / DAY_MS)
    minute = F.floor(F.col("event_ms") / MINUTE_MS)
    readings = readings.where(F.col("event_ms") < end_ms).select("event_ms", F.lit(0).alias("_kind"), "partition", "offset", "status")
    end = readings.sparkSession.range(1).select(F.lit(end_ms).cast("long").alias("event_ms"), F.lit(1).alias("_kind"))
    held = with_previous(readings.unionByName(end, allowMissingColumns=True), [], order, day, ["event_ms", "status"])
    hours = (held.where("_before is not null").groupBy(F.col("_before.status").alias("_status"))
             .agg((F.sum(F.col("event_ms") - F.col("_before.event_ms")) / HOUR_MS).alias("_hours")))

    changing = readings.select(minute.alias("_changing")).distinct()
    counts = (entries.where(F.col("event_ms") < end_ms).join(changing, minute == F.col("_changing"), "left")
              .groupBy("station_id", F.when(F.col("_changing").isNull(), minute * MINUTE_MS).otherwise(F.col("event_ms")).alias("event_ms"))
              .agg(F.count("*").alias("entries"), F.lit(1).alias("_kind")))
    both = readings.unionByName(counts, allowMissingColumns=True)
    placed = with_previous(both, [], order, day, ["status"], among=F.col("_kind") == 0).where("_kind = 1")
    totals = placed.groupBy("station_id", F.col("_before.status").alias("status")).agg(F.sum("entries").alias("entries"))
    return (totals.join(hours, F.col("status") == F.col("_status"), "left")
            .select("station_id", "status", "entries", F.try_divide("entries", "_hours").alias("entries_per_hour")))


def arrivals_once(arrivals: DataFrame) -> DataFrame:
    """Arrivals without redeliveries; ``_at`` is the first (partition, offset) of each.

    Nearly all arrivals differ, so they are dealt out before they are sorted: a task that reads a large part of
    the log would otherwise sort all of it and pass on as much.
    """
    message = ["topic", "event_ms", "line", "train_id", "station_id", "direction", "train_status", "prev_station_id", "prev_direction"]
    dealt = arrivals.select(*message, "partition", "offset").repartition(*message)
    return dealt.groupBy(*message).agg(F.min(F.struct("partition", "offset")).alias("_at"))


def with_previous_arrival(arrivals: DataFrame, values: list[str]) -> DataFrame:
    """Each arrival once, with ``values`` of the same train's arrival before it (see :func:`with_previous`)."""
    hour = F.floor(F.col("event_ms") / HOUR_MS)
    return with_previous(arrivals_once(arrivals), ["line", "train_id"], ["event_ms", "topic", "_at"], hour, values)


def segment_travel_times(arrivals: DataFrame) -> DataFrame:
    """Runs between neighbouring stops per line and direction, with median and longest time.

    Redelivered arrivals count once. An arrival ends a run if it names the station of the train's
    arrival just before it; otherwise a record is missing between them and it gives none.
    """
    runs = with_previous_arrival(arrivals, ["station_id", "event_ms"]).select(
        "line", "station_id", "prev_station_id", F.col("_before.station_id").alias("_from"),
        ((F.col("event_ms") - F.col("_before.event_ms")) / 1000).alias("_seconds"))
    return (runs.where("prev_station_id = _from")
            .groupBy("line", F.col("_from").alias("from_station_id"), F.col("station_id").alias("to_station_id"))
            .agg(F.count("*").alias("runs"), F.median("_seconds").alias("median_seconds"), F.max("_seconds").alias("max_seconds")))


def train_outages(arrivals: DataFrame) -> DataFrame:
    """Each time a train was out of service or broken down: where and when it began, its arrivals, and when it ended.

    An outage lasts as long as the train reports the same status; it ends with the next arrival of another one.
    Only the arrivals at which a status changes are brought together per train.
    """
    changes = with_previous_arrival(arrivals, ["train_status"]).where(~F.col("train_status").eqNullSafe(F.col("_before.train_status")))
    train = Window.partitionBy("line", "train_id").orderBy("_place")
    series = changes.select("line", "train_id", "train_status", "station_id", "_place",
                            (F.coalesce(F.lead("_place").over(train), F.col("_rows") + 1) - F.col("_place")).alias("arrivals"),
                            event_time(F.col("event_ms")).alias("started"), event_time(F.lead("event_ms").over(train)).alias("ended"))
    return series.where("train_status != 'in_service'").select(
        "line", "train_id", F.row_number().over(train).alias("outage"), "train_status", "station_id", "arrivals", "started", "ended")


def network_links(times: DataFrame, membership: DataFrame) -> DataFrame:
    """(from, to, seconds) between neighbouring stations that both lie on the line of the run; the fastest line counts.

    ``times`` are those of :func:`segment_travel_times`, ``membership`` the stations of each line.
    """
    on_line = membership.select(F.col("line").alias("_line"), F.col("station_id").alias("_station")).distinct()
    for end in ("from_station_id", "to_station_id"):
        times = times.join(on_line, (F.col("line") == F.col("_line")) & (F.col(end) == F.col("_station")), "left_semi")
    return (times.groupBy(F.col("from_station_id").cast("long").alias("from"), F.col("to_station_id").cast("long").alias("to"))
            .agg(F.min("median_seconds").alias("seconds")))


def trip_times(links: DataFrame, start: int, folder: str, links_per_round: int = 8) -> DataFrame:
    """Least travel time from ``start`` to every station that a chain of ``links`` (from, to, seconds) reaches.

    Every round follows up to ``links_per_round`` more links from all stations reached so far and writes the
    best times to ``folder``, until a round betters none. Times must not be negative.
    """
    spark = links.sparkSession
    here = spark.range(1).select(F.lit(start).cast("long").alias("station_id"), F.lit(0.0).alias("seconds"))
    stays = links.select("from").unionAll(links.select("to")).unionAll(here.select("station_id")).distinct()
    stays.select("from", F.col("from").alias("to"), F.lit(0.0).alias("link")).unionAll(links).write.parquet(f"{folder}/links")
    links = spark.read.schema("from long, to long, link double").parquet(f"{folder}/links")
    best, done = here, 0
    while True:
        further = best
        for _ in range(links_per_round):
            further = (further.join(links, F.col("station_id") == F.col("from"))
                       .groupBy(F.col("to").alias("station_id")).agg(F.min(F.col("seconds") + F.col("link")).alias("seconds")))
        further.write.parquet(f"{folder}/round={done}")
        further = spark.read.schema("station_id long, seconds double").parquet(f"{folder}/round={done}")
        if further.join(best, ["station_id", "seconds"], "left_anti").isEmpty():
            return further
        best, done = further, done + 1
