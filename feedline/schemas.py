"""Declared record schemas; nothing is inferred.

Broker records, JSON payloads and tables each get one ``StructType``. The
Avro records travel as flat field lists, ``(name, avro_type)``, where the
type is ``int``, ``long``, ``float``, ``string`` or a ``["null", t]`` union,
together with the schema id that prefixes every headered message.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The Kafka source's record columns; offline topics use the same layout.
BROKER_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
])

# --- risk feeds -----------------------------------------------------------

# A sorted-set write as published by the key-value store's change feed.
# Only ``zSetEntries`` is declared: a second field differing only in case
# would be ambiguous. ``score`` is text so that any JSON value is accepted.
CHANGE_ENVELOPE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("existType", T.StringType()),
    T.StructField("ch", T.BooleanType()),
    T.StructField("incr", T.BooleanType()),
    T.StructField("zSetEntries", T.ArrayType(T.StructType([
        T.StructField("element", T.StringType()),
        T.StructField("score", T.StringType()),
    ]))),
])

CUSTOMER = T.StructType([
    T.StructField("customerName", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("birthDay", T.StringType()),
])

# A rapid step test: a timed walk of ``totalSteps`` steps by one customer.
STEP_TEST = T.StructType([
    T.StructField("startTime", T.LongType()),
    T.StructField("stopTime", T.LongType()),
    T.StructField("testTime", T.LongType()),
    T.StructField("totalSteps", T.IntegerType()),
    T.StructField("customer", T.StructType([T.StructField("email", T.StringType())])),
])

SCORE_EVENT = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("score", T.FloatType()),
    T.StructField("riskDate", T.DateType()),
])

# --- transit tables -------------------------------------------------------

STOPS = T.StructType([
    T.StructField("stop_id", T.LongType(), False),
    T.StructField("direction_id", T.StringType(), False),
    T.StructField("stop_name", T.StringType(), False),
    T.StructField("station_name", T.StringType(), False),
    T.StructField("station_descriptive_name", T.StringType(), False),
    T.StructField("station_id", T.LongType(), False),
    T.StructField("order", T.IntegerType()),
    T.StructField("red", T.BooleanType(), False),
    T.StructField("blue", T.BooleanType(), False),
    T.StructField("green", T.BooleanType(), False),
])

RIDERSHIP_SEED = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("stationame", T.StringType()),
    T.StructField("month_beginning", T.StringType()),
    T.StructField("avg_weekday_rides", T.DoubleType()),
    T.StructField("avg_saturday_rides", T.DoubleType()),
    T.StructField("avg_sunday_holiday_rides", T.DoubleType()),
    T.StructField("monthtotal", T.LongType()),
])

RIDERSHIP_CURVE = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("ridership_ratio", T.DoubleType()),
])


# --- Avro message schemas -------------------------------------------------

@dataclass(frozen=True)
class AvroRecord:
    """A flat Avro record with its registry schema id."""

    name: str
    schema_id: int
    fields: tuple[tuple[str, object], ...]

    def spark_schema(self) -> T.StructType:
        kinds = {"int": T.IntegerType(), "long": T.LongType(),
                 "float": T.FloatType(), "string": T.StringType()}
        out = []
        for name, avro_type in self.fields:
            base = avro_type[1] if isinstance(avro_type, (list, tuple)) else avro_type
            out.append(T.StructField(name, kinds[base]))
        return T.StructType(out)


NULLABLE_INT = ("null", "int")
NULLABLE_STRING = ("null", "string")

# Event-time keys: epoch milliseconds.
ARRIVAL_KEY = AvroRecord("arrival.key", 101, (("timestamp", "long"),))
ARRIVAL_VALUE = AvroRecord("arrival.value", 102, (
    ("station_id", "int"), ("train_id", "string"), ("direction", "string"),
    ("line", "string"), ("train_status", "string"),
    ("prev_station_id", NULLABLE_INT), ("prev_direction", NULLABLE_STRING)))
TURNSTILE_KEY = AvroRecord("turnstile.key", 103, (("timestamp", "long"),))
TURNSTILE_VALUE = AvroRecord("turnstile.value", 104, (
    ("station_id", "int"), ("station_name", "string"), ("line", "string")))
WEATHER_KEY = AvroRecord("weather.key", 105, (("timestamp", "long"),))
WEATHER_VALUE = AvroRecord("weather.value", 106, (
    ("temperature", "float"), ("status", "string")))

KEY_SCHEMA_IDS = (ARRIVAL_KEY.schema_id, TURNSTILE_KEY.schema_id, WEATHER_KEY.schema_id)

WEATHER_NOW = T.StructType([T.StructField("temperature", T.FloatType()), T.StructField("status", T.StringType())])
