"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import base64
import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = f"{DATA_DIR}/sf0.001"
ODD = f"{DATA_DIR}/odd"
MEDIUM = f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from feedline.session import build_session
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


BROKER = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()),
                    ("timestamp", pa.timestamp("us", tz="UTC"))])
STOPS = pa.schema([("stop_id", pa.int64()), ("direction_id", pa.string()),
                   ("stop_name", pa.string()), ("station_name", pa.string()),
                   ("station_descriptive_name", pa.string()), ("station_id", pa.int64()),
                   ("order", pa.int32()), ("red", pa.bool_()), ("blue", pa.bool_()),
                   ("green", pa.bool_())])
SEED = pa.schema([("station_id", pa.int64()), ("stationame", pa.string()),
                  ("month_beginning", pa.string()), ("avg_weekday_rides", pa.float64()),
                  ("avg_saturday_rides", pa.float64()), ("avg_sunday_holiday_rides", pa.float64()),
                  ("monthtotal", pa.int64())])
CURVE = pa.schema([("hour", pa.int32()), ("ridership_ratio", pa.float64())])
SCHEMAS = {"transit_log": BROKER, "score_events": BROKER, "change_envelopes": BROKER,
           "stops": STOPS, "ridership_seed": SEED, "ridership_curve": CURVE}

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def write_tables(folder, **tables) -> str:
    """Write made-up rows as a folder of tables; missing tables are empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet")
    return str(folder)


def log_rows(topic: str, messages, start=T0, step_ms=10):
    """Broker records of (key bytes, value bytes) in append order."""
    return [{"key": k, "value": v, "topic": topic, "partition": 0, "offset": i,
             "timestamp": start + timedelta(milliseconds=step_ms * i)}
            for i, (k, v) in enumerate(messages)]


def envelope(*elements, key="Customer", field="zSetEntries") -> bytes:
    """A made-up change envelope whose entries hold the given element texts."""
    entries = [{"element": e, "score": 0.0} for e in elements]
    body = {"key": base64.b64encode(key.encode()).decode(), "existType": "NONE",
            "ch": False, "incr": False, field: entries}
    return json.dumps(body).encode()


def customer_element(email, birthday, name="Ada Test", phone="8015550000") -> str:
    """base64 JSON of a made-up customer."""
    body = {"customerName": name, "email": email, "phone": phone, "birthDay": birthday}
    return base64.b64encode(json.dumps(body).encode()).decode()


def score_value(customer, score, date="2026-03-14T07:54:06.417Z") -> bytes:
    return json.dumps({"customer": customer, "score": score, "riskDate": date}).encode()
