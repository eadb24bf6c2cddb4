"""Avro codec: hand-computed bytes, malformed messages and exact round trips."""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL
from feedline import schemas as S
from feedline.operators.avro import decode_messages, encode_messages
from feedline.plans import transit
from replay import TURNSTILE_FIELDS, decode


def _encode(spark, record, rows, schema):
    df = spark.createDataFrame(rows, schema).withColumn("ms", F.lit(0).cast("long"))
    out = encode_messages(df, S.ARRIVAL_KEY, record, [], {"timestamp": "ms"})
    return [bytes(r.value) if r.value is not None else None for r in out.collect()]


def test_turnstile_body_matches_hand_computed_bytes(spark):
    [msg] = _encode(spark, S.TURNSTILE_VALUE, [(1, "A", "red")],
                    "station_id int, station_name string, line string")
    assert msg[:5] == bytes([0, 0, 0, 0, 104])
    assert msg[5:] == bytes.fromhex("02024106726564")


def test_varints_and_unions(spark):
    rows = [(0, None), (-1, "a"), (63, ""), (-64, "é"), (64, None), (2**31 - 1, "x"), (-2**31, "y")]
    record = S.AvroRecord("t", 7, (("n", "int"), ("s", ("null", "string"))))
    msgs = _encode(spark, record, rows, "n int, s string")
    for (n, s), msg in zip(rows, msgs):
        assert decode(msg, 7, [("n", "int"), ("s", ("null", "string"))]) == {"n": n, "s": s}
    assert msgs[0][5:] == bytes([0x00, 0x00])
    assert msgs[1][5:] == bytes([0x01, 0x02, 0x02, ord("a")])
    assert msgs[4][5:] == bytes([0x80, 0x01, 0x00])


def test_long_keys_round_trip(spark):
    values = [0, 1, -1, 1772497368060, -1772497368060, 2**63 - 1, -2**63]
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    keys = [bytes(r.key) for r in encode_messages(df, S.ARRIVAL_KEY, None, [], {"timestamp": "ms"}).collect()]
    for v, k in zip(values, keys):
        assert decode(k, 101, [("timestamp", "long")]) == {"timestamp": v}


def test_floats_are_bit_exact(spark):
    values = [0.0, -0.0, 41.9, -3.7, 1e-45, 3.4e38, float("inf"), float("-inf"), 70.0]
    rows = [(v, "sunny") for v in values]
    got = _encode(spark, S.WEATHER_VALUE, rows, "temperature float, status string")
    assert [m[5:9] for m in got] == [struct.pack("<f", v) for v in values]


def test_required_null_gives_no_message(spark):
    got = _encode(spark, S.TURNSTILE_VALUE, [(1, None, "red"), (None, "A", "red"), (2, "B", "blue")],
                  "station_id int, station_name string, line string")
    assert got[0] is None and got[1] is None
    assert decode(got[2], 104, TURNSTILE_FIELDS) == {"station_id": 2, "station_name": "B", "line": "blue"}


@pytest.mark.parametrize("raw,ok", [
    (bytes([0, 0, 0, 0, 104]) + bytes.fromhex("02024106726564"), True),
    (bytes([0, 0, 0, 0, 104]) + bytes.fromhex("020241067265"), False),        # truncated string
    (bytes([0, 0, 0, 0, 104]) + bytes.fromhex("0202410672656400"), False),    # trailing byte
    (bytes([0, 0, 0, 0, 105]) + bytes.fromhex("02024106726564"), False),      # wrong schema id
    (bytes([1, 0, 0, 0, 104]) + bytes.fromhex("02024106726564"), False),      # wrong magic byte
    (bytes([0, 0, 0, 0, 104]) + bytes.fromhex("ffffffff7f024106726564"), False),  # int overflow
    (bytes([0, 0, 0, 0]), False),
    (None, False),
])
def test_decoder_rejects_malformed(spark, raw, ok):
    key = bytes([0, 0, 0, 0, 103, 0x02])
    df = spark.createDataFrame([(key, raw)], "key binary, value binary")
    row = decode_messages(df, S.TURNSTILE_KEY, S.TURNSTILE_VALUE, []).first()
    assert row.value_ok is ok
    assert row.key_ok and row.event_ms == 1
    if ok:
        assert (row.station_id, row.station_name, row.line) == (1, "A", "red")
    else:
        assert row.station_id is None and row.station_name is None
    assert (decode(raw, 104, TURNSTILE_FIELDS) is not None) is ok


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_publish_reproduces_every_decodable_record(spark, base):
    log = transit.transit_log(spark, base)
    published = transit.avro_topic_publish(spark, base)
    original = log.join(published.select("topic", "partition", "offset"),
                        ["topic", "partition", "offset"], "left_semi")
    assert published.select("topic", "partition", "offset", "key", "value") \
        .exceptAll(original.select("topic", "partition", "offset", "key", "value")).count() == 0
    assert published.count() == original.count()


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_rebuilt_keys_equal_originals(spark, base):
    keys = transit.event_key_millis(spark, base)
    log = transit.transit_log(spark, base).select("topic", "partition", "offset", "key")
    joined = keys.join(log, ["topic", "partition", "offset"])
    assert joined.where(F.col("rebuilt") != F.col("key")).count() == 0
    assert joined.count() == keys.count() > 0
