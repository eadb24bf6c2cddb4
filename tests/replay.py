"""Brute-force expected results computed record by record in plain Python.

These re-derive what the transit jobs return by reading the Parquet tables
with pyarrow, decoding each Avro message with a straightforward byte
reader, and replaying the records one at a time, in the order the jobs
promise. They are slow and simple on purpose.
"""

from __future__ import annotations

import re
import struct
from collections import Counter, defaultdict

import pyarrow.parquet as pq

ARRIVAL = re.compile(r"^net\.metrorail\..+\.arrivals\.v1$")
TURNSTILE = "net.metrorail.station.turnstile.v1"
WEATHER = "net.metrorail.weather.v1"

ARRIVAL_FIELDS = [("station_id", "int"), ("train_id", "string"), ("direction", "string"),
                  ("line", "string"), ("train_status", "string"),
                  ("prev_station_id", ("null", "int")), ("prev_direction", ("null", "string"))]
TURNSTILE_FIELDS = [("station_id", "int"), ("station_name", "string"), ("line", "string")]
WEATHER_FIELDS = [("temperature", "float"), ("status", "string")]


class Bad(Exception):
    pass


class Reader:
    def __init__(self, data: bytes):
        self.data = data
        self.pos = 0

    def byte(self) -> int:
        if self.pos >= len(self.data):
            raise Bad("end of data")
        b = self.data[self.pos]
        self.pos += 1
        return b

    def varint(self, max_bytes: int) -> int:
        result = shift = 0
        for _ in range(max_bytes):
            b = self.byte()
            result |= (b & 0x7F) << shift
            shift += 7
            if not b & 0x80:
                return result
        raise Bad("varint too long")

    def long(self) -> int:
        u = self.varint(10)
        return (u >> 1) ^ -(u & 1)

    def int(self) -> int:
        u = self.varint(5)
        if u >= 1 << 32:
            raise Bad("int overflow")
        return (u >> 1) ^ -(u & 1)

    def string(self) -> str:
        n = self.long()
        if n < 0 or self.pos + n > len(self.data):
            raise Bad("bad string length")
        raw = self.data[self.pos:self.pos + n]
        self.pos += n
        return raw.decode("utf-8", errors="surrogateescape")

    def float(self) -> float:
        if self.pos + 4 > len(self.data):
            raise Bad("short float")
        v = struct.unpack("<f", self.data[self.pos:self.pos + 4])[0]
        self.pos += 4
        return v


def decode(message: bytes | None, schema_id: int, fields) -> dict | None:
    """The record, or None when the message does not decode exactly."""
    if message is None or len(message) < 5 or message[0] != 0:
        return None
    if int.from_bytes(message[1:5], "big") != schema_id:
        return None
    r = Reader(message[5:])
    out = {}
    try:
        for name, kind in fields:
            if isinstance(kind, tuple):
                branch = r.long()
                if branch == 0:
                    out[name] = None
                    continue
                if branch != 1:
                    raise Bad("bad branch")
                kind = kind[1]
            out[name] = getattr(r, kind)()
    except Bad:
        return None
    if r.pos != len(r.data):
        return None
    return out


def key_ms(key: bytes | None, schema_id: int) -> int | None:
    rec = decode(key, schema_id, [("timestamp", "long")])
    return None if rec is None else rec["timestamp"]


def records(base: str, table: str) -> list[dict]:
    return pq.read_table(f"{base}/{table}.parquet").to_pylist()


def stops(base: str) -> list[dict]:
    return records(base, "stops")


def arrivals(base: str) -> list[dict]:
    out = []
    for r in records(base, "transit_log"):
        if not ARRIVAL.search(r["topic"]):
            continue
        ms = key_ms(r["key"], 101)
        val = decode(r["value"], 102, ARRIVAL_FIELDS)
        if ms is None or val is None:
            continue
        out.append({"topic": r["topic"], "partition": r["partition"], "offset": r["offset"],
                    "event_ms": ms, **val})
    return out


def entries(base: str) -> list[dict]:
    out = []
    for r in records(base, "transit_log"):
        if r["topic"] != TURNSTILE:
            continue
        ms = key_ms(r["key"], 103)
        val = decode(r["value"], 104, TURNSTILE_FIELDS)
        if ms is None or val is None:
            continue
        out.append({"partition": r["partition"], "offset": r["offset"], "event_ms": ms,
                    "key": r["key"], "timestamp": r["timestamp"], **val})
    return out


def weather(base: str) -> list[dict]:
    out = []
    for r in records(base, "transit_log"):
        if r["topic"] != WEATHER:
            continue
        ms = key_ms(r["key"], 105)
        val = decode(r["value"], 106, WEATHER_FIELDS)
        if ms is None or val is None:
            continue
        out.append({"partition": r["partition"], "offset": r["offset"], "event_ms": ms, **val})
    return out


def transitions(arrs: list[dict]) -> list[dict]:
    out = []
    for a in arrs:
        base = {"topic": a["topic"], "partition": a["partition"], "offset": a["offset"],
                "event_ms": a["event_ms"], "line": a["line"]}
        if a["prev_station_id"] and a["prev_direction"]:
            out.append({**base, "phase": 0, "station_id": a["prev_station_id"],
                        "direction": "a" if a["prev_direction"] == "a" else "b",
                        "train_id": None, "train_status": None})
        out.append({**base, "phase": 1, "station_id": a["station_id"],
                    "direction": "a" if a["direction"] == "a" else "b",
                    "train_id": a["train_id"], "train_status": a["train_status"]})
    return out


def replay_platforms(moves: list[dict]) -> dict:
    """Apply transitions one by one in event order; a departure empties the slot."""
    slots = {}
    for t in sorted(moves, key=lambda t: (t["event_ms"], t["topic"], t["partition"],
                                          t["offset"], t["phase"])):
        slot = (t["line"], t["station_id"], t["direction"])
        slots[slot] = (t["train_id"], t["train_status"])
    return slots


def assign(stop: dict) -> str:
    if stop["red"]:
        return "red"
    if stop["blue"]:
        return "blue"
    if stop["green"]:
        return "green"
    return ""


def board_stations(stop_rows: list[dict]) -> dict:
    """(line, station_id) -> (station_name, order) of its greatest stop_id."""
    best = {}
    for s in sorted(stop_rows, key=lambda s: s["stop_id"]):
        line = assign(s)
        if line:
            best[(line, s["station_id"])] = (s["station_name"], s["order"])
    return best


def counts(entry_rows: list[dict]) -> Counter:
    return Counter(e["station_id"] for e in entry_rows)


def current_weather(rows: list[dict]) -> tuple[float, str]:
    temperature, status = 70.0, "sunny"
    for w in sorted(rows, key=lambda w: (w["event_ms"], w["partition"], w["offset"])):
        if w["temperature"] is not None:
            temperature = w["temperature"]
        if w["status"] is not None:
            status = w["status"]
    return temperature, status


def status_board(base: str) -> list[tuple]:
    stations = board_stations(stops(base))
    moves = [t for t in transitions(arrivals(base)) if (t["line"], t["station_id"]) in stations]
    slots = replay_platforms(moves)
    n = counts(entries(base))
    rank = {"blue": 1, "green": 2, "red": 3}
    colors = {"blue": "#1E90FF", "green": "#32CD32", "red": "#DC143C"}
    keys = sorted(stations, key=lambda k: (rank[k[0]], stations[k][1] is None,
                                           stations[k][1] or 0, k[1]))
    rows = []
    for pos, (line, sid) in enumerate(keys, start=1):
        name, order = stations[(line, sid)]
        a = slots.get((line, sid, "a"), (None, None))[0]
        b = slots.get((line, sid, "b"), (None, None))[0]
        rows.append((pos, line, colors[line], sid, name, order, a, b, n.get(sid, 0)))
    return rows


def count_current(entry_rows: list[dict]) -> Counter:
    latest = {}
    for e in entry_rows:
        k = e["key"]
        if k not in latest or (e["timestamp"], e["partition"], e["offset"]) > latest[k][0]:
            latest[k] = ((e["timestamp"], e["partition"], e["offset"]), e["station_id"])
    return Counter(v[1] for v in latest.values())


def by_station(rows, key):
    grouped = defaultdict(list)
    for r in rows:
        grouped[key(r)].append(r)
    return grouped
