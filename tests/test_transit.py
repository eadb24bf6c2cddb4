"""Transit jobs against record-by-record replays of the log, and worked cases."""

from __future__ import annotations

from collections import Counter

import pytest

import replay
from conftest import ODD, SMALL, write_tables
from feedline import schemas as S
from feedline.operators.avro import encode_messages
from feedline.plans import transit

BASES = pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@BASES
def test_arrival_decode(spark, base):
    cols = transit.ARRIVAL_COLUMNS
    want = Counter(tuple(a[c] for c in cols) for a in replay.arrivals(base))
    assert _rows(transit.avro_topic_decode(spark, base), cols) == want


@BASES
def test_turnstile_and_weather_decode(spark, base):
    cols = ["partition", "offset", "event_ms", "station_id", "station_name", "line"]
    want = Counter(tuple(e[c] for c in cols) for e in replay.entries(base))
    assert _rows(transit.decode_turnstile_entries(spark, base), cols) == want
    cols = ["partition", "offset", "event_ms", "temperature", "status"]
    want = Counter(tuple(w[c] for c in cols) for w in replay.weather(base))
    assert _rows(transit.decode_weather_readings(spark, base), cols) == want


@BASES
def test_transitions_and_platform_state(spark, base):
    moves = replay.transitions(replay.arrivals(base))
    cols = transit.TRANSITION_COLUMNS
    assert _rows(transit.arrival_transitions(spark, base), cols) == \
        Counter(tuple(t[c] for c in cols) for t in moves)
    slots = replay.replay_platforms(moves)
    got = {(r.line, r.station_id, r.direction): (r.train_id, r.train_status)
           for r in transit.platform_state(spark, base).collect()}
    assert got == slots


@BASES
def test_known_and_unknown_split(spark, base):
    stations = replay.board_stations(replay.stops(base))
    moves = replay.transitions(replay.arrivals(base))
    cols = transit.TRANSITION_COLUMNS
    known = Counter(tuple(t[c] for c in cols) for t in moves if (t["line"], t["station_id"]) in stations)
    unknown = Counter(tuple(t[c] for c in cols) for t in moves if (t["line"], t["station_id"]) not in stations)
    assert _rows(transit.known_station_filter(spark, base), cols) == known
    assert _rows(transit.unknown_station_updates(spark, base), cols) == unknown


@BASES
def test_counts(spark, base):
    entries = replay.entries(base)
    assert {r.station_id: r["count"] for r in transit.count_by_station(spark, base).collect()} == \
        dict(replay.counts(entries))
    assert {r.station_id: r["count"] for r in transit.count_current_rows(spark, base).collect()} == \
        dict(replay.count_current(entries))


@BASES
def test_weather(spark, base):
    temperature, status = replay.current_weather(replay.weather(base))
    row = transit.weather_board(spark, base).first()
    assert (row.temperature, row.status) == (pytest.approx(temperature), status)
    assert row.headline == f"{int(temperature)}° | {status.replace('_', ' ').title()}"
    assert tuple(transit.current_weather(spark, base).first()) == (row.temperature, row.status)


@BASES
def test_status_board(spark, base):
    cols = ["position", "line", "color_code", "station_id", "station_name", "order",
            "train_a", "train_b", "entries"]
    got = sorted(tuple(r[c] for c in cols) for r in transit.status_board(spark, base).collect())
    assert got == replay.status_board(base)
    defaults = transit.display_defaults(spark, base).collect()
    assert len(defaults) == len(got)
    assert all(r.train_a is not None and r.train_b is not None for r in defaults)


@BASES
def test_ingest_classifies_every_record(spark, base):
    out = transit.transit_log_ingest(spark, base)
    total = replay.records(base, "transit_log")
    assert out.count() == len(total)
    ok = Counter(r.kind for r in out.where("ok").collect())
    assert ok["arrival"] == len(replay.arrivals(base))
    assert ok["turnstile"] == len(replay.entries(base))
    assert ok["weather"] == len(replay.weather(base))


@BASES
def test_merge_and_route_counts(spark, base):
    stops = replay.stops(base)
    stations = [s for s in stops if replay.assign(s)]
    moves = replay.transitions(replay.arrivals(base))
    entries = replay.entries(base)
    merged = Counter(r.kind for r in transit.merge_feeds(spark, base).collect())
    assert merged == Counter({"station": len(stations), "transition": len(moves),
                              "entry": 3 * len(entries)})
    routed = Counter(r.kind for r in transit.route_messages(spark, base).collect())
    lines = {"blue", "green", "red"}
    assert routed["arrival"] == sum(a["line"] in lines for a in replay.arrivals(base))
    assert routed["summary"] == 3 * len(replay.counts(entries))
    assert routed["station"] == len(stations)


@BASES
def test_routed_sink_keeps_every_record(spark, base):
    out = transit.routed_topic_sink(spark, base)
    want = Counter()
    for r in replay.records(base, "transit_log"):
        if replay.ARRIVAL.search(r["topic"]) and replay.key_ms(r["key"], 101) is not None \
                and replay.decode(r["value"], 102, replay.ARRIVAL_FIELDS) is not None:
            want[(r["key"], r["value"])] += 1
        if r["topic"] == replay.TURNSTILE and replay.key_ms(r["key"], 103) is not None \
                and replay.decode(r["value"], 104, replay.TURNSTILE_FIELDS) is not None:
            want[(r["key"], r["value"])] += 1
    assert Counter((bytes(r.key), bytes(r.value)) for r in out.collect()) == want
    topics = {r.topic for r in out.select("topic").distinct().collect()}
    assert all(t.startswith("net.metrorail.") for t in topics)


def _arrival(spark, rows):
    """Made-up arrival records (seq, train, station, direction, prev station, prev direction)."""
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "seq long, train_id string, station_id int, direction string, "
                                     "prev_station_id int, prev_direction string")
    df = (df.withColumn("line", F.lit("blue")).withColumn("train_status", F.lit("in_service"))
          .withColumn("ms", F.col("seq") * 1000))
    out = encode_messages(df, S.ARRIVAL_KEY, S.ARRIVAL_VALUE, ["seq"], {"timestamp": "ms"})
    return [(bytes(r.key), bytes(r.value), r.seq) for r in out.collect()]


def _stop(stop_id, station_id, red=False, blue=False, green=False, order=0, name=None):
    return {"stop_id": stop_id, "direction_id": "N", "stop_name": f"s{stop_id}",
            "station_name": name or f"Station {station_id}", "station_descriptive_name": "d",
            "station_id": station_id, "order": order, "red": red, "blue": blue, "green": green}


def test_worked_platform_case(spark, tmp_path):
    from conftest import T0
    from datetime import timedelta
    msgs = _arrival(spark, [(1, "T1", 101, "b", None, None), (2, "T1", 102, "b", 101, "b"),
                            (3, "T2", 102, "b", None, None), (4, "T1", 103, "a", 102, "b"),
                            (5, "T1", 999, "a", 103, "a"), (6, "T3", 101, "x", 101, "b")])
    log = [{"key": k, "value": v, "topic": "net.metrorail.somewhere.arrivals.v1", "partition": 0,
            "offset": i, "timestamp": T0 + timedelta(seconds=seq)} for i, (k, v, seq) in enumerate(msgs)]
    stops = [_stop(1, 101, blue=True), _stop(2, 102, blue=True, order=1), _stop(3, 103, blue=True, order=2)]
    base = write_tables(tmp_path / "p", transit_log=log, stops=stops)
    occupied = {(r.station_id, r.train_a, r.train_b) for r in transit.station_platforms(spark, base).collect()}
    # T1's move from 102 b also clears T2; its move on from 103 a clears 103 a
    # though 999 is unknown; T3's 'x' platform means b.
    assert occupied == {(101, None, "T3"), (102, None, None), (103, None, None)}


def test_worked_station_cases(spark, tmp_path):
    stops = [_stop(1, 101, red=True, blue=True), _stop(2, 102, green=True), _stop(3, 102, blue=True),
             _stop(4, 103, red=True), _stop(5, 103)]
    base = write_tables(tmp_path / "s", stops=stops)
    assert {r.stop_id: r.line for r in transit.assign_line(spark, base).collect()} == \
        {1: "red", 2: "green", 3: "blue", 4: "red", 5: ""}
    assert {r.station_id: r.line for r in transit.station_table(spark, base).collect()} == \
        {101: "red", 102: "blue", 103: ""}
    board = {(r.line, r.station_id) for r in transit.latest_by_key(spark, base).collect() if r.line}
    assert board == {("blue", 102), ("green", 102), ("red", 101), ("red", 103)}
    positions = [(r.line, r.station_id, r.position) for r in
                 transit.board_order(spark, base).orderBy("position").collect()]
    assert positions == [("blue", 102, 1), ("green", 102, 2), ("red", 101, 3), ("red", 103, 4)]


def test_topic_names_match_the_subscription_pattern(spark):
    import re
    from pyspark.sql import functions as F

    from feedline import topics
    from feedline.functions.display import station_slug, station_topic_name
    df = spark.createDataFrame([("O'Dell/Mid-Town East",), ("Ünter Straße-Nord",)], "n string")
    rows = df.select(station_slug(F.col("n")).alias("s"), station_topic_name(F.col("n")).alias("t")).collect()
    assert rows[0].s == "odell_and_mid_town_east"
    assert rows[1].s == "ünter_straße_nord"
    assert all(re.search(topics.arrival_pattern(), r.t) for r in rows)
    assert not re.search(topics.arrival_pattern(), topics.turnstile_topic())


def test_weather_defaults_and_truncation(spark, tmp_path):
    from pyspark.sql import functions as F

    from feedline.functions.display import weather_headline
    base = write_tables(tmp_path / "w")
    assert tuple(transit.weather_board(spark, base).first()) == (70.0, "sunny", "70° | Sunny")
    df = spark.createDataFrame([(41.9, "partly_cloudy"), (-3.7, "partly_cloudy"), (-0.4, "windy")],
                               "t float, s string")
    got = [r.h for r in df.select(weather_headline(F.col("t"), F.col("s")).alias("h")).collect()]
    assert got == ["41° | Partly Cloudy", "-3° | Partly Cloudy", "0° | Windy"]


@BASES
def test_decode_failures_count_the_rest(spark, base):
    want = Counter()
    for r in replay.records(base, "transit_log"):
        for match, key_id, value_id, fields in [
                (replay.ARRIVAL.search(r["topic"]), 101, 102, replay.ARRIVAL_FIELDS),
                (r["topic"] == replay.TURNSTILE, 103, 104, replay.TURNSTILE_FIELDS),
                (r["topic"] == replay.WEATHER, 105, 106, replay.WEATHER_FIELDS)]:
            if match and (replay.key_ms(r["key"], key_id) is None
                          or replay.decode(r["value"], value_id, fields) is None):
                want[r["topic"]] += 1
    got = {r.topic: r.failed for r in transit.decode_failures(spark, base).collect()}
    assert got == dict(want)
