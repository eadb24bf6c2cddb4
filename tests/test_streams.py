"""Streaming jobs give their batch twin's answer however the input is split.

Each streaming job is compared with the batch job over the same tables;
a second set of tests feeds the log in a random order of files (hash
order, so record order and event order disagree), across restarts.
"""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import ODD, SMALL
from feedline.plans import risk, streams, transit
from feedline.session import run_dir, shared_dir
from feedline.sinks import changelog
from feedline.sources import tables
from feedline.streaming import board as B
from feedline.streaming.runner import JOIN_STATE, Waves

BASES = pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])


def _same(a, b, cols=None):
    cols = cols or a.columns
    got = Counter(tuple(r) for r in a.select(*cols).collect())
    want = Counter(tuple(r) for r in b.select(*cols).collect())
    assert got == want
    return sum(got.values())


@BASES
@pytest.mark.parametrize("stream_job,batch_job", [
    (streams.stream_count_by_station, transit.count_by_station),
    (streams.stream_latest_by_key, transit.latest_by_key),
    (streams.stream_platform_state, transit.platform_state),
    (streams.stream_current_weather, transit.current_weather),
    (streams.station_table_stream, transit.station_table),
    (streams.status_board_stream, transit.status_board),
    (streams.risk_with_birth_year_stream, risk.risk_with_birth_year),
    (streams.stream_stream_join, risk.risk_with_birth_year),
    (streams.console_sink, risk.risk_scores),
], ids=["count", "latest", "platforms", "weather", "stations", "board", "join", "stream_join", "console"])
def test_stream_equals_batch(spark, base, stream_job, batch_job):
    assert _same(stream_job(spark, base), batch_job(spark, base)) > 0


@BASES
def test_changelogs_rebuild_the_count_table(spark, base):
    counts = transit.count_by_station(spark, base).select(
        F.col("station_id").alias("STATION_ID"), F.col("count").alias("COUNT"))
    assert _same(streams.turnstile_summary(spark, base), counts) > 0
    assert _same(streams.changelog_sink(spark, base), counts) > 0


def test_json_sink_holds_each_joined_row_once(spark):
    sink = streams.json_topic_sink(spark, SMALL)
    batch = risk.to_keyed_json(spark, SMALL)
    assert _same(sink, batch) > 0


def test_resume_keeps_join_exact_and_replays_board(spark):
    run = run_dir(spark, "test_resume")
    out = streams.stream_resume(spark, SMALL, run)
    assert _same(out, risk.risk_with_birth_year(spark, SMALL)) > 0
    board = spark.read.parquet(f"{run}/board")
    assert _same(board, transit.status_board(spark, SMALL)) > 0


def test_join_saves_the_changes_of_its_state(spark):
    before = {name: spark.conf.get(name, None) for name in JOIN_STATE}
    sink = streams.publish_risk_join(spark, SMALL, "test_join_state")
    assert glob.glob(f"{sink.rsplit('/', 1)[0]}/checkpoint/state/0/*/*/*.changelog")
    assert {name: spark.conf.get(name, None) for name in JOIN_STATE} == before


@BASES
def test_platforms_and_board_survive_any_file_order(spark, base):
    run = run_dir(spark, "test_any_order")
    shuffled = F.xxhash64("topic", "partition", "offset")
    log_src = Waves(tables.read(spark, base, "transit_log"), f"{run}/log", shuffled, waves=3, files=3)
    stops_src = Waves(tables.read(spark, base, "stops"), f"{run}/stops", F.xxhash64("stop_id"),
                      waves=3, files=2)
    log = tables.stream(spark, log_src.folder, "transit_log")
    stops = tables.stream(spark, stops_src.folder, "stops")
    state = B.board_state(B.board_feed(stops, log))
    streams.run_in_waves([log_src, stops_src], lambda: changelog.write_changelog(
        state, f"{run}/changes", f"{run}/checkpoint"))
    final = changelog.read_latest(spark, f"{run}/changes", B.STATE_SCHEMA, ["line", "station_id"])
    assert _same(B.board_from_state(final), transit.status_board(spark, base)) > 0


def test_stream_handler_sees_every_record(spark, tmp_path, monkeypatch):
    """Logs of several files, which arrive in micro-batches of one."""
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)
    for name in tables.LOGS:
        tables.read(spark, SMALL, name).repartition(3).write.parquet(f"{tmp_path}/{name}")
    stats = streams.stream_handler(spark, str(tmp_path))
    seen = {r.topic: r.n for r in stats.groupBy("topic").agg(F.sum("records").alias("n")).collect()}
    for name in tables.LOGS:
        want = tables.read(spark, SMALL, name).groupBy("topic").count().collect()
        for r in want:
            assert seen[r.topic] == r["count"]
    assert stats.select("batch_id").distinct().count() > 1


def test_topic_scan_as_a_stream_delivers_the_same_records(spark):
    from feedline import topics
    from feedline.sinks import topic as topic_sink
    from feedline.sources import broker
    run = run_dir(spark, "test_topic_stream")
    stream = broker.topic_scan(tables.stream(spark, SMALL, "transit_log", file_glob="transit_log.parquet"),
                               topics.turnstile_topic())
    topic_sink.write_topic_folder(stream, f"{run}/out", f"{run}/checkpoint")
    assert _same(spark.read.parquet(f"{run}/out"), transit.topic_scan(spark, SMALL)) > 0


def _recorded_provider(checkpoint: str) -> str:
    import json
    import os
    folder = f"{checkpoint.removeprefix('file:')}/offsets"
    with open(f"{folder}/0") as fh:
        lines = fh.read().splitlines()
    return json.loads(lines[1])["conf"]["spark.sql.streaming.stateStore.providerClass"]


def test_join_state_on_disk_and_bounded_state_in_memory(spark):
    from feedline.streaming.runner import STATE_STORE_PROVIDER
    before = spark.conf.get(STATE_STORE_PROVIDER, None)
    sink = streams.publish_risk_join(spark, SMALL, "test_state_store")
    assert "RocksDB" in _recorded_provider(sink.rsplit("/", 1)[0] + "/checkpoint")
    assert spark.conf.get(STATE_STORE_PROVIDER, None) == before
    count_runs = f"{shared_dir(spark)}/stream_count_by_station"
    streams.stream_count_by_station(spark, SMALL)
    newest = max(os.scandir(count_runs.removeprefix("file:")), key=lambda e: e.stat().st_mtime)
    assert "RocksDB" not in _recorded_provider(f"{newest.path}/checkpoint")
