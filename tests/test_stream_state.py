"""Jobs that keep, move on or tidy up what a stream has built. Values that are not from the tables are made up."""

from __future__ import annotations

import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import ODD, SMALL, T0
from feedline import topics
from feedline.functions import display as D
from feedline.operators import transit as X
from feedline.plans import risk, streams, transit
from feedline.session import run_dir
from feedline.sinks import changelog
from feedline.sinks import topic as topic_sink
from feedline.sources import broker, tables
from feedline.streaming import once, page
from feedline.streaming.handler import run_handler
from feedline.streaming.runner import Waves, await_end, state_store

BASES = pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
NUMBER = "id long, text string"


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def expected_page(spark, base):
    headline = transit.weather_board(spark, base).first().headline
    return rows(transit.status_board(spark, base).select(
        "position", "line", "color_code", "station_name", D.display_default(F.col("train_a")), D.display_default(F.col("train_b")), "entries", F.lit(headline)))


@BASES
def test_status_page_equals_the_board_and_its_headline(spark, base):
    assert rows(streams.status_page(spark, base)) == expected_page(spark, base)


def test_status_page_renews_itself_and_goes_on_after_a_restart(spark):
    run = run_dir(spark, "test_page")
    log = Waves(tables.read(spark, SMALL, "transit_log"), f"{run}/log", F.xxhash64("topic", "partition", "offset"), waves=3, files=1)
    stops = Waves(tables.read(spark, SMALL, "stops"), f"{run}/stops", F.col("stop_id"), waves=1, files=1)
    shown: list[tuple[int, int]] = []

    def start(every="1 second"):
        return page.keep_page(tables.stream(spark, stops.folder, "stops"), tables.stream(spark, log.folder, "transit_log"), f"{run}/pages", f"{run}/checkpoint",
                              every, lambda rows, undecodable: shown.append((rows.agg(F.sum("entries")).first()[0], undecodable)))

    def renewals(number: int) -> None:
        end = time.time() + 90
        while len(shown) < number and time.time() < end:
            time.sleep(0.2)
        assert len(shown) >= number

    assert page.read_page(spark, f"{run}/pages").collect() == []
    log.write_next()
    query = start()
    renewals(1)
    log.write_next()
    stops.write_next()
    renewals(2)
    query.stop()
    log.write_next()
    await_end(start(None))
    assert rows(page.read_page(spark, f"{run}/pages")) == expected_page(spark, SMALL)
    assert shown[-1][1] == transit.decode_failures(spark, SMALL).agg(F.sum("failed")).first()[0]


def test_records_that_do_not_decode_are_counted_by_the_scan_that_skips_them(spark):
    failed = transit.decode_failures(spark, ODD).where(F.col("topic").rlike(topics.arrival_pattern())).agg(F.sum("failed")).first()[0]
    counted = Observation("arrivals")
    decoded = transit.avro_topic_decode(spark, ODD, counted).count()
    assert failed > 0 and counted.get == {"undecodable": failed, "records": decoded + failed}
    run = run_dir(spark, "test_counted")
    stream = X.decode_arrivals(tables.stream_table(spark, ODD, "transit_log"), counted="arrivals")
    query = topic_sink.write_topic_folder(stream, f"{run}/out", f"{run}/checkpoint")
    assert sum(p["observedMetrics"]["arrivals"]["undecodable"] for p in query.recentProgress if "arrivals" in p["observedMetrics"]) == failed


@BASES
def test_ignored_updates_are_written_beside_the_used_ones(spark, base):
    run = f"{run_dir(spark, 'test_updates')}/updates"
    ignored = rows(transit.unknown_station_updates(spark, base, run))
    used = rows(spark.read.parquet(run).where("known = 'true'").select(transit.TRANSITION_COLUMNS))
    assert used == rows(transit.known_station_filter(spark, base).select(transit.TRANSITION_COLUMNS))
    assert ignored and ignored + used == rows(transit.arrival_transitions(spark, base))


@BASES
def test_each_score_comes_out_once(spark, base):
    emails = {r.email for r in risk.customer_birth_years(spark, base).collect()}
    years = {(r.email, r.birthYear) for r in risk.customer_birth_years(spark, base).collect()}
    scores = risk.R.parse_scores(broker.topic_scan(tables.read(spark, base, "score_events"), topics.SCORE_TOPIC))
    got = streams.risk_once_per_score(spark, base).collect()
    assert Counter((r.partition, r.offset, r.customer, r.score) for r in got) == Counter(
        (r.partition, r.offset, r.customer, r.score) for r in scores.distinct().collect() if r.customer in emails)
    assert all(r.customer == r.email and (r.email, r.birthYear) in years for r in got)


def test_scores_wait_for_their_customer_across_restarts(spark):
    run = run_dir(spark, "test_wait")
    scores = spark.createDataFrame([(i, 0, "ab"[i % 2], float(i)) for i in range(40)], "offset long, partition int, customer string, score float")
    customers = spark.createDataFrame([("a", "1950"), ("a", "1950"), ("c", "1960")], "email string, birthYear string")
    streamed = [spark.readStream.schema(df.schema).parquet(f"{run}/{name}/*") for name, df in (("scores", scores), ("customers", customers))
                if df.where("false").write.parquet(f"{run}/{name}/0") is None]
    joined = once.join_once(*streamed, 3)
    found = []
    for number, (s, c) in enumerate([("offset < 10", "false"), ("false", "email = 'a'"), ("offset >= 10", "email = 'a'"), ("false", "email = 'a'")], 1):
        scores.where(s).write.parquet(f"{run}/scores/{number}")
        customers.where(c).write.parquet(f"{run}/customers/{number}")
        with state_store(spark):
            topic_sink.write_topic_folder(joined, f"{run}/out", f"{run}/checkpoint")
        found.append(sorted(r.offset for r in spark.read.schema(once.JOINED).parquet(f"{run}/out").collect()))
    assert found == [[], list(range(0, 10, 2)), list(range(0, 40, 2)), list(range(0, 40, 2))]


def test_customers_share_groups_of_state(spark):
    folder = run_dir(spark, "test_groups")
    scores = spark.readStream.schema("offset long, partition int, customer string, score float").parquet(folder)
    customers = spark.readStream.schema("email string, birthYear string").parquet(folder)
    plan = once.join_once(scores, customers)._jdf.queryExecution().analyzed().toString().splitlines()
    assert "TransformWithState" in plan[0] and re.match(r":- ~Project \[group#\d+L, salt#\d+,", plan[1])


def test_compaction_while_the_writer_goes_on(spark):
    counts = rows(transit.count_by_station(spark, SMALL))
    assert rows(streams.changelog_compaction(spark, SMALL)) == counts


def test_readers_see_the_same_table_before_and_after_compactions(spark):
    folder = f"{run_dir(spark, 'test_compact')}/changes"
    schema = spark.range(0).selectExpr("id", "'' text").schema

    def write(number, ids):
        spark.createDataFrame([(i, f"{number}") for i in ids], NUMBER).write.parquet(f"{folder}/batch_id={number}")

    def table():
        return {r.id: r.text for r in changelog.read_latest(spark, folder, schema, ["id"]).collect()}

    assert not changelog.compact(spark, folder, schema, ["id"])
    write(0, range(5))
    write(1, [1, 2])
    before = table()
    spark.createDataFrame([(9, "stray")], NUMBER).write.parquet(f"{folder}/{changelog.SNAPSHOTS}/stopped")  # left by a compaction that stopped
    assert table() == before == {0: "0", 1: "1", 2: "1", 3: "0", 4: "0"}
    assert changelog.compact(spark, folder, schema, ["id"]) and table() == before
    assert changelog.read_changes(spark, folder, schema).count() == 5
    write(2, [2, 7])
    after = {**before, 2: "2", 7: "2"}
    assert table() == after and changelog.compact(spark, folder, schema, ["id"]) and table() == after
    assert not changelog.compact(spark, folder, schema, ["id"])
    assert len(changelog.read_changes(spark, folder, schema).inputFiles()) == 1


def test_one_of_two_jobs_creates_the_summary(spark):
    table = run_dir(spark, "test_summary")
    with ThreadPoolExecutor(2) as pool:
        claims = list(pool.map(lambda job: changelog.claim(spark, table, job), ["one", "two"]))
    assert sorted(claims) == [False, True]
    creator, other = ("one", "two") if claims[0] else ("two", "one")
    assert streams.turnstile_summary(spark, SMALL, table, other).collect() == []
    counts = rows(transit.count_by_station(spark, SMALL))
    assert [rows(streams.turnstile_summary(spark, SMALL, table, job)) for job in (creator, other, creator)] == [counts] * 3


def test_published_records_have_gapless_offsets_by_time(spark):
    published = transit.partitioned_publish(spark, SMALL).collect()
    assert Counter((r.topic, bytes(r.key), bytes(r.value)) for r in published) == Counter(
        (r.topic, bytes(r.key), bytes(r.value)) for r in transit.routed_topic_sink(spark, SMALL).collect())
    logs: dict = {}
    for r in published:
        logs.setdefault((r.topic, r.partition), []).append((r.offset, r.timestamp))
    for log in logs.values():
        log.sort()
        assert [o for o, _ in log] == list(range(len(log))) and [t for _, t in log] == sorted(t for _, t in log)
    assert {p for t, p in logs if t == topics.turnstile_topic()} == set(range(6)) and {p for t, p in logs if t != topics.turnstile_topic()} == {0}
    partition_of: dict = {}
    assert all(partition_of.setdefault((r.topic, bytes(r.key)), r.partition) == r.partition for r in published)


def test_a_later_run_continues_the_offsets(spark):
    folder = f"{run_dir(spark, 'test_append')}/log"
    made = [(bytes([i]), b"v", "t", T0 + timedelta(seconds=40 * i)) for i in range(10)] + [(None, b"v", "t", T0)]
    records = spark.createDataFrame(made, "key binary, value binary, topic string, timestamp timestamp")
    for _ in range(2):
        topic_sink.append_to_log(records, folder, F.lit(2))
    found = topic_sink.read_log(spark, folder).groupBy("partition").agg(F.sort_array(F.collect_list("offset")).alias("o")).collect()
    assert sum(len(r.o) for r in found) == 22 and all(r.o == list(range(len(r.o))) for r in found)


def test_catching_up_delivers_exactly_what_is_new(spark):
    run = run_dir(spark, "test_catch_up")
    log = rows(tables.read(spark, SMALL, "transit_log"))
    new = rows(transit.topic_catch_up(spark, SMALL, folder=run))
    reached: dict = {}
    for r in tables.read(spark, SMALL, "transit_log").where("timestamp < timestamp'2026-03-16 00:00:00'").collect():
        reached[r.topic, r.partition] = max(r.offset, reached.get((r.topic, r.partition), -1))
    assert new == Counter({r: n for r, n in log.items() if r[4] > reached.get((r[2], r[3]), -1)}) and 0 < len(new) < len(log)
    assert transit.topic_catch_up(spark, SMALL, folder=run).collect() == []


def test_bad_records_are_quarantined_and_the_rest_handled(spark):
    run = run_dir(spark, "test_handler")
    spark.range(10_000).selectExpr("id", "cast(id as string) text").repartition(3).write.parquet(f"{run}/in")

    def handle(batch, number):
        batch.select(F.when(~F.col("id").isin(17, 9_000), F.col("id")).otherwise(F.raise_error(F.lit("made up"))).alias("id")) \
            .write.mode("overwrite").parquet(f"{run}/out/batch_id={number}")

    stream = spark.readStream.schema(NUMBER).parquet(f"{run}/in")
    run_handler(stream, handle, f"{run}/checkpoint", f"{run}/quarantine")
    bad = spark.read.parquet(f"{run}/quarantine/batch_id=*").collect()
    assert sorted(r.id for r in bad) == [17, 9_000] and all("made up" in r.error for r in bad)
    assert sorted(r.id for r in spark.read.parquet(f"{run}/out").collect()) == [i for i in range(10_000) if i not in (17, 9_000)]
