"""Stop-table and ridership jobs against reference SQL, plus worked cases."""

from __future__ import annotations

import pytest

from conftest import ODD, SMALL, write_tables
from feedline.plans import network, transit, transit_sql
from oracle import assert_same, duck

CASES = [
    ("assign_line", transit.assign_line, transit_sql.ASSIGN_LINE),
    ("line_membership", network.line_membership, transit_sql.LINE_MEMBERSHIP),
    ("distinct_line_stations", network.distinct_line_stations, transit_sql.DISTINCT_LINE_STATIONS),
    ("line_topology", network.line_topology, transit_sql.LINE_TOPOLOGY),
    ("latest_by_key", transit.latest_by_key, transit_sql.LATEST_BY_KEY),
    ("station_table", transit.station_table, transit_sql.STATION_TABLE),
    ("line_color_code", transit.line_color_code, transit_sql.LINE_COLOR_CODE),
    ("board_order", transit.board_order, transit_sql.BOARD_ORDER),
    ("station_topic_name", transit.station_topic_name, transit_sql.STATION_TOPIC_NAME),
    ("topic_scan", transit.topic_scan, transit_sql.TOPIC_SCAN),
    ("topic_pattern_scan", transit.topic_pattern_scan, transit_sql.TOPIC_PATTERN_SCAN),
    ("ridership_unmatched", network.ridership_unmatched, transit_sql.RIDERSHIP_UNMATCHED),
    ("ridership_lookup", network.ridership_lookup, transit_sql.RIDERSHIP_LOOKUP),
    ("day_type_riders", network.day_type_riders, transit_sql.DAY_TYPE_RIDERS),
    ("expected_entries", network.expected_entries, transit_sql.EXPECTED_ENTRIES),
]


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base, name, job, sql):
    n = assert_same(job(spark, base), duck(base), sql)
    assert n > 0 or name == "ridership_unmatched"


def test_expanded_counts_give_back_expected(spark):
    from pyspark.sql import functions as F
    expanded = network.expand_counts(spark, SMALL)
    counted = expanded.groupBy("line", "station_id", "period_start").agg(F.count(F.lit(1)).alias("n"))
    expected = network.expected_entries(spark, SMALL).where("expected > 0")
    diff = counted.join(expected, ["line", "station_id", "period_start"], "full_outer") \
        .where(F.col("n").isNull() | F.col("expected").isNull() | (F.col("n") != F.col("expected")))
    assert diff.count() == 0
    assert expected.count() > 0


def _stop(stop_id, station_id, order, name, **flags):
    return {"stop_id": stop_id, "direction_id": "N", "stop_name": name, "station_name": name,
            "station_descriptive_name": name, "station_id": station_id, "order": order,
            "red": flags.get("red", False), "blue": flags.get("blue", False),
            "green": flags.get("green", False)}


def test_worked_route_and_ridership(spark, tmp_path):
    stops = [_stop(1, 7, 0, "Seven", blue=True), _stop(2, 8, 1, "Eight", blue=True),
             _stop(3, 9, 2, "Nine", blue=True), _stop(4, 9, None, "Nine", blue=True)]
    seed = [{"station_id": 7, "stationame": "Seven", "month_beginning": "02/01/2026",
             "avg_weekday_rides": 9600.0, "avg_saturday_rides": 2.5, "avg_sunday_holiday_rides": 3.5,
             "monthtotal": 1}]
    curve = [{"hour": h, "ridership_ratio": 0.125} for h in range(25)]
    base = write_tables(tmp_path / "n", stops=stops, ridership_seed=seed, ridership_curve=curve)
    topo = {r.station_id: (r.position, r.prev_station_id, r.next_station_id)
            for r in network.line_topology(spark, base).collect()}
    assert topo == {7: (0, None, 8), 8: (1, 7, 9), 9: (2, 8, None)}
    assert {r.station_id for r in network.ridership_unmatched(spark, base).collect()} == {8, 9}
    riders = {r.period_start.weekday(): r.riders for r in network.day_type_riders(spark, base).collect()}
    assert riders[5] == 2 and riders[6] == 4 and riders[0] == 9600
    expected = network.expected_entries(spark, base).where("riders = 9600").first().expected
    assert expected == 100
    literal = network.expected_entries(spark, base, divisor=300).where("riders = 9600").first().expected
    assert literal == 4
    weekday_only = network.day_type_riders(spark, base, weekday_only=True)
    assert {r.riders for r in weekday_only.collect()} == {9600}
