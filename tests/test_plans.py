"""Physical plans: filters reach the scan, Python runs only in Arrow batches, windows are partitioned."""

from __future__ import annotations

import re

import pytest

from conftest import SMALL
from feedline.plans import network, reports, risk, transit

LAZY_JOBS = [risk.risk_with_birth_year, risk.risk_scores, risk.customer_birth_years,
             risk.unmatched_scores, risk.risk_with_latest_customer, risk.rejected_envelopes,
             transit.avro_topic_decode, transit.platform_state, transit.count_by_station,
             transit.count_current_rows, transit.station_platforms, transit.weather_board,
             transit.merge_feeds, transit.route_messages, transit.board_order,
             network.line_topology, network.ridership_lookup, network.expand_counts]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_row_at_a_time_python(spark, job):
    plan = _plan(job(spark, SMALL))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_windows_are_partitioned(spark, job):
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", _plan(job(spark, SMALL))):
        assert spec.strip(), "window without partition keys"


def test_topic_filter_and_pruning_reach_the_scan(spark):
    plan = _plan(risk.risk_scores(spark, SMALL))
    assert "EqualTo(topic,risk-events)" in plan
    assert re.search(r"ReadSchema: struct<value:binary,topic:string>", plan)
    arrivals = _plan(transit.avro_topic_decode(spark, SMALL))
    assert "StringStartsWith(topic,net.metrorail.)" in arrivals


def test_each_payload_is_parsed_once(spark):
    plan = risk.risk_with_birth_year(spark, SMALL)._jdf.queryExecution().optimizedPlan().toString()
    # The score, the envelope and the customer inside it: one parse each.
    assert plan.count("from_json") == 3


@pytest.mark.parametrize("job", [risk.risk_with_birth_year, risk.unmatched_scores, risk.risk_with_latest_customer,
                                 risk.to_keyed_json], ids=lambda j: j.__name__)
def test_customers_are_not_sent_through_the_driver(spark, job):
    assert "BroadcastExchange" not in _plan(job(spark, SMALL))


@pytest.mark.parametrize("job", [transit.platform_state, transit.display_defaults, transit.station_platforms, transit.status_board], ids=lambda j: j.__name__)
def test_tasks_drop_outdated_transitions_before_sorting(spark, job):
    # Below the aggregate, Arrow decodes the arrivals and then keeps the latest transitions.
    assert re.search(r"SortAggregate(?:(?!Exchange).)*MapInArrow(?:(?!Exchange).)*MapInArrow", _plan(job(spark, SMALL)), re.S)


@pytest.mark.parametrize("job", [reports.segment_travel_times, reports.train_outages], ids=lambda j: j.__name__)
def test_arrivals_are_dealt_out_before_they_are_sorted(spark, job):
    assert "REPARTITION_BY_COL" in _plan(job(spark, SMALL))
