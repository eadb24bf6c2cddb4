"""Rows are reduced to the latest ones within each task, and their number is kept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import SMALL
from feedline.operators import transit as X
from feedline.operators.combine import latest_in_task
from feedline.sources import tables
from feedline.streaming import board as B


@pytest.mark.parametrize("held_rows", [7, 500_000])
def test_only_the_latest_rows_of_a_task_remain(spark, held_rows):
    rows = spark.range(0, 1000, 1, 2).select((F.col("id") % 3).alias("key"), "id", F.lit(1).cast("long").alias("n"))
    got = latest_in_task(rows, ["key"], ["id"], "n", held_rows).collect()
    assert len(got) == 6 and sum(r.n for r in got) == 1000
    assert {r.id for r in got} == {497, 498, 499, 997, 998, 999}


def test_the_board_feed_passes_on_few_rows_and_counts_all(spark):
    log = tables.read(spark, SMALL, "transit_log")
    feed = B.board_feed(tables.read(spark, SMALL, "stops"), log).where("kind = 'turnstile'")
    passed, stands_for = feed.agg(F.count("*"), F.sum("records")).first()
    assert stands_for == log.where("topic like '%turnstile%'").count() > passed


def test_streamed_transitions_are_reduced_too(spark):
    log = tables.stream_table(spark, SMALL, "transit_log")
    state = X.platform_state(X.arrival_transitions(X.decode_arrivals(log)))
    assert state.isStreaming and state._jdf.queryExecution().analyzed().toString().count("MapInArrow") == 2
