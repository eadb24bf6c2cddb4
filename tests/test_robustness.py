"""Worked cases of input that is damaged, extreme or large. All values are made up."""

from __future__ import annotations

import base64
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from conftest import SMALL, customer_element, envelope, log_rows, score_value, write_tables
from feedline import __main__ as cli
from feedline import schemas as S
from feedline.functions.display import weather_headline
from feedline.operators.avro import decode_messages
from feedline.operators.risk import step_trend_scores
from feedline.plans import risk
from feedline.sinks import console
from feedline.sources import csv


def test_a_text_length_near_the_largest_number_does_not_stop_decoding(spark):
    length = bytes([0xFE] + [0xFF] * 8 + [0x01])  # zig-zag varint of 2**63 - 1
    head = b"\0" + S.TURNSTILE_VALUE.schema_id.to_bytes(4, "big")
    key = b"\0" + S.TURNSTILE_KEY.schema_id.to_bytes(4, "big") + b"\x02"
    good = head + b"\x02" + b"\x02a" + b"\x02b"
    rows = spark.createDataFrame([(1, key, head + b"\x02" + length + b"x"), (2, key, good)], "id int, key binary, value binary")
    got = decode_messages(rows, S.TURNSTILE_KEY, S.TURNSTILE_VALUE, ["id"]).collect()
    assert {r.id: r.value_ok for r in got} == {1: False, 2: True}


def test_scores_are_parsed_strictly(spark, tmp_path):
    values = [b'{"customer":5,"score":1.0}', b'{"customer":"a","score":"NaN"}', b'{"customer":"a","score":1.0}x',
              b'{"customer":"a"},{"customer":"b"}', score_value("a", 2.5)]
    base = write_tables(tmp_path / "t", score_events=log_rows("risk-events", [(b"k", v) for v in values]))
    got = {r.offset: (r.customer, r.score, r.corrupt) for r in risk.parse_json_payload(spark, base).collect()}
    assert got == {0: (None, 1.0, None), 1: ("a", None, None), 2: (None, None, values[2].decode()),
                   3: (None, None, values[3].decode()), 4: ("a", 2.5, None)}


def test_envelopes_are_parsed_strictly(spark, tmp_path):
    whole = envelope(customer_element("a@example.com", "1950-01-01"))
    base = write_tables(tmp_path / "t", change_envelopes=log_rows("store-changes", [(b"Customer", v) for v in (whole, whole + b"x", b"[1,2]", b"5")]))
    assert [r.email for r in risk.customer_birth_years(spark, base).collect()] == ["a@example.com"]
    assert {r.offset: r.reason for r in risk.rejected_envelopes(spark, base).collect()} == {1: "bad_envelope", 2: "no_entries", 3: "no_entries"}


#: What follows a whole value and, in the first cases, closes the array or object that the text is wrapped in.
TAILS = [b"]", b"],[", b"}", b"]}", b"],[]", b"},{", b'],"b":[1', b",1"]


def test_nothing_may_follow_a_json_value(spark, tmp_path):
    score, element = score_value("a", 2.5), customer_element("a@example.com", "1950-01-01")
    whole = envelope(element)
    customers = [base64.b64encode(base64.b64decode(element) + t).decode() for t in TAILS]
    base = write_tables(
        tmp_path / "t", score_events=log_rows("risk-events", [(b"k", score + t) for t in [b"", *TAILS]]),
        change_envelopes=log_rows("store-changes", [(b"Customer", v) for v in [whole, *(whole + t for t in TAILS), *map(envelope, customers)]]))
    assert [(r.offset, r.corrupt) for r in risk.parse_json_payload(spark, base).orderBy("offset").collect()] == [
        (0, None), *((i, (score + t).decode()) for i, t in enumerate(TAILS, 1))]
    assert [r.customer for r in risk.risk_scores(spark, base).collect()].count("a") == 1
    assert [r.email for r in risk.customer_birth_years(spark, base).collect()] == ["a@example.com"]
    reasons = [r.reason for r in risk.rejected_envelopes(spark, base).orderBy("offset").collect()]
    assert reasons == ["bad_envelope"] * len(TAILS) + ["bad_element"] * len(TAILS)


def test_csv_keeps_empty_text_nulls_and_line_breaks(spark, tmp_path):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, 'a\nb, "c"'), (4, " x ")], "id int, name string")
    csv.write_csv(rows, str(tmp_path / "c"))
    assert sorted(map(tuple, csv.read_csv(spark, str(tmp_path / "c"), rows.schema).collect())) == sorted(map(tuple, rows.collect()))


def test_step_times_of_zero_give_no_score(spark):
    tests = spark.createDataFrame([("a", 1, 1, 0, 0.0), ("a", 2, 2, 30, 1.0)], "email string, startTime long, stopTime long, testTime long, step_ms double")
    scores = spark.createDataFrame([], "customer string, score float, timestamp timestamp, partition int, offset long")
    assert [(r.tests, r.score) for r in step_trend_scores(tests, scores).collect()] == [(2, None)]


def test_a_temperature_that_is_not_a_number_has_a_headline(spark):
    row = spark.range(1).select(weather_headline(F.lit(float("nan")), F.lit("sunny")).alias("h"))
    assert row.first().h == "--° | Sunny"


def test_every_row_is_printed(spark, capsys):
    console.print_rows(spark.range(1500), 3)
    assert capsys.readouterr().out.split()[-1500:] == [str(i) for i in range(1500)]


def test_job_sources_by_url_folder_and_missing(spark, tmp_path):
    shutil.copy(f"{SMALL}/score_events.parquet", tmp_path / "score_events.parquet")
    spark.read.parquet(f"{SMALL}/change_envelopes.parquet").repartition(3).write.parquet(str(tmp_path / "change_envelopes.parquet"))
    args = SimpleNamespace(source=f"file://{tmp_path}", files_per_trigger=1)
    for name in ("score_events", "change_envelopes"):
        query = cli._table_stream(spark, args, name).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(name).count() == spark.read.parquet(f"{SMALL}/{name}.parquet").count()
    with pytest.raises(FileNotFoundError):
        cli._table_stream(spark, args, "stops")


def test_checkpoints_lie_beside_the_output_they_number(spark):
    assert cli._checkpoint(spark, SimpleNamespace(checkpoint=None, output="/o"), "board") == "/o/_checkpoints/board"


def test_large_batches_are_not_printed_by_the_driver(spark, capsys, monkeypatch):
    monkeypatch.setattr(console, "DRIVER_ROWS", 10)
    console.print_rows(spark.range(100), 3)
    assert "57" not in (out := capsys.readouterr().out) and "100 rows" in out
