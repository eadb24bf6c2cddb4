"""Risk feed: decoding, join and quarantine against reference SQL and worked cases."""

from __future__ import annotations

import json
import math

import pytest

from conftest import ODD, SMALL, customer_element, envelope, log_rows, score_value, write_tables
from feedline.plans import risk, risk_sql
from oracle import assert_same, duck

CASES = [
    ("payload_to_text", risk.payload_to_text, risk_sql.PAYLOAD_TO_TEXT),
    ("first_entry", risk.first_entry, risk_sql.FIRST_ENTRY),
    ("decode_base64", risk.decode_base64, risk_sql.DECODE_BASE64),
    ("parse_json_payload", risk.parse_json_payload, risk_sql.PARSE_JSON_PAYLOAD),
    ("require_fields", risk.require_fields, risk_sql.REQUIRE_FIELDS),
    ("birth_year", risk.birth_year, risk_sql.BIRTH_YEAR),
    ("risk_scores", risk.risk_scores, risk_sql.RISK_SCORES),
    ("view_query", risk.view_query, risk_sql.RISK_SCORES),
    ("customer_birth_years", risk.customer_birth_years, risk_sql.CUSTOMER_BIRTH_YEARS),
    ("risk_with_birth_year", risk.risk_with_birth_year, risk_sql.RISK_WITH_BIRTH_YEAR),
    ("risk_with_latest_customer", risk.risk_with_latest_customer, risk_sql.RISK_WITH_LATEST_CUSTOMER),
    ("unmatched_scores", risk.unmatched_scores, risk_sql.UNMATCHED_SCORES),
    ("rejected_envelopes", risk.rejected_envelopes, risk_sql.REJECTED_ENVELOPES),
]


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, base, name, job, sql):
    assert assert_same(job(spark, base), duck(base), sql) > 0


def test_decode_and_reject_partition_every_record(spark):
    accepted = risk.require_fields(spark, ODD).select("partition", "offset")
    rejected = risk.rejected_envelopes(spark, ODD).select("partition", "offset")
    total = risk.envelopes(spark, ODD).count()
    assert accepted.count() + rejected.count() == total
    assert accepted.intersect(rejected).count() == 0


def test_keyed_json_round_trips(spark):
    out = risk.to_keyed_json(spark, SMALL).collect()
    rows = {(r.customer, r.score, r.email, r.birthYear)
            for r in risk.risk_with_birth_year(spark, SMALL).collect()}
    for rec in out:
        value = json.loads(rec.value)
        assert list(value) == [k for k in ("customer", "score", "email", "birthYear") if k in value]
        assert rec.key == value["customer"]
        assert (value.get("customer"), value.get("score"), value.get("email"),
                value.get("birthYear")) in rows


def _tables(tmp_path, scores, changes):
    return write_tables(tmp_path / "t",
                        score_events=log_rows("risk-events", scores),
                        change_envelopes=log_rows("store-changes", changes))


def test_worked_join_cases(spark, tmp_path):
    # Made-up customers and scores.
    ada = customer_element("ada@example.com", "1948-06-02")
    bob = customer_element("bob@example.com", "06/02/1948")
    changes = [(b"Customer", envelope(ada)), (b"Customer", envelope(ada)),
               (b"Customer", envelope(bob, ada)),
               (b"Customer", envelope()), (b"Customer", b"{not json"),
               (b"Customer", envelope("!!notbase64")), (b"Customer", envelope("bm90IGpzb24=")),
               (b"User", envelope(customer_element(None, "2001-01-01")))]
    scores = [(b"ada@example.com", score_value("ada@example.com", 3.5)),
              (b"ada@example.com", score_value("ada@example.com", -2.0)),
              (b"Ada@example.com", score_value("Ada@example.com", 1.0)),
              (b"bob@example.com", score_value("bob@example.com", "7.0")),
              (None, b'{"customer":"ada@example.com","score":1.')]
    base = _tables(tmp_path, scores, changes)
    joined = sorted(tuple(r) for r in risk.risk_with_birth_year(spark, base).collect())
    # Ada written twice: each of her two scores twice; Bob's score is text, so null.
    assert joined == sorted([("ada@example.com", 3.5, "ada@example.com", "1948")] * 2
                            + [("ada@example.com", -2.0, "ada@example.com", "1948")] * 2
                            + [("bob@example.com", None, "bob@example.com", "06/02/1948")])
    reasons = sorted(r.reason for r in risk.rejected_envelopes(spark, base).collect())
    assert reasons == ["bad_base64", "bad_element", "bad_envelope", "missing_fields", "no_entries"]
    latest = risk.risk_with_latest_customer(spark, base).collect()
    assert len(latest) == 3
    value = risk.to_keyed_json(spark, base).where("customer = 'ada@example.com'").first().value
    assert value == '{"customer":"ada@example.com","score":3.5,"email":"ada@example.com","birthYear":"1948"}' \
        or value == '{"customer":"ada@example.com","score":-2.0,"email":"ada@example.com","birthYear":"1948"}'
    unmatched = sorted((r.customer or "") for r in risk.unmatched_scores(spark, base).collect())
    assert unmatched == ["", "Ada@example.com"]


def test_corrupt_text_only_for_non_json(spark, tmp_path):
    scores = [(b"a", score_value("a", "7.0")), (b"b", b'{"customer":"b","sc'), (b"c", b"[1,2]")]
    base = _tables(tmp_path, scores, [])
    got = {r.offset: (r.customer, r.score, r.corrupt)
           for r in risk.parse_json_payload(spark, base).collect()}
    assert got[0] == ("a", None, None)
    assert got[1] == (None, None, '{"customer":"b","sc')
    assert got[2] == (None, None, "[1,2]")


def test_base64_is_strict(spark, tmp_path):
    from pyspark.sql import functions as F

    from feedline.functions.payloads import decode_base64
    df = spark.createDataFrame([("QUJD",), ("QUJ",), ("QU JD",), ("QUJD\n",), ("QU=D",), ("",),
                                ("w6k=",), (None,)], "s string")
    got = [r.d for r in df.select(decode_base64(F.col("s")).alias("d")).collect()]
    assert got == ["ABC", None, None, None, None, "", "é", None]


def test_quality_check_counts(spark):
    report = {r.check: (r.failed, r.records) for r in risk.risk_quality_check(spark, ODD).collect()}
    total = risk.score_records(spark, ODD).count()
    assert report["redelivered"][1] == total
    assert all(records == total for _, records in report.values())
    assert 0 < report["not_json"][0] < total


def test_salted_join_equals_plain_join(spark):
    from feedline.operators import risk as R
    plain = R.join_scores_to_customers(risk.scores(spark, ODD), risk.customers(spark, ODD))
    salted = R.join_scores_to_customers(risk.scores(spark, ODD), risk.customers(spark, ODD), 8)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_score_can_be_published_as_text(spark):
    rec = risk.to_keyed_json(spark, SMALL, score_as_string=True).where("value like '%score%'").first()
    assert isinstance(json.loads(rec.value)["score"], str)


def _brute_step_scores(base):
    import base64
    import binascii
    import re

    import pyarrow.parquet as pq
    tests = set()
    for r in pq.read_table(f"{base}/change_envelopes.parquet").to_pylist():
        try:
            env = json.loads(r["value"])
            key = base64.b64decode(env["key"], validate=True).decode()
            element = env["zSetEntries"][0]["element"]
            if key != "RapidStepTest" or not re.fullmatch(r"[A-Za-z0-9+/=]*", element):
                continue
            t = json.loads(base64.b64decode(element, validate=True))
        except (ValueError, KeyError, IndexError, TypeError, binascii.Error):
            continue
        email = (t.get("customer") or {}).get("email")
        if email is None or not t.get("totalSteps") or t.get("testTime") is None or t.get("startTime") is None:
            continue
        tests.add((email, t["startTime"], t.get("stopTime"), t["testTime"], t["totalSteps"]))
    by_email = {}
    for email, start, stop, test_time, steps in tests:
        by_email.setdefault(email, []).append(((start, stop, test_time), test_time / steps))
    out = {}
    for email, rows in by_email.items():
        rows.sort()
        latest = rows[-1][1]
        score = None
        if len(rows) > 1:
            earlier = sum(r[1] for r in rows[:-1]) / (len(rows) - 1)
            change = max(-20.0, min(20.0, (earlier - latest) / earlier * 100))
            doubled = change * 2  # halves round away from zero
            score = math.copysign(math.floor(abs(doubled) + 0.5), doubled) / 2
        out[email] = (len(rows), latest, score)
    return out


@pytest.mark.parametrize("base", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_step_scores_match_brute_force(spark, base):
    want = _brute_step_scores(base)
    got = {r.email: (r.tests, r.latest_step_ms, r.score)
           for r in risk.risk_score_calculation(spark, base).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    for email, (n, latest, score) in want.items():
        assert got[email][0] == n
        assert got[email][1] == pytest.approx(latest)
        assert got[email][2] == score
