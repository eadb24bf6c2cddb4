"""The submitted jobs run end to end over a folder of tables."""

from __future__ import annotations

import json
from collections import Counter

from conftest import SMALL
from feedline.__main__ import main
from feedline.plans import risk


def test_risk_join_job_appends_each_joined_row_once(spark, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    main(["risk-join", "--source", SMALL, "--output", out, "--checkpoint", ck])
    main(["risk-join", "--source", SMALL, "--output", out, "--checkpoint", ck])  # resumes, adds nothing
    got = Counter(tuple(r) for r in spark.read.parquet(out).select("key", "value").collect())
    want = Counter(tuple(r) for r in risk.to_keyed_json(spark, SMALL).collect())
    assert got == want
    with open(f"{ck}/offsets/0") as fh:
        recorded = json.loads(fh.read().splitlines()[1])["conf"]
    assert "RocksDB" in recorded["spark.sql.streaming.stateStore.providerClass"]
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass", "")


def test_console_jobs_run(spark, tmp_path, capfd):
    main(["risk-scores", "--source", SMALL, "--checkpoint", str(tmp_path / "a")])
    main(["customer-birth-years", "--source", SMALL, "--checkpoint", str(tmp_path / "b")])
    main(["status-board", "--source", SMALL, "--output", str(tmp_path / "board"),
          "--checkpoint", str(tmp_path / "c")])
    # The console sink prints from the JVM; the board is printed from Python.
    assert "color_code" in capfd.readouterr().out
