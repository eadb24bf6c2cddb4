"""The shared work folder: taken from the session, one new folder per run."""

from __future__ import annotations

import os

from feedline.session import OPEN_FILES, open_files, run_dir, shared_dir


def test_runs_get_fresh_folders_under_the_shared_folder(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(base + "/job/") and os.path.isdir(first) and os.path.isdir(second)


def test_open_files_hold_only_for_the_tables_written_inside(spark):
    before = spark.conf.get(OPEN_FILES)
    with open_files(spark, 3):
        plan = spark.range(9).selectExpr("id", "id % 3 as part")
        assert spark.conf.get(OPEN_FILES) == "3" and plan.count() == 9
    assert spark.conf.get(OPEN_FILES) == before
