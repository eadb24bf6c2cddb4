"""The filter audit against a direct count of every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from conftest import ODD

from feedline.llm import filter_audit, jobs


def expected(parts: dict[int, str], fails: dict[str, set[int]], labels: dict[str, set[int]]) -> dict:
    names, found, shapley = sorted(fails), {}, Counter()
    for part in set(parts.values()):
        ids = {i for i, p in parts.items() if p == part}
        for order in map("".join, permutations(names)):
            left = set(ids)
            for step, name in enumerate(order, 1):
                removed = left & fails[name]
                gone = (ids - left) & fails[name]
                left -= removed
                only = ids & fails[name] - set().union(*(fails[x] for x in names if x != name))
                found[part, order, step] = [len(left), len(removed), len(gone), len(only), *(len(removed & labels[x]) for x in labels)]
                shapley[part, name] += len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id long")


def test_every_order_of_three_filters(spark):
    parts = {i: "xyz"[i % 3] if i % 7 else "" for i in range(60)}
    fails = {"A": {i for i in parts if i % 2 == 0}, "B": {i for i in parts if i % 3 == 0}, "C": set()}
    rows = spark.createDataFrame([(i, p or None, "clash") for i, p in parts.items()], "doc_id long, source string, passed string")
    got = filter_audit.audit(rows, {k: ids(spark, [*v, *v, 999]) for k, v in fails.items()}, {"good": ids(spark, range(0, 60, 5))}, "source")
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()} == expected(parts, fails, {"good": set(range(0, 60, 5))})
    assert filter_audit.audit(rows.limit(0), {"A": ids(spark, [1])}, {}, "source").collect() == []


def test_five_filters_over_whole_documents(spark):
    documents = spark.read.parquet(f"{ODD}/documents.parquet").collect()
    labels = spark.read.parquet(f"{ODD}/labels.parquet").collect()
    first: dict[str, int] = {}
    for d in sorted(documents):
        first.setdefault(d.text or "", d.doc_id)
    fails = {name: set() for name in "ABCDE"}
    for d in documents:
        text = d.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        for name, failed in zip("ABCDE", (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                                          re.search("[#$%&*|]", text), first[text] < d.doc_id)):
            if failed:
                fails[name].add(d.doc_id)
    lost = {"good": {r.doc_id for r in labels if r.quality == 1}, "toxic": {r.doc_id for r in labels if r.toxic == 1}}
    got = jobs.audit_filters(spark, ODD)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()} == expected({d.doc_id: d.source or "" for d in documents}, fails, lost)
