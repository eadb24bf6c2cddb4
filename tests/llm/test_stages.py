"""Stages of the pipeline and operators on tables with any columns, and on one large group."""

from __future__ import annotations

import os

import corpus_pipeline
from feedline.llm import components, exact_copies, mixture, near_copies, shards, toxicity

CLASHES = ["_id", "_source", "_file", "_row", "_order", "_whole", "_copy", "whole", "row", "copies", "dealt", "id", "digest"]


def documents(spark, texts):
    rows = [(i, text, "ab"[i % 2], *(f"{c}{i}" for c in CLASHES)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(c + ' string' for c in CLASHES)}")


def test_columns_of_any_name_come_through(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = documents(spark, [f"some words of text number {i} and more" for i in range(8)] + [None, ""])
    size = mixture.count_words("text")
    through = {
        "toxicity": corpus_pipeline.drop_toxic(spark, docs, folder), "exact": exact_copies.drop_exact_copies(docs),
        "near": near_copies.drop_near_copies(docs), "mixture": corpus_pipeline.mix_sources(spark, docs, folder),
        "shards": shards.shuffle_into_shards(docs, 3).drop("shard", "slot"), "severity": toxicity.severity(docs, docs, docs.selectExpr("doc_id", "0 toxic")).select(docs.columns),
        "mix": mixture.mix(docs.withColumn("size", size)).apply(docs.drop("copies")).select([c for c in docs.columns if c != "copies"])}
    own = {tuple(r.asDict().items()) for r in docs.collect()}
    for name, got in through.items():
        rows = [r.asDict() for r in got.collect()]
        assert len(rows) >= 4, name
        assert all(any(r.items() <= dict(o).items() for o in own) for r in rows), name


def test_stages_on_empty_repeated_and_missing_texts(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = documents(spark, [None, "", "same text", "same  text", "word " * 20_000, "another text"])
    docs = docs.unionAll(docs.where("doc_id = 5"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    stages = dict(corpus_pipeline.STAGES)
    assert stages["toxicity"](spark, docs, folder).count() == 7
    assert sorted(r.doc_id for r in stages["exact copies"](spark, docs, folder).collect()) == [0, 3, 4, 5]
    tokens = stages["tokens"](spark, docs, folder).collect()
    assert len(tokens) == 7 and all(r.decodes for r in tokens) and {r.doc_id: r.n_tokens for r in tokens}[0] == 0
    mixed = stages["mixture"](spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_exact_copies_with_ids_that_are_text(spark):
    docs = spark.createDataFrame([("b", "x"), ("a", "x"), (None, "x"), ("c", "x y"), ("d", "xy")], "doc_id string, text string")
    assert sorted(r.doc_id for r in exact_copies.drop_exact_copies(docs).collect()) == ["a", "c"]


def test_large_groups_give_the_same_result_in_parts(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "TOGETHER", 7)
    monkeypatch.setattr(components, "MANY", 5)
    got = exact_copies.exact_copies(documents(spark, ["hot text"] * 200 + ["b", "c", "b"])).collect()
    assert {(r.keep_id, r.group_size) for r in got} == {(0, 200), (200, 2), (201, 1)} and sum(r.kept for r in got) == 3
    links = [(i, i % 3) for i in range(3, 90)] + [(100 + i, 101 + i) for i in range(30)]
    found = components.components(spark.createDataFrame(links, "a long, b long").repartition(9)).collect()
    assert {r.node: r.root for r in found} == {**{i: i % 3 for i in range(90)}, **{i: 100 for i in range(100, 131)}}
