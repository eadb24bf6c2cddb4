"""Operators on documents, against brute force over small tables made here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from feedline.llm import bpe, exact_copies, jobs, mixture, near_copies, shards

ODD_TEXTS = [None, "", " \n\t ", "a", "one two three", "one  two\nthree", "word " * 30_000, "don't we'LL 12³ ½ Ⅷ 漢字 😀 \x1c\x85 x ",
             "<|endoftext|>", "a" * 5_000]


def table(spark, texts, **more):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, extra string").withColumns(
        {k: F.lit(v) for k, v in more.items()})


@pytest.fixture(scope="module")
def tokens():
    return jobs.vocabulary()


def test_encoding_equals_the_merge_of_the_rank_file(spark, tokens):
    texts = [*ODD_TEXTS, *("".join(chr(c) + " b" for c in range(s, s + 700)) for s in range(0, 0xD000, 700))]
    wanted = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    got = table(spark, texts, ids="clash").withColumn("ids", bpe.encode("text", tokens)).withColumn("back", bpe.decode("ids", tokens)).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.ids == wanted.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_encoding_an_empty_table(spark, tokens):
    assert table(spark, ["a"]).limit(0).select(bpe.decode(bpe.encode("text", tokens), tokens)).collect() == []


def test_shards_hold_all_rows_in_equal_parts_without_gaps(spark):
    rows = spark.range(0, 1003, 1, 7).select(F.col("id"), (F.col("id") % 3).alias("Shard"), F.lit(None).cast("string").alias("slot"))
    got = shards.shuffle_into_shards(rows, 10, rows_per_task=20).collect()
    assert sorted(r.id for r in got) == list(range(1003))
    members = defaultdict(list)
    for r in got:
        members[r.shard].append(r)
    assert sorted(Counter(len(m) for m in members.values())) == [100, 101]
    assert all(sorted(r.slot for r in m) == list(range(len(m))) for m in members.values())
    # Rows that were neighbours end up anywhere: places follow ids no more than chance has it.
    assert abs(np.corrcoef([r.id for r in got], [r.shard * 101 + r.slot for r in got])[0, 1]) < 0.15
    assert shards.shuffle_into_shards(rows.limit(0), 10).collect() == []


def test_shards_do_not_depend_on_how_the_files_are_split(spark, tmp_path):
    """A cluster that lost executors splits files differently from one job to the next."""
    spark.range(3000).repartition(3).write.parquet(f"{tmp_path}/rows")
    rows, setting, found = spark.read.parquet(f"{tmp_path}/rows"), "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(setting)
    for size in (before, "2k"):
        spark.conf.set(setting, size)
        found.append(sorted(shards.shuffle_into_shards(rows, 7).collect()))
    spark.conf.set(setting, before)
    assert found[0] == found[1] and len(found[0]) == 3000
    even = shards.shuffle_into_shards(rows.where("id % 2 = 0"), 7).collect()
    assert sorted(r.id for r in even) == list(range(0, 3000, 2))


def test_shard_counts_follow_the_hypergeometric_distribution():
    draws = np.array([shards.communication_matrix([30, 70], 2, seed)[0, 0] for seed in range(3000)])
    assert abs(draws.mean() - 15) < 0.2 and abs(draws.var() - 30 * 0.25 * 70 / 99) < 0.5


def test_shard_counts_of_more_rows_than_numpy_draws_from_are_exact():
    rows = [10**9 + 7, 5, 0, 3 * 10**9]
    matrix = shards.communication_matrix(rows, 6, 1)
    assert (matrix >= 0).all() and matrix.sum(axis=1).tolist() == rows
    assert matrix.sum(axis=0).tolist() == shards.shard_sizes(sum(rows), 6).tolist()


def test_shard_counts_of_very_many_rows_follow_the_same_distribution():
    """One row of two billion goes to each of 20 shards equally often."""
    draws = np.array([shards.communication_matrix([1, 2 * 10**9], 20, seed)[0] for seed in range(4000)])
    assert (draws.sum(axis=1) == 1).all() and np.abs(draws.mean(axis=0) - 0.05).max() < 0.016
    draws = np.array([shards.communication_matrix([100_000, 2 * 10**9], 2, seed)[0, 0] for seed in range(3000)])
    assert abs(draws.mean() - 50_000) < 15 and abs(draws.var() / 25_000 - 1) < 0.13


def test_targets_never_pass_their_limits_and_share_the_excess():
    targets = mixture.fill(np.array([10.0, 100.0, 100.0, 0.0]), np.array([3.0, 1.0, 2.0, 3.0]), 210.0, 2.0)
    assert targets.tolist() == pytest.approx([20.0, 190 / 3, 380 / 3, 0.0])
    assert mixture.fill(np.array([1.0]), np.array([1.0]), 9.0, 2.0).tolist() == [2.0]


def test_mixture_comes_near_its_targets(spark):
    pick = random.Random(3)
    rows = [(i, pick.choice(["b", "a", "é", "", None, "b", "b", "b"]), pick.randrange(40) if i % 50 else None) for i in range(3000)]
    rows += rows[:20]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("target", F.lit("clash"))
    got = mixture.mix(sized).apply(sized).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size or 0
    order = sorted((s for s in sizes if s is not None)) + [None]
    wanted = dict(zip(order, mixture.fill(np.array([sizes[s] for s in order], float), np.array([3.0, 1, 2, 3, 1]), 1.5 * sum(sizes.values()), 2.0)))
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.copies * (r["size"] or 0)
    assert all(abs(taken[s] - wanted[s]) <= 40 for s in order)
    again = mixture.mix(sized.repartition(5)).apply(sized)
    assert sorted((r.doc_id, r.copies) for r in again.collect()) == sorted((r.doc_id, r.copies) for r in got)
    assert mixture.mix(sized.limit(0)).apply(sized.limit(0)).collect() == []


def exact_groups(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: (F.length(text) % 3).cast("string")])
def test_exact_copies_stay_exact_when_digests_collide(spark, digest):
    texts = [*ODD_TEXTS, "b", "c", "a ", " a\t\n", "onetwothree", "one two\x0bthree", "ab", "ba", *["hot  copy"] * 40, "hotcopy"]
    got = exact_copies.exact_copies(table(spark, texts, digest="clash", file=1), digest=digest, bytes_per_batch=1).collect()
    assert {r.id: (r.keep_id, r.group_size, r.kept) for r in got} == exact_groups(texts)


def test_repeated_rows_leave_one(spark):
    rows = table(spark, ["same", "same", None]).unionAll(table(spark, ["same", "other", ""]))
    kept = exact_copies.drop_exact_copies(rows)
    assert kept.columns == rows.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(0, "same"), (1, "other")] and kept.count() == 3
    assert exact_copies.drop_exact_copies(rows.limit(0)).collect() == []


def near_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def test_near_copies_equal_all_pairs(spark, monkeypatch):
    """Made-up texts: chains of edits, so that groups hang together by links between neighbours only."""
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    pick = random.Random(5)
    texts = [*ODD_TEXTS, "ONE two THREE", "É é", "é É"]
    for length in (6, 40, 120, 200):
        chain = [[str(pick.randrange(10**6)) for _ in range(length)]]
        for _ in range(35):
            words = list(pick.choice(chain))
            words[pick.randrange(length)] = str(pick.randrange(10**6))
            chain.append(words)
        texts += [" ".join(words) for words in chain]
    pick.shuffle(texts)
    got = near_copies.near_copies(table(spark, texts, node="clash")).collect()
    assert sorted((r.id, r.n_shingles, r.component_id) for r in got) == [(i, *w) for i, w in enumerate(near_groups(texts))]


def test_strays_meet_every_member_once_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 20)
    rows = [(bytes([i // 256, i % 256]), 7, 0, 400, i % 20, b"", i > 99, 300) for i in range(400)]
    members = spark.createDataFrame(rows, "node binary, band long, at int, size long, block int, root binary, stray boolean, strays long")
    blocks, pairs = defaultdict(list), Counter()
    for r in near_copies._meetings(members).collect():
        blocks[r.block].append(r)
    for block in blocks.values():
        pairs.update((bytes(a.node), bytes(b.node)) for a in block if a.asks for b in block if b.home)
    assert max(map(len, blocks.values())) < 80
    assert len(pairs) == 300 * 400 and set(pairs.values()) == {1}


def test_dropping_near_copies_keeps_the_smallest_id(spark):
    texts = ["a b c d e f g", "x", None, "A b c  d e f g", "", "x"]
    kept = near_copies.drop_near_copies(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 4]
    assert near_copies.drop_near_copies(table(spark, texts).limit(0)).collect() == []


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    """Made-up texts: of 100 shingles, changing the last words leaves 90 (0.82) or 88 (0.79) in common."""
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words[:104 - n] + [f"{n}x{i}" for i in range(n)]) for n in (0, 10, 12)]
    kept = corpus_pipeline.drop_near_copies(spark, table(spark, [texts[0], texts[1], "other"]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert corpus_pipeline.drop_near_copies(spark, table(spark, [texts[0], texts[2]]), "").count() == 2


@pytest.mark.parametrize("similarity", [80, 85])
def test_bands_miss_less_than_one_pair_in_a_million(similarity):
    bands = near_copies.band_count(similarity)
    assert (1 - (similarity / 100) ** (2 * near_copies.PERMUTATIONS // bands)) ** bands < 1e-6


def test_jobs_read_whole_tables(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    size = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (jobs.shard_documents, jobs.encode_documents, jobs.mix_documents):
        assert job(spark, folder).count() == size
