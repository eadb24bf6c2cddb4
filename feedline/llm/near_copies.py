"""Near-duplicates by min-max hashing of word shingles, confirmed on whole shingle sets.

Each permutation of a document's shingles gives two signature values, the minimum and the
maximum, so 96 hashes per shingle make a signature of 192. Documents that agree in one of the
bands of a few values are compared: 32 bands of six from a least similarity of 0.85 on, 48 of four
below. A pair at the least similarity is missed by all bands with a chance below one in a
million. Equal sets are one node, so copies cost nothing further.

Buckets may hold any share of the documents, so their pairs are never listed. Blocks of a
bucket give a spanning forest of their members by signature similarity, whose links are
confirmed; then only members outside the bucket's largest component are compared with the
others, a block of these with a block of those at a time. Confirmation is exact: it intersects the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.components import components
from feedline.llm.tables import hand_over_few_texts, small, stored, unused

SHINGLE, PERMUTATIONS = 5, 96
#: Members of a bucket that one task compares at a time.
BLOCK = 1_000
#: Signature similarity below the least similarity at which a pair is still confirmed: five
#: standard deviations of the estimate at 0.8.
MARGIN = 0.145

_random = np.random.default_rng(20)
_ODD = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = _random.integers(0, 1 << 63, (PERMUTATIONS // 2, 7), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Words(dict):
    """64-bit hashes of words, remembered while there are not too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_words = _Words()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word sequences of ``text``; of all its words if fewer.

    Only A-Z are lower-cased, and only ASCII white space separates words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    count = len(words) - width + 1
    return np.unique(_mixed(sum(hashes[k:k + count] * _PLACE[k] for k in range(width)) + np.uint64(width)))


def signature(found: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the shingles under every permutation."""
    low, high = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(found), 4096):
        permuted = (found[start:start + 4096] * _ODD[:, None]) >> np.uint64(32)
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_count(similarity: int) -> int:
    """Bands that miss a pair at ``similarity`` percent with a chance below one in a million."""
    return 32 if similarity >= 85 else 48


def _prints(bands: int):
    """Size, digest, band keys and short signature of each text's shingle set."""
    each = PERMUTATIONS // bands

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                sizes, nodes, marks = [], [], []
                for text in batch.column(1):
                    found = shingles(text.as_py())
                    sizes.append(len(found))
                    nodes.append(xxhash.xxh3_128_digest(found.tobytes()))
                    marks.append(signature(found))
                marks = np.array(marks, np.uint64).reshape(-1, 2 * PERMUTATIONS)
                values = np.concatenate([marks[:, :PERMUTATIONS].reshape(-1, bands, each), marks[:, PERMUTATIONS:].reshape(-1, bands, each)], axis=2)
                keys = _mixed(_BAND[:bands, 6] + sum(_mixed(values[:, :, k] * _BAND[:bands, k]) * _BAND[:bands, k] for k in range(2 * each)))
                yield pa.record_batch({
                    "id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.binary()),
                    "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel().view(np.int64)),
                    "mark": pa.array([m.tobytes() for m in marks.astype(np.uint8)], pa.binary())})
    return prints


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            found = [shingles(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.record_batch({"node": pa.array(map(xxhash.xxh3_128_digest, found), pa.binary()), "shingles": pa.array(found, pa.binary())})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal ``band`` and ``block``, which the partition holds one after the other."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if not len(table):
            continue
        keys = np.stack([table["band"].to_numpy(), table["block"].to_numpy()])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        table = table.combine_chunks()
        for start, end in zip(starts[:-1], starts[1:]):
            yield table.slice(start, end - start)
        rest = table.slice(starts[-1])
    if rest is not None:
        yield rest


def _marks(block: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(block["mark"].to_pylist()), np.uint8).reshape(len(block), -1)


def _pairs(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([min(p) for p in found], pa.binary()), pa.array([max(p) for p in found], pa.binary())], ["a", "b"])


def _forest(least: float):
    """Pairs that span each block by greatest signature similarity, where that reaches ``least``."""
    def pairs(batches):
        found = []
        for block in _blocks(batches):
            nodes, marks = block["node"].to_pylist(), _marks(block)
            best, nearest = np.full(len(nodes), -1.0), np.zeros(len(nodes), np.int64)
            left, at = np.ones(len(nodes), bool), 0
            for _ in range(len(nodes) - 1):
                left[at] = False
                alike = (marks == marks[at]).mean(axis=1)
                closer = left & (alike > best)
                best[closer], nearest[closer] = alike[closer], at
                at = int(np.argmax(np.where(left, best, -2.0)))
                if best[at] >= least:
                    found.append((nodes[at], nodes[nearest[at]]))
            if len(found) >= 10_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)
    return pairs


def _strays(block: pa.Table, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each member outside the bucket's largest component, with those of other components it may be linked to.

    Of the buckets that a pair shares, only the first names it.
    """
    marks, bands = _marks(block), block["bands"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    nodes = np.array([int.from_bytes(n) for n in block["node"].to_pylist()], object)
    roots = np.unique(np.array(block["root"].to_pylist(), object), return_inverse=True)[1]
    stray, home, at = np.asarray(block["stray"]), np.flatnonzero(np.asarray(block["home"])), block["at"][0].as_py()
    for i in np.flatnonzero(np.asarray(block["asks"])):
        near = home[(roots[home] != roots[i]) & (~stray[home] | (nodes[home] > nodes[i]).astype(bool))]
        near = near[(marks[near] == marks[i]).mean(axis=1) >= least]
        yield i, near[(bands[near] == bands[i]).argmax(axis=1) == at]


def _needed(least: float):
    """The members that some pair to confirm is made of."""
    def members(batches):
        for block in _blocks(batches):
            needed = np.zeros(len(block), bool)
            for i, near in _strays(block, least):
                needed[near], needed[i] = True, needed[i] or len(near) > 0
            yield from block.filter(pa.array(needed)).drop_columns(["mark", "bands"]).to_batches()
    return members


def _stray_links(least: float, similarity: int):
    """Links of strays, confirmed on the sets that the block's rows carry."""
    def links(batches):
        for block in _blocks(batches):
            nodes, found = block["node"].to_pylist(), []
            sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            for i, near in _strays(block, least):
                near = near[100 * np.minimum(sizes[near], sizes[i]) >= similarity * np.maximum(sizes[near], sizes[i])]
                if len(near):
                    theirs = np.concatenate([sets[j] for j in near])
                    same = sets[i][np.minimum(np.searchsorted(sets[i], theirs), sizes[i] - 1)] == theirs
                    common = np.add.reduceat(same, np.append(0, np.cumsum(sizes[near])[:-1]), dtype=np.int64)
                    linked = 100 * common >= similarity * (sizes[near] + sizes[i] - common)
                    found += [(nodes[i], nodes[j]) for j in near[linked]]
            yield _pairs(found)
    return links


def _meetings(members: DataFrame) -> DataFrame:
    """``members`` of buckets, once for each ``block`` in which a block of strays meets a block of all members.

    In each, the strays that ask are compared with the members at home there.
    """
    blocks, strays = F.ceil(F.col("size") / BLOCK), F.ceil(F.col("strays") / BLOCK)
    own = F.pmod(F.xxhash64("band", "node"), strays)
    at_home = F.transform(F.sequence(F.lit(0).cast("long"), strays - 1), lambda s: s * blocks + F.col("block"))
    asking = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: own * blocks + b)
    met = members.withColumn("to", F.explode(F.when(F.col("stray"), F.array_union(at_home, asking)).otherwise(at_home)))
    return met.select("node", "band", "at", F.col("to").alias("block"), "root", "stray",
                      (F.col("stray") & (F.floor(F.col("to") / blocks) == own)).alias("asks"),
                      (F.col("to") % blocks == F.col("block")).alias("home"))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs whose sets share at least ``similarity`` percent of their union."""
    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            if 100 * min(len(a), len(b)) < similarity * max(len(a), len(b)):
                out.append(False)
                continue
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= similarity * (len(both) - common))
        return pa.array(out, pa.bool_())

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").where(linked("set_a", "set_b")).select("a", "b")


def near_copies(documents: DataFrame, similarity: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``.

    Documents are linked whose shingle sets share at least ``similarity`` (80 to 100) percent of their
    union; ``component_id`` is the smallest id that links lead to. A null or empty text has no
    shingles, no links and its own id. A null id counts as the largest. Rows that repeat an id stay
    rows of their own. Only the id and text columns are read.
    """
    hand_over_few_texts(documents.sparkSession)
    least = similarity / 100 - MARGIN
    documents = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = documents.schema["id"].dataType.simpleString()
    prints = stored(documents.mapInArrow(_prints(band_count(similarity)), f"id {kind}, n_shingles long, node binary, bands array<long>, mark binary"), "prints")
    sets_of = prints.where("n_shingles > 0").groupBy("node")
    nodes = stored(sets_of.agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "bands", "mark")).alias("first")).select("node", "first.*"), "nodes")

    keys = nodes.select("node", F.posexplode("bands").alias("at", "band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    home = F.pmod(F.xxhash64("node", "band"), F.ceil(F.col("size") / BLOCK)).cast("int")
    members = stored(keys.join(shared, "band").withColumn("block", home), "members")
    met = stored(members.select("node").distinct().join(nodes, "node").select("node", "id", "mark", "bands"), "met")
    texts = documents.join(small(met.select(F.col("id").alias("_id"))), F.col("id").eqNullSafe(F.col("_id")))
    sets = stored(texts.select("text").mapInArrow(_sets, "node binary, shingles binary").dropDuplicates(["node"]), "sets")

    def together(rows: DataFrame, *details: DataFrame) -> DataFrame:
        for detail in details:
            rows = rows.join(detail, "node")
        return rows.repartition("band", "block").sortWithinPartitions("band", "block")

    pairs = together(members, met.select("node", "mark")).mapInArrow(_forest(least), "a binary, b binary").distinct()
    links = stored(_confirmed(pairs, sets, similarity), "links")
    roots = components(links)
    # The only pair of a bucket of two has been compared by now.
    placed = stored(members.where("size > 2").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    parts = placed.groupBy("band", "root").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("band").agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("roots"), F.sum("n").alias("all")).where("roots > 1")
    mains = mixed.select("band", F.col("most.root").alias("main"), (F.col("all") - F.col("most.n")).alias("strays"))
    spread = _meetings(placed.join(mains, "band").withColumn("stray", F.col("root") != F.col("main")))
    marks = met.select("node", "mark", "bands")
    needed = stored(together(spread, marks).mapInArrow(_needed(least), spread.schema), "needed")
    more = stored(together(needed, marks, sets).mapInArrow(_stray_links(least, similarity), "a binary, b binary"), "links")
    roots = components(links.unionAll(more)) if not more.isEmpty() else roots

    groups = nodes.select("node", "id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = stored(groups.groupBy("root").agg(F.min("id").alias("component_id")), "groups")
    named = groups.join(first, "root").select("node", "component_id")
    return prints.select("id", "n_shingles", "node").join(named, "node", "left").select(
        "id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_near_copies(documents: DataFrame, similarity: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with the smallest id of each group of near-duplicates, all columns unchanged.

    Rows that repeat a staying id stay too; drop exact copies first.
    """
    dropped = near_copies(documents, similarity, doc_id, text).where("id != component_id or id is null and component_id is not null")
    gone = unused(documents, "_id")
    dropped = stored(dropped.select(F.col("id").alias(gone)).distinct(), "dropped")
    return documents.join(small(dropped), F.col(doc_id).eqNullSafe(F.col(gone)), "left_anti")
