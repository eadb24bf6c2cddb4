"""Exact top-k search by inner product with MaxScore pruning.

Components are query terms and the vectors' values at a component its postings. Vectors are
dealt to shards and queries to blocks; each pair of them is one task. A task knows how much each
component can add to a query's score. Components that together cannot lift a vector over the
query's k-th best score are not essential: the others are summed for every vector, and only
vectors that can still compete are looked up in the rest. The shards' best are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD, QUERIES = 16_384, 1_024


def search_shard(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors for one query, ties to smaller ids.

    ``postings`` holds a row of values per component, in the order of ``ids``. Vectors with the id
    ``own`` are left out.
    """
    ends = np.sort([query * postings.min(axis=1), query * postings.max(axis=1)], axis=0)
    gains = ends[1] - ends[0]
    terms = np.argsort(-gains, kind="stable")
    to_gain = np.append(np.cumsum(gains[terms][::-1])[::-1], 0.0)
    to_come = np.append(np.cumsum(ends[1][terms][::-1])[::-1], 0.0)
    # Some vectors scored in full give a score to beat.
    first = (query @ postings[:, :64 * k])[ids[:64 * k] != own]
    floor = np.partition(first, -k)[-k] if len(first) >= k else -np.inf
    essential = max(1, int(np.count_nonzero(to_gain[:-1] >= floor - ends[0].sum())))
    scores = query[terms[:essential]] @ postings[terms[:essential]]
    alive = np.flatnonzero((scores + to_come[essential] >= floor) & (ids != own))
    scores = scores[alive]
    for n, term in enumerate(terms[essential:], essential + 1):
        scores = scores + query[term] * postings[term, alive]
        compete = scores + to_come[n] >= floor
        alive, scores = alive[compete], scores[compete]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][best], scores[best]


def scaled(vector: Column | str) -> Column:
    """Components as floor(256 x), or null if the vector or a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of greatest inner product for each query.

    Both tables have an id and an array of whole numbers; products are exact below 2**53. A query is
    compared with every vector of its length but those of its own id, so it gets fewer than ``k`` if
    there are fewer. Ties go to smaller ids. Rows with a null id or vector, or an empty one, take no
    part; a vector that is there twice can be found twice, but a query
    that is there twice is answered once, by its least vector. Other columns are ignored.
    """
    def chosen(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("values"), F.size(vector).alias("width"))
        return rows.where("id is not null and width > 0")

    vectors, queries = chosen(vectors), chosen(queries).groupBy("id").agg(F.min(F.struct("values", "width")).alias("first")).select("id", "first.*")
    shards, blocks = -(-max(1, vectors.count()) // SHARD), -(-max(1, queries.count()) // QUERIES)

    def spread(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(held) and len(asked):
            ids = held["id"].to_numpy()
            postings = np.ascontiguousarray(held["values"].combine_chunks().flatten().to_numpy().reshape(len(held), -1).T)
            wanted = asked["values"].combine_chunks().flatten().to_numpy().reshape(len(asked), -1)
            for query, values in zip(asked["id"].to_pylist(), wanted):
                found, scores = search_shard(postings, ids, values, query, k)
                out += [(query, int(i), int(s)) for i, s in zip(found, scores)]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["shard", "block", "width"]
    found = (spread(vectors, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(spread(queries, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
