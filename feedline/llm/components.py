"""Connected components of a link table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import small, stored

#: Links of a node from which on its links stay where they are and its lowest neighbour is sent to them.
MANY = 1_000


def _spanning_stars(batches):
    """Links of one partition as (node, smallest node that these links lead to)."""
    root: dict = {}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            root.setdefault(a, a)
            root.setdefault(b, b)
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    found = [(x, find(x)) for x in root]
    found = [(x, r) for x, r in found if x != r]
    if found:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)


def _with_lowest(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """``links`` with ``low`` of their node ``a``; those of a node with very many are not brought together."""
    many = small(stored(lowest.where(F.col("n") > MANY).drop("n"), "components"))
    return links.join(many, "a", "left_anti").join(lowest.drop("n"), "a").unionByName(links.join(many, "a"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns of one type): the smallest node it reaches.

    Each partition first reduces its links to stars. Then rounds of star contraction run until
    nothing changes: every node hands its larger neighbours, then its smaller ones, to the smallest.
    The links are written to the shared folder after each round.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    links, before = stored(links.mapInArrow(_spanning_stars, links.schema), "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(links.select("b", "b").distinct())
        before = state
        both = links.unionAll(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), F.count("*").alias("n"))
        larger = _with_lowest(both.where("b > a"), lowest).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = stored(larger, "components")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        pairs = _with_lowest(larger, lowest)
        smaller = pairs.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.unionAll(pairs.select("a", F.col("low").alias("b"))).distinct(), "components")
