"""How filters of a corpus interact: what each removes, repeats or loses at every place in every order.

Each filter is a stored table of the ids that fail it. What is left after some filters does not
depend on their order, so survivors are computed once per set of filters: left-anti joins with the
failing ids extend the sets one filter at a time. Left-semi joins of these survivors with
the next filter's ids give what it removes there, and with labelled ids what is lost by that.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def text_filters(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> dict[str, DataFrame]:
    """Ids of documents that fail each of five filters, as stored tables of one column ``id``.

    A: fewer than 200 words. B: fewer than half of the words differ. C: more than 2 percent of the
    characters are capitals A to Z. D: one of ``#$%&*|`` occurs. E: a smaller id has the same text.
    Null texts count as empty; other columns are ignored.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    measured = documents.select(F.col(doc_id).alias("id"), whole.alias("text"), words.alias("words"))
    measured = stored(measured.select(
        "id", F.size("words").alias("words"), F.size(F.array_distinct("words")).alias("distinct"), F.length("text").alias("chars"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"), F.col("text").rlike("[#$%&*|]").alias("marked"),
        F.sha2("text", 256).alias("digest")), "filters")
    first = measured.groupBy("digest").agg(F.min("id").alias("id"))
    fails = {
        "A": measured.where("words < 200"),
        "B": measured.where("100L * distinct < 50L * words"),
        "C": measured.where("100L * capitals > 2L * chars"),
        "D": measured.where("marked"),
        "E": measured.join(first, "id", "left_anti"),
    }
    return {name: stored(rows.select("id"), "filters") for name, rows in fails.items()}


def _survivors(rows: DataFrame, failing: dict[str, DataFrame], bits: dict[str, int]) -> DataFrame:
    """``rows`` that pass each set of filters, the set being the bits of ``passed``."""
    survivors = stored(rows.withColumn("passed", F.lit(0)), "survivors")
    for name, ids in failing.items():
        passing = survivors.join(ids, "id", "left_anti").withColumn("passed", F.col("passed").bitwiseOR(F.lit(bits[name])))
        survivors = survivors.unionByName(stored(passing, "survivors"))
    return survivors


def audit(rows: DataFrame, failing: dict[str, DataFrame], labelled: dict[str, DataFrame], part: Column | str, doc_id: str = "doc_id") -> DataFrame:
    """Counts for every part of ``rows``, order of the filters and step in it, zeros included.

    ``failing`` and ``labelled`` hold tables whose column ``id`` names rows that fail a filter or
    carry a label; ids may repeat there, and unknown ones are ignored. Filters have names of one
    letter. Returned are ``part`` (null becomes an empty text), ``filter_order``, ``step`` (from 1),
    ``kept`` (left after the step), ``removed`` (by it), ``redundant`` (fail its filter but were gone
    already), ``unique_fails`` (fail no other filter), a count ``<label>_lost`` of the removed rows per
    label, and ``shapley``, the filter's ``removed`` summed over all orders. Rows that repeat an id
    count each and share its fate; null ids fail nothing. An empty table gives no rows.
    """
    names = sorted(failing)
    bits = {name: 1 << i for i, name in enumerate(names)}
    survivors = _survivors(rows.select(F.col(doc_id).alias("id"), F.coalesce(part, F.lit("")).alias("part")), failing, bits)
    removals = stored(reduce(DataFrame.unionByName, [
        survivors.where(F.col("passed").bitwiseAND(F.lit(bits[name])) == 0).join(failing[name], "id", "left_semi")
        .withColumn("filter", F.lit(name)) for name in names]), "removals")

    place = ["part", "passed", "filter"]
    counts = removals.groupBy(place).agg(F.count("*").alias("removed"))
    for label, ids in labelled.items():
        lost = removals.join(ids, "id", "left_semi").groupBy(place).agg(F.count("*").alias(f"{label}_lost"))
        counts = counts.join(lost, place, "left")
    kept = survivors.groupBy("part", "passed").agg(F.count("*").alias("kept"))

    # Every filter at every place of every order, with the sets of filters before and after it.
    steps = [{"filter_order": "".join(order), "step": n, "filter": name, "passed": (before := sum(bits[x] for x in order[:n - 1])),
              "after": before | bits[name]} for order in permutations(names) for n, name in enumerate(order, 1)]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,filter:string,passed:int,after:int>>")
    every = kept.where("passed = 0").select("part", F.inline(steps))
    every = every.join(counts, place, "left").join(kept.withColumnRenamed("passed", "after"), ["part", "after"], "left")
    return _summed(every.fillna(0), len(names), list(labelled))


def _summed(every: DataFrame, filters: int, labels: list[str]) -> DataFrame:
    """Figures that compare a filter's removals over all its places: its first, its last and their sum."""
    of_filter = every.groupBy("part", "filter").agg(
        F.max(F.when(F.col("step") == 1, F.col("removed"))).alias("fails"),
        F.max(F.when(F.col("step") == filters, F.col("removed"))).alias("unique_fails"),
        F.sum("removed").alias("shapley"))
    return every.join(of_filter, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails",
        *[f"{label}_lost" for label in labels], "shapley")
