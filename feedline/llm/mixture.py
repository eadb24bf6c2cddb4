"""Mixing sources to target weights without repeating any source beyond a number of epochs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import small, stored

#: Sources whose targets may be broadcast; with more, the join shuffles.
BROADCAST_SOURCES = 100_000
#: Documents, about, in a range of a source's random order; one range of each source is sorted in one task.
IN_RANGE = 4_096


def fill(sizes: np.ndarray, weights: np.ndarray, total: float, most_epochs: float) -> np.ndarray:
    """Targets in proportion to ``weights`` that sum to ``total``, none above ``most_epochs`` times its size.

    Sources above their limit are held there and the excess goes to the others by weight, again
    and again until none is above. If all are at their limit, the targets sum to less than ``total``.
    """
    limits = sizes * most_epochs
    held = np.zeros(len(sizes), bool)
    targets = np.zeros(len(sizes))
    while not held.all():
        left = max(0.0, total - limits[held].sum())
        targets = np.where(held, limits, left * np.where(held, 0.0, weights) / weights[~held].sum())
        over = ~held & (targets > limits)
        if not over.any():
            break
        held |= over
        targets = np.where(held, limits, targets)
    return targets


def cycling_weights(sources: int, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> np.ndarray:
    return np.resize(np.array(weights), sources)


def count_words(text: Column | str) -> Column:
    """Words of ``text``, separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Mixture:
    """A plan: each source's size, target and whole repetitions, and how far into a random order
    of its documents they are taken once more."""

    sources: DataFrame
    source: str
    order: Column

    def apply(self, documents: DataFrame) -> DataFrame:
        """``documents`` with ``source_size``, ``target`` and ``copies``, replacing columns of these names."""
        kept = [F.col(c) for c in documents.columns if c.lower() not in ("source_size", "target", "copies")]
        # The documents' own columns travel in one, so that none can clash with the plan's.
        rows = documents.select(F.struct(*kept).alias("row"), F.col(self.source).alias("of"), self.order.alias("place"))
        joined = rows.join(self.sources, F.col("of").eqNullSafe(F.col("_source")))
        once_more = F.coalesce(F.col("place") <= F.col("_bound"), F.lit(False)) | F.col("place").eqNullSafe(F.col("_filler"))
        return joined.select("row.*", "source_size", "target", (F.col("_whole") + once_more.cast("int")).alias("copies"))


def mix(sized: DataFrame, share: float = 1.5, most_epochs: float = 2.0, seed: int = 17, source: str = "source",
        size: str = "size", doc_id: str = "doc_id", weights: Callable[[int], np.ndarray] = cycling_weights) -> Mixture:
    """Plan a mix of ``share`` times all sizes that takes no document over ``most_epochs`` times.

    Sources are weighed in code-point order, null last, by ``weights(number of sources)``. Whole
    repetitions take every document of a source; the fraction left takes documents in an order
    drawn from ``seed`` and the id until the next would pass it, and one that fills what is still
    missing best. So a source's total comes within half a document of its target, reruns agree,
    and rows of a source that repeat an id are taken alike. Null sizes count as 0. ``sized`` is
    read several times; give a stored table without the texts. Sources, one row each, pass
    through the driver.
    """
    in_order = F.xxhash64(F.lit(seed), F.col(doc_id))
    rows = sized.select(F.col(source).alias("_source"), in_order.alias("_order"), F.coalesce(size, F.lit(0)).alias("_size"))
    # The leading bits of the 64 of a document's place name its range.
    bits = 64 - max(10, (sized.count() // IN_RANGE).bit_length())
    rows = rows.withColumn("_range", F.shiftright("_order", bits))
    ranges = stored(rows.groupBy("_source", "_range").agg(F.sum("_size").alias("_size")), "mixture")
    totals = sorted(ranges.groupBy("_source").agg(F.sum("_size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = np.array([r[1] for r in totals], np.float64)
    targets = fill(sizes, weights(len(sizes)), share * sizes.sum(), most_epochs)
    whole = np.minimum(np.floor(targets / np.maximum(sizes, 1.0)), np.floor(most_epochs))
    plan = sized.sparkSession.createDataFrame(
        [(r[0], int(r[1]), float(t), int(w), float(t - w * r[1])) for r, t, w in zip(totals, targets, whole)],
        "_source string, source_size long, target double, _whole int, _rest double")
    plan = F.broadcast(plan) if len(totals) <= BROADCAST_SOURCES else plan
    bounds = _bounds(rows, ranges, plan.select("_source", "_rest"), bits)
    sources = plan.join(bounds.withColumnRenamed("_source", "_s"), F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s", "_rest")
    return Mixture(F.broadcast(sources) if len(totals) <= BROADCAST_SOURCES else sources, source, in_order)


def _bounds(rows: DataFrame, ranges: DataFrame, rests: DataFrame, bits: int) -> DataFrame:
    """How each source's rest is made up: (_source, _bound, _filler).

    Taken are the documents whose place in the order is at most ``_bound``, the last at which
    their sum doesn't pass the rest, and the later one at ``_filler``, the nearest in size to what
    is still missing. Only the range of the order in which the sum passes the rest is sorted.
    """
    so_far = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    passed = ranges.withColumn("_before", F.coalesce(F.sum("_size").over(so_far), F.lit(0))).alias("a").join(
        rests.alias("b"), F.col("a._source").eqNullSafe(F.col("b._source"))).where(
        "_rest > 0 and _before <= _rest and _rest < _before + _size").selectExpr("a._source _s", "_range _r", "_before", "_rest")
    passed = stored(passed, "mixture")
    near = rows.join(small(passed), F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    places = near.groupBy("_source", "_order").agg(F.sum("_size").alias("_size"), F.first("_before").alias("_before"),
                                                   F.first("_rest").alias("_rest"))
    sums = Window.partitionBy("_source").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    taken = places.withColumn("_left", F.col("_rest") - F.col("_before") - F.sum("_size").over(sums)).where("_left >= 0")
    none = passed.select(F.col("_s").alias("_source"), (F.shiftleft("_r", bits) - 1).alias("_order"),
                         (F.col("_rest") - F.col("_before")).alias("_left"))
    bounds = stored(taken.select("_source", "_order", "_left").unionAll(none).groupBy("_source").agg(
        F.max(F.struct("_order", "_left")).alias("_last")).select(
        F.col("_source").alias("_s"), F.col("_last._order").alias("_bound"), F.col("_last._left").alias("_left")), "mixture")
    later = rows.join(small(bounds), F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_order") > F.col("_bound")))
    misses = F.abs(F.col("_size") - F.col("_left"))
    fillers = later.where(misses < F.col("_left")).groupBy("_s").agg(F.min(F.struct(misses.alias("_miss"), "_order")).alias("_best"))
    return bounds.alias("a").join(fillers.alias("b"), F.col("a._s").eqNullSafe(F.col("b._s")), "left").select(
        F.col("a._s").alias("_source"), "_bound", F.col("_best._order").alias("_filler"))
