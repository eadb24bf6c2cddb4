"""Fitting an ordinal model on graded documents and scoring texts with it."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.ordinal import OrdinalModel, fit
from feedline.llm.tables import hand_over_few_texts

#: Features of a text with their values.
Features = Callable[[str], dict[str | int, float]]


def graded_sample(documents: DataFrame, labels: DataFrame, grade: str, rows_per_grade: int,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(grade, text) of at most ``rows_per_grade`` documents of each grade, chosen by a hash of the id.

    Null grades and grades below 0 are no training rows.
    """
    labels = labels.select(F.col(doc_id).alias("_id"), F.col(grade).cast("int").alias("grade"))
    top = labels.agg(F.max("grade")).first()[0]
    chosen = [labels.where(F.col("grade") == g).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_grade)
              for g in range((-1 if top is None else top) + 1)]
    picked = reduce(DataFrame.unionAll, chosen, labels.limit(0))
    docs = documents.select(F.col(doc_id).alias("_id"), F.coalesce(text, F.lit("")).alias("text"))
    return docs.join(F.broadcast(picked), "_id").select("grade", "text")


def train(sample: DataFrame, features: Features, least_texts: int = 3, l1: float = 0.02) -> tuple[dict[str | int, float], np.ndarray]:
    """Non-zero weights by feature, and the thresholds, fitted on (grade, text) rows.

    Features of fewer than ``least_texts`` rows are left out. The sample must fit the driver.
    """
    def rows(batches):
        for batch in batches:
            found = [features(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({
                "grade": batch.column("grade"),
                "names": pa.array([[str(k) for k in f] for f in found], pa.list_(pa.string())),
                "amounts": pa.array([list(f.values()) for f in found], pa.list_(pa.float64()))})

    hand_over_few_texts(sample.sparkSession)
    got = sample.mapInArrow(rows, "grade int, names array<string>, amounts array<double>").toArrow()
    grades = got["grade"].combine_chunks().to_numpy(zero_copy_only=False).astype(np.int64)
    names = got["names"].combine_chunks()
    rows_of = np.repeat(np.arange(len(grades)), np.asarray(names.value_lengths(), np.int64)) if len(grades) else np.zeros(0, np.int64)
    coded = pc.dictionary_encode(names.flatten())
    at, amounts = np.asarray(coded.indices, np.int64), np.asarray(got["amounts"].combine_chunks().flatten())
    common = np.bincount(at, minlength=len(coded.dictionary)) >= least_texts
    keep = common[at] if len(at) else np.zeros(0, bool)
    model: OrdinalModel = fit(rows_of[keep], at[keep], amounts[keep], grades, len(coded.dictionary), l1)
    used = np.flatnonzero(model.weights)
    return dict(zip(coded.dictionary.take(pa.array(used)).to_pylist(), model.weights[used].tolist())), model.thresholds


def tail_chances(text: Column | str, features: Features, weights: dict[str, float], thresholds: np.ndarray) -> Column:
    """P(grade > g) of each text for every threshold g, as an array; their sum is the expected grade."""
    model = OrdinalModel(np.zeros(0), thresholds)

    @F.arrow_udf("array<double>")
    def chances(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for i, t in enumerate(texts):
            found = features(t.as_py() or "")
            scores[i] = sum(weights[k] * found[k] for k in found.keys() & weights.keys())
        tails = model.tails(scores)
        ends = np.arange(len(texts) + 1, dtype=np.int32) * tails.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(tails.ravel()))

    return chances(text)
