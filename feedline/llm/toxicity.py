"""Severity grades of toxic text by ordinal regression on the words that occur in it."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.linear_text import graded_sample, tail_chances, train

WORDS = re.compile(r"[^\W\d_]+").findall
STEM = 5


def words_and_stems(text: str) -> dict[str, float]:
    """The distinct lower-case words of ``text`` and the first letters of longer ones.

    They count once however often they occur: one insult makes a long text as toxic as a short one.
    """
    words = set(WORDS(text.lower()))
    return dict.fromkeys(words | {w[:STEM] + "-" for w in words if len(w) > STEM}, 1.0)


def severity(documents: DataFrame, graded: DataFrame, labels: DataFrame, grade: str = "toxic",
             rows_per_grade: int = 2_000, threshold: float = 0.5, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``documents`` with ``severity``, ``grade_chances`` and ``toxic``.

    ``severity`` is the expected grade, ``grade_chances`` the chance of exceeding each grade,
    and ``toxic`` says whether the chance of any grade above 0 reaches ``threshold``. The model
    is fitted on ``labels`` (id and grade, 0 for harmless) of the documents in ``graded``, at most
    ``rows_per_grade`` of each grade. A null or empty text has no words, and gets what the model
    gives a text without signs. Columns of the three names are replaced; other columns and
    repeated rows stay as they are. Without labels nothing is toxic.
    """
    weights, thresholds = train(graded_sample(graded, labels, grade, rows_per_grade, doc_id, text), words_and_stems)
    chances = F.col("grade_chances")
    return (documents.withColumn("grade_chances", tail_chances(F.col(text), words_and_stems, weights, thresholds))
            .withColumn("severity", F.aggregate(chances, F.lit(0.0), lambda a, b: a + b))
            .withColumn("toxic", chances[0] >= threshold))
