"""Quality grades of text by ordinal regression on hashed words and word shapes."""

from __future__ import annotations

import re
from collections import Counter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.linear_text import graded_sample, tail_chances, train

BUCKETS = 1 << 20

#: Letters become a or A and digits 0; other characters stay, so a word's shape keeps its symbols.
SHAPE = bytes(97 if 97 <= c <= 122 or c >= 128 else 65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else c
              for c in range(256))
RUNS = re.compile(rb"([aA0])\1+")
WORDS = re.compile(r"[^\W\d_]+").findall


def hashed_words_and_shapes(text: str) -> dict[str, float]:
    """Shares of lower-case words, of word shapes, of repeated words and of distinct words in ``text``, by hash bucket.

    Shares are smoothed by ten words, so that a short text shows little either way.
    """
    data = text.encode()
    words = data.split()
    size = len(words) + 10
    found = {shape: (n / size) ** 0.5 for shape, n in Counter(RUNS.sub(rb"\1", data.translate(SHAPE)).split()).items()}
    found[b"same word again"] = (sum(map(bytes.__eq__, words, words[1:])) / size) ** 0.5
    found[b"words seen before"] = ((len(words) - len(set(words))) / size) ** 0.5
    hashed: dict[str, float] = {}
    # Words have a seed of their own, as "a" is also a shape.
    for seed, values in enumerate((found, {word: (n / size) ** 0.5 for word, n in Counter(WORDS(text.lower())).items()})):
        for name, value in values.items():
            bucket = str(xxhash.xxh32_intdigest(name, seed) % BUCKETS)
            hashed[bucket] = hashed.get(bucket, 0.0) + value
    return hashed


def expected_grade(documents: DataFrame, graded: DataFrame, labels: DataFrame, grade: str = "quality",
                   rows_per_grade: int = 2_000, least_grade: int = 1, threshold: float = 0.5,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``expected_grade``, ``tail_chance`` and ``selected``.

    ``tail_chance`` is the chance that the grade is ``least_grade`` or more; documents with at
    least ``threshold`` of it are selected. The model is fitted on ``labels`` (id and grade) of
    the documents in ``graded``, at most ``rows_per_grade`` of each grade. A null text counts as
    empty. Columns of the three names are replaced; other columns and repeated rows stay as they
    are. Without labels the chance is 0.
    """
    weights, thresholds = train(graded_sample(graded, labels, grade, rows_per_grade, doc_id, text), hashed_words_and_shapes)
    scored = documents.withColumn("expected_grade", tail_chances(F.col(text), hashed_words_and_shapes, weights, thresholds))
    return (scored.withColumn("tail_chance", F.coalesce(F.try_element_at("expected_grade", F.lit(least_grade)), F.lit(0.0)))
            .withColumn("expected_grade", F.aggregate("expected_grade", F.lit(0.0), lambda a, b: a + b))
            .withColumn("selected", F.col("tail_chance") >= threshold))
