"""A uniform shuffle of a table into shards of exact sizes.

The partitions are stretches of the table's files, which stay the same however many executors
read them. How many rows each partition gives to each shard is drawn first, from the multivariate
hypergeometric distribution that a shuffle of all rows would follow. Each partition then deals
its rows out at random in just these numbers, the rows are exchanged once, and each shard is
put in random order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import small, stored

#: Largest number of rows for which numpy draws hypergeometric numbers.
LARGEST_DRAW = 10**9 - 1

#: Rows of a file that make a partition, the last one of a file excepted.
PARTITION = 1 << 17


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Sizes at most one apart."""
    return rows // shards + (np.arange(shards) < rows % shards)


def _draw(rng: np.random.Generator, room: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` go to each shard, given the rows that each still has room for.

    With more rows left than numpy can draw from, each of them is taken with the same chance, and the
    few that are then missing or too many are drawn one by one: every choice is still equally likely.
    """
    total = int(room.sum())
    if total <= LARGEST_DRAW:
        return rng.multivariate_hypergeometric(room, rows, method="marginals")
    taken = rng.binomial(room, rows / total)
    missing = rows - int(taken.sum())
    ends = np.cumsum(room - taken if missing > 0 else taken)
    places = rng.choice(int(ends[-1]), abs(missing), replace=False, shuffle=False)
    return taken + np.sign(missing) * np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(room))


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (first axis) gives to each shard (second axis)."""
    rng = np.random.default_rng(seed)
    room = shard_sizes(sum(rows), shards).astype(np.int64)
    matrix = np.zeros((len(rows), shards), np.int64)
    for i, n in enumerate(rows):
        matrix[i] = _draw(rng, room, n)
        room -= matrix[i]
    return matrix


@lru_cache(maxsize=2)
def _dealt(seed: int, part: int, counts: tuple[int, ...]) -> np.ndarray:
    """The shard of each row of a partition, in random order."""
    shards = np.arange(len(counts), dtype=np.int32)
    return np.random.default_rng([seed, part]).permutation(np.repeat(shards, counts))


def _partitions(rows: DataFrame) -> dict[tuple[str, int], int] | None:
    """Rows by file and number of the partition in it; None if ``rows`` are not all rows of stored files."""
    try:
        places = rows.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return None
    number = F.floor(F.col("row_index") / PARTITION).alias("number")
    found = places.groupBy("file_path", number).agg(F.count("*").alias("n"), F.max("row_index").alias("last")).collect()
    whole = all(r["last"] - r["number"] * PARTITION + 1 == r["n"] for r in found)
    return {(r["file_path"], r["number"]): r["n"] for r in sorted(found)} if whole else None


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 11, rows_per_task: int = 2_000) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps).

    Every arrangement is equally likely, and ``seed`` repeats it over the same files. Shard sizes
    are at most one apart. Rows that are not just a selection of columns from stored files are
    written to the shared folder first. All rows count, repeated ones too; columns named ``shard``
    or ``slot`` are replaced. One number per partition and shard is held on the driver.
    """
    counts = _partitions(rows)
    if counts is None:
        rows = stored(rows, "shards")
        counts = _partitions(rows)
    given = communication_matrix(list(counts.values()), shards, seed)
    parts = {place: (i, tuple(given[i].tolist())) for i, place in enumerate(counts)}

    @F.arrow_udf("struct<shard:int,at:long>")
    def deal(files: pa.Array, places: pa.Array) -> pa.Array:
        files, places = pc.dictionary_encode(files), np.asarray(places)
        names, of_file, numbers = files.dictionary.to_pylist(), np.asarray(files.indices), places // PARTITION
        shard, at = np.zeros(len(places), np.int32), np.zeros(len(places), np.int64)
        for f, number in set(zip(of_file.tolist(), numbers.tolist())):
            here = (of_file == f) & (numbers == number)
            part, sizes = parts[names[f], number]
            shard[here] = _dealt(seed, part, sizes)[places[here] % PARTITION]
            at[here] = part * PARTITION + places[here] % PARTITION
        return pa.StructArray.from_arrays([pa.array(shard), pa.array(at)], ["shard", "at"])

    ranges = max(1, -(-sum(counts.values()) // (shards * rows_per_task)))
    kept = [F.col(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    # The rows' own columns travel in one, so that none can clash with those needed here.
    dealt_rows = (rows.select(F.struct(*kept).alias("row"), deal("_metadata.file_path", "_metadata.row_index").alias("dealt"))
                  .select("row", "dealt.shard", F.col("dealt.at").alias("_at")).withColumn("_order", F.xxhash64(F.lit(seed), "_at"))
                  .withColumn("_range", F.pmod("_order", F.lit(ranges))))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt_rows.groupBy("shard", "_range").count().select(
        "shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_order", "_at"))
    return (dealt_rows.join(small(stored(starts, "shards")), ["shard", "_range"])
            .withColumn("slot", F.col("_start") + inside - 1).select("row.*", "shard", "slot"))
