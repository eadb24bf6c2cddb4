"""Exact duplicates found by a stream whose keyed state remembers every text it has seen.

Texts are equal when they match after all white space is deleted. The stream's state keeps,
per digest and without expiry, how many rows had it and which row stays: its id and where its
text lies (file and row). The state is on disk (RocksDB) and backed by the checkpoint. Rows that
meet a digest already seen are then compared with the staying row's text byte by byte.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import small, stored, unused
from feedline.session import run_dir
from feedline.streaming.runner import run_available, state_store

PLACE = ["file", "row"]
#: Rows of one digest that are compared with the staying text in one task.
TOGETHER = 1_000


def without_space(text: Column | str) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(documents: DataFrame) -> DataFrame:
    """``documents`` as rows of files, so that a row can be found again."""
    try:
        documents.select("_metadata.row_index")
        return documents
    except AnalysisException:
        return stored(documents, "located")


def _placed(documents: DataFrame, *columns: Column) -> DataFrame:
    return documents.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), *columns)


def _keeper() -> Column:
    """The row that stays: most characters, then the smallest id, null last, then the first in storage."""
    return F.min(F.struct((-F.col("chars")).alias("rank"), F.col("id").isNull().alias("no_id"), "id", "file", "row"))


def remember(prints: DataFrame, bytes_per_batch: int = 64 << 30) -> DataFrame:
    """(digest, group_size, keeper) of a stored table of fingerprints, streamed through keyed state."""
    spark = prints.sparkSession
    folder = run_dir(spark, "exact-copies")
    stream = (spark.readStream.schema(prints.schema).option("maxBytesPerTrigger", bytes_per_batch)
              .parquet(prints.inputFiles()[0].rpartition("/")[0]))
    groups = stream.groupBy("digest").agg(F.count("*").alias("group_size"), _keeper().alias("keeper"))

    def changed(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.mode("overwrite").parquet(f"{folder}/groups/number={number}")

    # Without it, every partition's store reserves several MB of disk before it holds a row.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    with state_store(spark):
        run_available(groups.writeStream.outputMode("update").foreachBatch(changed)
                      .option("checkpointLocation", f"{folder}/state"))
    schema = f"digest string, group_size long, keeper {groups.schema['keeper'].dataType.simpleString()}, batch int"
    latest = spark.read.schema(schema).parquet(f"{folder}/groups/number=*").groupBy("digest").agg(
        F.max(F.struct("batch", "group_size", "keeper")).alias("last"))
    return latest.select("digest", "last.group_size", "last.keeper")


def exact_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256, bytes_per_batch: int = 64 << 30) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``file`` and ``row``.

    Of equal texts the row with the most characters stays, then the smallest id, then the first in
    storage, so exactly one row of a group has ``kept``, even if whole rows repeat. Null texts
    count as empty and are equal to each other and to blank ones. Ids may be of any type that can be ordered; null ones lose ties. Only the id
    and text columns are read; an empty table gives an empty result.
    """
    documents = _located(documents)
    letters = without_space(text)
    prints = stored(_placed(documents, F.col(doc_id).alias("id"), F.coalesce(F.length(text), F.lit(0)).alias("chars"),
                            digest(letters).alias("digest")), "fingerprints")
    if prints.isEmpty():
        return prints.selectExpr("id", "id keep_id", "0L group_size", "true kept", "digest", "file", "row")
    groups = stored(remember(prints, bytes_per_batch), "groups")
    hits = groups.where("group_size > 1").select("digest", F.col("keeper.file").alias("keeper_file"), F.col("keeper.row").alias("keeper_row"),
                                                 F.ceil(F.col("group_size") / TOGETHER).alias("parts"))
    texts = _placed(documents, letters.alias("letters")).withColumn("digest", digest(F.col("letters")))
    texts = texts.join(small(hits), "digest").withColumn("part", F.pmod(F.xxhash64(*PLACE), "parts"))
    # The staying text meets the others of a large group in several parts.
    first = texts.where("file = keeper_file and row = keeper_row").select(
        "digest", F.col("letters").alias("keeper_letters"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    differ = stored(texts.join(first, ["digest", "part"]).where("letters != keeper_letters").select("digest").distinct(), "collisions")
    keeper = F.col("keeper")
    placed = prints.join(groups, "digest")
    if not differ.isEmpty():
        placed = placed.join(differ, "digest", "left_anti").unionByName(_by_text(prints, texts.join(differ, "digest", "left_semi")))
    return placed.select("id", keeper["id"].alias("keep_id"), "group_size",
                         ((F.col("file") == keeper["file"]) & (F.col("row") == keeper["row"])).alias("kept"), "digest", *PLACE)


def _by_text(prints: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows of digests that different texts share, grouped by their whole texts instead."""
    rows = prints.join(texts.select("letters", *PLACE), PLACE)
    group = Window.partitionBy("digest", "letters")
    return rows.withColumn("group_size", F.count("*").over(group)).withColumn("keeper", _keeper().over(group)).drop("letters")


def drop_exact_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns unchanged."""
    documents = _located(documents)
    file, row = unused(documents, "_file"), unused(documents, "_row")
    dropped = exact_copies(documents, doc_id, text).where("not kept").select(F.col("file").alias(file), F.col("row").alias(row))
    here = documents.withColumns({file: F.col("_metadata.file_path"), row: F.col("_metadata.row_index")})
    return here.join(small(dropped), [file, row], "left_anti").select(documents.columns)
