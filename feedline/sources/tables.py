"""Reading the input tables under their declared schemas.

A folder of tables holds one Parquet table per name. The broker logs are
read with the topic record schema and the dimension tables with their own,
so nothing is inferred and a changed file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.schemas import BROKER_RECORD, RIDERSHIP_CURVE, RIDERSHIP_SEED, STOPS
from feedline.session import ensure_utc, exists, is_folder

LOGS = ("transit_log", "change_envelopes", "score_events")
SCHEMAS = {"stops": STOPS, "ridership_seed": RIDERSHIP_SEED, "ridership_curve": RIDERSHIP_CURVE,
           **{name: BROKER_RECORD for name in LOGS}}


def path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Table ``name`` under folder ``base``, with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(path(base, name))


def stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None,
           max_files_per_trigger: int | None = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Files of table ``name`` in ``folder`` as a stream, so many files or bytes at a time.

    ``folder`` is either a folder of segment files of the one table, or a
    folder of tables with ``file_glob`` naming the table's file. A limit in bytes takes the
    place of the one in files.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _place(spark: SparkSession, base: str, name: str) -> str:
    """Where table ``name`` lies: the folder ``<name>`` or ``<name>.parquet``, or one file of the latter name."""
    for place in (f"{base.rstrip('/')}/{name}", path(base, name)):
        if is_folder(spark, place):
            return place
    if not exists(spark, path(base, name)):
        raise FileNotFoundError(f"{base} holds neither {name} nor {name}.parquet")
    return path(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """What :func:`stream_table` streams, as a batch."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(_place(spark, base, name))


def stream_table(spark: SparkSession, base: str, name: str, **limits) -> DataFrame:
    """Table ``name`` under ``base`` as a stream of its own files."""
    place = _place(spark, base, name)
    if is_folder(spark, place):
        return stream(spark, place, name, **limits)
    return stream(spark, base.rstrip("/"), name, file_glob=f"{name}.parquet", **limits)
