"""CSV files with a header, read under a declared schema.

Fields holding commas or quotes are quoted with quotes doubled inside
(RFC 4180); booleans are written ``TRUE``/``FALSE``; a null is an empty
field. Reading never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Blanks at either end of a field are data (names can end in blanks).
OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITING = {"nullValue": "", "emptyValue": '""'}
# A field without quotes and text is null, one of two quotes is empty text. The reader first gives
# the former this character, which no text holds.
READING = {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV with a header; booleans as TRUE/FALSE."""
    cols = [F.when(F.col(f.name), F.lit("TRUE")).when(~F.col(f.name), F.lit("FALSE")).alias(f.name)
            if isinstance(f.dataType, T.BooleanType) else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.options(**OPTIONS, **WRITING).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header under ``schema``; the header names must match the schema."""
    return (spark.read.schema(schema).options(**OPTIONS, **READING)
            .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))
