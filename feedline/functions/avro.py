"""Column functions for the 5-byte header of registry-framed messages.

Message bodies are encoded and decoded in Arrow batches by
:mod:`feedline.operators.avro`; the header is plain bytes, built here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def header(schema_id: int | Column) -> Column:
    """Byte 0 then the schema id as 4 big-endian bytes."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    return F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(sid.cast("long")), 8, "0")))


def with_schema_id(message: Column, schema_id: Column) -> Column:
    """``message`` with its header's schema id replaced."""
    return F.concat(header(schema_id), F.substring(message, 6, 1 << 30))
