"""Scalar column functions for message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard base64: groups of four alphabet characters, '=' padding only at
# the end. Java's decoder would also accept blanks, line breaks and missing
# padding, so the text is checked first. \z anchors at the very end.
_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def payload_to_text(c: Column) -> Column:
    """Binary key or value read as UTF-8 text, byte for byte; null stays null."""
    return c.cast("string")


def is_base64(c: Column) -> Column:
    return c.rlike(_BASE64)


def decode_base64(c: Column) -> Column:
    """Standard base64 text decoded to UTF-8 text; null when not valid base64."""
    return F.when(is_base64(c), F.try_to_binary(c, F.lit("base64")).cast("string"))


def json_value(c: Column, kind: T.StructType) -> Column:
    """The one JSON value that the whole text is, as ``kind``; null for anything else.

    Spark's parser ignores what follows the first value, so the text is read as the first of two elements
    of an array. The second holds the text's hash, which no text can hold itself: it is missing if the text
    closes the array, and comes later if the text is several values. The result has it as a further,
    empty field. The lambda refers to the parsed array, which is thus computed once.
    """
    mark = F.xxhash64(c)
    marked = T.ArrayType(T.StructType([*kind.fields, T.StructField("_mark", T.LongType())]))
    values = F.from_json(F.concat(F.lit("["), c, F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]")), marked)
    whole = F.filter(F.array(values), lambda v: (F.size(v) == 2) & (F.get(v, 1).getField("_mark") == mark))
    return F.get(F.get(whole, 0), 0)


def is_json(c: Column) -> Column:
    """True when the whole text is one JSON value."""
    mark = F.xxhash64(c).cast("string")
    values = F.from_json(F.concat(F.lit("["), c, F.lit(","), mark, F.lit("]")), T.ArrayType(T.StringType()))
    whole = F.filter(F.array(values), lambda v: (F.size(v) == 2) & (F.get(v, 1) == mark))
    return F.coalesce(F.size(whole) == 1, F.lit(False))


def is_json_object(c: Column) -> Column:
    """True when the whole text is one JSON object."""
    return is_json(c) & c.rlike(r"^[ \t\r\n]*\{")


def first_entry(entries: Column, field: str = "element") -> Column:
    """``field`` of an array's first struct; null for an empty or null array."""
    return F.get(entries, 0).getField(field)


def birth_year(birthday: Column) -> Column:
    """Text before the first '-', or the whole text; not validated as a year."""
    return F.substring_index(birthday, "-", 1)


def keyed_json(key: Column, *fields: str) -> tuple[Column, Column]:
    """(key, value) of a published record: value is the fields as a JSON object.

    Fields keep their order; null fields are left out; numbers stay numbers.
    """
    return key.alias("key"), F.to_json(F.struct(*fields)).alias("value")
