"""Decoding of headered Avro messages into typed columns.

A message is byte 0, a 4-byte big-endian schema id, then the Avro binary body
of a flat record. The Spark Avro package is an optional install, so decoding
runs in ``mapInArrow``: each Arrow batch is decoded column by column with
numpy, field after field across all rows at once, so the Python cost is a
few array operations per field and batch, never a loop over rows.

A message decodes only when the header matches and the body parses exactly
to its end; anything else (truncated, wrong id, trailing bytes, an int that
overflows) gives ``ok = false`` and null fields, never an error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedline.schemas import AvroRecord

_PAD = 16  # zero bytes appended so look-ahead reads never leave the buffer


class _Column:
    """Raw buffers of one Arrow binary column."""

    def __init__(self, arr: pa.Array):
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        if not pa.types.is_large_binary(arr.type):
            arr = arr.cast(pa.large_binary())
        n = len(arr)
        self.n = n
        self.valid = (arr.is_valid().to_numpy(zero_copy_only=False)
                      if arr.null_count else np.ones(n, dtype=bool))
        bufs = arr.buffers()
        offsets = np.frombuffer(bufs[1], dtype=np.int64)[arr.offset:arr.offset + n + 1]
        raw = (np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None
               else np.zeros(0, dtype=np.uint8))
        self.data = np.concatenate([raw, np.zeros(_PAD, dtype=np.uint8)])
        self.start = offsets[:-1].astype(np.int64)
        self.end = offsets[1:].astype(np.int64)


def _varint(col: _Column, pos: np.ndarray, ok: np.ndarray, max_bytes: int):
    """Read one unsigned varint per row at ``pos``; returns (value, new pos)."""
    value = np.zeros(col.n, dtype=np.uint64)
    used = np.zeros(col.n, dtype=np.int64)
    active = ok.copy()
    for k in range(max_bytes):
        idx = pos + k
        inside = idx < col.end
        ok &= ~(active & ~inside)
        active &= inside
        byte = col.data[np.where(active, idx, 0)].astype(np.uint64)
        value |= np.where(active, (byte & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        used += active
        active &= (byte & np.uint64(0x80)) != 0
    ok &= ~active  # still continuing after the longest legal encoding
    return value, pos + used


def _zigzag(u: np.ndarray) -> np.ndarray:
    return ((u >> np.uint64(1)) ^ (np.uint64(0) - (u & np.uint64(1)))).view(np.int64)


def _read_long(col, pos, ok):
    u, pos = _varint(col, pos, ok, 10)
    return _zigzag(u), pos


def _read_int(col, pos, ok):
    u, pos = _varint(col, pos, ok, 5)
    ok &= u < np.uint64(1 << 32)
    return _zigzag(np.where(ok, u, np.uint64(0))), pos


def _read_string(col, pos, ok):
    length, pos = _read_long(col, pos, ok)
    # The length is compared with what is left: added to the place it could overflow.
    ok &= (length >= 0) & (length <= col.end - pos)
    length = np.where(ok, length, 0)
    return (pos, length), pos + length


def _read_float(col, pos, ok):
    ok &= pos + 4 <= col.end
    base = np.where(ok, pos, 0)
    raw = np.stack([col.data[base + i] for i in range(4)], axis=1)
    values = np.ascontiguousarray(raw).view("<f4").reshape(-1)
    return values, pos + 4


_READERS = {"int": _read_int, "long": _read_long, "float": _read_float, "string": _read_string}


def _string_array(col: _Column, spans, valid: np.ndarray) -> pa.Array:
    starts, lengths = spans
    lengths = np.where(valid, lengths, 0)
    offsets = np.zeros(col.n + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    gather = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1], dtype=np.int64)
    body = col.data[gather]
    bitmap = np.packbits(valid, bitorder="little")
    arr = pa.LargeStringArray.from_buffers(
        col.n, pa.py_buffer(offsets), pa.py_buffer(body.tobytes()),
        pa.py_buffer(bitmap.tobytes()), null_count=int(col.n - valid.sum()))
    return arr.cast(pa.string())


def _to_arrow(col: _Column, avro_type, values, valid) -> pa.Array:
    if avro_type == "string":
        return _string_array(col, values, valid)
    kinds = {"int": (np.int32, pa.int32()), "long": (np.int64, pa.int64()),
             "float": (np.float32, pa.float32())}
    np_type, pa_type = kinds[avro_type]
    return pa.array(values.astype(np_type), type=pa_type, mask=~valid)


def parse_body(col: _Column, record: AvroRecord):
    """Parse one headered record per row; returns ([(name, type, values, present)], ok)."""
    ok = col.valid & (col.end - col.start >= 5)
    head = np.where(ok, col.start, 0)
    schema_id = np.zeros(col.n, dtype=np.int64)
    for i in range(1, 5):
        schema_id = (schema_id << 8) | col.data[head + i].astype(np.int64)
    ok &= (col.data[head] == 0) & (schema_id == record.schema_id)
    pos = col.start + 5
    parsed = []
    for name, avro_type in record.fields:
        if isinstance(avro_type, (list, tuple)):
            branch, pos = _read_long(col, pos, ok)
            ok &= (branch == 0) | (branch == 1)
            present = ok & (branch == 1)
            inner = avro_type[1]
            sub_ok = present.copy()
            values, new_pos = _READERS[inner](col, pos, sub_ok)
            ok &= ~present | sub_ok
            pos = np.where(present, new_pos, pos)
            parsed.append((name, inner, values, present))
        else:
            values, pos = _READERS[avro_type](col, pos, ok)
            parsed.append((name, avro_type, values, None))
    ok &= pos == col.end
    return parsed, ok


def decode_body(col: _Column, record: AvroRecord) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Decode one headered record per row; returns (field arrays, ok mask)."""
    parsed, ok = parse_body(col, record)
    arrays = {}
    for name, avro_type, values, present in parsed:
        valid = ok if present is None else ok & present
        arrays[name] = _to_arrow(col, avro_type, values, valid)
    return arrays, ok


def decode_messages(df: DataFrame, key_record: AvroRecord | Sequence[AvroRecord],
                    value_record: AvroRecord | None, keep: Sequence[str],
                    key_column: str = "key", value_column: str = "value") -> DataFrame:
    """Decode headered Avro keys (and values) of ``df`` in ``mapInArrow``.

    ``key_record`` is one event-time key record, or several of them, in which
    case a key decodes under whichever schema id it carries. Output columns:
    ``keep`` unchanged, ``key_schema_id``, ``event_ms`` (the key's long),
    ``key_ok``, the value record's fields and ``value_ok`` (absent when
    ``value_record`` is None). Failed parts are null with their flag false.
    """
    key_records = [key_record] if isinstance(key_record, AvroRecord) else list(key_record)
    in_schema = df.select(*keep).schema
    fields = list(in_schema.fields) + [
        T.StructField("key_schema_id", T.IntegerType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("key_ok", T.BooleanType(), False),
    ]
    if value_record is not None:
        fields += list(value_record.spark_schema().fields)
        fields.append(T.StructField("value_ok", T.BooleanType(), False))
    out_schema = T.StructType(fields)
    arrow_schema = _arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            kcol = _Column(batch.column(key_column))
            event_ms = np.zeros(n, dtype=np.int64)
            key_ok = np.zeros(n, dtype=bool)
            key_id = np.zeros(n, dtype=np.int32)
            for rec in key_records:
                parsed, ok = parse_body(kcol, rec)
                event_ms = np.where(ok, parsed[0][2], event_ms)
                key_id = np.where(ok, rec.schema_id, key_id)
                key_ok |= ok
            columns = [batch.column(name).cast(arrow_schema.field(name).type) for name in keep]
            columns += [pa.array(key_id, mask=~key_ok, type=pa.int32()),
                        pa.array(event_ms, mask=~key_ok, type=pa.int64()),
                        pa.array(key_ok, type=pa.bool_())]
            if value_record is not None:
                vcol = _Column(batch.column(value_column))
                arrays, value_ok = decode_body(vcol, value_record)
                columns += [arrays[name] for name, _ in value_record.fields]
                columns.append(pa.array(value_ok, type=pa.bool_()))
            columns = [c.cast(f.type) for c, f in zip(columns, arrow_schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    needed = list(dict.fromkeys(list(keep) + [key_column] + (
        [value_column] if value_record is not None else [])))
    return df.select(*needed).mapInArrow(run, out_schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def decode_by_kind(df: DataFrame, kind_column: str,
                   kinds: dict[str, tuple[AvroRecord, AvroRecord]],
                   keep: Sequence[str], key_column: str = "key",
                   value_column: str = "value") -> DataFrame:
    """Decode a mixed log in one pass, each row under the schemas of its kind.

    ``kinds`` maps a kind to its (key record, value record). Output: ``keep``,
    ``kind_column``, ``ok`` (key and value both decode), ``event_ms`` (when the
    key decodes) and every value field of every kind, by name; fields of other
    kinds are null. Rows of a kind without schemas have ``ok = false``. Rows
    come out grouped by kind within each batch.
    """
    value_fields: dict[str, T.StructField] = {}
    for _, value_record in kinds.values():
        for field in value_record.spark_schema().fields:
            if field.name in value_fields and value_fields[field.name].dataType != field.dataType:
                raise ValueError(f"field {field.name} has two types")
            value_fields.setdefault(field.name, field)
    in_schema = df.select(*keep, kind_column).schema
    out_schema = T.StructType(list(in_schema.fields) + [
        T.StructField("ok", T.BooleanType(), False),
        T.StructField("event_ms", T.LongType())] + list(value_fields.values()))
    arrow_schema = _arrow_schema(out_schema)
    names = list(keep) + [kind_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.column(kind_column).dictionary_encode(null_encoding="encode")
            codes = np.asarray(kind.indices)
            for code, name in enumerate(kind.dictionary.to_pylist()):
                rows = np.flatnonzero(codes == code)
                part = batch.take(pa.array(rows))
                n = part.num_rows
                columns = {c: part.column(c) for c in names}
                fields = {}
                if name in kinds:
                    key_record, value_record = kinds[name]
                    parsed, key_ok = parse_body(_Column(part.column(key_column)), key_record)
                    arrays, value_ok = decode_body(_Column(part.column(value_column)), value_record)
                    fields.update(arrays)
                    ok = key_ok & value_ok
                    event_ms = pa.array(parsed[0][2], mask=~key_ok, type=pa.int64())
                else:
                    ok = np.zeros(n, dtype=bool)
                    event_ms = pa.nulls(n, type=pa.int64())
                columns["ok"] = pa.array(ok, type=pa.bool_())
                columns["event_ms"] = event_ms
                out = []
                for field in arrow_schema:
                    arr = fields.get(field.name, columns.get(field.name))
                    if arr is None:
                        arr = pa.nulls(n, type=field.type)
                    out.append(arr.cast(field.type))
                yield pa.RecordBatch.from_arrays(out, schema=arrow_schema)

    needed = list(dict.fromkeys(names + [key_column, value_column]))
    return df.select(*needed).mapInArrow(run, out_schema)


# --- encoding ---------------------------------------------------------------

def _varint_parts(u: np.ndarray):
    """(length, bytes[10, n]) of unsigned varints."""
    u = u.astype(np.uint64)
    length = np.ones(u.shape[0], dtype=np.int64)
    for k in range(1, 10):
        length += (u >> np.uint64(7 * k)) != 0
    parts = np.empty((10, u.shape[0]), dtype=np.uint8)
    for k in range(10):
        group = ((u >> np.uint64(7 * k)) & np.uint64(0x7F)).astype(np.uint8)
        parts[k] = np.where(k < length - 1, group | np.uint8(0x80), group)
    return length, parts


def _zigzag_encode(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.int64)
    return ((v << np.int64(1)) ^ (v >> np.int64(63))).view(np.uint64)


class _Field:
    """One field's encoded pieces for every row: sizes and a writer."""

    def __init__(self, sizes, write):
        self.sizes = sizes
        self.write = write


def _varint_field(values: np.ndarray) -> _Field:
    length, parts = _varint_parts(_zigzag_encode(values))

    def write(out, pos, rows):
        for k in range(10):
            m = rows & (k < length)
            out[pos[m] + k] = parts[k][m]
    return _Field(length, write)


def _string_field(arr: pa.Array) -> _Field:
    if not pa.types.is_large_string(arr.type):
        arr = arr.cast(pa.large_string())
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64)[arr.offset:arr.offset + n + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    starts, sizes = offsets[:-1], np.diff(offsets)
    prefix = _varint_field(sizes)

    def write(out, pos, rows):
        prefix.write(out, pos, rows)
        body = np.where(rows, sizes, 0)
        dst = np.repeat(pos + prefix.sizes - np.concatenate([[0], np.cumsum(body)[:-1]]), body) \
            + np.arange(body.sum(), dtype=np.int64)
        src = np.repeat(starts - np.concatenate([[0], np.cumsum(body)[:-1]]), body) \
            + np.arange(body.sum(), dtype=np.int64)
        out[dst] = data[src]
    return _Field(prefix.sizes + sizes, write)


def _float_field(values: np.ndarray) -> _Field:
    raw = np.ascontiguousarray(values.astype("<f4")).view(np.uint8).reshape(-1, 4)

    def write(out, pos, rows):
        for i in range(4):
            out[pos[rows] + i] = raw[rows, i]
    return _Field(np.full(values.shape[0], 4, dtype=np.int64), write)


def _plain_field(arr: pa.Array, avro_type: str) -> tuple[_Field, np.ndarray]:
    valid = (arr.is_valid().to_numpy(zero_copy_only=False) if arr.null_count
             else np.ones(len(arr), dtype=bool))
    if avro_type == "string":
        return _string_field(arr.fill_null("")), valid
    values = arr.fill_null(0).to_numpy(zero_copy_only=False)
    if avro_type == "float":
        return _float_field(values), valid
    return _varint_field(values), valid


def _union_field(arr: pa.Array, inner: str) -> _Field:
    value, present = _plain_field(arr, inner)

    def write(out, pos, rows):
        out[pos[rows]] = np.where(present[rows], 2, 0).astype(np.uint8)
        value.write(out, pos + 1, rows & present)
    return _Field(1 + np.where(present, value.sizes, 0), write)


def encode_batch(columns: dict[str, pa.Array], record: AvroRecord, n: int) -> pa.Array:
    """Headered Avro messages for ``n`` rows; null where a required field is null."""
    fields, ok = [], np.ones(n, dtype=bool)
    for name, avro_type in record.fields:
        arr = columns[name]
        if isinstance(arr, pa.ChunkedArray):
            arr = arr.combine_chunks()
        if isinstance(avro_type, (list, tuple)):
            fields.append(_union_field(arr, avro_type[1]))
        else:
            field, valid = _plain_field(arr, avro_type)
            fields.append(field)
            ok &= valid
    sizes = 5 + sum(f.sizes for f in fields)
    sizes = np.where(ok, sizes, 0)
    offsets = np.zeros(n + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), dtype=np.uint8)
    pos = offsets[:-1].copy()
    header = np.frombuffer(bytes([0]) + record.schema_id.to_bytes(4, "big"), dtype=np.uint8)
    for i in range(5):
        out[pos[ok] + i] = header[i]
    pos = pos + 5
    for field in fields:
        field.write(out, pos, ok)
        pos = pos + np.where(ok, field.sizes, 0)
    bitmap = np.packbits(ok, bitorder="little")
    arr = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), n, [pa.py_buffer(bitmap.tobytes()), pa.py_buffer(offsets),
                               pa.py_buffer(out.tobytes())], null_count=int(n - ok.sum()))
    return arr.cast(pa.binary())


def encode_messages(df: DataFrame, key_record: AvroRecord, value_record: AvroRecord | None,
                    keep: Sequence[str], key_columns: dict[str, str] | None = None) -> DataFrame:
    """Adds ``key`` and ``value``: headered Avro messages of each row, in ``mapInArrow``.

    ``key_columns`` maps the key record's fields to input columns (default:
    same names); value fields are read from same-named columns. Output
    columns: ``keep``, then ``key`` and ``value`` (absent without a value record).
    """
    key_columns = key_columns or {}
    key_inputs = {name: key_columns.get(name, name) for name, _ in key_record.fields}
    value_inputs = [name for name, _ in value_record.fields] if value_record else []
    needed = list(dict.fromkeys(list(keep) + list(key_inputs.values()) + value_inputs))
    source = df.select(*needed)
    fields = [source.schema[c] for c in keep] + [T.StructField("key", T.BinaryType())]
    if value_record is not None:
        fields.append(T.StructField("value", T.BinaryType()))
    out_schema = T.StructType(fields)
    arrow_schema = _arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            cols = [batch.column(c) for c in keep]
            cols.append(encode_batch({f: batch.column(c) for f, c in key_inputs.items()},
                                     key_record, n))
            if value_record is not None:
                cols.append(encode_batch({f: batch.column(f) for f in value_inputs}, value_record, n))
            cols = [c.cast(f.type) for c, f in zip(cols, arrow_schema)]
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return source.mapInArrow(run, out_schema)
