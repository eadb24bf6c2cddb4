"""Properties of the Arrow Avro codec, on generated records and byte strings."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedline.operators.avro import _Column, decode_body, encode_batch
from feedline.schemas import AvroRecord
from replay import decode

RECORD = AvroRecord("generated", 4242, (
    ("i", "int"), ("l", "long"), ("s", "string"), ("f", "float"),
    ("ni", ("null", "int")), ("ns", ("null", "string"))))
FIELDS = [(n, t if isinstance(t, str) else tuple(t)) for n, t in RECORD.fields]

ints = st.integers(-2**31, 2**31 - 1)
longs = st.integers(-2**63, 2**63 - 1)
texts = st.text(max_size=40)
floats = st.floats(width=32, allow_nan=False)
rows = st.lists(st.tuples(ints, longs, texts, floats, st.none() | ints, st.none() | texts),
                min_size=1, max_size=60)


def _arrays(batch):
    cols = list(zip(*batch))
    types = [pa.int32(), pa.int64(), pa.string(), pa.float32(), pa.int32(), pa.string()]
    return {name: pa.array(list(col), type=t) for (name, _), col, t in zip(RECORD.fields, cols, types)}


@settings(max_examples=150, deadline=None)
@given(rows)
def test_encode_then_decode_gives_the_rows_back(batch):
    messages = encode_batch(_arrays(batch), RECORD, len(batch))
    arrays, ok = decode_body(_Column(messages), RECORD)
    assert ok.all()
    for i, row in enumerate(batch):
        got = tuple(arrays[name][i].as_py() for name, _ in RECORD.fields)
        want = list(row)
        want[3] = struct.unpack("<f", struct.pack("<f", row[3]))[0]
        assert got == tuple(want)
        assert decode(messages[i].as_py(), RECORD.schema_id, FIELDS) == dict(zip([n for n, _ in FIELDS], want))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.binary(max_size=30), min_size=1, max_size=40), st.booleans())
def test_decoder_agrees_with_a_byte_reader_on_any_bytes(blobs, with_header):
    header = bytes([0]) + RECORD.schema_id.to_bytes(4, "big")
    messages = [header + b if with_header else b for b in blobs]
    arrays, ok = decode_body(_Column(pa.array(messages, type=pa.binary())), RECORD)
    for i, message in enumerate(messages):
        want = decode(message, RECORD.schema_id, FIELDS)
        assert bool(ok[i]) == (want is not None)
        if want is not None:
            got = {name: arrays[name][i].as_py() for name, _ in RECORD.fields}
            assert got.keys() == want.keys()
            for name in got:
                if isinstance(want[name], float) and np.isnan(want[name]):
                    assert np.isnan(got[name])
                else:
                    assert got[name] == want[name]
