"""Byte-level BPE encoding and decoding with a rank file's vocabulary.

The vocabulary becomes a SentencePiece BPE model written directly in that library's file
format: every token is a piece, its bytes mapped to 256 letters, scored by its negative
rank so that the lowest rank merges first; text is not normalised. Texts are split by the
vocabulary's pattern, each match is encoded on its own, and ids decode by looking up their
bytes. The ids equal those of the byte-pair merge that the rank file defines.
"""

from __future__ import annotations

import base64
import re
import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern that the byte-level vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same pattern for texts of Latin letters only, which the standard library splits twice as fast.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_PATTERN = (f"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                 f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
BEYOND_LATIN = "[^\x00-ɏ]"

#: Byte b stands for the letter U+0100 + b in pieces: none is white space or changes in UTF-8.
LETTERS = {b: 0x100 + b for b in range(256)}

#: Distinct matches remembered by a worker, and characters encoded at a time.
REMEMBERED, AT_ONCE = 150_000, 1_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank per line) in rank order, from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: a varint, a 32-bit float or length-delimited bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def piece_text(token: bytes) -> str:
    return token.decode("latin-1").translate(LETTERS)


def build_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the tokens' ranks; the id after them is unknown."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, piece_text(t).encode()) + _field(2, float(-i)) + _field(3, normal)
              for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, bpe) + _field(4, len(pieces))
    as_is = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, as_is)


class Codec:
    """Encodes and decodes Arrow arrays; remembers the ids of matches that it has met."""

    def __init__(self, tokens: list[bytes]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=build_model(tokens))
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.matches = regex.compile(SPLIT_PATTERN).findall
        self.latin_matches = re.compile(LATIN_PATTERN).findall
        self.beyond_latin = re.compile(BEYOND_LATIN).search
        self.tokens = pa.array(tokens, pa.large_binary())
        self.forget()

    def forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def learn(self, words: list[str]) -> None:
        """Number new words in order and append their ids."""
        encoded = self.model.encode([piece_text(w.encode()) for w in words], num_threads=1)
        # A match that is a token as a whole keeps its id, even if merges would not lead to it.
        for i, word in enumerate(words):
            whole = self.ranks.get(word.encode())
            if whole is not None:
                encoded[i] = [whole]
        self.seen.update(zip(words, range(len(self.seen), len(self.seen) + len(words))))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(x) for x in encoded]))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.int32))

    def split(self, text: str) -> list[str]:
        return self.matches(text) if self.beyond_latin(text) else self.latin_matches(text)

    def _encode(self, texts: list[str | None]) -> pa.Array:
        split = [self.split(t) if t else [] for t in texts]
        words = [w for ws in split for w in ws]
        if len(self.seen) > REMEMBERED:
            self.forget()
        if new := list(dict.fromkeys(w for w in words if w not in self.seen)):
            self.learn(new)
        at = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = ends[np.append(0, np.cumsum([len(ws) for ws in split], dtype=np.int64))]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; a null text has none."""
        done, some, size = [], [], 0
        for text in texts:
            some.append(text.as_py())
            size += len(some[-1] or "")
            if size >= AT_ONCE:
                done.append(self._encode(some))
                some, size = [], 0
        return pa.concat_arrays([*done, self._encode(some)])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; a null list gives none."""
        flat = ids.flatten()
        sizes = np.asarray(ids.value_lengths().fill_null(0))
        joined = self.tokens.take(flat)
        ends = np.frombuffer(joined.buffers()[1], np.int64, len(flat) + 1) if len(flat) else np.zeros(1, np.int64)
        offsets = ends[np.append(0, np.cumsum(sizes, dtype=np.int64))]
        data = joined.buffers()[2] if len(flat) else pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), data]).cast(pa.binary())


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...]) -> Codec:
    return Codec(list(tokens))


def encode(text: Column | str, tokens: list[bytes]) -> Column:
    """Token ids of ``text`` as an array of int; null counts as empty and gives an empty array."""
    vocabulary = tuple(tokens)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return _codec(vocabulary).encode(texts)

    return ids(text)


def decode(ids: Column | str, tokens: list[bytes]) -> Column:
    """The bytes that ``ids`` stand for; null and empty arrays give empty bytes."""
    vocabulary = tuple(tokens)

    @F.arrow_udf("binary")
    def text(lists: pa.Array) -> pa.Array:
        return _codec(vocabulary).decode(lists)

    return text(ids)
