"""Conversations as training text that reads back into exactly the same turns.

A template marks each turn with control strings. A deterministic parser reads rendered text: a turn's
text goes on to the next control string, and a backslash makes the character after it plain text. Every
turn is rendered as it is and parsed again. Where the parser disagrees, the content that it stumbled over
is escaped, until both are identical. So no text can pose as a turn, and nothing else is changed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from feedline.llm.tables import in_order

ESCAPE = "\\"
#: Opening and closing control strings by role.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
#: Any other role is named between the first two; its text ends at the third.
NAME, TEXT, END = "<<ROLE>>", "<<TEXT>>", "<</TEXT>>"
OPENED = {opening: (role, closing) for role, (opening, closing) in MARKS.items()}
CONTROL = re.compile("|".join(map(re.escape, sorted([*OPENED, *(c for _, c in MARKS.values()), NAME, TEXT, END], key=len, reverse=True))))
STOP = re.compile(re.escape(ESCAPE) + "(?:.|$)|" + CONTROL.pattern, re.S)
ESCAPED = re.compile(re.escape(ESCAPE) + "(.)", re.S)
#: Characters after which a long conversation goes on in another row.
PART = 4 << 20


@dataclass(frozen=True)
class Turn:
    role: str
    text: str
    #: Where its text, still escaped, lies in the rendered conversation.
    start: int
    end: int


def plain(rendered: str) -> str:
    return ESCAPED.sub(r"\1", rendered)


def _field(rendered: str, start: int) -> tuple[int, str]:
    """Where the text that begins at ``start`` ends, and the control string found there; empty at the end."""
    for found in STOP.finditer(rendered, start):
        if not found[0].startswith(ESCAPE):
            return found.start(), found[0]
    return len(rendered), ""


def parse(rendered: str) -> Iterator[Turn]:
    """The turns of a rendered conversation; raises ValueError where it is not one."""
    at = 0
    while at < len(rendered):
        opening = CONTROL.match(rendered, at)
        opening = opening[0] if opening else ""
        at += len(opening)
        if opening == NAME:
            end, found = _field(rendered, at)
            role, closing = plain(rendered[at:end]), END
            if found != TEXT:
                raise ValueError(f"no text follows the role at {at}")
            at = end + len(TEXT)
        elif opening in OPENED:
            role, closing = OPENED[opening]
        else:
            raise ValueError(f"no turn begins at {at}")
        end, found = _field(rendered, at)
        if found != closing:
            raise ValueError(f"the turn at {at} does not end with {closing}")
        yield Turn(role, plain(rendered[at:end]), at, end)
        at = end + len(closing)


def _written(text: str, closing: str) -> str:
    """``text`` with just those of its strings escaped over which the parser stumbles."""
    stumbles: list[str] = []
    while True:
        written = re.sub("|".join(map(re.escape, stumbles)), lambda m: ESCAPE + m[0], text) if stumbles else text
        end, found = _field(written + closing, 0)
        if (end, found) == (len(written), closing) and plain(written) == text:
            return written
        # What the parser took for something else: a control string, or else a backslash.
        new = found and end < len(written) and found in text and found not in stumbles
        stumbles.append(found if new else ESCAPE)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as the template writes it, and where its text begins and ends."""
    if role in MARKS:
        opening, closing = MARKS[role]
    else:
        opening, closing = NAME + _written(role, TEXT) + TEXT, END
    written = _written(text, closing)
    return opening + written + closing, len(opening), len(opening) + len(written)


def format_conversations(turns: DataFrame, learn: str = "assistant", conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text", part_chars: int = PART) -> DataFrame:
    """(conv_id, part, text, loss): every conversation as training text with the spans to learn from.

    Turns go by number, nulls first, then by role and text; repeated rows are repeated turns. Null
    roles and texts count as empty, and rows with a null id form one conversation. ``loss`` holds start and
    end, in characters of ``text``, of each text whose role is ``learn``, without its marks. After
    ``part_chars`` characters a conversation goes on in a row with the next ``part``, so that one of
    any length takes bounded memory. Other columns are ignored.
    """
    kind = turns.schema[conv_id].dataType
    rows = in_order(turns.select(conv_id, turn, role, text).toDF("conv_id", "turn", "role", "text"), "conv_id", "turn", "role", "text")
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, size, pieces, loss = None, 0, 0, None, []
        done: list[tuple] = []

        def finished() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 4
            rows = pa.record_batch([pa.array(c, k) for c, k in zip(columns, (id_type, pa.int32(), pa.string(), span))],
                                   ["conv_id", "part", "text", "loss"])
            done.clear()
            return rows

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for conversation, said_by, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if pieces and (conversation != own or size >= part_chars):
                    done.append((own, part, "".join(pieces), loss))
                    part, size, pieces, loss = part + 1 if conversation == own else 0, 0, [], []
                own, pieces = conversation, pieces or []
                rendered, start, end = render(said_by or "", said or "")
                if said_by == learn:
                    loss.append({"start": size + start, "end": size + end})
                pieces.append(rendered)
                size += len(rendered)
            yield finished()
        if pieces:
            done.append((own, part, "".join(pieces), loss))
            yield finished()

    return rows.mapInArrow(write, f"conv_id {kind.simpleString()}, part int, text string, loss array<struct<start:int,end:int>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the rendered conversations say, one row per conversation.

    Their texts are parsed again: ``n_turns``; ``turns_sha256`` over role and text, a line break after
    each; ``loss_chars`` and ``loss_sha256`` of the plain text in the loss spans; ``formatted_chars``.
    Raises ValueError for text that is not a conversation.
    """
    kind = formatted.schema["conv_id"].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, begun, id_type = None, False, None
        counts, said, learned = [0, 0, 0], hashlib.sha256(), hashlib.sha256()
        done: list[tuple] = []

        def rows() -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * 6
            kinds = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        def finished() -> tuple:
            return conversation, counts[0], said.hexdigest(), counts[1], learned.hexdigest(), counts[2]

        for batch in batches:
            id_type = batch.schema.field("conv_id").type
            for own, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss"))):
                if begun and own != conversation:
                    done.append(finished())
                    counts, said, learned = [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                conversation, begun = own, True
                counts[2] += len(text)
                for turn in parse(text):
                    counts[0] += 1
                    said.update(f"{turn.role}\n{turn.text}\n".encode())
                for span in loss:
                    learn = plain(text[span["start"]:span["end"]])
                    counts[1] += len(learn)
                    learned.update(learn.encode())
            yield rows()
            done.clear()
        if begun:
            done.append(finished())
            yield rows()

    return in_order(formatted, "conv_id", "part").mapInArrow(
        read, f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
