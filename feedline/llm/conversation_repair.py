"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A conversation is right if its roles read: at most one system turn, then user and assistant in turn,
ending with the assistant; an empty one is right too. Turns can be kept, given another role or
deleted, and empty ones inserted, each at a cost. Iterative-deepening A* finds the cheapest edits:
a depth-first search, in the order of the edits' letters, goes as deep as a bound on the cost allows, and
the bound rises to the least cost that was cut off. What a place in the conversation has been found to cost at
least is remembered, so no search there is repeated in vain. The search sees one letter per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import in_order, stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Added for a turn that is cut off and stays.
CUT_OFF = 1
#: What was written last: nothing, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The user or assistant turn that must follow, and the turns of the source that may.
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
FITS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: A turn's letter if it must go, and if its role is none of the three. Capitals and ``!`` are cut off.
GONE, OTHER, OTHER_CUT_OFF = "-?!"
SPACE = r"\x20\x09-\x0D"


def _least_costs(turns: str) -> list[list[int]]:
    """A lower bound, by what was written last and the next turn, on the cost of the rest.

    Turns that must go or change role cost that much, and so does every second one in a row of
    turns with the same role. A leading system turn may stay.
    """
    rest, run, role = [0], 0, ""
    for turn in reversed(turns):
        kind = turn.lower()
        if kind in "ua":
            run = run + 1 if kind == role else 1
            role = kind
            cost = COST[REROLE] * (run % 2 == 0)
        elif turn != GONE:
            run, role, cost = 0, "", COST[REROLE]
        else:
            cost = COST[DELETE]
        rest.append(rest[-1] + cost + CUT_OFF * (turn == OTHER_CUT_OFF or turn.isupper()))
    rest.reverse()
    last_system = turns.lower().rfind("s")
    least = [[cost - COST[REROLE] * (i <= last_system) for i, cost in enumerate(rest)], *(rest.copy() for _ in range(3))]
    least[SYSTEM][-1], least[USER][-1] = 2 * COST[INSERT], COST[INSERT]
    return least


def _edits(turns: str, last: int, at: int) -> list[tuple[str, int, int, int]]:
    """Possible edits by letter: each with its cost, what it writes last and the next turn."""
    follows = FOLLOWS[last]
    if at == len(turns):
        return [(INSERT, COST[INSERT], follows, at)]
    turn = turns[at]
    edits = [(DELETE, COST[DELETE], last, at + 1), (INSERT, COST[INSERT], follows, at)]
    if turn != GONE:
        cut_off = CUT_OFF * (turn == OTHER_CUT_OFF or turn.isupper())
        if (last, turn.lower()) in FITS:
            edits.append((KEEP, COST[KEEP] + cut_off, FITS[last, turn.lower()], at + 1))
        edits.append((REROLE, COST[REROLE] + cut_off, follows, at + 1))
    return edits


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, of equally cheap ones the first by letter.

    ``turns`` holds a letter per turn: ``u``, ``a``, ``s`` or ``?`` for another role; ``U``, ``A``, ``S`` or ``!`` if
    it is cut off; ``-`` if it must go.
    """
    least = _least_costs(turns)
    while True:
        bound = least[NOTHING][0]
        path = [(NOTHING, 0, bound, iter(_edits(turns, NOTHING, 0)))]
        letters: list[str] = []
        while path:
            last, at, left, edits = path[-1]
            if at == len(turns) and last in (NOTHING, ASSISTANT):
                return bound - left, "".join(letters)
            for letter, cost, then, next_at in edits:
                if cost + least[then][next_at] <= left:
                    letters.append(letter)
                    path.append((then, next_at, left - cost, iter(_edits(turns, then, next_at))))
                    break
            else:
                # The search failed here: the rest costs at least as much as its cheapest edit leads to.
                least[last][at] = max(least[last][at], min(c + least[t][n] for _, c, t, n in _edits(turns, last, at)))
                path.pop()
                del letters[-1:]


def examine(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, place, turn, role, text, fault, letter): turns in order with the first fault of each, as a stored table.

    ``fault`` is ``blank`` (nothing but white space), ``duplicate`` (role and text came before), ``truncated``
    (doesn't end in ``.``, ``!`` or ``?``) or null. Turns go by number, nulls first, then by role and text. Null
    roles and texts count as empty, and rows with a null id form one conversation.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    said = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    rows = rows.withColumn("fault", F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(said > 1, "duplicate")
                           .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    initial = F.left("role", F.lit(1))
    known, cut_off = initial.isin("u", "a", "s"), F.col("fault").eqNullSafe("truncated")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(known & cut_off, F.upper(initial)).when(known, initial)
              .when(cut_off, OTHER_CUT_OFF).otherwise(OTHER))
    return stored(rows.withColumn("letter", letter), "examined")


def plan_repairs(examined: DataFrame) -> DataFrame:
    """One row per conversation: its numbers of faults and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other, ``cost``
    and ``audit`` are the cost and the letters (D, I, K, R) of the edits in order, and ``letters`` those of the turns.
    """
    @F.arrow_udf("struct<cost:long,audit:string>")
    def repair(letters: pa.Array) -> pa.Array:
        costs, audits = zip(*map(cheapest_edits, letters.to_pylist()))
        return pa.StructArray.from_arrays([pa.array(costs, pa.int64()), pa.array(audits, pa.string())], ["cost", "audit"])

    pair = F.concat(F.lag(F.left("role", F.lit(1))).over(Window.partitionBy("conv_id").orderBy("place")), F.left("role", F.lit(1)))
    found = examined.withColumn("illegal", ~pair.isin("su", "ua", "au")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letter"))), lambda x: x["letter"]), "").alias("letters"))
    return found.withColumn("repair", repair("letters")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit", "letters")


def repaired_turns(turns: str, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns that the edits ``audit`` leave: each one's place in ``turns`` (from 1) and new role, if any."""
    at, last, written = 0, NOTHING, []
    for edit in audit:
        at += edit != INSERT
        if edit != DELETE:
            last = FITS[last, turns[at - 1].lower()] if edit == KEEP else FOLLOWS[last]
            written.append((None if edit == INSERT else at, None if edit == KEEP else "user" if last == USER else "assistant"))
    return written


def apply_repairs(examined: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of the repaired conversations, inserted ones with empty texts."""
    @F.arrow_udf("array<struct<source:int,new_role:string>>")
    def written(letters: pa.Array, audits: pa.Array) -> pa.Array:
        turns = [[dict(zip(("source", "new_role"), t)) for t in repaired_turns(*pair)] for pair in zip(letters.to_pylist(), audits.to_pylist())]
        return pa.array(turns, pa.list_(pa.struct([("source", pa.int32()), ("new_role", pa.string())])))

    steps = plans.select("conv_id", F.posexplode(written("letters", "audit")).alias("place", "step")).select("conv_id", "place", "step.*")
    turns = examined.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), "role", "text")
    joined = steps.join(turns, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("source") == F.col("_place")), "left")
    return joined.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the lines ``role:text`` of each conversation, joined by line breaks."""
    kind = turns.schema["conv_id"].dataType

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest = None, None
        for batch in batches:
            done, id_type = [], batch.schema.field("conv_id").type
            rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))
            for conversation, lines in groupby(rows, lambda r: r[0]):
                if digest is not None and conversation != own:
                    done.append((own, digest.hexdigest()))
                    digest = None
                for _, role, text in lines:
                    line = f"{role}:{text}"
                    if digest is None:
                        own, digest = conversation, hashlib.sha256(line.encode())
                    else:
                        digest.update(f"\n{line}".encode())
            yield pa.record_batch([pa.array([c for c, _ in done], id_type), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([own], id_type), pa.array([digest.hexdigest()], pa.string())], ["conv_id", "sha256"])

    return in_order(turns, "conv_id", "place").mapInArrow(read, f"conv_id {kind.simpleString()}, sha256 string")
