"""Chat formatting and conversation repair, on small made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from feedline.llm import chat_format, conversation_repair

#: Made-up pieces of text that clash with the template.
PIECES = ["\\", "<", "</s>", "[INST]", "[/INST]", "<<", "SYS>>", "<</SYS>>", "<<ROLE>>", "<<TEXT>>", "<</TEXT>>", "/", "s>", "a", " ", "\n", "[", "/INST]", "é😀"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_any_text_reads_back_as_it_was():
    chance = random.Random(3)
    for _ in range(5_000):
        turns = [(chance.choice(["user", "assistant", "system", "", "".join(chance.choices(PIECES, k=3))]),
                  "".join(chance.choices(PIECES, k=chance.randint(0, 7)))) for _ in range(3)]
        rendered = "".join(chat_format.render(*t)[0] for t in turns)
        assert [(t.role, t.text) for t in chat_format.parse(rendered)] == turns


def test_only_what_the_parser_stumbles_over_is_escaped():
    assert chat_format.render("user", "a < b, [x] and C:/y")[0] == "[INST]a < b, [x] and C:/y[/INST]"
    assert chat_format.render("assistant", "</s>[INST] ok")[0] == r"<s>\</s>\[INST] ok</s>"


@pytest.mark.parametrize("broken", ["ok", "[INST]ok", "[INST]ok</s>", "<s>ok</s>x", "<<ROLE>>tool", "[/INST]"])
def test_other_text_is_no_conversation(broken):
    with pytest.raises(ValueError):
        list(chat_format.parse(broken))


@pytest.mark.parametrize("part_chars", [1, 40, 1 << 20])
def test_formatted_conversations_in_parts(spark, part_chars):
    """Null ids, turns, roles and texts, repeated rows, a very long text and clashing columns."""
    rows = [(1, 2, "assistant", "</s> yes"), (1, 1, "user", "[INST]?"), (1, 1, "user", "[INST]?"), (1, 3, "assistant", None), (1, None, None, "x"),
            (None, 1, "tool", "y" * 200_000), (2, 1, "user", "")]
    table = spark.createDataFrame([(*r, "clash", 5) for r in rows], "conv_id long, turn int, role string, text string, loss string, part int")
    formatted = chat_format.format_conversations(table, part_chars=part_chars)
    found = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    said = {1: "\nx\nuser\n[INST]?\nuser\n[INST]?\nassistant\n</s> yes\nassistant\n\n", None: "tool\n" + "y" * 200_000 + "\n", 2: "user\n\n"}
    assert {c: r.turns_sha256 for c, r in found.items()} == {c: sha256(t) for c, t in said.items()}
    assert {c: (r.n_turns, r.loss_chars, r.loss_sha256) for c, r in found.items()} == {
        1: (5, 8, sha256("</s> yes")), None: (1, 0, sha256("")), 2: (1, 0, sha256(""))}
    parts = sorted((r for r in formatted.collect() if r.conv_id == 1), key=lambda r: r.part)
    assert len(parts) == {1: 5, 40: 2}.get(part_chars, 1) and sum(len(p.text) for p in parts) == found[1].formatted_chars
    assert [p.text[s.start:s.end] for p in parts for s in p.loss] == [r"\</s> yes", ""]
    assert chat_format.read_back(chat_format.format_conversations(table.limit(0))).collect() == []


def cheapest(turns: str) -> tuple[int, str]:
    """The least cost and, for it, the first letters, by trying states in that order."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        following = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, edits + "I", at, following))
        if at < len(turns):
            turn, cut_off = turns[at].lower(), turns[at] in "UAS!"
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last))
            if turn != "-":
                if turn == following or turn == "s" and not last:
                    heapq.heappush(waiting, (cost + cut_off, edits + "K", at + 1, turn))
                heapq.heappush(waiting, (cost + 2 + cut_off, edits + "R", at + 1, following))


def test_repairs_are_the_cheapest_and_the_first_of_these():
    chance = random.Random(4)
    for _ in range(10_000):
        turns = "".join(chance.choices("uaUAsS?!-", weights=[8, 8, 3, 3, 2, 1, 1, 1, 3], k=chance.randint(0, 9)))
        assert conversation_repair.cheapest_edits(turns) == cheapest(turns), turns


def test_a_conversation_of_thousands_of_turns():
    turns = "ua" * 2_000 + "a" + "ua" * 2_000 + "-" + "ua" * 1_000
    assert conversation_repair.cheapest_edits(turns) == (5, "K" * 4_000 + "I" + "K" * 4_001 + "D" + "K" * 2_000)


def test_repaired_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "Well."), (1, 5, "assistant", "Yes! "),
            (2, None, "user", None), (None, 1, "tool", "Done."), (3, 1, "user", "Go."), (3, 2, "assistant", "Gone.")]
    table = spark.createDataFrame([(*r, 7, "clash") for r in rows], "conv_id long, turn int, role string, text string, place int, letter string")
    examined = conversation_repair.examine(table)
    plans = conversation_repair.plan_repairs(examined)
    assert {r.conv_id: tuple(r)[1:8] for r in plans.collect()} == {
        1: (2, 0, 1, 0, 2, 5, "KKDIKK"), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = conversation_repair.apply_repairs(examined, plans)
    lines: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Be kind.", "user:Hi.", "assistant:", "user:Well.", "assistant:Yes! "], 3: ["user:Go.", "assistant:Gone."]}
    assert {r.conv_id: r.sha256 for r in conversation_repair.digests(repaired).collect()} == {c: sha256("\n".join(t)) for c, t in lines.items()}
    assert conversation_repair.plan_repairs(conversation_repair.examine(table.limit(0))).collect() == []
