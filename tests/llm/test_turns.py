"""Repaired conversations against trying all edits. All chat turns here are made up for these tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from bandwise.llm import turns

STATES = {"": "su", "s": "u", "u": "a", "a": "u"}


def brute_report(rows):
    """Counts, cost, audit and hash of one conversation, with edits found by plain recursion."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    known = {turn for turn, _, _ in rows if turn is not None}

    @lru_cache(maxsize=None)
    def best(i, state, inserted):
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        spoken = "a" if state == "u" else "u"
        full = {"u": "user", "a": "assistant"}[spoken]

        def then(cost, edit, line, *following):
            rest = best(*following)
            if rest:
                options.append((cost + rest[0], edit + rest[1], line + rest[2]))
        if i < len(rows):
            _, role, text = rows[i]
            then(4, "D", (), i + 1, state, 0)
            if faults[i] not in ("blank", "duplicate"):
                stay = 3 * (faults[i] == "truncated")
                if role[:1] and role[:1] in STATES[state]:
                    then(stay, "K", (f"{role}:{text}",), i + 1, role[:1], 0)
                then(3 + stay, "R", (f"{full}:{text}",), i + 1, spoken, 0)
        if inserted < 3:
            then(3, "I", (f"{full}:",), i, spoken, inserted + 1)
        return min(options) if options else None

    cost, audit, lines = best(0, "", 0)
    return (max(known) - min(known) + 1 - len(known) if known else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(draw, size, roles=("user", "assistant", "system", "tool", None, "")):
    texts = ["Yes.", "No", " ", None, "Why? ", "ok", "Fine!\n", "é.", "Go on.\n\n"] + [f"Text {i}." for i in range(2 * size)]
    return [(None if draw.random() < .05 else draw.randint(0, 2 * size), draw.choice(roles), draw.choice(texts))
            for _ in range(size)]


@pytest.mark.parametrize("bits", [0, 1, 12])
def test_repairs_equal_the_best_of_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(turns, "STRETCH_BITS", bits)
    draw = random.Random(bits)
    talks = {i: made_up(draw, draw.randint(1, 9)) for i in range(120)}
    talks |= {200 + i: made_up(draw, 40, ("user",) if i % 2 else ("user", "assistant")) for i in range(6)}
    talks[300] = [(i, "user", "Same.") for i in range(50)]
    talks[301] = [(7, "user", "Same.")] * 30 + [(8, "assistant", "Other.")]
    rows = [(i, *row, "x") for i, talk in talks.items() for row in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {row[0]: tuple(row[1:]) for row in turns.repair_report(turns.repair_conversations(table)).collect()}
    assert found == {i: brute_report(talk) for i, talk in talks.items()}


def test_edits_carry_the_repaired_turns(spark):
    rows = [("c", 1, "user", "Hi."), ("c", 2, "user", "Hello"), ("c", 4, "assistant", ""),
            ("c", 5, "assistant", "Bye."), ("c", 6, "user", "So?"), (None, 1, "user", "Lost.")]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    found = turns.repair_conversations(table).orderBy("place", "step").collect()
    assert [(r.edit, r.fault, r.was, r.role, r.text) for r in found] == [
        ("K", None, "user", "user", "Hi."), ("D", "truncated", "user", None, None),
        ("D", "blank", "assistant", None, None), ("K", None, "assistant", "assistant", "Bye."),
        ("K", None, "user", "user", "So?"),
        ("I", None, None, "assistant", "")]


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turns.repair_report(turns.repair_conversations(table)).count() == 0
