"""Conversation repair against a search over all edits of each conversation."""

import hashlib
import random
import re

import pytest

from tripline.llm.conversations import repair_conversations, summarise_repairs

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """The same summary for one conversation's (turn, role, text), by keeping the best (cost, audit) per last initial."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda row: (row[0] is not None, row[0] or 0))
    seen, faults = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    # From the end: for each last initial, the cheapest way to go on, as (cost, audit, lines).
    rest = {"": (0, "", ()), "a": (0, "", ()), "u": (2, "I", ("assistant:",)), "s": (4, "II", ("user:", "assistant:"))}
    for (_, role, text), fault in reversed(list(zip(turns, faults))):
        now = {}
        for last in FOLLOWS:
            ways = [(3 + rest[last][0], "D" + rest[last][1], rest[last][2])]
            if fault not in ("blank", "duplicate"):
                more = int(fault == "truncated")
                if role[:1] and role[:1] in FOLLOWS[last]:
                    cost, audit, lines = rest[role[:1]]
                    ways.append((more + cost, "K" + audit, (f"{role}:{text}", *lines)))
                for initial in set(FOLLOWS[last]) - {"s"}:
                    cost, audit, lines = rest[initial]
                    ways.append((2 + more + cost, "R" + audit, (f"{ROLES[initial]}:{text}", *lines)))
            now[last] = min(ways)
        for _ in range(4):
            for last in FOLLOWS:
                for initial in set(FOLLOWS[last]) - {"s"}:
                    cost, audit, lines = now[initial]
                    now[last] = min(now[last], (2 + cost, "I" + audit, (f"{ROLES[initial]}:", *lines)))
        rest = now
    cost, audit, lines = rest[""]
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_conversations():
    """Made-up turns: every mix of roles, blank and unfinished texts, repeats, gaps and missing values."""
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "well", " \t", "", None, "So it is. ", "Ünd dann…"]
    for conv in range(150):
        turn = 0
        for _ in range(draw.choice([1, 2, 5, 9, 14])):
            turn += draw.choice([1, 1, 1, 2, 5])
            row = (conv, turn, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), draw.choice([f"{turn}.", *texts]))
            yield from [row] * draw.choice([1, 1, 1, 1, 1, 3])
    yield from [(150, None, "user", "A."), (None, 4, "assistant", "B."), (None, 3, "user", "C."), (151, None, None, None)]
    for turn in range(900):  # one conversation holds a large share of all turns
        yield 152, turn, "user" if turn % 2 == 0 or turn % 31 == 0 else "assistant", f"{turn % 700}."
    yield from [(153, 1, "user", "The same again.")] * 300


@pytest.mark.parametrize("chunk_turns", [32, 1 << 16])
def test_repairs_equal_a_search_over_all_edits(spark, chunk_turns):
    rows = list(made_up_conversations())
    turns = spark.createDataFrame([(*r, "taken") for r in rows], "conv_id long, turn int, role string, text string, edit string").repartition(5)
    found = summarise_repairs(repair_conversations(turns, chunk_turns)).collect()
    assert len(found) == len({r[0] for r in rows})
    expected = {conv: plain_repair([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert {r["conv_id"]: tuple(r)[1:] for r in found} == expected


def test_repaired_turns(spark):
    # Made-up chat turns.
    rows = [("c", 0, "system", "Be kind."), ("c", 1, "assistant", "Hello."), ("c", 3, "user", "And")]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()
    assert [(r["turn"], r["edit"], r["new_role"], r["fault"]) for r in found] == [
        (0, "K", "system", None), (None, "I", "user", None), (1, "K", "assistant", None), (3, "D", None, "truncated"),
    ]
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
