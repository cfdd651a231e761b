"""Conversation repair against an exhaustive search, on chats made up for the test."""

import hashlib
import heapq
import random
import re

from pricemart.llm import turn_repair
from pricemart.llm.turn_repair import repair_report, repair_turns

GOAL = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(roles, faults):
    """Least cost, then least audit, over all edits: (cost, audit, repaired roles)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, said = heapq.heappop(heap)
        if i == len(roles) and GOAL.fullmatch(said):
            return cost, audit, said
        if (i, said[:1] == "s", said[-1:]) in done or len(said) > len(roles) + 3:
            continue
        done.add((i, said[:1] == "s", said[-1:]))
        steps = [(2, "I", i, said + c) for c in "ua"]
        if i < len(roles):
            steps.append((3, "D", i + 1, said))
            if faults[i] in ("", "truncated"):
                more = faults[i] == "truncated"
                steps += [(2 + more, "R", i + 1, said + c) for c in "ua"] + [(more, "K", i + 1, said + roles[i])]
        for price, letter, j, now in steps:
            if re.fullmatch(r"s?(ua)*u?", now):
                heapq.heappush(heap, (cost + price, audit + letter, j, now))


def plain_report(rows):
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda row: (row[0] is not None, row))
    faults, seen = [], set()
    for _, role, text in rows:
        shown = text.strip(turn_repair.SPACES)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit, said = cheapest([r[0] for _, r, _ in rows], faults)
    lines, left, names = [], iter(rows), {"s": "system", "u": "user", "a": "assistant"}
    speakers = iter(said)
    for letter in audit:
        _, role, text = next(left) if letter != "I" else (0, "", "")
        if letter != "D":
            speaker = next(speakers)
            lines.append(f"{role if letter == 'K' else names[speaker]}:{text}")
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][0] + b[1][0] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up_chats(n):
    pick = random.Random(5)
    chats = {}
    for c in range(n):
        roles = ["user", "assistant"] * 4 if pick.random() < 0.5 else pick.choices(["system", "user", "assistant", "tool", None, ""], k=8)
        texts = pick.choices(["Yes.", "No", "Why?", " \n", "", None, "Go on! \t", "é…"], weights=[6, 3, 5, 1, 1, 1, 4, 1], k=8)
        texts = [x if pick.random() < 0.3 or not x else f"{i} {x}" for i, x in enumerate(texts)]
        turns = [pick.choice([i, i, i, i + 2, None]) for i in range(8)]
        chats[c] = list(zip(turns, roles, texts))[: pick.randint(1, 8)]
    return chats


def test_report_equals_exhaustive_search(spark):
    chats = made_up_chats(400)
    chats[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    rows = [(c, *row) for c, own in chats.items() for row in own]
    found = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found == {c: plain_report(own) for c, own in chats.items()}


def test_long_conversations_wait_in_a_file(monkeypatch):
    monkeypatch.setattr(turn_repair, "HELD_TURNS", 3)
    monkeypatch.setattr(turn_repair, "HELD_BYTES", 100)
    edits = turn_repair.CheapestEdits()
    for own in made_up_chats(300).values():
        rows = [(r or "tool", f"{i}.") for i, (_, r, _) in enumerate(own)]
        chat = turn_repair.Conversation(edits)
        for role, text in rows:
            chat.add(role, text, turn_repair.SOUND)
        found = list(chat.repaired())
        cost, audit, said = cheapest([r[0] for r, _ in rows], [""] * len(rows))
        assert (chat.cost, "".join(letter for letter, _, _ in found)) == (cost, audit)
        assert "".join(role[0] for _, role, _ in found if role) == said
        assert [text for letter, _, text in found if letter in "KR"] == [
            text for (_, text), letter in zip(rows, audit.replace("I", "")) if letter != "D"
        ]


def test_edits_of_one_conversation(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Bye")]
    turns = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA + ", place int")
    found = sorted(tuple(r)[1:] for r in repair_turns(turns).collect())
    assert found == [
        (0, "I", "user", ""), (1, "K", "assistant", "Hello."), (2, "K", "user", "Hi."), (3, "D", None, ""), (4, "K", "assistant", "Bye"),
    ]
    assert repair_turns(turns.limit(0)).count() == 0 and repair_report(turns.limit(0)).count() == 0
