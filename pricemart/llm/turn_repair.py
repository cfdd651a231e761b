"""Repair the structure of conversations by the cheapest edits of their turns.

A repaired conversation may begin with a system turn; users and assistants take turns from
there on, and an assistant has the last word. Conversations are shuffled once, sorted by turn,
and streamed through Python: a table of the cheapest edits so far passes from turn to turn
and from batch to batch. Which edits led to each place is one small number per turn. Turns and
numbers of a conversation that outgrows its allowance wait in a temporary file of the task.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"

#: Costs of the edits. Keeping a turn is free, and a truncated one that stays costs extra.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: What a repaired conversation ends in so far: nothing, a system, user or assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ROLE = {USER: "user", ASSISTANT: "assistant"}
_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

#: Turns, and characters of text, that a task holds in memory at a time for one conversation.
HELD_TURNS, HELD_CHARS = 10_000, 4_000_000
#: Beyond so many bytes a conversation's turns go to a file.
HELD_BYTES = 32_000_000

#: Faults of a turn, the first that holds.
SOUND, BLANK, DUPLICATE, CUT = range(4)


def _after(state: int) -> int:
    """The next speaker, system turns aside."""
    return ASSISTANT if state == USER else USER


class CheapestEdits:
    """The cheapest edits for each way a repaired conversation can end, turn by turn.

    A table holds, per ending, the cost above the cheapest one and the rank of its edits in
    ASCII order. There are few different tables, so each step from one to the next is worked
    out once. Edits that end in a turn's own edit never are the beginning of one another, so
    ranks stay right when more edits follow.
    """

    def __init__(self) -> None:
        self.start = ((0, 0), None, None, None)
        self.steps: dict[tuple, tuple[tuple, int, int]] = {}
        self.back: list[tuple] = []

    def step(self, table: tuple, fault: int, initial: str) -> tuple[tuple, int, int]:
        """The next table, what all endings cost more now, and the number of the way back."""
        key = table, fault, initial
        if key not in self.steps:
            self.steps[key] = self._step(table, fault, initial)
        return self.steps[key]

    def _step(self, table: tuple, fault: int, initial: str) -> tuple[tuple, int, int]:
        best: dict[int, tuple] = {}
        for source, entry in enumerate(table):
            if entry is None:
                continue
            before = source
            for inserts in range(3):
                cost, rank = entry[0] + INSERT * inserts, entry[1]
                options = [("D", before, DELETE)]
                if fault in (SOUND, CUT):
                    extra = TRUNCATED if fault == CUT else 0
                    options.append(("R", _after(before), REROLE + extra))
                    own = _INITIAL.get(initial)
                    if own == _after(before) or (own == SYSTEM and before == EMPTY):
                        options.append(("K", own, extra))
                for letter, ending, more in options:
                    found = cost + more, rank, "I" * inserts + letter, source
                    best[ending] = min(best.get(ending, found), found)
                before = _after(before)
        least = min(found[0] for found in best.values())
        order = sorted(best, key=lambda ending: best[ending][1:3])
        after = tuple((best[e][0] - least, order.index(e)) if e in best else None for e in range(4))
        self.back.append(tuple((best[e][3], best[e][2]) if e in best else None for e in range(4)))
        return after, least, len(self.back) - 1

    def end(self, table: tuple) -> tuple[int, int, int]:
        """What the last edits cost, the ending they follow, and how many turns they insert."""
        options = []
        for source, entry in enumerate(table):
            if entry is not None:
                inserts = {EMPTY: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}[source]
                options.append((entry[0] + INSERT * inserts, entry[1], source, inserts))
        cost, _, source, inserts = min(options)
        return cost, source, inserts


@dataclass
class Conversation:
    """One conversation's turns and the way back through them, in memory or in a file."""

    edits: CheapestEdits
    held: list[tuple[str, str]] = field(default_factory=list)
    ways: array = field(default_factory=lambda: array("H"))
    chars: int = 0
    parts: list[int] = field(default_factory=list)
    file: tempfile.SpooledTemporaryFile | None = None

    def __post_init__(self) -> None:
        self.table, self.cost = self.edits.start, 0

    def add(self, role: str, text: str, fault: int) -> None:
        self.table, cost, way = self.edits.step(self.table, fault, role[:1])
        self.cost += cost
        self.held.append((role, text))
        self.ways.append(way)
        self.chars += len(text)
        if len(self.held) >= HELD_TURNS or self.chars >= HELD_CHARS:
            self._put_away()

    def _put_away(self) -> None:
        self.file = self.file or tempfile.SpooledTemporaryFile(max_size=HELD_BYTES)
        self.parts.append(self.file.tell())
        pickle.dump(self.ways, self.file)
        pickle.dump(self.held, self.file)
        self.held, self.ways, self.chars = [], array("H"), 0

    def _ways(self, part: int) -> array:
        if part == len(self.parts):
            return self.ways
        self.file.seek(self.parts[part])
        return pickle.load(self.file)

    def repaired(self) -> Iterator[tuple[str, str | None, str]]:
        """Each edit in order: its initial, and role and text that stand there afterwards."""
        cost, ending, inserts = self.edits.end(self.table)
        self.cost += cost
        back, endings = self.edits.back, [ending]
        for part in range(len(self.parts), 0, -1):
            for way in reversed(self._ways(part)):
                ending = back[way][ending][0]
            endings.append(ending)
        state = EMPTY
        for part in range(len(self.parts) + 1):
            ways, ending, letters = self._ways(part), endings[-1 - part], []
            for way in reversed(ways):
                ending, own = back[way][ending]
                letters.append(own)
            turns = pickle.load(self.file) if part < len(self.parts) else self.held
            for (role, text), own in zip(turns, reversed(letters)):
                for letter in own:
                    if letter == "D":
                        yield letter, None, ""
                        continue
                    state = _INITIAL[role[0]] if letter == "K" else _after(state)
                    yield letter, role if letter == "K" else ROLE[state], "" if letter == "I" else text
        for _ in range(inserts):
            state = _after(state)
            yield "I", ROLE[state], ""


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Every conversation whole in one partition, in order, each turn with its first fault.

    Repeated turns are found before the order by turn, by sorting, so no task has to remember
    what was said.
    """
    spaces = F.lit(SPACES)
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("conv_id"),
        F.col("conv_id").isNull().alias("no_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.when(F.col(c).isNull() | (F.lit(c == "role") & (F.col(c) == "")), " ").otherwise(F.col(c)).alias(c) for c in ("role", "text")],
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "no_id", "role", "text").orderBy("turn")
    last = F.right(F.rtrim(F.col("text"), spaces), F.lit(1))
    fault: Column = F.when(last == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
    fault = fault.when(~last.isin(".", "!", "?"), CUT).otherwise(SOUND)
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "no_id", "turn", "role", "text", "fault")


def _conversations(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[tuple[int, bool], Iterator[tuple]]]:
    """Conversations that may stretch over any number of batches, one after another."""
    rows = (row for batch in batches for row in zip(*(batch[c].array for c in batch.columns)))
    return groupby(rows, key=lambda row: row[:2])


EDITS = "conv_id long, place long, edit string, role string, text string"


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation, with what stands there afterwards.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow by number (nulls
    first), then role, then text. Returns per edit: ``conv_id``; ``place`` from 0; ``edit``
    (K keeps a turn, R gives it another role, D deletes it, I inserts an empty one); and the
    repaired ``role`` and ``text``, null and empty where deleted. Blank and repeated turns are
    always deleted. Of equally cheap edits, those first in ASCII order count.

    Null texts, and null or empty roles, count as one space: such roles are no known ones.
    Rows with a null ``conv_id`` form one conversation. Further columns are ignored.
    """

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, out, chars = CheapestEdits(), [], 0
        for (conv_id, no_id), rows in _conversations(batches):
            chat = Conversation(edits)
            for _, _, _, role, text, fault in rows:
                chat.add(role, text, fault)
            for place, (letter, role, text) in enumerate(chat.repaired()):
                out.append((None if no_id else conv_id, place, letter, role, text))
                chars += len(text)
                if len(out) >= HELD_TURNS or chars >= HELD_CHARS:
                    yield _frame(out, EDITS)
                    out, chars = [], 0
        yield _frame(out, EDITS)

    return sorted_turns(turns).mapInPandas(repair, EDITS)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    return frame.astype({c.split()[0]: "Int64" for c in schema.split(", ") if c.endswith("long")})


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and what its repair costs.

    Per conversation: ``gaps`` (turn numbers missing between its first and last), turns by
    their first fault, ``illegal`` (adjacent turns other than system-user, user-assistant and
    assistant-user), the least ``cost``, ``audit`` (the initials of its edits) and the digest
    of the repaired turns as lines of ``role:text``. See ``repair_turns`` for odd rows.
    """

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edits, out = CheapestEdits(), []
        for (conv_id, no_id), rows in _conversations(batches):
            chat, faults, illegal = Conversation(edits), [0] * 4, 0
            first = last = before = None
            distinct = 0
            for _, _, turn, role, text, fault in rows:
                chat.add(role, text, fault)
                faults[fault] += 1
                illegal += before is not None and before + role[0] not in ("su", "ua", "au")
                before = role[0]
                if not pd.isna(turn):
                    first = turn if first is None else first
                    distinct += turn != last
                    last = turn
            digest, audit, line = hashlib.sha256(), [], ""
            for letter, role, text in chat.repaired():
                audit.append(letter)
                if role is not None:
                    digest.update(f"{line}{role}:{text}".encode())
                    line = "\n"
            gaps = int(last - first + 1 - distinct) if distinct else 0
            out.append((None if no_id else conv_id, gaps, *faults[1:], illegal, chat.cost, "".join(audit), digest.hexdigest()))
            if len(out) >= HELD_TURNS:
                yield _frame(out, REPORT)
                out = []
        yield _frame(out, REPORT)

    return sorted_turns(turns).mapInPandas(report, REPORT)
