"""Repair the structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by turns of
user and assistant in alternation, the assistant's last.  Edits of a turn:

* K keeps it.
* R gives it the role that is due, for ``REROLE``.
* D deletes it, for ``DELETE``; blank and repeated turns must go.
* I puts an empty turn of the role that is due before it or at the end, for
  ``INSERT``.

A truncated turn that stays costs ``TRUNCATED`` more.  Of equally cheap repairs
the one whose edits come first in ASCII order is taken.

Turns are dealt by conversation and sorted, then stream through a dynamic
programme that carries its state from one Arrow batch to the next.  What it has
to remember of a conversation (four bytes a turn, and the turns themselves until
their edits are known) goes to the task's own temporary file once it outgrows
``IN_MEMORY``; a task that is run again writes a new one.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.common import WORD
from orderlens.session import ship_code

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Bytes of one conversation that a task holds in memory.
IN_MEMORY = 32 << 20

#: What the kept turns so far end with: nothing, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Role that is due after each of them, and what the turns end with then.
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
START = [(0, 0), (NEVER, 1), (NEVER, 2), (NEVER, 3)]

COLUMNS = ["conv_id", "turn", "role", "text", "fault"]


def _steps(role: int | None, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) of every way to treat a turn,
    inserted turns before it included."""
    extra, found = TRUNCATED * (fault == "truncated"), []
    for before in range(4):
        state = before
        for inserted in range(3):
            edits, cost = "I" * inserted, INSERT * inserted
            found.append((before, state, cost + DELETE, edits + "D"))
            if fault not in ("blank", "duplicate"):
                found.append((before, DUE[state], cost + REROLE + extra, edits + "R"))
                if role == DUE[state] or role == SYSTEM and state == NOTHING:
                    found.append((before, role, cost + extra, edits + "K"))
            state = DUE[state]
    return found


_STEPS = {(role, fault): _steps(role, fault) for role in (None, SYSTEM, USER, ASSISTANT)
          for fault in (None, "blank", "duplicate", "truncated")}
#: Back-pointers name a step by its number among those of the turn's kind.
_KINDS = list(_STEPS)


def _advance(best: list[tuple[int, int]], kind: tuple) -> tuple[list[tuple[int, int]], bytes]:
    """Carry (cost, rank) of the best edits for every state over one turn.

    The rank orders the edits of different states.  Each ends with the edit of
    a turn, none with an insertion, so no edits are the beginning of others,
    and what follows never changes their order."""
    choice: list = [None] * 4
    for number, (before, after, cost, edits) in enumerate(_STEPS[kind]):
        key = (best[before][0] + cost, best[before][1], edits, number)
        if choice[after] is None or key < choice[after]:
            choice[after] = key
    reached = [c or (NEVER, 4, "", 0) for c in choice]
    order = sorted(range(4), key=lambda state: reached[state][1:])
    return [(min(reached[state][0], NEVER), order.index(state)) for state in range(4)], bytes(c[3] for c in reached)


def _finish(best: list[tuple[int, int]]) -> tuple[int, int]:
    """State after the last turn and insertions that end the cheapest repair."""
    endings = [(NOTHING, 0), (SYSTEM, 2), (USER, 1), (ASSISTANT, 0)]
    return min(endings, key=lambda e: (best[e[0]][0] + INSERT * e[1], best[e[0]][1]))


class _Conversation:
    """One conversation while its turns stream in."""

    def __init__(self) -> None:
        self.best = START
        self.turns = tempfile.SpooledTemporaryFile(IN_MEMORY)
        self.pointers = tempfile.SpooledTemporaryFile(IN_MEMORY)
        self.blocks: list[int] = []

    def add(self, rows: pd.DataFrame) -> None:
        pointers = bytearray()
        for role, fault in zip(rows["role"], rows["fault"]):
            kind = INITIALS.get((role or "")[:1]), fault
            self.best, steps = _advance(self.best, kind)
            pointers += bytes([_KINDS.index(kind)]) + steps
        pickle.dump(rows, self.turns)
        self.pointers.write(pointers)
        self.blocks.append(len(rows))

    def repaired(self) -> Iterator[pd.DataFrame]:
        """The turns with their edits, inserted ones included, in order."""
        state, last = _finish(self.best)
        position = sum(self.blocks)
        # Back from the end, replace each turn's back-pointers by the step taken.
        for size in reversed(self.blocks):
            position -= size
            self.pointers.seek(5 * position)
            steps = bytearray(self.pointers.read(5 * size))
            for at in range(5 * (size - 1), -1, -5):
                number = steps[at + 1 + state]
                steps[at + 1] = number
                state = _STEPS[_KINDS[steps[at]]][number][0]
            self.pointers.seek(5 * position)
            self.pointers.write(steps)
        self.turns.seek(0)
        self.pointers.seek(0)
        rows = None
        for size in self.blocks:
            rows = pickle.load(self.turns)
            steps, out = self.pointers.read(5 * size), []
            for at, row in zip(range(0, 5 * size, 5), rows.itertuples(index=False, name=None)):
                before, after, _, edits = _STEPS[_KINDS[steps[at]]][steps[at + 1]]
                for _ in edits[1:]:
                    before = DUE[before]
                    out.append((row[0], None, NAMES[before], "", None, "I", None))
                role = NAMES[after] if edits[-1] == "R" else row[2]
                out.append((row[0], row[1], role, row[3], row[4], edits[-1], row[2]))
                state = after
            yield pd.DataFrame(out, columns=[*COLUMNS, "edit", "role_before"])
        ending = []
        for _ in range(last):
            state = DUE[state]
            ending.append((rows["conv_id"].iloc[0], None, NAMES[state], "", None, "I", None))
        if ending:
            yield pd.DataFrame(ending, columns=[*COLUMNS, "edit", "role_before"])
        self.turns.close()
        self.pointers.close()


def _runs(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Parts of a batch that belong to one conversation each."""
    key = batch["conv_id"]
    starts = [0, *((key != key.shift())[1:].to_numpy().nonzero()[0] + 1), len(batch)] if len(batch) else []
    for start, end in zip(starts, starts[1:]):
        yield batch.iloc[start:end]


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame]]:
    """Repaired turns in parts, and whether a part begins a conversation."""
    key, current = None, None
    for batch in batches:
        for rows in _runs(batch):
            if current is None or rows["conv_id"].iloc[0] != key:
                if current:
                    yield from ((i == 0, part) for i, part in enumerate(current.repaired()))
                key, current = rows["conv_id"].iloc[0], _Conversation()
            current.add(rows)
    if current:
        yield from ((i == 0, part) for i, part in enumerate(current.repaired()))


def _prepared(conversations: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    """Turns in order, all of a conversation in one task, with their faults.
    Faults need one look back over the conversation, which Spark sorts for."""
    names = [F.col(c).alias(name) for c, name in zip(columns, COLUMNS)]
    ends = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = conversations.select(*names[:2], *(F.coalesce(c, F.lit("")).alias(n) for c, n in zip(names[2:], COLUMNS[2:]))) \
        .where("conv_id is not null").repartition("conv_id")
    return rows.withColumn("fault", F.when(~F.col("text").rlike(WORD), "blank")
                           .when(F.row_number().over(same) > 1, "duplicate")
                           .when(~ends.isin(".", "!", "?"), "truncated")) \
        .sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault").eqNullSafe("duplicate"))


def repair_conversations(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Every turn with its edit, deleted and inserted ones included: conv_id,
    place (counts on within a conversation), turn (null for inserted ones),
    role and text after the repair, fault (blank, duplicate, truncated or
    null), edit, role_before.

    Turns are read in the order of their numbers, nulls first; equal numbers by
    role and text.  Null roles and texts count as empty.  Rows without an id
    belong to no conversation and are left out."""
    rows = _prepared(conversations, (id_column, turn_column, role_column, text_column))
    ship_code(conversations.sparkSession)
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = 0
        for begins, part in _repair(batches):
            place = 0 if begins else place
            part.insert(1, "place", range(place, place + len(part)))
            place += len(part)
            yield part

    return rows.mapInPandas(run, f"conv_id {kinds['conv_id']}, place long, turn {kinds['turn']}, role string, "
                                 "text string, fault string, edit string, role_before string")


class _Report:
    """Figures of one conversation, summed up while its repaired turns pass."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.turns, self.roles = conv_id, None, ""
        self.distinct = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit: list[str] = []
        self.sha, self.kept = hashlib.sha256(), 0

    def add(self, part: pd.DataFrame) -> None:
        self.audit.append("".join(part["edit"]))
        for _, turn, role, text, fault, edit, before in part.itertuples(index=False, name=None):
            if edit != "D":
                self.sha.update(f"{chr(10) * bool(self.kept)}{role}:{text}".encode())
                self.kept += 1
            self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit == "I":
                continue
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
            if turn is not None and turn == turn:
                first, last = self.turns or (turn, None)
                self.distinct += turn != last
                self.turns = first, turn
            self.illegal += len(self.roles) == 1 and self.roles + before[:1] not in ("su", "ua", "au")
            self.roles = before[:1] or "-"

    def row(self) -> tuple:
        gaps = int(self.turns[1] - self.turns[0]) + 1 - self.distinct if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.sha.hexdigest())


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def conversation_reports(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: conv_id, gaps (numbers missing between its
    first and last turn), turns with each fault, illegal (neighbouring roles
    that cannot follow one another), cost, audit (the edits in order) and the
    SHA-256 of the repaired turns as lines of ``role:text``.  Input is read as
    by ``repair_conversations``."""
    rows = _prepared(conversations, (id_column, turn_column, role_column, text_column))
    ship_code(conversations.sparkSession)
    names = ["conv_id", *re.findall(r"(\w+) \w+", REPORT)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        report, done = None, []
        for begins, part in _repair(batches):
            if begins:
                done += [report.row()] if report else []
                report = _Report(part["conv_id"].iloc[0])
            report.add(part)
            if len(done) >= 10_000:
                yield pd.DataFrame(done, columns=names)
                done = []
        done += [report.row()] if report else []
        yield pd.DataFrame(done, columns=names)

    return rows.mapInPandas(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {REPORT}")
