"""Chat transcripts repaired by their cheapest edits.

A repaired transcript is empty, or an optional system turn followed by pairs of
a user and an assistant turn, without blank, repeated or cut-off turns. Each
turn is kept (K), given another role (R) or deleted (D), and empty turns can be
inserted (I). Of the cheapest edits, those whose letters sort first are taken.

The search keeps the cheapest edits for each state of a transcript. They are
linked nodes that share their beginnings, so a turn adds a few nodes, whatever
came before. Nodes know their ancestors at distances of powers of two and a
rolling hash of all letters up to them. To break a tie, the first different
letter is found by jumps over equal hashes, which are then checked by letters.

Rows of a conversation stream through one task in order. Whatever all open
alternatives have in common is decided, so it is passed on and forgotten.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
# States of a transcript, by its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a kept turn, by role initial; other turns can't be kept there.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The state after a turn whose role can be chosen.
CHOSEN = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What it costs at most to go on from one state as if from another.
DETOUR = {
    (ASSISTANT, START): DELETE, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): INSERT,
    (USER, ASSISTANT): INSERT, (USER, START): INSERT + DELETE, (USER, SYSTEM): INSERT,
}
PRIME = (1 << 61) - 1
# Undecided turns after which decided ones are looked for.
OPEN_TURNS = 64


class Edit:
    """The last of a sequence of edits; `up[k]` is the edit 2**k before it."""

    __slots__ = ("letter", "depth", "digest", "up")

    def __init__(self, before: Edit | None = None, letter: str = ""):
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.digest = (before.digest * 257 + ord(letter)) % PRIME if before else 0
        self.up = [before] if before else []
        while before and len(self.up) <= len(before.up):
            before = before.up[len(self.up) - 1]
            self.up.append(before)

    def at(self, depth: int) -> Edit:
        edit = self
        while edit.depth > depth:
            edit = edit.up[(edit.depth - depth).bit_length() - 1]
        return edit

    def since(self, base: Edit) -> list[Edit]:
        """The edits after base, in order."""
        out, edit = [], self
        while edit is not base:
            out.append(edit)
            edit = edit.up[0]
        return out[::-1]


def same_letters(a: Edit, b: Edit) -> bool:
    """Whether two edits of equal depth end equal sequences; equal hashes are checked letter by letter."""
    if a.digest != b.digest:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def sorts_before(a: Edit, b: Edit) -> bool:
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if same_letters(x, y):
        return a.depth < b.depth
    for k in reversed(range(len(x.up))):
        if k < len(x.up) and not same_letters(x.up[k], y.up[k]):
            x, y = x.up[k], y.up[k]
    return x.letter < y.letter


def shared_edit(a: Edit, b: Edit) -> Edit:
    """The last edit that two sequences have in common."""
    depth = min(a.depth, b.depth)
    a, b = a.at(depth), b.at(depth)
    for k in reversed(range(len(a.up))):
        if k < len(a.up) and a.up[k] is not b.up[k]:
            a, b = a.up[k], b.up[k]
    return a if a is b else a.up[0]


class Audit:
    """Cheapest edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.base = Edit()
        self.best = {START: (0, self.base)}
        self._insert()

    def _offer(self, best: dict, state: int, cost: int, before: Edit, letter: str) -> None:
        held = best.get(state)
        if held is None or cost < held[0]:
            best[state] = (cost, Edit(before, letter))
        elif cost == held[0]:
            edit = Edit(before, letter)
            if sorts_before(edit, held[1]):
                best[state] = (cost, edit)

    def _insert(self) -> None:
        for state in (START, SYSTEM, ASSISTANT, USER):
            if state in self.best:
                cost, edit = self.best[state]
                self._offer(self.best, CHOSEN[state], cost + INSERT, edit, "I")

    def add(self, initial: str, fault: str | None) -> None:
        best: dict[int, tuple[int, Edit]] = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for state, (cost, edit) in self.best.items():
            self._offer(best, state, cost + DELETE, edit, "D")
            if fault in ("blank", "duplicate"):
                continue
            if (state, initial) in KEPT:
                self._offer(best, KEPT[state, initial], cost + extra, edit, "K")
            self._offer(best, CHOSEN[state], cost + REROLE + extra, edit, "R")
        self.best = best
        self._insert()
        costs = {state: cost for state, (cost, _) in self.best.items()}
        for (state, other), detour in DETOUR.items():
            if state in costs and other in costs and costs[other] > costs[state] + detour:
                self.best.pop(other, None)

    def decided(self) -> str:
        """Letters that all open sequences share; they are forgotten here."""
        first, *others = (edit for _, edit in self.best.values())
        shared = first
        for edit in others:
            shared = shared_edit(shared, edit)
        letters = "".join(e.letter for e in shared.since(self.base))
        if letters:
            self.base = Edit()
            moved = {shared: self.base}
            for state, (cost, edit) in self.best.items():
                last = self.base
                for old in edit.since(shared):
                    if old not in moved:
                        moved[old] = Edit(last, old.letter)
                    last = moved[old]
                self.best[state] = (cost, last)
        return letters

    def finished(self) -> str:
        """The letters that are still open at the end."""
        ends = [self.best[s] for s in (START, ASSISTANT) if s in self.best]
        least = min(cost for cost, _ in ends)
        edits = [edit for cost, edit in ends if cost == least]
        last = edits[1] if len(edits) > 1 and sorts_before(edits[1], edits[0]) else edits[0]
        return "".join(e.letter for e in last.since(self.base))


class Turn(NamedTuple):
    conv_id: object
    position: int
    edit: str
    cost: int
    fault: str | None
    misplaced: bool
    missing: int
    turn: int | None
    role: str
    text: str


SCHEMA = "conv_id {}, position long, edit string, cost long, fault string, misplaced boolean, missing long, turn long, role string, text string"
REPORT = "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns in order of conversation and turn number, each with its first fault."""
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).repartition("conv_id")
    # Conversations are whole in a partition already, so this window doesn't shuffle.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    body = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(body == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.substring(body, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("copy", copy).withColumn("fault", fault).drop("copy").sortWithinPartitions("conv_id", "turn", "role", "text")


def _edited(rows: Iterator[dict]) -> Iterator[Turn]:
    """The edited turns of one conversation, each as soon as it is decided."""
    audit, waiting = Audit(), deque()
    position, state, before, number = 0, START, None, None

    def passed(letters: str) -> Iterator[Turn]:
        nonlocal position, state
        for letter in letters:
            row = waiting.popleft() if letter != "I" else {"fault": None, "misplaced": False, "missing": 0, "turn": None, "role": "", "text": ""}
            role = row["role"]
            cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[letter]
            if row["fault"] == "truncated" and letter != "D":
                cost += TRUNCATED
            if letter == "K":
                state = KEPT[state, role[:1]]
            elif letter != "D":
                state = CHOSEN[state]
                role = ROLES[state]
            yield Turn(conversation, position, letter, cost, row["fault"], row["misplaced"], row["missing"], row["turn"], role, row["text"])
            position += 1

    for row in rows:
        conversation, initial = row["conv_id"], row["role"][:1]
        row["misplaced"] = before is not None and before + initial not in ("su", "ua", "au")
        row["missing"] = max(0, row["turn"] - number - 1) if number is not None else 0
        before, number = initial, row["turn"]
        waiting.append(row)
        audit.add(initial, row["fault"])
        if len(waiting) % OPEN_TURNS == 0:
            yield from passed(audit.decided())
    yield from passed(audit.finished())


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """The rows of each conversation, as they come."""
    rows = (row for batch in batches for row in batch.to_pylist())
    following = next(rows, None)

    def one() -> Iterator[dict]:
        nonlocal following
        own = following["conv_id"]
        while following is not None and following["conv_id"] == own:
            row, following = following, next(rows, None)
            yield row

    while following is not None:
        yield one()


def _batches(rows: Iterator, names: tuple[str, ...], schema: pa.Schema, limit: int = 1000, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, taken = [], 0
    for row in rows:
        held.append(row)
        taken += len(row[-1])
        if len(held) == limit or taken > size:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], schema)
            held, taken = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the inserted turns, in the order of the repaired conversations.

    Takes conv_id, turn, role and text; null roles and texts count as empty.
    Turns are taken by number, null first, then by role and text. One row for
    each edit: position (from 0), edit (K, R, D or I), cost, fault (blank,
    duplicate, truncated or null), misplaced (its role can't follow the one
    before it in the input), missing (turn numbers skipped before it), turn,
    role and text after the edit. Rows with a null conv_id are one
    conversation. A repaired conversation is made of the rows that aren't D.
    """
    marked = marked_turns(turns)
    schema = SCHEMA.format(marked.schema["conv_id"].dataType.simpleString())
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((t for rows in _conversations(batches) for t in _edited(rows)), Turn._fields, arrow)

    return marked.mapInArrow(run, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its edits, and a digest of the result.

    gaps counts skipped turn numbers, illegal the turns whose role can't follow
    the one before. repaired_sha256 is taken over the repaired turns as
    role:text, joined by line feeds.
    """
    repaired = repaired_turns(turns)
    schema = REPORT.format(repaired.schema["conv_id"].dataType.simpleString())
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema

    def summary(rows: Iterator[dict]) -> tuple:
        faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        gaps = illegal = cost = 0
        letters, digest, between = [], hashlib.sha256(), ""
        for row in rows:
            if row["fault"]:
                faults[row["fault"]] += 1
            gaps, illegal, cost = gaps + row["missing"], illegal + row["misplaced"], cost + row["cost"]
            letters.append(row["edit"])
            if row["edit"] != "D":
                digest.update(f"{between}{row['role']}:{row['text']}".encode())
                between = "\n"
        return row["conv_id"], gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive as repaired_turns gives them: conversation by conversation, in order.
        yield from _batches(map(summary, _conversations(batches)), tuple(arrow.names), arrow)

    return repaired.mapInArrow(run, schema)
