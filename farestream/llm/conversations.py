"""Repairing the structure of conversations.

A sound conversation is empty, or an optional system message followed by pairs of a
user's and an assistant's message.  Messages that are lost, blank, repeated or cut off,
or that stand under the wrong role, break it.  ``repair`` finds the cheapest edits that
make each conversation sound again: keep, rerole, delete and insert (an empty message).

The messages of a conversation meet in one task, sorted by turn, and stream through it.
The search for the cheapest edits carries one cost for each place in the pattern from
message to message and notes in four bytes how each was reached.  Messages and notes of a
conversation too large for memory are spilled to the disk that the task's own Spark
process spills to, and read again once the end is known.

Nulls: a null text is blank, and a null role fits no place; a null turn comes first and a
null ``conv_id`` is a conversation of its own.  Messages of one turn are ordered by role
and text, so equal rows are neighbours.  Other columns are left out.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# Places in the pattern: nothing yet, after the system's, a user's, an assistant's message.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# How a message can be dealt with.  Inserts stand before the message that needs them;
# one before a deletion is never needed, as it can follow the deletion.
MOVES = ["D", "IK", "IR", "K", "R"]

# Two inserts and a deletion make up for being at any other place, so a dearer place is given up.
SLACK = 2 * INSERT + DELETE

WHITE = " \t\n\x0b\f\r"
EDITS = "conv_id string, step long, edit string, turn string, fault string, old_role string, role string, text string"

# Messages and characters of one conversation that are held in memory.
HELD_MESSAGES, HELD_CHARS = 50_000, 16 << 20


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """Every way to deal with a message, as (place before, number of the move, place after, cost)."""
    found = [(place, MOVES.index("D"), place, DELETE) for place in range(4)]
    if fault in ("blank", "duplicate"):
        return found
    own, extra = {"u": USER, "a": ASSISTANT}.get(initial), CUT_OFF if fault == "truncated" else 0
    if initial == "s":
        found.append((START, MOVES.index("K"), SYSTEM, extra))
    for before in range(4):
        for inserts, place in (("", FOLLOWS[before]), ("I", FOLLOWS[FOLLOWS[before]])):
            if place == own:
                found.append((before, MOVES.index(inserts + "K"), place, INSERT * len(inserts) + extra))
            else:
                found.append((before, MOVES.index(inserts + "R"), place, INSERT * len(inserts) + REROLE + extra))
    return found


@lru_cache(maxsize=1 << 16)
def advance(front: tuple, initial: str, fault: str | None) -> tuple[tuple, int, bytes]:
    """One message further: the new front, the cost it added throughout, and how each place was reached.

    A front holds for each place None or (cost above the cheapest place, rank).  Ranks order
    the edits so far as texts.  No place's text begins another's, since each ends with the
    same message, so ties are settled by rank first and then by the move's own letters."""
    best: dict[int, tuple] = {}
    for before, move, after, cost in _moves(initial, fault):
        if front[before]:
            way = (front[before][0] + cost, front[before][1], MOVES[move], before << 3 | move)
            best[after] = min(best.get(after, way), way)
    least = min(w[0] for w in best.values())
    best = {place: w for place, w in best.items() if w[0] <= least + SLACK}
    order = sorted(best, key=lambda place: best[place][1:3])
    new = tuple((best[p][0] - least, order.index(p)) if p in best else None for p in range(4))
    return new, least, bytes(best[p][3] if p in best else 0 for p in range(4))


def closing(front: tuple) -> tuple[int, int]:
    """The place where the cheapest edits end, and what they cost above the cheapest place."""
    cost, _, place = min((f[0] + INSERT * len(CLOSING[p]), f[1], p) for p, f in enumerate(front) if f)
    return place, cost


class _Held:
    """The messages of one conversation in order, and how the search went through them."""

    def __init__(self):
        self.messages, self.notes, self.chars, self.count = [], bytearray(), 0, 0
        self.spilled, self.spilled_notes, self.parts = None, None, 0

    def add(self, message: tuple, note: bytes) -> None:
        self.messages.append(message)
        self.notes += note
        self.count += 1
        self.chars += len(message[-1] or "")
        if len(self.messages) >= HELD_MESSAGES or self.chars >= HELD_CHARS:
            if not self.spilled:
                folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
                self.spilled, self.spilled_notes = (tempfile.TemporaryFile(dir=folder) for _ in range(2))
            pickle.dump(self.messages, self.spilled, protocol=5)
            self.spilled_notes.write(self.notes)
            self.messages, self.notes, self.chars, self.parts = [], bytearray(), 0, self.parts + 1

    def moves(self, place: int) -> np.ndarray:
        """The number of the move made for each message, if the edits end at ``place``."""
        found, at = np.empty(self.count, np.uint8), self.count

        def follow(notes: bytes) -> None:
            nonlocal at, place
            for i in range(len(notes) - 4, -1, -4):
                at -= 1
                found[at] = notes[i + place] & 7
                place = notes[i + place] >> 3

        follow(self.notes)
        while at:  # the spilled notes from their end, a million messages at a time
            size = min(at, 1 << 20)
            self.spilled_notes.seek(4 * (at - size))
            follow(self.spilled_notes.read(4 * size))
        return found

    def all_messages(self) -> Iterator[tuple]:
        if self.spilled:
            self.spilled.seek(0)
        for _ in range(self.parts):
            yield from pickle.load(self.spilled)
        yield from self.messages


def _edited(key: str | None, held: _Held, front: tuple) -> Iterator[tuple]:
    """The edits of one conversation in order."""
    place, _ = closing(front)
    end, at, step = CLOSING[place], START, 0
    for (turn, fault, role, text), move in zip(held.all_messages(), held.moves(place)):
        for letter in MOVES[move]:
            if letter == "D":
                yield key, step, "D", turn, fault, role, None, None
            elif letter == "I":
                at = FOLLOWS[at]
                yield key, step, "I", None, None, None, ROLES[at], ""
            else:
                at = SYSTEM if letter == "K" and role[0] == "s" else FOLLOWS[at]
                yield key, step, letter, turn, fault, role, role if letter == "K" else ROLES[at], text
            step += 1
    for _ in end:
        at = FOLLOWS[at]
        yield key, step, "I", None, None, None, ROLES[at], ""
        step += 1


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows in frames of bounded size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= 10_000 or chars >= 4 << 20:
            yield pd.DataFrame(held, columns=columns)
            held, chars = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of all conversations of a task, whose messages come sorted."""

    def edits() -> Iterator[tuple]:
        key, held, front = None, None, None
        for frame in frames:
            for conv_id, turn, fault, role, text in frame.itertuples(index=False, name=None):
                if held is None or conv_id != key:
                    if held:
                        yield from _edited(key, held, front)
                    key, held, front = conv_id, _Held(), ((0, 0), None, None, None)
                front, _, note = advance(front, (role or "")[:1], fault)
                held.add((turn, fault, role, text), note)
        if held:
            yield from _edited(key, held, front)

    return _frames(edits(), [c.split()[0] for c in EDITS.split(", ")])


def faults(messages: DataFrame) -> DataFrame:
    """``messages`` with their first ``fault``: ``blank`` text, ``duplicate`` of an earlier message
    of the conversation in role and text, ``truncated`` before its closing mark, or null."""
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (
        F.when(F.coalesce(end, F.lit("")) == "", "blank")
        .when(F.col("again") > 1, "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    return messages.withColumn("again", F.row_number().over(earlier)).select("conv_id", "turn", fault.alias("fault"), "role", "text")


def repair(messages: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row for each edit, in order within the
    tasks and numbered by ``step`` from 0.

    ``edit`` is K (keep), R (rerole), D (delete) or I (insert); of equally cheap edits the
    first in alphabetical order are taken.  ``turn``, ``fault`` and ``old_role`` are those of
    the message edited; ``role`` and ``text`` are those after the repair, null once deleted."""
    kept = messages.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = faults(kept).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return _as(_as(ordered, "string", "string").mapInPandas(_repaired, EDITS), *(dict(messages.dtypes)[c] for c in ("conv_id", "turn")))


def _as(df: DataFrame, key: str, turn: str) -> DataFrame:
    """Keys and turns go through pandas as text, which keeps nulls and large numbers as they are."""
    return df.withColumns({"conv_id": F.col("conv_id").cast(key), "turn": F.col("turn").cast(turn)})


FIGURES = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Figures of each conversation, from its edits in order."""
    price = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def row(key, turns, counts, audit, digest) -> tuple:
        first, last, seen = turns
        gaps = 0 if first is None else last - first + 1 - seen
        return key, gaps, *(counts[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")), "".join(audit), digest.hexdigest()

    def rows() -> Iterator[tuple]:
        key, state = None, None
        for frame in frames:
            for conv_id, step, edit, turn, fault, old_role, role, text in frame.itertuples(index=False, name=None):
                if step == 0:
                    if state:
                        yield row(key, *state)
                    key, before = conv_id, None
                    state = turns, counts, audit, digest = [None, None, 0], Counter(), [], hashlib.sha256()
                audit.append(edit)
                counts["cost"] += price[edit]
                if edit != "I":
                    initial = (old_role or "")[:1]
                    counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    counts[fault] += 1
                    counts["cost"] += CUT_OFF * (fault == "truncated" and edit != "D")
                    if turn is not None and (turns[0] is None or int(turn) != turns[1]):
                        turns[:] = int(turn) if turns[0] is None else turns[0], int(turn), turns[2] + 1
                if edit != "D":
                    digest.update(("\n" * bool(counts["kept"]) + f"{role}:{text}").encode())
                    counts["kept"] += 1
        if state:
            yield row(key, *state)

    return _frames(rows(), [c.split()[0] for c in FIGURES.split(", ")])


def summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation, from the edits just as ``repair`` returned them.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count the messages' faults and ``illegal`` the neighbours
    whose roles cannot follow each other.  ``cost`` and ``audit`` (the edits' letters) tell
    what was done, and ``repaired_sha256`` identifies the repaired ``role:text`` lines."""
    figures = _as(edits, "string", "string").mapInPandas(_summed, FIGURES)
    return figures.withColumn("conv_id", F.col("conv_id").cast(dict(edits.dtypes)["conv_id"]))
