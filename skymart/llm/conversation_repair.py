"""Repair of broken conversations with the cheapest edits that make speakers take turns again.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. Rows are
dealt out by conversation and sorted by turn, and each task reads its rows as a stream, the last turn of a
conversation first. For each state that a conversation can be in before a turn, the search keeps the cost of
the cheapest edits from there to the end and how these edits compare in order. That is all it carries from
row to row and from one Arrow batch to the next. Per turn it notes one byte, the best edit for each state,
beside the turn itself. When the first turn is reached, the notes are read backwards, which gives the repaired
turns in order. Notes of a long conversation are kept on disk, so memory does not grow with its length.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.llm.common import WHITE_SPACE

#: What each edit costs. An unfinished turn that stays costs `UNFINISHED` on top.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 2, 3, 2, 1

#: States between turns, and where a turn leads by the first letter of its role.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
COMPLETE = (START, AFTER_ASSISTANT)
LEGAL_PAIRS = {"su", "ua", "au"}

#: The role that a new or changed turn gets in each state.
WANTED = ("user", "user", "assistant", "user")

EDITS = "DIKR"

#: Notes of one conversation beyond so many bytes go to a file.
IN_MEMORY = 16 << 20

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""


class Ahead(NamedTuple):
    """The best way from each state to the end: its cost, and its place among the four when sorted as text."""

    costs: tuple[int, ...]
    places: tuple[int, ...]


def _ranked(best: list[tuple[int, tuple]]) -> tuple[int, Ahead, int]:
    """Tries an insertion before each way; gives the costs' common part, the rest, and the edits as one byte."""
    for _ in NEXT:
        for state, role in enumerate(WANTED):
            cost, way = best[NEXT[state][role[0]]]
            best[state] = min(best[state], (cost + INSERT, ("I", way)))
    least = min(cost for cost, _ in best)
    order = sorted({way for _, way in best})
    edits = sum(EDITS.index(way[0]) << 2 * state for state, (_, way) in enumerate(best) if way)
    return least, Ahead(tuple(c - least for c, _ in best), tuple(order.index(way) for _, way in best)), edits


@cache
def _at_end() -> Ahead:
    return _ranked([(0 if state in COMPLETE else 1 << 30, ()) for state in range(4)])[1]


@cache
def _before(ahead: Ahead, initial: str, fault: str) -> tuple[int, Ahead, int]:
    """What `ahead` becomes one turn earlier. There are few cases, so each is worked out once."""
    best = []
    for state, role in enumerate(WANTED):
        ways = [(ahead.costs[state] + DELETE, ("D", ahead.places[state]))]
        if fault in (TRUNCATED, SOUND):
            extra = UNFINISHED if fault == TRUNCATED else 0
            for edit, price, letter in (("K", KEEP, initial), ("R", REROLE, role[0])):
                if letter in NEXT[state]:
                    then = NEXT[state][letter]
                    ways.append((ahead.costs[then] + price + extra, (edit, ahead.places[then])))
        best.append(min(ways))
    return _ranked(best)


class Turn(NamedTuple):
    """A turn of a repaired conversation, or one that was deleted."""

    edit: str
    role: str
    text: str


@dataclass
class Repair:
    """One conversation while its turns arrive, the last one first."""

    ahead: Ahead = field(default_factory=_at_end)
    cost: int = 0
    illegal: int = 0
    faults: Counter = field(default_factory=Counter)
    first_turn: int | None = None
    last_turn: int | None = None
    distinct_turns: int = 0
    later: str | None = None
    notes: tempfile.SpooledTemporaryFile = field(default_factory=lambda: tempfile.SpooledTemporaryFile(IN_MEMORY))
    places: list[int] = field(default_factory=list)

    def add(self, rows: Iterable[tuple[int | None, str, str, str]]) -> None:
        """Takes the next rows (`turn`, `role`, `text`, `fault`) and notes the best edits for them."""
        noted = []
        for turn, role, text, fault in rows:
            initial = role[:1]
            if self.later is not None and initial + self.later not in LEGAL_PAIRS:
                self.illegal += 1
            self.later = initial
            self.faults[fault] += 1
            if turn is not None and turn != self.first_turn:
                self.distinct_turns += 1
                self.first_turn = turn
                self.last_turn = turn if self.last_turn is None else self.last_turn
            cost, self.ahead, edits = _before(self.ahead, initial if initial in ("s", "u", "a") else "", fault)
            self.cost += cost
            noted.append((role, text, edits))
        self.places.append(self.notes.tell())
        pickle.dump(noted, self.notes)

    @property
    def total_cost(self) -> int:
        return self.cost + self.ahead.costs[START]

    @property
    def gaps(self) -> int:
        """How many turn numbers are missing between the first and the last."""
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns

    def turns(self) -> Iterator[Turn]:
        """All turns from the first on, each with the edit made. Afterwards the notes are gone."""
        state = START
        with self.notes:
            while self.places:
                self.notes.seek(self.places.pop())
                for role, text, edits in reversed(pickle.load(self.notes)):
                    while (edit := EDITS[edits >> 2 * state & 3]) == "I":
                        yield Turn("I", WANTED[state], "")
                        state = NEXT[state][WANTED[state][0]]
                    if edit == "R":
                        role = WANTED[state]
                    yield Turn(edit, role, text)
                    if edit != "D":
                        state = NEXT[state][role[0]]
        while state not in COMPLETE:
            yield Turn("I", WANTED[state], "")
            state = NEXT[state][WANTED[state][0]]


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, Repair]]:
    """Each conversation once all its rows have arrived, over as many batches as they take."""
    current, repair = None, None
    for batch in batches:
        turns = (turn if known else None for turn, known in zip(batch["turn"].tolist(), batch["numbered"].tolist()))
        rows = zip(batch["conv"].tolist(), turns, batch["role"].tolist(), batch["text"].tolist(), batch["fault"].tolist())
        for conv, own in groupby(rows, key=lambda row: row[0]):
            if repair is None or conv != current:
                if repair is not None:
                    yield current, repair
                current, repair = conv, Repair()
            repair.add(row[1:] for row in own)
    if repair is not None:
        yield current, repair


def fault_of(text: Column, seen: Column) -> Column:
    """The first fault of a turn: no text, said before by the same role, or no full stop or the like at its end."""
    body = F.rtrim(text, F.lit(WHITE_SPACE.decode()))
    return (
        F.when(body == "", BLANK)
        .when(seen, DUPLICATE)
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Rows by conversation, the last turn first, after one sort by text that marks what was said before."""
    rows = turns.select(
        F.col("conv_id").cast("string").alias("conv"),
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv")
    same = Window.partitionBy("conv", "role", "text").orderBy("numbered", "turn")
    marked = rows.withColumn("copy", F.row_number().over(same))
    order = [F.desc(c) for c in ("numbered", "turn", "role", "text", "copy")]
    faulty = marked.withColumn("fault", fault_of(F.col("text"), F.col("copy") > 1))
    return faulty.sortWithinPartitions("conv", *order)


REPORT = (
    "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (`conv_id`, `turn`, `role`, `text`) with its faults and its repair.

    - `gaps` counts missing turn numbers, `illegal` neighbours whose roles may not follow each other.
    - `blank`, `duplicate` and `truncated` count turns by their first fault.
    - `audit` has a letter for each edit, in order: Keep, Rerole, Delete, Insert. Of equally cheap repairs it
      is the first in order of text. `cost` is their price.
    - `repaired_sha256` is the SHA-256 of the repaired turns, written `role:text` and joined by line feeds.

    Turns without a number come first and make no gaps; equal numbers are ordered by role and text. A null
    role or text counts as empty, so such a turn is given a role or deleted. Rows without a conversation id
    form one conversation. Repeated rows are duplicates, an empty table gives an empty result, and other
    columns are not read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for conv, repair in _repairs(batches):
            digest, audit, between = hashlib.sha256(), bytearray(), b""
            for edit, role, text in repair.turns():
                audit += edit.encode()
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            faults = [repair.faults[name] for name in (BLANK, DUPLICATE, TRUNCATED)]
            found.append(
                (conv, repair.gaps, *faults, repair.illegal, repair.total_cost, audit.decode(), digest.hexdigest())
            )
            if len(found) == 1000:
                yield pd.DataFrame(found, columns=names)
                found = []
        yield pd.DataFrame(found, columns=names)

    names = [part.split()[0] for part in REPORT.split(", ")]
    report = _sorted_turns(turns).mapInPandas(run, REPORT)
    return report.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *names[1:])


def repaired_turns(turns: DataFrame, batch_rows: int = 1000) -> DataFrame:
    """The repaired conversations: `conv_id`, `turn` numbered from 0, `role`, `text` and the `edit` made.

    Deleted turns are left out. Odd rows are treated as in `repair_report`.
    """
    names = ["conv", "turn", "role", "text", "edit"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conv, repair in _repairs(batches):
            kept = (turn for turn in repair.turns() if turn.edit != "D")
            for place, (edit, role, text) in enumerate(kept):
                rows.append((conv, place, role, text, edit))
                if len(rows) == batch_rows:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        yield pd.DataFrame(rows, columns=names)

    repaired = _sorted_turns(turns).mapInPandas(run, "conv string, turn long, role string, text string, edit string")
    return repaired.select(F.col("conv").cast(turns.schema["conv_id"].dataType).alias("conv_id"), *names[1:])
