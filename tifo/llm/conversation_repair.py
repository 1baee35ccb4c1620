"""Cheapest repair of conversations whose turns are damaged or out of order.

A repaired conversation has an optional system turn and then user and assistant
in turn, ending with the assistant. Each turn is kept, given another role or
deleted, and turns may be inserted; the cheapest edits win.

What the rest of a conversation costs depends only on the role reached so far,
so the state of the search is a vector of four costs. Less its smallest cost
there are only a few such vectors, and a table gives, for each of them and each
possible block of four turns, the vector before the block. Conversations are
read block by block from the end with one lookup each. The edits are then found
from the front: a block is expanded backward from the vector after it, and among
equally cheap edits the first letter in the alphabet is taken.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tifo.llm.tables import with_package

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3
BLOCK_TURNS = 4
#: What was reached: nothing, then the system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The turn that an insertion or a new role adds after each state.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: A turn as the tables see it: no turn, one that must go, or its role's initial and whether it breaks off.
SYMBOLS = (None, "gone", *((initial, cut) for cut in (False, True) for initial in ("s", "u", "a", "")))
NUMBER = {symbol: number for number, symbol in enumerate(SYMBOLS)}
#: Inserted turns that complete a conversation after each state.
ENDINGS = ("", "II", "I", "")
SPACE = " \\x09-\\x0D"

LOG = "conv_id {}, place bigint, edit string, cost bigint, fault string, turn bigint, old_role string, role string, text string"
REPORT = ("conv_id {}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")
BATCH_ROWS = 4096


def _edits(symbol, state: int) -> list[tuple[str, int, int]]:
    """Edits that deal with a turn: letter, cost and the state after it."""
    found = [("D", DELETE_COST, state)]
    if symbol != "gone":
        initial, cut = symbol
        extra = TRUNCATED_COST if cut else 0
        found.append(("R", REROLE_COST + extra, NEXT[state]))
        if state in KEPT.get(initial, ()):
            found.append(("K", KEEP_COST + extra, KEPT[initial][state]))
    return found


def _costs_before(symbol, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to finish from each state before a turn, given the costs after it."""
    if symbol is None:
        return after
    costs = [min(cost + after[to] for _, cost, to in _edits(symbol, state)) for state in range(4)]
    for _ in range(2):  # two insertions lead back to the same role
        costs = [min(cost, INSERT_COST + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _letters(symbol, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits up to and with a turn, first letters first among the cheapest, and the state after them."""
    before, letters = _costs_before(symbol, after), ""
    while True:
        cheapest = [(letter, to) for letter, cost, to in _edits(symbol, state) if cost + after[to] == before[state]]
        if INSERT_COST + before[NEXT[state]] == before[state]:
            cheapest.append(("I", NEXT[state]))
        letter, state = min(cheapest)
        letters += letter
        if letter != "I":
            return letters, state


class BlockTables:
    """All normalised cost vectors, and what any block of turns makes of them."""

    def __init__(self, turns: int = BLOCK_TURNS) -> None:
        self.turns, self.vectors = turns, [tuple(INSERT_COST * len(ending) for ending in ENDINGS)]
        number, steps, rises = {self.vectors[0]: 0}, [], []
        for vector in self.vectors:  # grows until every vector leads to known ones
            found = [_costs_before(symbol, vector) for symbol in SYMBOLS]
            rises.append([min(costs) for costs in found])
            for costs in found:
                costs = tuple(c - min(costs) for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
            steps.append([number[tuple(c - min(costs) for c in costs)] for costs in found])
        self.step, step, rise = steps, np.array(steps), np.array(rises)
        self.to, self.rise = np.arange(len(steps))[:, None], np.zeros((len(steps), 1), np.int64)
        for _ in range(turns):
            self.rise = (self.rise[:, :, None] + rise[self.to]).reshape(len(steps), -1)
            self.to = step[self.to].reshape(len(steps), -1)
        self.places = len(SYMBOLS) ** np.arange(turns)
        self.letters = [[[None if symbol is None else _letters(symbol, vector, state) for state in range(4)] for symbol in SYMBOLS]
                        for vector in self.vectors]

    def solve(self, symbols: np.ndarray) -> tuple[int, list[str]]:
        """Cost of the cheapest repair, and the edits of each turn and of the end."""
        padded = np.concatenate((np.zeros(-len(symbols) % self.turns, np.int64), symbols)).reshape(-1, self.turns)
        vector, cost, after = 0, 0, []
        for code in (padded @ self.places)[::-1].tolist():
            after.append(vector)
            cost, vector = cost + int(self.rise[vector, code]), int(self.to[vector, code])
        cost, state, edits = cost + self.vectors[vector][START], START, []
        for block, vector in zip(padded.tolist(), reversed(after)):
            behind = [vector]
            for symbol in block[:0:-1]:
                behind.append(self.step[behind[-1]][symbol])
            for symbol, vector in zip(block, reversed(behind)):
                if symbol:
                    letters, state = self.letters[vector][symbol][state]
                    edits.append(letters)
        return cost, [*edits, ENDINGS[state]]


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def _turn_faults(initials: list[str], flags: list[str], said: array) -> tuple[np.ndarray, list]:
    """Symbol and first fault of every turn of a conversation."""
    again = np.ones(len(said), bool)
    again[np.unique(np.frombuffer(said, np.int64), return_index=True)[1]] = False
    faults = ["blank" if flag == "blank" else "duplicate" if repeated else flag for flag, repeated in zip(flags, again.tolist())]
    return np.array([NUMBER["gone"] if fault in ("blank", "duplicate") else NUMBER[initial if initial in KEPT else "", fault is not None]
                     for initial, fault in zip(initials, faults)], np.int64), faults


def _log(batches, schema: pa.Schema):
    """Edits of conversations that come as all their turns without text, then all with text."""
    rows, current, edits = [], None, None

    def batch():
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        rows.clear()
        return out

    for part in batches:
        for key, full, turn, role, flag, said, text in zip(*(part.column(name).to_pylist() for name in (
                "conv_id", "full", "turn", "role", "flag", "said", "text"))):
            if not full:
                if current is None or edits is not None or current != (key,):
                    current, edits, initials, flags, saids = (key,), None, [], [], array("q")
                initials.append(role[:1])
                flags.append(flag)
                saids.append(said)
                continue
            if edits is None:
                symbols, faults = _turn_faults(initials, flags, saids)
                edits, place, at, state = block_tables().solve(symbols)[1], 0, 0, START
            letters = edits[at] + (edits[at + 1] if at + 2 == len(edits) else "")
            for letter in letters:
                if letter == "I":
                    state = NEXT[state]
                    rows.append((key, place, letter, INSERT_COST, None, None, None, ROLES[state], ""))
                else:
                    fault, cost = faults[at], {"K": KEEP_COST, "R": REROLE_COST, "D": DELETE_COST}[letter]
                    if letter == "D":
                        rows.append((key, place, letter, cost, fault, turn, role, None, None))
                    else:
                        state = NEXT[state] if letter == "R" else KEPT[role[0]][state]
                        rows.append((key, place, letter, cost + (TRUNCATED_COST if fault else 0), fault, turn, role,
                                     ROLES[state] if letter == "R" else role, text))
                place += 1
            at += 1
            if len(rows) >= BATCH_ROWS:
                yield batch()
    if rows:
        yield batch()


def _schema(text: str, key: str) -> tuple[str, pa.Schema]:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    text = text.format(key)
    return text, pa.schema([(name, kinds[kind]) for name, kind in (column.split(" ") for column in text.split(", "))])


def edit_log(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with the edit that repairs its conversation.

    Returns conv_id, place (0, 1 ... within the conversation), edit (K keep, R
    new role, D delete, I insert), cost, fault, turn, old_role, role and text. The
    last two are those of the repaired conversation, null where a turn is
    deleted; an inserted turn has an empty text, and no turn, old_role or fault.
    Only the first fault of a turn is given: blank (no characters but white
    space), duplicate (an earlier turn has the same role and text) or truncated
    (does not end with a full stop, exclamation or question mark). Blank and
    duplicate turns are always deleted. Keeping costs 0, a new role 3, deleting 4,
    inserting 3, and a truncated turn that stays costs 3 more.

    Rows are taken by turn, null first, those of one turn by role and text. A null
    role or text counts as a space. conv_id is an integer or a string and may be
    null; other columns are ignored. The rows of a conversation stay together and
    in order in the result. A task keeps a few bytes for each turn of one
    conversation and never its texts, so a conversation of any length can be
    repaired: its turns come once without text, to choose the edits, and once with it.
    """
    kind = "string" if turns.schema["conv_id"].dataType.simpleString() == "string" else "bigint"
    text, role = (F.coalesce(F.col(name), F.lit(" ")) for name in ("text", "role"))
    flag = (F.when(~text.rlike(f"[^{SPACE}]"), "blank").when(~text.rlike(f"[.!?][{SPACE}]*\\z"), "truncated"))
    seen = turns.select(F.col("conv_id").cast(kind).alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role.alias("role"), flag.alias("flag"),
                        F.xxhash64(role, text).alias("said"), F.substring(text, 1, 64).alias("lead"), text.alias("text"))
    twice = seen.withColumn("full", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("text", F.when(F.col("full"), F.col("text")))
    order = ["conv_id", "full", F.col("turn").asc_nulls_first(), "role", "lead", "said"]
    schema, arrow = _schema(LOG, kind)
    return with_package(twice.repartition("conv_id").sortWithinPartitions(*order)).mapInArrow(lambda batches: _log(batches, arrow), schema)


def _reports(batches, schema: pa.Schema):
    """Sums over the edits of each conversation, which come together and in order."""
    def finished():
        gaps = last - first + 1 - distinct if distinct else 0
        return (key, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, total, "".join(audit), digest.hexdigest())

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    done, key, started = [], None, False
    for part in batches:
        for conv, place, edit, cost, fault, turn, old, role, text in zip(*(column.to_pylist() for column in part.columns)):
            if place == 0:
                if started:
                    done.append(finished())
                key, started, digest, audit, total, faults = conv, True, hashlib.sha256(), [], 0, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
                first = last = before = None
                distinct = illegal = written = 0
            audit.append(edit)
            total += cost
            if fault:
                faults[fault] += 1
            if edit != "I":
                illegal += before is not None and before + old[:1] not in ("su", "ua", "au")
                before = old[:1]
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
            if edit != "D":
                digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
                written += 1
        if len(done) >= BATCH_ROWS:
            yield batch()
            done.clear()
    if started:
        done.append(finished())
    if done:
        yield batch()


def repair_reports(log: DataFrame) -> DataFrame:
    """One row for each conversation of an ``edit_log``, whose rows must be as it returned them.

    Returns conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate and truncated turns, illegal (neighbouring turns whose roles
    may not follow each other), cost and audit (letters) of all edits, and the
    SHA-256 of the repaired lines ``role:text``.
    """
    schema, arrow = _schema(REPORT, log.schema["conv_id"].dataType.simpleString())
    return log.mapInArrow(lambda batches: _reports(batches, arrow), schema)


def repaired(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place, role and text. See ``edit_log`` for what they are made from."""
    return edit_log(turns).where("edit <> 'D'").select("conv_id", "place", "role", "text")
