"""Conversation repair against all edits of short conversations. All turns are made up."""

import hashlib
import itertools
import random
import re

from tifo.llm.conversation_repair import NUMBER, SYMBOLS, block_tables, edit_log, repair_reports, repaired


def brute_force(turns):
    """Cheapest edits of (initial, truncated) turns, or None for one that must go, by trying all."""
    best = {}

    def go(at, roles, letters, cost):
        if len(roles) > len(turns) + 3 or cost > 4 * len(turns) + 3:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best.setdefault(cost, []).append(letters)
        for role in "ua":
            go(at, roles + role, letters + "I", cost + 3)
        if at < len(turns):
            go(at + 1, roles, letters + "D", cost + 4)
            if turns[at]:
                initial, cut = turns[at]
                go(at + 1, roles + (initial or "x"), letters + "K", cost + 3 * cut)
                for role in "ua":
                    go(at + 1, roles + role, letters + "R", cost + 3 + 3 * cut)

    go(0, "", "", 0)
    return min(best), min(best[min(best)])


def test_all_short_conversations():
    import numpy as np

    kinds = [None if s == "gone" else s for s in SYMBOLS[1:]]
    for size in range(3):
        for turns in itertools.product(kinds, repeat=size):
            cost, edits = block_tables().solve(np.array([NUMBER[t or "gone"] for t in turns], int))
            assert (cost, "".join(edits)) == brute_force(turns), turns
    rng = random.Random(4)
    for _ in range(25):
        turns = [rng.choice(kinds) for _ in range(rng.choice([3, 4, 4]))]
        cost, edits = block_tables().solve(np.array([NUMBER[t or "gone"] for t in turns], int))
        assert (cost, "".join(edits)) == brute_force(turns), turns


def plain_report(rows):
    """The report of one conversation, straight from its definition."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " "))
    seen, turns, faults = set(), [], []
    for _, role, text in rows:
        role, text = role or " " if role is None else role, " " if text is None else text
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        turns.append(None if fault in ("blank", "duplicate") else (role[:1] if role[:1] in list("sua") else "", fault == "truncated"))
    cost, audit = brute_force(turns)
    known = [t for t, _, _ in rows if t is not None]
    pairs = zip([r or " " for _, r, _ in rows], [r or " " for _, r, _ in rows][1:])
    lines, left = [], iter(rows)
    for letter in audit:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            last = lines[-1].split(":")[0] if lines else None
            lines.append(f"{role if letter == 'K' else 'assistant' if last == 'user' else 'user'}:{text}")
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_equal_the_definition(spark):
    rng = random.Random(9)
    texts, roles = ["Yes.", "Why?", "no", "", " \t", None, "é ê!", " ", "A\nb."], ["system", "user", "assistant", "user", "assistant", "tool", None]
    made = {number: [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 3, 4]))]
            for number in range(40)}
    rows = [(number, *row, "x") for number, turns in made.items() for row in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in repair_reports(edit_log(frame)).collect()}
    assert found == {number: plain_report(turns) for number, turns in made.items()}


def test_long_conversation_and_odd_keys(spark):
    rows = [("long", n, "user" if n % 2 == 0 else "assistant", f"Line {n}.") for n in range(20_001)] + [(None, None, None, "Hi."), ("one", 3, "user", "x" * 300_000 + ".")]
    frame = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    found = {r["conv_id"]: r for r in repair_reports(edit_log(frame)).collect()}
    assert found["long"]["audit"] == "K" * 20_001 + "I" and found["long"]["cost"] == 3
    assert found["one"]["audit"] == "KI" and found[None]["audit"] == "D" and found[None]["gaps"] == 0
    assert [r["role"] for r in repaired(frame).where("conv_id = 'one'").orderBy("place").collect()] == ["user", "assistant"]
    assert repair_reports(edit_log(frame.limit(0))).count() == 0
