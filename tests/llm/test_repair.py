"""Repairs against an exhaustive search, on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from takedown_lens.llm import repair

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """Least cost, then least audit, with the repaired turns, by trying every
    edit; ``turns`` holds (role, text, fault)."""

    @lru_cache(None)
    def best(i, last, inserted):
        found = []
        add = lambda cost, letter, turn, rest: found.append((cost + rest[0], letter + rest[1], (turn,) * bool(turn) + rest[2]))
        if i == len(turns) and last in ("", "a"):
            found.append((0, "", ()))
        if inserted < 3:
            add(5, "I", (NAMES[AFTER[last]], ""), best(i, AFTER[last], inserted + 1))
        if i < len(turns):
            role, text, fault = turns[i]
            add(2, "D", None, best(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                add(1 + extra, "R", (NAMES[AFTER[last]], text), best(i + 1, AFTER[last], 0))
                if role[:1] == AFTER[last] or (role[:1] == "s" and not last):
                    add(extra, "K", (role, text), best(i + 1, role[0], 0))
        return min(found, default=(10**9, "", ()))

    return best(0, "", 0)


def plain_faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_any_sequence_of_turns():
    rng = random.Random(5)
    sample = [bytes(rng.choice(b"suaxSUAX-uaua") for _ in range(rng.randrange(10))) for _ in range(2000)]
    names = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
    cost, audits, _, _ = repair.cheapest_repairs(sample)
    for code, least, audit in zip(sample, cost, audits):
        turns = tuple((names.get(c.lower(), "user"), "", "blank" if c == "-" else "truncated" * c.isupper()) for c in code.decode())
        assert (least, audit) == plain_repair(turns)[:2]


def test_conversations(spark):
    rng = random.Random(6)
    texts = ["Yes.", "No!", "cut of", " ", "", "\xa0", "Why? \n", "漢字。"]
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 9)):
            number = None if rng.random() < 0.05 else turn + (turn > 4) * 3
            row = (conv, number, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(1000, None, None, None), (1001, 5, None, "No role."), (1002, 0, "user", "long " * 40_000 + ".")]
    frame = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, COST string")
    found = {row["conv_id"]: row for row in repair.repair_conversations(frame).collect()}
    digests = {row["conv_id"]: row["repaired_sha256"] for row in repair.repair_digests(frame).collect()}
    assert found.keys() == {row[0] for row in rows}
    for conv, row in found.items():
        own = sorted((x for x in rows if x[0] == conv and x[1:] != (None,) * 3), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3]))
        turns = tuple(plain_faults([(role or "", text) for _, _, role, text in own]))
        numbers = {x[1] for x in own if x[1] is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        for fault in ("blank", "duplicate", "truncated"):
            assert row[fault] == sum(x[2] == fault for x in turns)
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, repaired = plain_repair(turns)
        assert (row["cost"], row["audit"], tuple(map(tuple, row["repaired"]))) == (cost, audit, repaired)
        assert digests[conv] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
    assert repair.repair_conversations(frame.limit(0)).count() == 0
    plan = repair.repair_conversations(frame)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_rows_without_a_turn_are_no_neighbours(spark):
    turns = [(1, None, "user", "A?"), (1, 1, "assistant", "B."), (1, 2, "user", "C?"), (1, 3, "assistant", "D.")]
    empty = [(1, None, None, None)] * 2
    schema = "conv_id long, turn long, role string, text string"
    with_empty, without = (repair.repair_conversations(spark.createDataFrame(rows, schema)).first() for rows in (turns + empty, turns))
    assert with_empty == without
    assert (with_empty["illegal"], with_empty["cost"], with_empty["audit"]) == (0, 0, "KKKK")
