"""Repair of damaged conversations by the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with an assistant; or nothing.  Each turn is kept, given
another role or deleted, and empty turns may be inserted.

A node is a turn yet to be edited with what the repaired conversation ends in so
far.  A cost table, filled from the last turn to the first, leaves the arcs of
the cheapest repairs.  Of these the repair with the least audit (its edits'
initials in order) is wanted.  Prefix doubling finds it: nodes are ranked by the
least audit of 1, 2, 4, ... letters that starts there, each time from the ranks of
a node and of the node half as many letters on, and pointers double alongside.
The final ranks choose the arc of every node, and the doubled pointers give each
edit of the path from its number alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("user", "assistant")
# ASCII white space, and the marks that end a whole sentence.
BLANKS = " \t\n\x0b\x0c\r"
ENDINGS = (".", "!", "?")

# What the repaired conversation ends in: nothing, a system turn, a user turn, an
# assistant turn; and the state after a further user or assistant turn, which of
# both may follow being settled by the state.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER_NEXT = np.array([USER, USER, ASSISTANT, USER])
COMPLETE = (START, ASSISTANT)
# Turns that are solved together, at about a kilobyte each; a longer conversation
# is solved alone.
TURNS_AT_ONCE = 50_000
SOUND_PAIRS = ("su", "ua", "au")
# The edits in ASCII order of their initials.
DELETE, INSERT, KEEP, REROLE = range(4)
INITIALS = np.array(list("DIKR"))
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
NEVER = np.iinfo(np.int64).max // 4

# A turn as one byte: the initial of its role in lower case, if it has one that can
# be kept, or else "x"; upper case for a truncated turn; "-" for one that must go.
MUST_GO = ord("-")


def arcs(turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per turn, state and edit: the cost, and the state afterwards."""
    cost = np.full((len(turns), 4, 4), NEVER)
    after = np.broadcast_to(np.arange(4)[None, :, None], cost.shape).copy()
    after[:, :, [INSERT, REROLE]] = AFTER_NEXT[None, :, None]
    role = turns | 0x20
    extra = np.where(turns < ord("a"), TRUNCATED_COST, 0)
    stays = turns != MUST_GO
    cost[:, :, DELETE] = DELETE_COST
    cost[:, :, INSERT] = INSERT_COST
    cost[stays, :, REROLE] = REROLE_COST + extra[stays, None]
    for initial, state, before in (("s", SYSTEM, [START]), ("u", USER, [START, SYSTEM, ASSISTANT]), ("a", ASSISTANT, [USER])):
        kept = np.flatnonzero(stays & (role == ord(initial)))
        cost[np.ix_(kept, before, [KEEP])] = extra[kept, None, None]
        after[np.ix_(kept, before, [KEEP])] = state
    return cost, after


def with_inserts(cost: np.ndarray) -> np.ndarray:
    """Least costs by state when empty turns may be inserted before going on."""
    cost = cost.copy()
    cost[:, [USER, ASSISTANT]] = np.minimum(cost[:, [USER, ASSISTANT]], INSERT_COST + cost[:, [ASSISTANT, USER]])
    cost[:, [START, SYSTEM]] = np.minimum(cost[:, [START, SYSTEM]], INSERT_COST + cost[:, [USER]])
    return cost


def cheapest_repairs(conversations: list[bytes]) -> tuple[np.ndarray, list[str], list[np.ndarray], list[np.ndarray]]:
    """Per conversation (one byte a turn) the least cost, the least audit of that
    cost, and for each edit the turn it meets and the state it leaves.

    All conversations are solved side by side, as one graph without arcs between
    them: layer ``i`` of a conversation stands before its turn ``i``, and its last
    layer behind all turns.
    """
    sizes = np.array([len(turns) for turns in conversations], np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    ends = first + sizes
    turns = np.full(int((sizes + 1).sum()), MUST_GO, np.uint8)
    has_turn = np.ones(len(turns), bool)
    has_turn[ends] = False
    turns[has_turn] = np.frombuffer(b"".join(conversations), np.uint8)
    cost, after = arcs(turns)
    cost[np.ix_(ends, range(4), [DELETE])] = NEVER

    least = np.full((len(turns), 4), NEVER)
    done = np.full((len(sizes), 4), NEVER)
    done[:, COMPLETE] = 0
    least[ends] = with_inserts(done)
    by_size = np.argsort(-sizes, kind="stable")
    longest = -sizes[by_size]
    for back in range(1, int(sizes.max(initial=0)) + 1):
        layer = ends[by_size[: np.searchsorted(longest, -back, "right")]] - back
        through = cost[layer] + np.take_along_axis(least[layer + 1][:, :, None], after[layer].reshape(len(layer), -1, 1), 1).reshape(-1, 4, 4)
        through[:, :, INSERT] = NEVER
        least[layer] = with_inserts(through.min(2))

    node = np.arange(len(turns))[:, None, None]
    onward = np.where(np.arange(4) == INSERT, node, np.minimum(node + 1, len(turns) - 1))
    target = onward * 4 + after
    optimal = cost + least.ravel()[target] == least[:, :, None]
    over = np.zeros(least.shape, bool)
    over[np.ix_(ends, COMPLETE)] = True
    optimal &= ~over[:, :, None] & (least < NEVER)[:, :, None]
    optimal, target = optimal.reshape(-1, 4), target.reshape(-1, 4)

    itself = np.arange(len(target))
    live = optimal.any(1)
    edit = optimal.argmax(1)
    # An edit's initial settles where it leads, so the least first letter also
    # gives the first pointer.
    pointers = [np.where(live, target[itself, edit], itself)]
    steps = live.astype(np.int64)
    rank = np.where(live, edit + 1, 0)
    starts = first * 4 + START
    while live[pointers[-1][starts]].any():
        half = pointers[-1]
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[half], return_inverse=True)[1]
        steps = steps + steps[half]
        pointers.append(half[half])
    choice = np.where(optimal, np.arange(4) * (int(rank.max(initial=0)) + 1) + rank[target], NEVER)
    edit = choice.argmin(1)

    lengths = steps[starts]
    at = np.repeat(starts, lengths)
    number = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    for bit, pointer in enumerate(pointers):
        at = np.where(number >> bit & 1, pointer[at], at)
    cuts = np.cumsum(lengths)[:-1]
    edits = edit[at]
    audits = ["".join(part) for part in np.split(INITIALS[edits], cuts)]
    met = np.split(at // 4 - np.repeat(first, lengths), cuts)
    return least[first, START], audits, met, np.split(target[at, edits] % 4, cuts)


def repairs(codes: Column) -> Column:
    """Of conversations written as one character a turn: the least ``cost``, its
    least ``audit`` and the ``turns`` that stay or come, each with the number of
    the turn it was (null for an inserted one) and its new role (null if kept)."""

    @F.arrow_udf("cost long, audit string, turns array<struct<number: int, role: string>>")
    def solved(batch: pa.Array) -> pa.Array:
        written = [text.encode() for text in batch.to_pylist()]
        sizes = np.cumsum([len(text) + 1 for text in written]) // TURNS_AT_ONCE
        found = []
        for part in np.split(np.arange(len(written)), np.flatnonzero(np.diff(sizes)) + 1):
            for cost, audit, met, left in zip(*cheapest_repairs([written[i] for i in part])):
                turns = [
                    {"number": None if edit == "I" else i, "role": None if edit == "K" else ROLES[state - USER]}
                    for edit, i, state in zip(audit, met.tolist(), left.tolist())
                    if edit != "D"
                ]
                found.append({"cost": cost, "audit": audit, "turns": turns})
        return pa.array(found, pa.struct([
            ("cost", pa.int64()), ("audit", pa.string()),
            ("turns", pa.list_(pa.struct([("number", pa.int32()), ("role", pa.string())]))),
        ]))

    return solved(codes)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of conversations given as ``(conv_id, turn,
    role, text)`` rows; one row per conversation.

    A turn is ``blank``, or else a ``duplicate`` of an earlier one with its role
    and text, or else ``truncated`` when its text does not end a sentence; blank
    and duplicate turns must go, and keeping a truncated one costs extra.  ``gaps``
    counts turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles may not follow each other.  ``cost``, ``audit`` and
    ``repaired`` (the turns as ``(role, text)``) give the repair.

    Turns are taken by ``turn``, nulls first, then by role and text; repeated rows
    are duplicates.  Null roles and texts are empty.  A row without a turn, as an
    outer join leaves it (null turn, role and text), only keeps its conversation: one
    with no other rows has no faults and an empty repair.  An empty table gives no rows.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    given = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        (F.col("turn").isNotNull() | F.col("role").isNotNull() | F.col("text").isNotNull()).alias("given"),
    )
    # The turns of a conversation meet here; all that follows happens in place.
    # Rows without a turn come first and have no initial, so they are no neighbours.
    order = Window.partitionBy("conv_id").orderBy("given", "turn", "role", "text")
    initial = F.substring("role", 1, 1)
    placed = given.withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).when(F.col("given"), "x")).select(
        "*",
        F.row_number().over(order).alias("number"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        F.concat(F.lag("initial").over(order), F.col("initial")).alias("pair"),
    )
    said = F.btrim("text", F.lit(BLANKS))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("number")) > 1
    fault = (
        F.when(~F.col("given"), None)
        .when(said == "", "blank")
        .when(repeat, "duplicate")
        .when(~F.substring(said, -1, 1).isin(*ENDINGS), "truncated")
    )
    code = (
        F.when(F.col("fault").isin("blank", "duplicate"), chr(MUST_GO))
        .when(F.col("fault") == "truncated", F.upper("initial"))
        .otherwise(F.col("initial"))
    )
    judged = placed.withColumn("fault", fault).withColumn("said", F.when(F.col("given"), F.struct("number", code.alias("code"), "role", "text")))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    grouped = judged.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("turn").isNotNull() & F.col("new_turn"))).alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"),
        F.count_if(~F.col("pair").isin(*SOUND_PAIRS)).alias("illegal"),
        F.sort_array(F.collect_list("said")).alias("said"),
    )
    solved = grouped.withColumn("repair", repairs(F.array_join("said.code", "")))
    old = lambda turn, field: F.get("said", turn["number"])[field]
    repaired = F.transform("repair.turns", lambda turn: F.struct(
        F.coalesce(turn["role"], old(turn, "role")).alias("role"), F.coalesce(old(turn, "text"), F.lit("")).alias("text")
    ))
    return solved.select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal",
        "repair.cost", "repair.audit", repaired.alias("repaired"),
    )


def repair_digests(turns: DataFrame) -> DataFrame:
    """``repair_conversations`` with a digest of the repaired turns in place of
    their texts."""
    written = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    found = repair_conversations(turns)
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(written, "\n"), 256)).drop("repaired")
