"""Examples against a plain version, on made-up turns full of control strings."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from takedown_lens.llm import chat

# (conv_id, turn, role, text), all made up.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"),
    (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (2, 2, "assistant", "second \\ reply <\\/s> <\\\\s>"),
    (2, 0, "system", "漢字 🙂\nline"),
    (2, 1, "assistant", "first<"),
    (2, 3, "user", "never answered ["),
    (3, 0, "user", None),
    (4, None, "assistant", ""),
    (4, 0, None, "no role"),
    (4, 0, None, "no role"),
    (5, 0, "a[/INST]b</s>", "s>"),
    (5, 1, "assistant", "INST]" * 3),
    (6, 0, "assistant", "long " * 40_000),
    (None, 0, "assistant", "no id"),
]


def conversations(spark, turns=TURNS):
    return spark.createDataFrame([(*turn, "clash") for turn in turns], "conv_id long, turn long, role string, text string, FORMATTED string")


def plain():
    """Turns by conversation as (role, text), in order."""
    found = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        found[conv].append((role or "", text or ""))
    return found


def test_every_reply_gets_its_context(spark):
    examples = chat.training_examples(conversations(spark))
    read = examples.select("*", chat.read_turns(examples.formatted).alias("spoken"), chat.read_reply(examples).alias("reply")).collect()
    for conv, turns in plain().items():
        own = sorted((row for row in read if row["conv_id"] == conv), key=lambda row: row["turns"])
        replies = [i for i, (role, _) in enumerate(turns, 1) if role == "assistant"]
        assert [row["turns"] for row in own] == sorted({*replies, len(turns)})
        assert [row["last"] for row in own] == [False] * (len(own) - 1) + [True]
        for row in own:
            assert list(map(tuple, row["spoken"])) == turns[: row["turns"]]
            answered = row["turns"] in replies
            assert (row["loss_start"] is not None) == answered
            assert row["reply"] == (turns[row["turns"] - 1][1] if answered else "")


def test_digests(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {row["conv_id"]: row for row in chat.formatted_digests(conversations(spark)).collect()}
    assert len(rows) == len(plain())
    for conv, turns in plain().items():
        trained = "".join(text for role, text in turns if role == "assistant")
        row = rows[conv]
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(trained), digest(trained))
        assert row["formatted_chars"] >= sum(len(text) for _, text in turns)
    assert chat.formatted_digests(conversations(spark).limit(0)).count() == 0


def test_digests_shuffle_once(spark):
    plan = chat.formatted_digests(conversations(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan
