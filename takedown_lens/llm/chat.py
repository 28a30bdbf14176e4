r"""Chat formatting for fine-tuning: one training example per reply.

Every assistant turn becomes an example of its own: all turns before it as
context, then the reply, which alone is trained on.  A turn is written as
``[INST]role[/INST]text</s>``.  A control string inside a role or text gets a
backslash after its bracket, one more if it has some already, so that no text can
open or close a turn and every text reads back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE_START, ROLE_END, TURN_END = "[INST]", "[/INST]", "</s>"
ASSISTANT = "assistant"

# A control string, with the backslashes that already follow its bracket.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of ``(conv_id, turn, role, text)`` rows:
    ``conv_id``, ``turns`` (how many turns the example holds), ``formatted``,
    ``loss_start`` and ``loss_chars`` (the reply within it, in characters from 1)
    and ``last``, set on the example that holds the whole conversation.

    Turns after the last reply make a last example with nothing to train on
    (null ``loss_start``, ``loss_chars`` 0), so no turn is lost.  Turns are taken
    by ``turn``, nulls first, then by role and text; repeated rows are repeated
    turns.  Null roles and texts are empty.  An empty table gives no rows.

    A context holds its whole history, so the output of one conversation grows
    with the square of its turns; each example is built on its own.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reply = F.col("role") == ASSISTANT
    written = turns.withColumn("body", F.concat(escape(F.col("text")), F.lit(TURN_END))).withColumn(
        "written", F.concat(F.lit(ROLE_START), escape(F.col("role")), F.lit(ROLE_END), "body")
    )
    return (
        written.select(
            "conv_id",
            F.row_number().over(order).alias("turns"),
            F.collect_list("written").over(so_far).alias("history"),
            F.lead(F.lit(False), 1, True).over(order).alias("last"),
            F.when(reply, F.char_length("body")).alias("tail"),
        )
        .where(F.col("tail").isNotNull() | F.col("last"))
        .withColumn("formatted", F.array_join("history", ""))
        .select(
            "conv_id", "turns", "formatted",
            (F.char_length("formatted") - F.col("tail") + 1).alias("loss_start"),
            F.coalesce(F.col("tail") - len(TURN_END), F.lit(0)).alias("loss_chars"),
            "last",
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``."""
    turns = F.split(formatted, TURN_END)
    part = lambda turn, i: unescape(F.split(turn, r"\[/INST\]")[i])
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(F.substr(part(turn, 0), F.lit(len(ROLE_START) + 1)).alias("role"), part(turn, 1).alias("text")),
    )


def read_reply(examples: DataFrame) -> Column:
    """The text that an example trains on, as it was before formatting."""
    return unescape(F.substr(examples.formatted, F.coalesce(examples.loss_start, F.lit(1)), examples.loss_chars))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation what its examples hold, read back from them: turns and
    their digest, the trained text's length and digest, and the characters of
    all examples.

    The examples stay where the turns of a conversation met, so that this adds no
    shuffle.
    """
    examples = training_examples(conversations)
    spoken = F.transform(read_turns(F.col("formatted")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    whole = F.when(F.col("last"), F.struct(F.size(spoken).alias("turns"), F.sha2(F.array_join(spoken, ""), 256).alias("digest")))
    found = examples.select(
        "conv_id", "turns", whole.alias("whole"), read_reply(examples).alias("reply"), F.char_length("formatted").alias("chars")
    )
    grouped = found.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.sort_array(F.collect_list(F.struct("turns", "reply"))).alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )
    trained = F.array_join("replies.reply", "")
    return grouped.select(
        "conv_id",
        F.col("whole.turns").cast("long").alias("n_turns"),
        F.col("whole.digest").alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
