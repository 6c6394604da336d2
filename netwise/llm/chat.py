"""Chat training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trainable. Markers delimit turns, and marker
strings inside a text are escaped so that the output can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
ANSWERS = "assistant"


def escape(text: Column) -> Column:
    """Double every backslash and break up ``<|``, which starts all markers."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into training examples.

    Returns conv_id, example (1, 2, ...), last (whether it is the
    conversation's last), n_turns, text, and the trainable span of that text
    in characters: loss_start (from 1) and loss_length. Turns after the last
    reply, or a conversation without one, give a last example with nothing
    trainable, so no turn is lost. Turns are ordered by turn (null first),
    role and text; repeated rows are turns too; null role and text are empty.
    A conversation's full context is one text, so it must fit in one row.
    """
    role, text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    head = F.concat(F.lit(TURN), escape(role), F.lit(BODY))
    turns = conversations.select(
        "conv_id", F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), escape(text).alias("safe")).alias("t")
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    count = F.size("turns")
    place = F.filter(
        F.sequence(F.lit(1), count), lambda i: (F.element_at("turns", i)["role"] == ANSWERS) | (i == count)
    )
    spread = grouped.select("conv_id", "turns", F.size(place).alias("examples"), F.posexplode(place).alias("before", "at"))
    whole = F.concat_ws("", F.transform(F.slice("turns", F.lit(1), F.col("at")), lambda t: F.concat(t["head"], t["safe"], F.lit(END))))
    own = F.element_at("turns", F.col("at"))
    length = F.length(own["safe"])
    trains = own["role"] == ANSWERS
    return spread.select(
        "conv_id", (F.col("before") + 1).alias("example"), (F.col("before") + 1 == F.col("examples")).alias("last"),
        F.col("at").cast("bigint").alias("n_turns"), whole.alias("text"), length.alias("_length"), trains.alias("_trains"),
    ).select(
        "conv_id", "example", "last", "n_turns", "text",
        (F.length("text") - len(END) - F.col("_length") + 1).alias("loss_start"),
        F.when(F.col("_trains"), F.col("_length")).otherwise(0).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """Turns (role, text) read back from an example's text."""
    parts = F.filter(F.split(text, r"<\|turn\|>"), lambda part, i: i > 0)

    def turn(part: Column) -> Column:
        role_text = F.split(F.substring(part, F.lit(1), F.length(part) - len(END)), r"<\|body\|>")
        return F.struct(unescape(role_text[0]).alias("role"), unescape(role_text[1]).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and trainable text as read back from its examples."""
    examples = chat_examples(conversations)
    turns = F.concat_ws("", F.transform(read_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    loss = unescape(F.substring(F.col("text"), F.col("loss_start"), F.col("loss_length")))
    read_back = examples.select(
        "conv_id", "n_turns", F.length("text").alias("chars"), F.struct("example", loss.alias("loss")).alias("reply"),
        F.when(F.col("last"), F.sha2(turns.cast("binary"), 256)).alias("turns_sha256"),
    )
    joined = F.concat_ws("", F.col("replies.loss"))
    return read_back.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.sort_array(F.collect_list("reply")).alias("replies"), F.sum("chars").alias("formatted_chars"),
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.length(joined).cast("bigint").alias("loss_chars"),
        F.sha2(joined.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
